"""Point-in-time matching against catalogs as of the time each document was received.

Edition ``n`` of a catalog is its snapshot after the first ``n`` uploaded updates are merged. Editions are never
materialized. Each version of a row's name is stored once, with the range of editions in which it is valid.

Ranges are split into aligned periods of 1, 2, 4, ... editions, as in a segment tree, and each period is
searched like a small catalog. An edition is the union of the periods that contain it, one per level.
Rows that never change belong to the longest period, so they are indexed once and scored once per distinct name.

Searching every period that contains a name's edition would make the cost per name grow with the number of editions.
To limit this, a period with few rows and many names replicates its rows to shorter host periods and is searched with them.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.catalog import (
    filter_complete_rows,
    assign_new_product_positions,
)
from orderloom.operators.matching import match_names
from orderloom.operators.skew import (
    compute_blockwise_window,
    join_skewed,
    get_block_id,
    number_rows,
    with_range_blocks,
)
from orderloom.workspace import materialize, run_concurrently

_EDITION_KEY = ["catalog_id", "edition"]
_PRODUCT_KEY = ["catalog_id", "product_id"]
_PERIOD_KEY = ["catalog_id", "level", "period"]

# Number of segment tree levels in a tier. A period can replicate its rows to the shortest periods in its tier.
_LEVELS_PER_TIER = 6


class CatalogHistory(NamedTuple):
    """The index used to match documents against their catalog editions.

    ``documents`` maps each ``doc_id`` to its ``edition_id`` and that edition's last ``file_id``. ``periods`` maps
    each ``edition_id`` to the ``period_id`` and ``size`` of the periods that contain it, and to the ``host_id`` of the
    shortest period in the same tier. ``rows`` holds the catalog rows of each period.
    """

    documents: DataFrame
    periods: DataFrame
    rows: DataFrame

    def match(self, names: DataFrame) -> DataFrame:
        """Run ``match_names`` on names whose ``catalog_id`` is an ``edition_id``."""
        edition_names = materialize(
            names.selectExpr("catalog_id AS edition_id", "name").distinct()
        )
        searches = materialize(self._searches(edition_names))
        edition_targets, period_targets = (
            searches.select(key, "catalog_id").distinct()
            for key in ("edition_id", "period_id")
        )
        queries, catalog_rows = run_concurrently(
            names.sparkSession,
            lambda: materialize(
                join_skewed(edition_names, edition_targets, ["edition_id"])
            ),
            lambda: materialize(
                join_skewed(self.rows, period_targets, ["period_id"], "inner").drop(
                    "period_id"
                )
            ),
        )
        matches = match_names(queries, catalog_rows)
        rank = F.row_number().over(
            Window.partitionBy("edition_id", "name").orderBy(
                F.desc("score"), "catalog_pos"
            )
        )
        best_matches = (
            join_skewed(queries, matches, ["catalog_id", "name"])
            .withColumn("rank", rank)
            .where("rank = 1")
        )
        product_columns = "catalog_pos", "matched_name", "product_id"
        return best_matches.selectExpr(
            "edition_id AS catalog_id", "name", *product_columns, "score"
        )

    def _searches(self, edition_names: DataFrame) -> DataFrame:
        """Map each edition's periods to the ``catalog_id`` to search: the host's, if copying rows is no costlier than copying names."""
        required_periods = self.periods.join(
            edition_names.groupBy("edition_id").agg(F.count("*").alias("names")),
            "edition_id",
        )
        should_replicate = F.expr(
            "max(size) * (count(DISTINCT host_id) - 1) <= sum(names) AS lends"
        )
        flagged_periods = join_skewed(
            required_periods,
            required_periods.groupBy("period_id").agg(should_replicate),
            ["period_id"],
        )
        return flagged_periods.selectExpr(
            "edition_id", "period_id", "if(lends, host_id, period_id) AS catalog_id"
        )


def _build_timeline(uploads: DataFrame, update_files: DataFrame) -> DataFrame:
    """Union documents and update files into one timeline, with the ``edition`` in effect as of each event.

    A running count over the sorted events avoids joining every document to every earlier file of its catalog.
    """
    document_events = uploads.selectExpr(
        "catalog_id", "received_at AS at", "true AS is_document", "doc_id AS id"
    )
    events = document_events.union(
        update_files.selectExpr("catalog_id", "uploaded_at", "false", "file_id")
    )
    order_by = ["at", "is_document", "id"]
    blocked_events = with_range_blocks(events, "catalog_id", *order_by).selectExpr(
        "*", "int(NOT is_document) AS earlier"
    )
    running_counts = compute_blockwise_window(
        blocked_events, ["catalog_id"], order_by, [F.col("range_block")], "earlier"
    )
    return running_counts.selectExpr(
        "catalog_id", "is_document", "id", "earlier + int(NOT is_document) AS edition"
    )


def _get_name_changes(updates: DataFrame) -> DataFrame:
    """Return each product's ``name`` changes, numbered by ``turn`` and valid from edition ``since`` up to ``until``, if set.

    Updates that repeat the previous name are dropped, so re-uploading a full catalog costs only its changes.
    """
    edition_names = updates.groupBy(*_PRODUCT_KEY, "since").agg(
        F.max_by("name", "catalog_pos").alias("name")
    )
    previous_name = F.lag("name").over(
        Window.partitionBy(*_PRODUCT_KEY, get_block_id("since")).orderBy("since")
    )
    changes = (
        edition_names.withColumn("previous", previous_name)
        .where("NOT (name <=> previous)")
        .drop("previous")
    )
    numbered = materialize(
        number_rows(changes, _PRODUCT_KEY, ["since"], [get_block_id("since")], "turn")
    )
    return numbered.join(
        numbered.selectExpr(*_PRODUCT_KEY, "turn - 1 AS turn", "since AS until"),
        [*_PRODUCT_KEY, "turn"],
        "left",
    )


def _build_row_versions(catalog: DataFrame, name_changes: DataFrame) -> DataFrame:
    """Return every version of each catalog row's name, with its validity range ``since`` to ``until``.

    New products take their positions from the latest edition. Their relative order is the same in every edition.
    """
    first_changes = name_changes.where("turn = 0").selectExpr(
        *_PRODUCT_KEY, "name AS first_name", "since AS until"
    )
    new_products = assign_new_product_positions(
        catalog, first_changes.select(*_PRODUCT_KEY)
    )
    all_rows = catalog.withColumnRenamed("name", "listed_name").unionByName(
        new_products, allowMissingColumns=True
    )
    since_expr = "if(turn = 0 AND name <=> listed_name, 0L, since) AS since"
    updated_versions = join_skewed(
        all_rows, name_changes, _PRODUCT_KEY, "inner"
    ).selectExpr(*_PRODUCT_KEY, "catalog_pos", "name", since_expr, "until")
    initial_versions = join_skewed(catalog, first_changes, _PRODUCT_KEY).where(
        "name IS NOT NULL AND NOT (name <=> first_name)"
    )
    return updated_versions.union(
        initial_versions.selectExpr(*_PRODUCT_KEY, "catalog_pos", "name", "0L", "until")
    )


def _split_into_periods(versions: DataFrame, max_level: int) -> DataFrame:
    """Split each version's validity range into the fewest periods that cover it, at most two per level."""
    low = "-shiftright(-since, level)"
    high = f"shiftright(coalesce(until, {1 << max_level}L), level)"
    boundary_periods = (
        f"array(if({low} % 2 = 1, {low}, NULL), if({high} % 2 = 1, {high} - 1, NULL))"
    )
    version_levels = versions.selectExpr(
        "*", f"explode(sequence(0, {max_level})) AS level"
    ).where(f"{low} < {high}")
    return version_levels.selectExpr(
        "*", f"explode({boundary_periods}) AS period"
    ).where("period IS NOT NULL")


def build_catalog_history(
    uploads: DataFrame, catalog: DataFrame, files: DataFrame, file_rows: DataFrame
) -> CatalogHistory:
    """Assign each upload the catalog edition that includes the ``files`` uploaded at or before its ``received_at``.

    Files with no complete rows are ignored. An upload without a catalog gets no edition.
    """
    updates = filter_complete_rows(file_rows)
    timeline = materialize(
        _build_timeline(
            uploads, files.join(updates.select("file_id").distinct(), "file_id")
        )
    )
    documents = timeline.where("is_document").selectExpr("id AS doc_id", *_EDITION_KEY)
    merged_files = timeline.where("NOT is_document").selectExpr(
        "id AS file_id", *_EDITION_KEY
    )
    required_editions = documents.groupBy(*_EDITION_KEY).agg(
        F.min("doc_id").alias("edition_id")
    )
    document_editions = join_skewed(
        documents,
        required_editions.join(merged_files, _EDITION_KEY, "left"),
        _EDITION_KEY,
    ).drop(*_EDITION_KEY)

    max_level = (timeline.agg(F.max("edition")).first()[0] or 0).bit_length()
    edition_periods = required_editions.selectExpr(
        "*", f"explode(sequence(0, {max_level})) AS level"
    )
    edition_periods = edition_periods.selectExpr(
        "*", "shiftright(edition, level) AS period"
    )
    periods = materialize(
        edition_periods.select(*_PERIOD_KEY)
        .distinct()
        .withColumn("period_id", F.monotonically_increasing_id())
    )
    versioned_updates = join_skewed(
        updates, merged_files.selectExpr("file_id", "edition AS since"), ["file_id"]
    )
    rows = join_skewed(
        _split_into_periods(
            _build_row_versions(catalog, _get_name_changes(versioned_updates)),
            max_level,
        ),
        periods,
        _PERIOD_KEY,
        "inner",
    )
    rows = materialize(rows.select("period_id", "catalog_pos", "product_id", "name"))
    # The longest period gets its own tier, so that rows that never change are scored only once per name.
    tier_window = Window.partitionBy(
        "edition_id", F.expr(f"nullif(level, {max_level}) DIV {_LEVELS_PER_TIER}")
    ).orderBy("level")
    period_hosts = join_skewed(
        edition_periods, periods, _PERIOD_KEY, "inner"
    ).withColumn("host_id", F.first("period_id").over(tier_window))
    period_sizes = rows.groupBy("period_id").agg(F.count("*").alias("size"))
    return CatalogHistory(
        uploads.select("doc_id").join(document_editions, "doc_id", "left"),
        join_skewed(period_hosts, period_sizes, ["period_id"], "inner").select(
            "edition_id", "period_id", "size", "host_id"
        ),
        rows,
    )

"""Jobs that maintain the product catalogs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.similarity import scale_score
from orderloom.operators import name_groups
from orderloom.operators.catalog import (
    compute_catalog_changes,
    summarize_catalog_names,
    get_latest_updates,
)
from orderloom.operators.catalog_history import build_catalog_history
from orderloom.operators.lines import deduplicate_and_cast_lines
from orderloom.operators.matching import (
    DEFAULT_THRESHOLDS,
    MATCH_COLUMNS,
    Thresholds,
    attach_name_matches,
    match_names,
    route_items,
)
from orderloom.operators.orders import sum_order_amounts, with_null_header
from orderloom.operators.skew import join_skewed
from orderloom.plans.documents import (
    DocumentBatch,
    read_classified_uploads,
    export_orders,
)
from orderloom.plans.match import read_ordered_names
from orderloom.sinks.outputs import Outputs
from orderloom.sources.catalog_files import scan_catalog_files
from orderloom.sources.inputs import Inputs
from orderloom.workspace import materialize, run_concurrently

_NAME_KEY = ["catalog_id", "name"]


def scan_catalog_xlsx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the product rows from the uploaded XLSX workbooks."""
    return scan_catalog_files(Inputs(spark, input_dir).read("catalog_files"), ("xlsx",))


def scan_catalog_csv(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the product rows from the uploaded CSV files."""
    return scan_catalog_files(Inputs(spark, input_dir).read("catalog_files"), ("csv",))


def catalog_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each catalog's distinct names and the product id that each maps to."""
    return summarize_catalog_names(Inputs(spark, input_dir).read("catalog_rows"))


def _write_unreadable_file_rejects(
    files: DataFrame, file_rows: DataFrame, outputs: Outputs
) -> None:
    errors = file_rows.where("error IS NOT NULL").selectExpr(
        "file_id", "error AS reason"
    )
    outputs["rejects/catalog_files"].replace(files.join(errors, "file_id"))


def upsert_catalog(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the uploaded files into the stored catalogs, seeded from ``catalog_rows``, and return the result.

    Unreadable files are written to the rejects table. The job is idempotent.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs.at(spark, output_dir)
    table = outputs["catalog/rows"]
    files = inputs.read("catalog_files")
    seed_rows = inputs.read("catalog_rows").withColumn("change", F.lit("kept"))
    stored_rows, file_rows = run_concurrently(
        spark,
        lambda: table.read() if table.folders() else table.upsert(seed_rows),
        lambda: materialize(scan_catalog_files(files)),
    )
    run_concurrently(
        spark,
        lambda: table.upsert(
            compute_catalog_changes(stored_rows, get_latest_updates(file_rows, files))
        ),
        lambda: _write_unreadable_file_rejects(files, file_rows, outputs),
    )
    return table.read()


def orders_from_catalog_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Match each accepted upload's saved lines against its catalog as of the upload time.

    Catalog files uploaded later never affect an order. ``file_id`` identifies the last file applied.
    The job saves the matches, exports the orders as JSON, and records rejected uploads and unreadable
    files.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs.at(spark, output_dir)
    files = inputs.read("catalog_files")
    uploads, file_rows = run_concurrently(
        spark,
        lambda: read_classified_uploads(inputs),
        lambda: materialize(scan_catalog_files(files)),
    )
    accepted_uploads = uploads.where("reason IS NULL").join(
        inputs.deliveries("raw_lines").select("doc_id").distinct(), "doc_id"
    )
    history = build_catalog_history(
        accepted_uploads, inputs.read("catalog_rows"), files, file_rows
    )
    documents = materialize(
        history.documents.withColumnRenamed("edition_id", "catalog_id")
    )
    typed_lines = deduplicate_and_cast_lines(
        inputs.deliveries("raw_lines").drop("catalog_id"), documents
    )
    lines = materialize(
        typed_lines.select(
            "doc_id", "idx", "catalog_id", "file_id", "name", "quantity", "price"
        )
    )
    matched_lines = attach_name_matches(lines, history.match(lines), thresholds)
    items = outputs["match/items_by_edition"].replace(
        route_items(matched_lines, thresholds)
    )
    batch = DocumentBatch(with_null_header(documents), items)
    run_concurrently(
        spark,
        lambda: export_orders(batch, uploads, outputs),
        lambda: outputs["rejects/uploads"].replace(uploads.where("reason IS NOT NULL")),
        lambda: _write_unreadable_file_rejects(files, file_rows, outputs),
    )
    items_with_totals = join_skewed(items, sum_order_amounts(items), ["doc_id"])
    return items_with_totals.select(
        "doc_id", "idx", "file_id", "prices", "quantity", *MATCH_COLUMNS, "route"
    )


def _prefix_match_columns(matches: DataFrame, prefix: str) -> DataFrame:
    return matches.select(
        *_NAME_KEY,
        F.col("matched_name").alias(f"{prefix}_name"),
        F.col("product_id").alias(f"{prefix}_product_id"),
        scale_score(F.col("score")).alias(f"{prefix}_score"),
    )


def rematch_after_catalog_update(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert catalog updates, refresh the stored matches and return the names whose match changed.

    Names without a stored match are first matched against ``catalog_rows``. Only the catalogs that
    changed are rematched.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs.at(spark, output_dir)
    match_table = outputs["match/names"]
    unmatched_names = match_table.missing(read_ordered_names(inputs).distinct())
    old_matches, catalog = run_concurrently(
        spark,
        lambda: match_table.insert_missing(
            match_names(unmatched_names, inputs.read("catalog_rows"))
        ),
        lambda: materialize(upsert_catalog(spark, input_dir, outputs.folder)),
    )
    changed_catalog_ids = (
        catalog.where("change != 'kept'").select("catalog_id").distinct()
    )
    new_matches = match_names(
        *(
            join_skewed(df, changed_catalog_ids, ["catalog_id"], "left_semi")
            for df in (old_matches, catalog)
        )
    )
    refreshed_matches = match_table.upsert(
        join_skewed(new_matches, old_matches, match_table.columns, "left_anti")
    )

    match_diff = _prefix_match_columns(old_matches, "old").join(
        _prefix_match_columns(refreshed_matches, "new"), _NAME_KEY
    )
    match_diff = match_diff.where(
        "NOT (old_name <=> new_name AND old_product_id <=> new_product_id AND old_score = new_score)"
    )
    return match_diff.join(
        inputs.read("raw_lines")
        .groupBy(*_NAME_KEY)
        .agg(F.count("*").alias("line_count")),
        _NAME_KEY,
    )


def confusable_name_clusters(
    spark: SparkSession, input_dir: str, cutoff: float = 80.0
) -> DataFrame:
    """Cluster the names in each catalog that are similar enough to cause high-confidence false matches."""
    return name_groups.cluster_confusable_names(
        Inputs(spark, input_dir).read("catalog_rows"), cutoff
    )


def synonym_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group names across all catalogs that share a product id or a known synonym."""
    inputs = Inputs(spark, input_dir)
    return name_groups.group_synonyms(
        inputs.read("catalog_rows"), inputs.read("text_variants")
    )

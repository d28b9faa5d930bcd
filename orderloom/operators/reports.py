"""Reports on orders, match quality and review workload. Each report pre-aggregates before shuffling or joining."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import MICROS_PER_HOUR, parse_date, utc_day, week_start
from orderloom.functions.numbers import (
    AMOUNT_TOLERANCE,
    evaluate,
    deterministic_sum_sql,
)
from orderloom.functions.text import has_content
from orderloom.operators.catalog import get_names_by_product_id
from orderloom.operators.headers import PENDING
from orderloom.operators.lines import AMOUNT_COLUMNS
from orderloom.operators.matching import MATCHED, REVIEW
from orderloom.operators.review import IS_OVERRULED_SQL
from orderloom.operators.skew import join_skewed, exact_median
from orderloom.operators.validation import MISALIGNED, MISSING, VALID
from orderloom.operators.variants import standardize


def _summarize(rows: DataFrame, keys: list, **aggregations: str) -> DataFrame:
    """Group by ``keys`` and compute each SQL expression in ``aggregations``, aliased to its keyword."""
    return rows.groupBy(*keys).agg(
        *(F.expr(f"{agg_sql} AS {alias}") for alias, agg_sql in aggregations.items())
    )


def summarize_product_demand(
    reviewed_items: DataFrame, headers: DataFrame, variants: DataFrame
) -> DataFrame:
    """Sum the quantity and amount ordered per product, standard unit and week. Different units are never summed together."""
    order_weeks = headers.select(
        "doc_id", week_start(parse_date("order_date")).alias("week_start")
    )
    items = standardize(
        reviewed_items.where("product_id IS NOT NULL"), "unit", variants, "unit"
    )
    return _summarize(
        join_skewed(items, order_weeks, ["doc_id"]),
        ["catalog_id", "product_id", "unit", "week_start"],
        quantity=deterministic_sum_sql("quantity"),
        amount=deterministic_sum_sql("price"),
        order_count="count(DISTINCT doc_id)",
    )


def summarize_customer_orders(orders: DataFrame) -> DataFrame:
    """Build a monthly statement per customer from the output of ``resolve_order_status``."""
    return _summarize(
        orders,
        [
            "customer_name",
            F.trunc(parse_date("order_date"), "month").alias("month_start"),
        ],
        order_count="count(*)",
        amount=deterministic_sum_sql("prices"),
        pending_orders=f"count_if(status = '{PENDING}')",
        pending_amount=deterministic_sum_sql(f"if(status = '{PENDING}', prices, 0)"),
        review_items="sum(review_count)",
    )


def count_name_usage(lines: DataFrame) -> DataFrame:
    """Return the ``line_count`` and ``order_count`` for each ``catalog_id, name``."""
    return _summarize(
        lines,
        ["catalog_id", "name"],
        order_count="count(DISTINCT doc_id)",
        line_count="count(*)",
    )


def summarize_match_quality(name_usage: DataFrame) -> DataFrame:
    """Compute match quality metrics per catalog from the matched and routed output of ``count_name_usage``."""

    def count_lines_sql(condition: str) -> str:
        return f"sum(if({condition}, line_count, 0))"

    return _summarize(
        name_usage,
        ["catalog_id"],
        line_count="sum(line_count)",
        exact_lines=count_lines_sql("name != '' AND name = matched_name"),
        review_lines=count_lines_sql(f"route = '{REVIEW}'"),
        doubtful_accepted=count_lines_sql(f"route = '{MATCHED}' AND needs_review"),
        accepted_without_id=count_lines_sql(
            f"route = '{MATCHED}' AND product_id IS NULL"
        ),
        mean_score="sum(round(match_score * 100) * line_count) / (100 * sum(line_count))",
    )


def threshold_sweep(reviewed_items: DataFrame, step: int = 5) -> DataFrame:
    """Compute the review workload and the number of wrongly accepted matches at each percentage threshold.

    Items are read twice and aggregated into a histogram of 101 scores before being crossed with
    the thresholds. An order's score is its lowest item score.
    """
    item_scores = reviewed_items.selectExpr(
        "doc_id", "state", "int(round(match_score * 100)) AS percent"
    )
    order_scores = _summarize(
        item_scores, ["doc_id"], percent="min(percent)"
    ).selectExpr("percent", "'order' AS state")
    histogram = (
        item_scores.select("percent", "state")
        .union(order_scores)
        .groupBy("percent", "state")
        .count()
    )
    # A zero-count bin keeps every threshold in the report when there are no items.
    empty_bin = reviewed_items.sparkSession.sql("SELECT 0, 'order', 0L")
    return _summarize(
        histogram.union(empty_bin).selectExpr(
            "*", f"explode(sequence(0, 100, {step})) AS threshold_pct"
        ),
        ["threshold_pct"],
        review_items="sum(if(percent <= threshold_pct AND state != 'order', count, 0))",
        review_orders="sum(if(percent <= threshold_pct AND state = 'order', count, 0))",
        wrong_accepted=f"sum(if(percent > threshold_pct AND {IS_OVERRULED_SQL}, count, 0))",
        right_reviewed="sum(if(percent <= threshold_pct AND state = 'confirmed', count, 0))",
    )


def get_top_unmatched_names(name_usage: DataFrame, count: int = 10) -> DataFrame:
    """Return the names per catalog that send the most orders to review, as candidates to add to that catalog.

    ``name_usage`` is the routed output of ``count_name_usage``.
    """
    unmatched = name_usage.where(
        f"route = '{REVIEW}' AND catalog_id IS NOT NULL"
    ).where(has_content("name"))
    # Spark also applies the rank limit before the shuffle, so even a large catalog shuffles few rows.
    window = Window.partitionBy("catalog_id").orderBy(
        F.desc("order_count"), F.desc("line_count"), "name"
    )
    ranked = unmatched.withColumn("name_rank", F.row_number().over(window)).where(
        F.col("name_rank") <= count
    )
    return ranked.select("catalog_id", "name_rank", "name", "order_count", "line_count")


def find_code_name_conflicts(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return accepted items whose printed code belongs to a different product than the one matched by name."""
    products = get_names_by_product_id(catalog).toDF("catalog_id", "code", "code_name")
    mismatched = items.where(
        f"route = '{MATCHED}' AND code IS NOT NULL AND NOT (code <=> product_id)"
    )
    return join_skewed(mismatched, products, ["catalog_id", "code"], "inner").select(
        "doc_id",
        "idx",
        "code",
        "code_name",
        "original_input",
        "matched_name",
        "product_id",
        "match_score",
    )


def find_subtotal_mismatches(
    lines: DataFrame, tolerance: float = AMOUNT_TOLERANCE
) -> DataFrame:
    """Return orders with a line whose subtotal differs from quantity times unit price. Amounts are parsed from strings."""
    amounts = lines.select(
        "doc_id", *(evaluate(column).alias(column) for column in AMOUNT_COLUMNS)
    )
    differences = amounts.selectExpr(
        "doc_id", "price", "abs(price - quantity * unit_price) AS difference"
    )
    return _summarize(
        differences.withColumn("is_off", F.col("difference") > tolerance),
        ["doc_id"],
        checked_lines="count(difference)",
        mismatch_lines="count_if(is_off)",
        gap=deterministic_sum_sql("if(is_off, difference, 0)"),
        prices=deterministic_sum_sql("price"),
    ).where("mismatch_lines > 0")


def summarize_repair_workload(
    documents: DataFrame, outcomes: DataFrame, uploads: DataFrame
) -> DataFrame:
    """Count table rows by validation outcome, and the model calls needed for ``documents``, per upload day.

    ``outcomes`` has a ``row_class`` for each table row, which is null for rejected rows. A document needs one call
    for its header and one per misaligned or incomplete row. ``documents`` may contain duplicate ``doc_id`` values.
    """
    placeholder_rows = documents.selectExpr("doc_id", "'' AS row_class")
    by_document = _summarize(
        outcomes.select("doc_id", "row_class").union(placeholder_rows),
        ["doc_id"],
        **{
            row_class: f"count_if(row_class = '{row_class}')"
            for row_class in (VALID, MISALIGNED, MISSING)
        },
        rejected="count_if(row_class IS NULL)",
    )
    return _summarize(
        by_document.join(uploads.select("doc_id", "received_at"), "doc_id", "left"),
        [utc_day("received_at").alias("upload_day")],
        doc_count="count(*)",
        **{
            f"{outcome}_rows": f"sum({outcome})"
            for outcome in (VALID, MISALIGNED, MISSING, "rejected")
        },
        model_calls=f"sum(1 + {MISALIGNED} + {MISSING})",
    )


def review_backlog(reviewed_items: DataFrame) -> DataFrame:
    """Report the review backlog and the median hours to a decision per catalog. Reads the input more than once."""
    queued = reviewed_items.where(f"route = '{REVIEW}'")
    counts = _summarize(
        queued,
        ["catalog_id"],
        open_items="count_if(state = 'open')",
        decided_items="count_if(state != 'open')",
        oldest_open="min(if(state = 'open', saved_at, NULL))",
    )
    wait_times = queued.selectExpr(
        "catalog_id", "unix_micros(decided_at) - unix_micros(saved_at) AS micros"
    )
    return join_skewed(
        counts, exact_median(wait_times, "catalog_id", "micros"), ["catalog_id"]
    ).select(
        "catalog_id",
        "open_items",
        "decided_items",
        utc_day("oldest_open").alias("oldest_open_day"),
        (F.col("median") / MICROS_PER_HOUR).alias("median_hours"),
    )


def profile_catalogs(lines: DataFrame) -> DataFrame:
    """Estimate distinct orders, distinct names and subtotal percentiles per catalog using mergeable sketches."""
    return _summarize(
        lines,
        ["catalog_id"],
        line_count="count(*)",
        order_count="hll_sketch_estimate(hll_sketch_agg(doc_id, 14))",
        # The HLL sketch ignores empty strings, so append a suffix to count the empty name too.
        name_count="hll_sketch_estimate(hll_sketch_agg(concat(name, '.'), 14))",
        prices="percentile_approx(price, array(0.5, 0.95), 2000)",
    ).selectExpr(
        "* EXCEPT (prices)", "prices[0] AS median_price", "prices[1] AS p95_price"
    )

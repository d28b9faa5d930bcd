"""Aggregate items into order totals and nested orders, and flatten orders back into items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.numbers import deterministic_sum_sql
from orderloom.functions.paths import file_stem
from orderloom.operators.headers import PENDING
from orderloom.operators.matching import DEFAULT_THRESHOLDS, MATCHED, REVIEW, Thresholds
from orderloom.operators.skew import (
    join_skewed,
    get_block_id,
    collect_in_order,
    number_rows,
)
from orderloom.schemas import LINE_KEY

ITEM_FIELDS = (
    "product_id",
    "matched_name",
    "original_input",
    "quantity",
    "match_score",
)
HEADER_FIELDS = ("customer_name", "order_date", "status")


def attach_matches(lines: DataFrame, matches: DataFrame) -> DataFrame:
    """Left-join typed lines to their separately stored matches."""
    return lines.join(matches, list(LINE_KEY), "left")


def attach_header(orders: DataFrame, headers: DataFrame) -> DataFrame:
    """Add the header fields to a DataFrame with one row per order. They are null if the header is missing."""
    return orders.join(headers, "doc_id", "left")


def with_null_header(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` with null header fields, for documents such as photos."""
    return documents.selectExpr(
        "doc_id", *(f"string(NULL) AS {field}" for field in HEADER_FIELDS)
    )


def sum_order_amounts(lines: DataFrame) -> DataFrame:
    """Sum each order's subtotals as ``prices``. Quantity is never multiplied by unit price."""
    return lines.groupBy("doc_id").agg(
        F.expr(deterministic_sum_sql("price")).alias("prices")
    )


def order_totals(items: DataFrame) -> DataFrame:
    """Sum each order's subtotals as ``prices`` and count its routed items by outcome."""
    return items.groupBy("doc_id").agg(
        F.expr(deterministic_sum_sql("price")).alias("prices"),
        F.expr("count(*) AS line_count"),
        F.expr(f"count_if(route = '{MATCHED}') AS matched_count"),
        F.expr(f"count_if(route = '{REVIEW}') AS review_count"),
        F.expr("count_if(needs_review) AS flagged_count"),
    )


def _nest_items(items: DataFrame) -> DataFrame:
    nested = collect_in_order(
        items, ["doc_id"], "idx", F.struct(*ITEM_FIELDS), "items", sums=["price"]
    )
    return nested.withColumnRenamed("price", "prices")


def assemble_orders(items: DataFrame, headers: DataFrame) -> DataFrame:
    """Build one nested order per document in ``items``, with its total, header and ``items`` in line order."""
    return attach_header(_nest_items(items), headers).select(
        "doc_id", "prices", *HEADER_FIELDS, "items"
    )


def attach_order_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``prices`` and nested ``items`` to each document, defaulting to 0 and an empty array."""
    orders = documents.join(_nest_items(items), "doc_id", "left")
    return orders.withColumns(
        {
            "prices": F.expr("coalesce(prices, 0D)"),
            "items": F.coalesce("items", F.array()),
        }
    )


def with_upload_metadata(orders: DataFrame, uploads: DataFrame) -> DataFrame:
    """Add the ``file_stem`` and ``mode`` of each order's classified upload, or nulls if it has none."""
    upload_metadata = uploads.select(
        "doc_id", file_stem("path").alias("file_stem"), "mode"
    )
    return orders.drop("mode").join(upload_metadata, "doc_id", "left")


def split_items(
    orders: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Split ``items`` into ``matched_items`` and ``low_score_items``, recording each entry's original ``idx``."""
    indexed = orders.withColumn(
        "items", F.transform("items", lambda item, idx: item.withField("idx", idx))
    )
    review_threshold = thresholds.review_at_most
    return indexed.withColumns(
        {
            "matched_items": F.filter(
                "items", lambda item: item["match_score"] > review_threshold
            ),
            "low_score_items": F.filter(
                "items", lambda item: item["match_score"] <= review_threshold
            ),
        }
    ).drop("items")


def explode_items(
    orders: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Explode both ``split_items`` arrays into one row per item, with its ``list_name`` and ``list_pos``."""
    id_columns = ["doc_id", "customer_name"]
    item_lists = split_items(orders, thresholds).unpivot(
        id_columns, ["matched_items", "low_score_items"], "list_name", "entries"
    )
    entries = item_lists.selectExpr(
        *id_columns, "list_name", "posexplode(entries) AS (list_pos, item)"
    )
    fields = [f"item.{field}" for field in ITEM_FIELDS]
    return entries.select(
        "doc_id", "list_name", "list_pos", "item.idx", "customer_name", *fields
    )


def build_flat_items(items: DataFrame, headers: DataFrame) -> DataFrame:
    """Build the ``explode_items`` output directly from routed ``items``, which are scanned twice but never nested."""
    with_list_name = items.withColumn(
        "list_name",
        F.expr(f"if(route = '{REVIEW}', 'low_score_items', 'matched_items')"),
    )
    numbered = number_rows(
        with_list_name,
        ["doc_id", "list_name"],
        ["idx"],
        [get_block_id("idx")],
        "list_pos",
    )
    entries = join_skewed(
        numbered, headers.select("doc_id", "customer_name"), ["doc_id"]
    )
    return entries.selectExpr(
        "doc_id",
        "list_name",
        "int(list_pos) AS list_pos",
        "idx",
        "customer_name",
        *ITEM_FIELDS,
    )


def resolve_order_status(totals: DataFrame, headers: DataFrame) -> DataFrame:
    """Join ``order_totals`` output to headers, marking orders with no accepted items as ``unmatched`` and pending."""
    return attach_header(totals, headers).withColumns(
        {
            "header_status": F.col("status"),
            "unmatched": F.expr("matched_count = 0"),
            "status": F.expr(f"if(matched_count = 0, '{PENDING}', status)"),
        }
    )


def left_join_document_rows(
    documents: DataFrame, rows: DataFrame, having_rows: DataFrame | None = None
) -> DataFrame:
    """Left-join ``documents`` to ``rows``, keeping documents that have no rows.

    The join is written so that a very large document can be split across tasks. ``having_rows`` is
    an optional, cheaper source than ``rows`` for the ids of documents that have rows.
    """
    nonempty_doc_ids = (
        (rows if having_rows is None else having_rows).select("doc_id").distinct()
    )
    empty_documents = documents.join(nonempty_doc_ids, "doc_id", "left_anti")
    return join_skewed(rows, documents, ["doc_id"]).unionByName(
        empty_documents, allowMissingColumns=True
    )

"""Merge saved versions of free-form document headers and extract the customer, date and status."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import empty_to_null, trim_space

COMPLETED, PENDING = "completed", "pending"

# Source header keys for each order field, in priority order.
HEADER_KEYS = {
    "customer_name": ("請款對象", "客戶名稱", "收件者"),
    "order_date": ("訂單日期", "下單日期"),
    "status": ("狀態", "訂單狀態"),
}

# Raw values that map to each status. An order that is being processed (處理中) counts as completed.
STATUS_WORDS = {
    COMPLETED: ("已完成", "處理中", "已結清"),
    PENDING: ("進行中", "待處理", "未結清"),
}


def merge_header_saves(raw_headers: DataFrame) -> DataFrame:
    """Return the latest ``field_value`` and ``save_no`` for each document and ``field``.

    Keys missing from later saves are retained. Duplicate saves do not affect the result.
    """
    return (
        raw_headers.selectExpr(
            "doc_id", "save_no", "posexplode(header) AS (entry_pos, entry)"
        )
        .where("entry.field IS NOT NULL")
        .groupBy("doc_id", "entry.field")
        .agg(F.max(F.struct("save_no", "entry_pos", "entry.field_value")).alias("last"))
        .select("doc_id", "field", "last.field_value", "last.save_no")
    )


def merge_latest_fields(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two results of ``merge_header_saves``, taking each field from the later save."""
    join_keys = ["doc_id", "field"]
    entry = F.struct("save_no", "field_value")
    joined = stored.select(*join_keys, entry.alias("stored")).join(
        incoming.select(*join_keys, entry.alias("incoming")), join_keys, "full"
    )
    return joined.withColumn("last", F.greatest("stored", "incoming")).select(
        *join_keys, "last.field_value", "last.save_no"
    )


def extract_header_fields(
    raw_headers: DataFrame, keys: Mapping[str, Sequence[str]] = HEADER_KEYS
) -> DataFrame:
    """Return one row per document, reading each column in ``keys`` from the first header key that has a value.

    Saves are merged as in ``merge_header_saves``, but in a single aggregation over only the
    requested keys. Values are trimmed. Duplicate saves do not affect the result.
    """
    entry = F.struct("save_no", "entry_pos", "entry.field_value")
    field = F.col("entry.field")

    def get_latest_value(key: str) -> Column:
        return empty_to_null(
            trim_space(F.max(F.when(field == key, entry))["field_value"])
        )

    entries = raw_headers.selectExpr(
        "doc_id", "save_no", "posexplode_outer(header) AS (entry_pos, entry)"
    )
    aggregations = [
        F.coalesce(*map(get_latest_value, source_keys)).alias(column)
        for column, source_keys in keys.items()
    ]
    return entries.groupBy("doc_id").agg(*aggregations)


def normalize_status(
    text: Column, status_words: Mapping[str, Sequence[str]] = STATUS_WORDS
) -> Column:
    """Map raw status text to its canonical status, or null if it is not recognized."""
    return F.coalesce(
        *(
            F.when(text.isin(*synonyms), status)
            for status, synonyms in status_words.items()
        )
    )


def normalize_header(
    raw_headers: DataFrame, keys: Mapping[str, Sequence[str]] = HEADER_KEYS
) -> DataFrame:
    """Return ``doc_id, customer_name, order_date, status`` for each document. The date remains a string."""
    return extract_header_fields(raw_headers, keys).withColumn(
        "status", normalize_status(F.col("status"))
    )

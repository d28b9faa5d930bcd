"""Store document headers and extract order fields from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import parse_date
from orderloom.operators import headers
from orderloom.operators.skew import join_skewed
from orderloom.sinks.outputs import Outputs
from orderloom.sources.inputs import Inputs


def read_order_headers(inputs: Inputs) -> DataFrame:
    """Return the customer, order date and status of every document that has a saved header."""
    return headers.normalize_header(inputs.deliveries("raw_headers"))


def save_headers(raw_headers: DataFrame, outputs: Outputs) -> DataFrame:
    """Upsert header versions, which may arrive out of order, into the header table and return the table.

    The merge is copy-on-write: it joins while rewriting the affected buckets, so only current values are stored.
    """
    table = outputs["extract/header_fields"]
    table.rewrite(
        raw_headers,
        lambda existing: headers.merge_latest_fields(
            existing, headers.merge_header_saves(raw_headers)
        ),
    )
    return table.read()


def write_stage_with_header(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each document's initial header, then upsert later versions, keeping the latest value per field."""
    raw_headers = Inputs(spark, input_dir).deliveries("raw_headers")
    outputs = Outputs.at(spark, output_dir)
    save_headers(raw_headers.where("save_no <= 1"), outputs)
    return save_headers(raw_headers.where("save_no > 1"), outputs)


def scan_stage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a saved stage as one table of deduplicated lines joined to their document's header fields."""
    inputs = Inputs(spark, input_dir)
    return join_skewed(
        inputs.read("raw_lines").drop("saved_at"),
        read_order_headers(inputs),
        ["doc_id"],
    )


def normalize_header(spark: SparkSession, input_dir: str) -> DataFrame:
    """Normalize free-form headers into customer, order date and a binary status."""
    return read_order_headers(Inputs(spark, input_dir))


def normalize_status(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each distinct raw status with its normalized value and document count."""
    header_fields = headers.extract_header_fields(
        Inputs(spark, input_dir).deliveries("raw_headers")
    )
    status_counts = header_fields.groupBy(F.col("status").alias("status_text")).agg(
        F.count("*").alias("doc_count")
    )
    return status_counts.select(
        "status_text",
        headers.normalize_status(F.col("status_text")).alias("status"),
        "doc_count",
    )


def normalize_order_date(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's order date as both raw text and a parsed date."""
    return normalize_header(spark, input_dir).select(
        "doc_id",
        F.col("order_date").alias("date_text"),
        parse_date("order_date").alias("order_date"),
    )

"""Document ingestion and upload validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.paths import file_extension
from orderloom.operators import intake
from orderloom.operators.skew import deduplicate_by_key
from orderloom.sinks.outputs import Outputs
from orderloom.sources.documents import scan_documents
from orderloom.sources.inputs import Inputs
from orderloom.workspace import run_concurrently


def read_admitted_uploads(inputs: Inputs) -> DataFrame:
    """Return deduplicated valid uploads with their ``mode`` and ``size_bytes`` but no content."""
    uploads = intake.classify_uploads(
        intake.replace_content_with_size(inputs.deliveries("uploads"))
    )
    return deduplicate_by_key(uploads.where("mode IS NOT NULL"), ["doc_id"])


def upload_intake(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate uploads, store the valid ones and record rejects with a reason; return every upload's outcome."""
    outputs = Outputs.at(spark, output_dir)
    uploads = intake.classify_uploads(Inputs(spark, input_dir).deliveries("uploads"))
    valid_uploads = deduplicate_by_key(uploads.where("reason IS NULL"), ["doc_id"])
    rejected_uploads = deduplicate_by_key(
        uploads.where("reason IS NOT NULL"), ["doc_id"]
    )
    run_concurrently(
        spark,
        lambda: outputs["intake/documents"].insert_missing(valid_uploads),
        lambda: outputs["rejects/uploads"].replace(rejected_uploads),
    )
    delivery_counts = uploads.groupBy("doc_id", "extension", "mode", "reason").agg(
        F.count("*").alias("deliveries")
    )
    return delivery_counts.select("doc_id", "deliveries", "extension", "mode", "reason")


def ingest_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the document files in ``input_dir`` into a table; return their sizes and checksums."""
    # Each task reads only a few dozen files, so rebalance to avoid writing many small output files.
    ingested_files = Outputs.at(spark, output_dir)["intake/files"].replace(
        scan_documents(spark, input_dir).hint("rebalance")
    )
    return ingested_files.select("doc_id", "extension", "size_bytes", "checksum")


def filter_content_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the uploads whose declared content type is PDF, PNG or JPEG."""
    uploads = Inputs(spark, input_dir).read("uploads")
    return uploads.where(intake.has_allowed_content_type()).select(
        "doc_id", "content_type"
    )


def reject_missing_path(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the uploads rejected for a null or empty path."""
    uploads = intake.classify_uploads(Inputs(spark, input_dir).read("uploads"))
    return uploads.where(~intake.has_path()).select("doc_id", "path", "reason")


def route_by_file_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """Route each upload to ``pdf``, ``img`` or ``unknown`` based only on its file extension."""
    mode = F.coalesce(
        intake.get_mode_for_extension(file_extension("path")), F.lit("unknown")
    )
    return (
        Inputs(spark, input_dir)
        .read("uploads")
        .select("doc_id", "path", mode.alias("mode"))
    )

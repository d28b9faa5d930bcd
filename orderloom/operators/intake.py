"""Validate uploads and route each one to the PDF or photo branch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.paths import file_extension

PDF, PHOTO = "pdf", "img"

# Allowed content types, and the file extensions routed to each branch.
CONTENT_TYPES = ("application/pdf", "image/png", "image/jpeg", "image/jpg")
EXTENSIONS = {PDF: ("pdf",), PHOTO: ("png", "jpg", "jpeg")}

# Magic bytes that identify each content type.
SIGNATURES = {
    "application/pdf": b"%PDF",
    "image/png": b"\x89PNG",
    "image/jpeg": b"\xff\xd8\xff",
}


def convert_files_to_uploads(files: DataFrame, catalog_id: int) -> DataFrame:
    """Convert a folder's files to ``uploads`` for one catalog, using the current time and detecting the type from magic bytes."""
    content = F.col("content")
    type_matches = [
        F.when(F.startswith(content, F.lit(signature)), content_type)
        for content_type, signature in SIGNATURES.items()
    ]
    return files.select(
        "doc_id",
        F.lit(catalog_id).cast("bigint").alias("catalog_id"),
        "path",
        F.coalesce(*type_matches).alias("content_type"),
        content,
        F.current_timestamp().alias("received_at"),
    )


def has_path() -> Column:
    """Check that ``path`` is neither null nor empty."""
    return F.coalesce(F.length("path") > 0, F.lit(False))


def has_allowed_content_type() -> Column:
    """Check that ``content_type`` exactly matches one of ``CONTENT_TYPES``."""
    return F.coalesce(F.col("content_type").isin(*CONTENT_TYPES), F.lit(False))


def get_mode_for_extension(extension: Column) -> Column:
    """Return the processing mode for a lowercase extension, or null if it is unsupported."""
    return F.coalesce(
        *(
            F.when(extension.isin(*extensions), mode)
            for mode, extensions in EXTENSIONS.items()
        )
    )


def classify_uploads(uploads: DataFrame) -> DataFrame:
    """Add ``extension`` and either a rejection ``reason`` or a processing ``mode`` to each upload."""
    mode = get_mode_for_extension(F.col("extension"))
    reason = (
        F.when(~has_path(), "missing_path")
        .when(~has_allowed_content_type(), "bad_content_type")
        .when(mode.isNull(), "unknown_type")
    )
    return (
        uploads.withColumn("extension", file_extension("path"))
        .withColumn("reason", reason)
        .withColumn("mode", F.when(F.col("reason").isNull(), mode))
    )


def replace_content_with_size(uploads: DataFrame) -> DataFrame:
    """Replace ``content`` with ``size_bytes`` to avoid shuffling the document contents."""
    return uploads.withColumn(
        "size_bytes", F.expr("coalesce(length(content), 0)")
    ).drop("content")

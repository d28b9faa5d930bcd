"""Exports for downstream systems: orders as JSON, accepted items as CSV, and any stage as all-string Parquet."""

from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.functions.text import empty_to_null
from orderloom.operators.skew import get_block_id
from orderloom.schemas import ORDER
from orderloom.sinks.files import (
    exists,
    get_history_dir,
    move_path,
    generate_unique_name,
)
from orderloom.sinks.outputs import Outputs

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Quotes are escaped by doubling, as in RFC 4180, and values are never trimmed.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class _FileExport:
    """Base class for an export directory that consumers can read in full without deduplicating.

    Files are staged and moved into place once complete, and the previous export is archived in the
    history directory. Streaming writes instead add one subdirectory per micro-batch and are idempotent.
    """

    FOLDER: ClassVar[str]

    spark: SparkSession
    path: str

    @classmethod
    def under(cls, outputs: Outputs, **settings: str) -> Self:
        """Return the export at its default location in the output directory."""
        return cls(outputs.spark, outputs.path(f"exports/{cls.FOLDER}"), **settings)

    def _publish(self, writer: DataFrameWriter, batch_id: int | None = None) -> None:
        target = self.path if batch_id is None else f"{self.path}/batch={batch_id}"
        target_exists = exists(self.spark, target)
        if target_exists and batch_id is not None:
            return
        history_prefix = f"{get_history_dir(self.path)}/{generate_unique_name()}"
        writer.save(f"{history_prefix}-unfinished")
        if target_exists:
            move_path(self.spark, target, f"{history_prefix}-replaced")
        move_path(self.spark, f"{history_prefix}-unfinished", target)


@dataclass(frozen=True)
class OrdersJsonExport(_FileExport):
    """UTF-8 JSON Lines export with one object per order. Null fields are written explicitly, never omitted.

    Orders are never split, so one that exceeds Spark's 2 GB row size limit fails the export.
    """

    FOLDER = "orders_json"

    schema: str = f"doc_id bigint, file_stem string, mode string, {ORDER}"

    def write(self, orders_df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the export with the nested orders, or append them as a micro-batch if ``batch_id`` is given."""
        order_json = F.to_json(
            F.struct(*StructType.fromDDL(self.schema).names),
            {"ignoreNullFields": "false"},
        )
        self._publish(orders_df.select(order_json).write.format("text"), batch_id)

    def read(self) -> DataFrame:
        """Read the exported orders, keeping each raw JSON line in ``order_json``."""
        lines_df = self.spark.read.text(self.path).select(
            F.col("value").alias("order_json")
        )
        return lines_df.withColumn(
            "order", F.from_json("order_json", self.schema)
        ).select("order.*", "order_json")


@dataclass(frozen=True)
class MatchedCsvExport(_FileExport):
    """CSV export of accepted items, with a header row and the byte-order mark that spreadsheets expect."""

    FOLDER = "matched_csv"
    TEXT_COLUMNS = ("product_id", "matched_name", "original_input")
    SCHEMA = (
        "product_id string, matched_name string, original_input string, "
        "quantity double, match_score double, idx int, doc_id bigint"
    )

    def write(self, accepted_df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the export with the items, or append them as a micro-batch if ``batch_id`` is given.

        The input is evaluated twice. Each document's items are contiguous and sorted by ``idx``. Output is
        range-partitioned, so a very large document spans consecutive files instead of overloading one task.
        """
        export_df = (
            accepted_df.select(*StructType.fromDDL(self.SCHEMA).names)
            .withColumns(
                {column: empty_to_null(column) for column in self.TEXT_COLUMNS}
            )
            # Spark cannot write a byte-order mark, so prepend it to the first column name.
            .withColumnRenamed("product_id", f"{BYTE_ORDER_MARK}product_id")
            .repartitionByRange("doc_id", get_block_id("idx"))
            .sortWithinPartitions("doc_id", "idx")
        )
        self._publish(export_df.write.format("csv").options(**_CSV_DIALECT), batch_id)

    def read(self) -> DataFrame:
        """Read the exported items. Empty strings are read back as null."""
        return (
            self.spark.read.schema(self.SCHEMA)
            .options(**_CSV_DIALECT)
            .csv(self.path)
            .drop("batch")
        )


@dataclass(frozen=True)
class StringParquetExport(_FileExport):
    """Parquet export of a flat stage with every column cast to string, for consumers that need untyped data."""

    FOLDER = "lines_as_text"

    schema: str

    def write(self, df: DataFrame) -> None:
        """Overwrite the export. Nulls are preserved and doubles round-trip exactly."""
        string_df = df.select(
            *(
                F.col(name).cast("string")
                for name in StructType.fromDDL(self.schema).names
            )
        )
        self._publish(string_df.write.format("parquet"))

    def read(self) -> DataFrame:
        """Read the export and cast each column back to its declared type."""
        fields = StructType.fromDDL(self.schema)
        string_df = self.spark.read.schema(
            ", ".join(f"`{name}` string" for name in fields.names)
        ).parquet(self.path)
        return string_df.select(
            *(F.col(field.name).cast(field.dataType) for field in fields)
        )

"""Reader for the input directory, which holds one Parquet table per entry in ``schemas.INPUT_TABLES``."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.operators.skew import join_skewed, deduplicate_by_key
from orderloom.schemas import INPUT_TABLES, MAINTAINED_INPUTS


@dataclass(frozen=True)
class Inputs:
    """Reads ``<folder>/<name>.parquet``, a file or a directory, with the table's declared schema."""

    spark: SparkSession
    folder: str
    substitutes: Mapping[str, DataFrame] = field(default_factory=dict)

    def using(self, **tables: DataFrame) -> "Inputs":
        """Return a copy with the given tables overridden, for example by an upstream job's outputs."""
        return replace(self, substitutes={**self.substitutes, **tables})

    def deliveries(self, name: str) -> DataFrame:
        """Read the raw rows without deduplicating. Avoids a shuffle when duplicates are harmless."""
        if name in self.substitutes:
            return self.substitutes[name].to(
                StructType.fromDDL(INPUT_TABLES[name].schema)
            )
        return self.spark.read.schema(INPUT_TABLES[name].schema).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def read(self, name: str, documents_df: DataFrame | None = None) -> DataFrame:
        """Read a table with one row per key, optionally filtered to ``documents_df`` (one row per ``doc_id``)."""
        raw_df = self.deliveries(name)
        key = INPUT_TABLES[name].key
        if documents_df is None:
            return (
                raw_df if name in MAINTAINED_INPUTS else deduplicate_by_key(raw_df, key)
            )
        # Spark pushes the join below ``dropDuplicates`` only when it can broadcast, so duplicates are never shuffled.
        return join_skewed(
            raw_df.dropDuplicates(key),
            documents_df.select("doc_id"),
            ["doc_id"],
            "left_semi",
        )

"""Copy-on-write Parquet tables that support overwrite, append and upsert.

An upsert runs an anti-join and a union over the affected key buckets and writes the result to a new directory.
Each write commits a manifest of the directories that make up the table, so a read only has to scan
those. Existing files are never modified or deleted, so a failed job leaves the table unchanged.
"""

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StructType

from orderloom.operators.skew import join_skewed
from orderloom.sinks.files import (
    glob,
    get_last_glob_match,
    read_parquet,
    read_text,
    generate_unique_name,
    write_text_atomic,
)
from orderloom.workspace import materialize

# Session config defaults: the number of consecutive IDs per range, and the number of buckets the ranges map to.
BUCKET_SETTINGS = {
    "spark.orderloom.bucket.ids": 1000,
    "spark.orderloom.bucket.count": 1024,
}

# Maps each data directory to its bucket, or to None if it is unbucketed and may contain any key.
FolderManifest = dict[str, int | None]


@dataclass(frozen=True)
class Table:
    """A single-writer table with a declared ``schema``. Writes drop columns that are not in the schema.

    ``key`` lists the columns that identify rows, and the first is the bucketing column.
    IDs loaded together are usually close in value, so a load touches few buckets regardless of table size.
    """

    spark: SparkSession
    path: str
    schema: str
    key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The declared column names."""
        return StructType.fromDDL(self.schema).names

    def folders(self) -> list[str]:
        """Return the current snapshot's data directories, usable by any Parquet reader. Others can be vacuumed."""
        return [f"{self.path}/{folder}" for folder in self._listing()["folders"]]

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the buckets of the keys in ``near``. Later writes do not affect it."""
        folders = self._listing()["folders"]
        return self._scan(folders if near is None else self._touched(folders, near))

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        return self._write(df, self._listing() | {"folders": {}})

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df`` and return the written rows."""
        return self._write(df, self._listing())

    def insert_missing(self, df: DataFrame) -> DataFrame:
        """Insert the rows whose key is not yet in the table, and return the full table."""
        self.append(self.missing(df))
        return self.read()

    def missing(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table."""
        return (
            join_skewed(df, self.read().select(*self.key), self.key, "left_anti")
            if self.folders()
            else df
        )

    def upsert(self, df: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Upsert ``df`` by key and return the materialized input rows.

        If given, ``replacing`` selects the rows to delete instead, by a prefix of the key columns. For example,
        passing only ``doc_id`` deletes all of a document's existing rows, even if ``df`` has none for it.
        """
        if not (manifest := self._listing())["folders"]:
            return self._write(df, manifest, in_buckets=True)
        df = materialize(df.select(*self.columns))
        delete_keys_df = (
            df.select(*self.key).distinct() if replacing is None else replacing
        )
        affected_keys_df = (
            df
            if replacing is None
            else df.select(self.key[0]).union(delete_keys_df.select(self.key[0]))
        )
        self.rewrite(
            affected_keys_df,
            lambda existing_df: join_skewed(
                existing_df, delete_keys_df, delete_keys_df.columns, "left_anti"
            ).unionByName(df),
        )
        return df

    def sync(self, df: DataFrame, scope: Column | str = "true") -> DataFrame:
        """Replace the rows matching ``scope`` with ``df``, rewriting only changed buckets. Return the full table."""
        if not self.folders():
            return self.upsert(df)
        df, in_scope_df = materialize(df.select(*self.columns)), self.read().where(
            scope
        )
        signed_df = df.withColumn("_side", F.lit(1)).union(
            in_scope_df.withColumn("_side", F.lit(-1))
        )
        diff_df = (
            signed_df.groupBy(*self.columns)
            .agg(F.sum("_side").alias("_side"))
            .where("_side != 0")
        )
        is_out_of_scope = ~(
            F.expr(scope) if isinstance(scope, str) else scope
        ).eqNullSafe(True)
        buckets = self._buckets_of(diff_df)
        self._rewrite(
            buckets,
            lambda existing_df: existing_df.where(is_out_of_scope).union(
                df.where(self._bucket().isin(buckets))
            ),
        )
        return self.read()

    def rewrite(
        self, keys_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the buckets of the keys in ``keys_df`` by applying ``transform`` to their existing rows.

        ``transform`` must only return rows that belong to those buckets.
        """
        self._rewrite(self._buckets_of(keys_df), transform)

    def _layout(self) -> list[int]:
        return [
            int(self.spark.conf.get(setting, str(default)))
            for setting, default in BUCKET_SETTINGS.items()
        ]

    def _bucket(self) -> Column:
        (ids_per_range, num_buckets), key_type = (
            self._layout(),
            StructType.fromDDL(self.schema)[self.key[0]].dataType,
        )
        to_int_fn = (
            "bigint"
            if isinstance(key_type, IntegralType)
            else "unix_date" if key_type == DateType() else "xxhash64"
        )
        return F.expr(
            f"coalesce(pmod({to_int_fn}(`{self.key[0]}`) DIV {ids_per_range}, {num_buckets}), 0)"
        )

    def _buckets_of(self, keys_df: DataFrame) -> list[int]:
        """Collect the distinct buckets of the given keys. The result size is bounded by the configured bucket count."""
        return [
            bucket for (bucket,) in keys_df.select(self._bucket()).distinct().collect()
        ]

    def _touched(self, folders: FolderManifest, keys_df: DataFrame) -> list[str]:
        buckets = {None, *self._buckets_of(keys_df)}
        return [folder for folder, bucket in folders.items() if bucket in buckets]

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        return read_parquet(
            self.spark, self.schema, [f"{self.path}/{folder}" for folder in folders]
        )

    def _listing(self) -> dict:
        """Load the latest manifest. If the bucket layout has changed, treat all data as unbucketed so it is rebucketed."""
        path = get_last_glob_match(self.spark, f"{self.path}/_folders/*.json")
        manifest = (
            json.loads(read_text(self.spark, path))
            if path
            else {"number": 0, "folders": {}}
        )
        layout_matches = manifest.get("layout") == self._layout()
        return (
            manifest
            if layout_matches
            else manifest | {"folders": dict.fromkeys(manifest["folders"])}
        )

    def _rewrite(
        self, buckets: list[int], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        if buckets:
            manifest = self._listing()
            folders = manifest["folders"]
            is_affected = self._bucket().isin(buckets)
            unchanged_folders = {
                folder: bucket
                for folder, bucket in folders.items()
                if bucket not in (None, *buckets)
            }
            existing_df = self._scan(
                folder for folder in folders if folder not in unchanged_folders
            )
            rewritten_df = transform(existing_df.where(is_affected)).select(
                *self.columns
            )
            if None in folders.values():
                rewritten_df = rewritten_df.union(existing_df.where(~is_affected))
            self._write(
                rewritten_df, manifest | {"folders": unchanged_folders}, in_buckets=True
            )

    def _write(
        self, df: DataFrame, base_manifest: dict, in_buckets: bool = False
    ) -> DataFrame:
        """Write ``df`` and commit the next version on top of ``base_manifest``. Fails if another writer committed first."""
        version = base_manifest["number"] + 1
        df = df.select(*self.columns)
        version_dir = f"{version:08d}-{generate_unique_name()}"
        if in_buckets:
            # Rebalancing writes one file per small bucket and splits buckets skewed by a very large document.
            bucketed_df = df.withColumn("bucket", self._bucket()).hint(
                "rebalance", "bucket"
            )
            bucketed_df.sortWithinPartitions("bucket", *self.key).write.parquet(
                f"{self.path}/{version_dir}", partitionBy="bucket"
            )
            buckets = (
                int(path.rpartition("=")[2])
                for path in glob(self.spark, f"{self.path}/{version_dir}/bucket=*")
            )
            new_folders = {
                f"{version_dir}/bucket={bucket}": bucket for bucket in buckets
            }
        else:
            df.write.parquet(f"{self.path}/{version_dir}")
            new_folders = {version_dir: None}
        manifest = {
            "number": version,
            "layout": self._layout(),
            "folders": base_manifest["folders"] | new_folders,
        }
        write_text_atomic(
            self.spark, f"{self.path}/_folders/{version:08d}.json", json.dumps(manifest)
        )
        return self._scan(new_folders)

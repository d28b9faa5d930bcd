"""Product catalog lookups and upserts from uploaded update files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.skew import join_skewed, number_rows, with_range_blocks


def catalog_names(catalog: DataFrame) -> DataFrame:
    """Return each catalog's distinct names, with the ``catalog_pos`` and ``product_id`` of their first row."""
    by_name = catalog.where("name IS NOT NULL").groupBy("catalog_id", "name")
    first_rows = by_name.agg(F.expr("min(struct(catalog_pos, product_id)) AS first"))
    return first_rows.select("catalog_id", "name", "first.*")


def summarize_catalog_names(catalog: DataFrame) -> DataFrame:
    """Return ``catalog_names`` with the row count and distinct product id count for each name."""
    return (
        catalog.where("name IS NOT NULL")
        .groupBy("catalog_id", "name")
        .agg(
            F.min("catalog_pos").alias("catalog_pos"),
            F.min_by("product_id", "catalog_pos").alias("product_id"),
            F.count("*").alias("row_count"),
            F.count_distinct("product_id").alias("id_count"),
        )
    )


def get_names_by_product_id(catalog: DataFrame) -> DataFrame:
    """Return each catalog's distinct product ids with their first non-null ``name``, if any."""
    by_product = catalog.where("product_id IS NOT NULL").groupBy(
        "catalog_id", "product_id"
    )
    return by_product.agg(
        F.expr("min_by(name, if(name IS NULL, NULL, catalog_pos)) AS name")
    )


def filter_complete_rows(file_rows: DataFrame) -> DataFrame:
    """Keep the uploaded rows that have both a product id and a name. Only these count as updates."""
    return file_rows.where("product_id IS NOT NULL AND name IS NOT NULL")


def get_latest_updates(file_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Return the latest ``name`` for each ``catalog_id, product_id`` among the complete rows of uploaded files."""
    return (
        join_skewed(
            filter_complete_rows(file_rows),
            files.select("file_id", "uploaded_at"),
            ["file_id"],
        )
        .groupBy("catalog_id", "product_id")
        .agg(F.expr("max_by(name, struct(uploaded_at, file_id, catalog_pos)) AS name"))
    )


def assign_new_product_positions(catalog: DataFrame, products: DataFrame) -> DataFrame:
    """Return the distinct ``products`` missing from their catalog, with a ``catalog_pos`` that appends them in id order."""
    product_key = ["catalog_id", "product_id"]
    new_products = products.join(
        catalog.select(*product_key).distinct(), product_key, "left_anti"
    )
    new_products = number_rows(
        with_range_blocks(new_products, *product_key),
        ["catalog_id"],
        ["product_id"],
        [F.col("range_block")],
        "place",
    )
    last_positions = catalog.groupBy("catalog_id").agg(
        F.max("catalog_pos").alias("last_pos")
    )
    position_expr = "coalesce(last_pos, 0) + place + 1 AS catalog_pos"
    return join_skewed(new_products, last_positions, ["catalog_id"]).selectExpr(
        *products.columns, position_expr
    )


def compute_catalog_changes(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the catalog rows that ``updates`` rename or add, labeled by ``change``. Both inputs are read more than once.

    Existing products keep their positions, so tie-breaking during matching stays stable.
    """
    product_key = ["catalog_id", "product_id"]
    renamed = join_skewed(
        catalog.withColumnRenamed("name", "old_name"), updates, product_key, "inner"
    )
    renamed = renamed.where("NOT (name <=> old_name)")
    added = assign_new_product_positions(catalog, updates)

    columns = "catalog_id", "catalog_pos", "product_id", "name"
    return renamed.selectExpr(*columns, "'renamed' AS change").union(
        added.selectExpr(*columns, "'added'")
    )

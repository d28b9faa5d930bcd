"""Derive name aliases and character confusions from items that were manually assigned a product."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.catalog import get_names_by_product_id
from orderloom.operators.skew import join_skewed
from orderloom.operators.variants import filter_by_kind


def name_votes(assigned_items: DataFrame) -> DataFrame:
    """Count ``votes`` per catalog, item name and assigned ``product_id``, from ``with_assigned_product`` output."""
    assignments = assigned_items.selectExpr(
        "catalog_id", "name", "assigned_id AS product_id"
    ).dropna()
    return assignments.groupBy("catalog_id", "name", "product_id").agg(
        F.count("*").alias("votes")
    )


def add_catalog_name(votes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each product's catalog name as ``meant``, dropping votes for products not in their catalog."""
    products = get_names_by_product_id(catalog).withColumnRenamed("name", "meant")
    return join_skewed(votes, products, ["catalog_id", "product_id"], "inner")


def find_majority_aliases(votes: DataFrame, min_votes: int = 2) -> DataFrame:
    """Return the names for which one product has at least ``min_votes`` votes and a strict majority."""
    top_products = votes.groupBy("catalog_id", "name").agg(
        F.max_by("product_id", "votes").alias("product_id"),
        F.max("votes").alias("votes"),
        F.sum("votes").alias("total_votes"),
    )
    return top_products.where(f"votes >= {min_votes} AND 2 * votes > total_votes")


def count_character_confusions(votes: DataFrame, min_items: int = 2) -> DataFrame:
    """Count (``seen``, ``meant``) character pairs from names that differ by exactly one substitution.

    ``votes`` comes from ``add_catalog_name``. ``share`` is the pair's fraction of all items in
    which the ``seen`` character was incorrect.
    """
    zipped_chars_sql = "arrays_zip(split(name, ''), split(meant, ''))"
    pair_counts = (
        votes.where("length(name) = length(meant)")
        .selectExpr(
            "votes",
            f"filter({zipped_chars_sql}, pair -> pair['0'] != pair['1']) AS differences",
        )
        .where("size(differences) = 1")
        .groupBy(
            F.expr("differences[0]['0'] AS seen"),
            F.expr("differences[0]['1'] AS meant"),
        )
        .agg(F.sum("votes").alias("item_count"))
    )
    # Each window partition has at most one row per character.
    share = F.col("item_count") / F.sum("item_count").over(Window.partitionBy("seen"))
    return pair_counts.withColumn("share", share).where(
        F.col("item_count") >= min_items
    )


def flag_known_confusions(confusions: DataFrame, variants: DataFrame) -> DataFrame:
    """Add ``known``: whether ``text_variants`` already lists the confusion as a typo or a script variant."""
    known_pairs = (
        filter_by_kind(variants, "typo")
        .union(filter_by_kind(variants, "script"))
        .distinct()
        .toDF("seen", "meant")
    )
    return confusions.join(
        known_pairs.withColumn("known", F.lit(True)), ["seen", "meant"], "left"
    ).fillna({"known": False})

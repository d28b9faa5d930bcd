"""Group similar or synonymous catalog names using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import has_content
from orderloom.operators.components import label_components
from orderloom.operators.similarity import SimilarityJoin
from orderloom.operators.skew import join_skewed
from orderloom.operators.variants import filter_by_kind


def cluster_confusable_names(catalog: DataFrame, cutoff: float = 80.0) -> DataFrame:
    """Cluster each catalog's names, linking pairs with a similarity score of at least ``cutoff``.

    Products in the same cluster can be confused even by a high-confidence match.
    """
    name_key = ["catalog_id", "name"]
    nodes = (
        catalog.where("name IS NOT NULL")
        .groupBy(*name_key)
        .agg(F.min("catalog_pos").alias("node"))
    )
    pairs = SimilarityJoin(catalog, catalog).pairs(
        cutoff, inclusive=True, spanning=True
    )
    edges = join_skewed(
        pairs.selectExpr(*name_key, "catalog_pos AS other"), nodes, name_key
    )
    clusters = label_components(nodes, edges, ["catalog_id"])
    return clusters.selectExpr(
        *name_key, "component AS cluster_pos", "size AS cluster_size"
    )


def group_synonyms(catalog: DataFrame, variants: DataFrame) -> DataFrame:
    """Group names across catalogs, linking those that share a product id within a catalog or are listed synonyms."""
    named_products = catalog.where(has_content("name"))
    synonyms = filter_by_kind(variants, "synonym")
    synonym_names = synonyms.selectExpr(
        "explode(array(variant, standard)) AS name"
    ).where(has_content("name"))
    nodes = named_products.select("name").union(synonym_names).distinct().toDF("node")

    # Link each of a product's names to its minimum name, connecting them without generating all pairs.
    product_key = ["catalog_id", "product_id"]
    products_with_id = named_products.where("product_id IS NOT NULL")
    name_bounds = products_with_id.groupBy(*product_key).agg(
        F.min("name").alias("other"), F.max("name").alias("last")
    )
    product_edges = join_skewed(
        products_with_id, name_bounds.where("other != last"), product_key, "inner"
    ).selectExpr("name AS node", "other")
    edges = product_edges.union(
        synonyms.where(has_content("variant") & has_content("standard"))
    ).distinct()
    return label_components(nodes, edges).selectExpr(
        "node AS name", "component AS group_name", "size AS group_size"
    )

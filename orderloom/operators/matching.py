"""Fuzzy-match order line names to catalog products. Distinct names are matched once and joined back."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.similarity import similarity_measures, scale_score
from orderloom.operators.similarity import SimilarityJoin
from orderloom.operators.skew import join_skewed

MATCHED, REVIEW = "matched", "review"
MATCH_COLUMNS = (
    "original_input",
    "matched_name",
    "product_id",
    "match_score",
    "needs_review",
)

# At or above this score, a match is more likely to be correct than not.
FAIR_SCORE_THRESHOLD = 65.0

_NAME_KEY = ["catalog_id", "name"]


@dataclass(frozen=True)
class Thresholds:
    """Two independent match confidence thresholds.

    A match is flagged if its unrounded 0-100 score is below ``flag_below``. An item is routed to review
    if its rounded 0-1 ``match_score`` is at most ``review_at_most``. Items between the two thresholds
    are accepted but flagged.
    """

    flag_below: float = 80.0
    review_at_most: float = 0.6


DEFAULT_THRESHOLDS = Thresholds()


def _select_products(catalog: DataFrame) -> DataFrame:
    return catalog.selectExpr(
        "catalog_id", "catalog_pos", "name AS matched_name", "product_id"
    )


def _attach_product(matches: DataFrame, catalog: DataFrame) -> DataFrame:
    return join_skewed(
        matches, _select_products(catalog), ["catalog_id", "catalog_pos"]
    )


def _explode_best_matches(best_matches: DataFrame) -> DataFrame:
    return best_matches.selectExpr(*_NAME_KEY, "inline_outer(best)").fillna(
        {"score": 0.0}
    )


def match_names(
    names: DataFrame, catalog: DataFrame, compared: DataFrame | None = None
) -> DataFrame:
    """Return the best ``matched_name, product_id, catalog_pos, score`` for each distinct ``catalog_id, name``.

    There is no cutoff and ties go to the earliest name, so a name with no similar entry falls back to
    the catalog's first name with score 0. A name is unmatched only if its catalog is missing or has no
    names. If ``compared`` is given, its names are scored in place of those at the same catalog positions.
    """
    similarity_join = SimilarityJoin(names, catalog if compared is None else compared)
    products = _select_products(similarity_join.in_use(catalog)).where(
        "matched_name IS NOT NULL"
    )
    first_products = products.groupBy("catalog_id").agg(
        F.expr("min(struct(catalog_pos, matched_name, product_id)) AS first")
    )
    # Also list each catalog's first product under a null join key, so the same join handles the fallback.
    product_lookup = products.selectExpr("*", "catalog_pos AS won").union(
        first_products.selectExpr("catalog_id", "first.*", "NULL")
    )
    matches = join_skewed(
        _explode_best_matches(similarity_join.best()).withColumnRenamed(
            "catalog_pos", "won"
        ),
        product_lookup,
        ["catalog_id", "won"],
    )
    return matches.select(
        *_NAME_KEY, "catalog_pos", "score", "matched_name", "product_id"
    )


def attach_name_matches(
    lines: DataFrame, matches: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Join lines to ``match_names`` output, adding the ``MATCH_COLUMNS`` and the unrounded ``score``."""
    score = F.col("score")
    scored_matches = matches.withColumns(
        {
            "match_score": scale_score(score),
            "needs_review": score < thresholds.flag_below,
        }
    )
    return join_skewed(lines, scored_matches, _NAME_KEY).withColumn(
        "original_input", F.col("name")
    )


def match_lines(
    lines: DataFrame, catalog: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Match lines to catalog products by ``catalog_id`` and ``name``. Both columns are scanned twice."""
    return attach_name_matches(lines, match_names(lines, catalog), thresholds)


def route_items(
    items: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add ``route``: ``review`` for a low ``match_score``, otherwise ``matched``."""
    is_low_score = F.col("match_score") <= thresholds.review_at_most
    return items.withColumn("route", F.when(is_low_score, REVIEW).otherwise(MATCHED))


def score_pairs(
    names: DataFrame, catalog: DataFrame, cutoff: float = 60.0
) -> DataFrame:
    """Pair each distinct name with every ``candidate`` in its catalog whose ``score`` is above ``cutoff``."""
    return SimilarityJoin(names, catalog).pairs(cutoff).drop("catalog_pos")


def get_top_candidates(
    names: DataFrame, catalog: DataFrame, count: int = 3, score_below: float = 100.0
) -> DataFrame:
    """Return up to ``count`` products, by ``candidate_rank``, for each name whose best score is under ``score_below``."""
    similarity_join = SimilarityJoin(names, catalog)
    ranked = (
        similarity_join.best(count)
        .where(F.expr("get(best, 0).score") < score_below)
        .selectExpr(*_NAME_KEY, "posexplode(best) AS (position, entry)")
        .selectExpr(*_NAME_KEY, "position + 1 AS candidate_rank", "entry.*")
    )
    return _attach_product(ranked, similarity_join.in_use(catalog)).withColumnRenamed(
        "matched_name", "candidate"
    )


def explain_matches(matches: DataFrame) -> DataFrame:
    """Return the four similarity measures behind the score of each distinct pair from ``match_names``."""
    pairs = (
        matches.selectExpr("name AS original_input", "matched_name").dropna().distinct()
    )
    with_measures = pairs.withColumn(
        "measures", similarity_measures("original_input", "matched_name")
    )
    return with_measures.select("original_input", "matched_name", "measures.*")


def quick_match_names(
    names: DataFrame, catalog: DataFrame, floor: float = 80.0
) -> DataFrame:
    """Match names like ``match_names``, but skip the expensive search for low-scoring matches.

    Names whose best score is at least ``floor`` get their best match. The rest are unmatched with score 0.
    """
    similarity_join = SimilarityJoin(names, catalog)
    return _attach_product(
        _explode_best_matches(similarity_join.best(floor=floor)),
        similarity_join.in_use(catalog),
    )


def suggest_from_all_catalogs(
    names: DataFrame, catalog: DataFrame, floor: float = 80.0
) -> DataFrame:
    """Suggest the best match across all catalogs for each distinct ``name``, if it scores at least ``floor``."""
    named_products = catalog.where("name IS NOT NULL")
    # Use the name's hash as its position in the combined catalog to avoid global row numbering.
    combined_catalog = named_products.selectExpr(
        "0L AS catalog_id", "xxhash64(name) AS catalog_pos", "name"
    )
    similarity_join = SimilarityJoin(
        names.selectExpr("0L AS catalog_id", "name"), combined_catalog
    )
    best_matches = _explode_best_matches(similarity_join.best(floor=floor)).selectExpr(
        "name", "catalog_pos", "nullif(score, 0D) AS score"
    )
    suggestions = (
        named_products.groupBy(F.col("name").alias("suggestion"))
        .agg(F.count_distinct("catalog_id").alias("catalog_count"))
        .withColumn("catalog_pos", F.xxhash64("suggestion"))
    )
    return join_skewed(best_matches, suggestions, ["catalog_pos"]).select(
        "name", "suggestion", "score", "catalog_count"
    )

"""Name matching that tolerates spelling variation: synonyms, scripts, letter case, homophones and abbreviations."""

import string
from collections.abc import Mapping
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.similarity import similarity_score
from orderloom.functions.sounds import PhoneticComparator
from orderloom.functions.text import has_content, replace_characters, trim_space
from orderloom.operators.catalog import catalog_names
from orderloom.operators.matching import match_names
from orderloom.operators.similarity import Limits, SimilarityJoin
from orderloom.operators.skew import join_skewed, spread
from orderloom.operators.variants import collect_character_map, standardize
from orderloom.workspace import materialize, run_concurrently

# The weight of the phonetic score relative to spelling, and the minimum phonetic score of an abbreviation.
PHONETIC_WEIGHT = 0.8
ABBREVIATION_SCORE = 75

# Every task holds the readings table in memory. Covering all Unicode ideographs takes under a third of this limit.
MOST_READINGS = 500_000

_NAME_KEY = ["catalog_id", "name"]


def normalize_names(
    names: DataFrame, variants: DataFrame, script_map: Mapping[str, str]
) -> DataFrame:
    """Trim ``name``, replace known synonyms, map characters through ``script_map`` and lowercase ASCII letters."""
    standardized = standardize(
        names.withColumn("name", trim_space("name")), "name", variants, "synonym"
    )
    mapped_name = replace_characters("name", script_map)
    return standardized.withColumn(
        "name", F.translate(mapped_name, string.ascii_uppercase, string.ascii_lowercase)
    )


def match_with_variants(
    names: DataFrame, catalog: DataFrame, variants: DataFrame
) -> DataFrame:
    """Run ``match_names`` after applying ``normalize_names`` to both sides. The result keeps the original spellings."""
    script_map = collect_character_map(variants, "script")
    normalized = normalize_names(
        names.select(*_NAME_KEY).distinct().withColumn("written", F.col("name")),
        variants,
        script_map,
    )
    matches = match_names(
        normalized, catalog, compared=normalize_names(catalog, variants, script_map)
    )
    return (
        join_skewed(normalized, matches, _NAME_KEY)
        .withColumn("name", F.col("written"))
        .drop("written")
    )


def _collect_readings(readings: DataFrame) -> PhoneticComparator:
    """Build a comparator from the readings of single-character symbols. Raise rather than truncate an oversized table."""
    valid_readings = readings.where(
        (F.length("symbol") == 1) & has_content("symbol") & has_content("reading")
    )
    rows = valid_readings.select("symbol", "reading").distinct().take(MOST_READINGS + 1)
    if len(rows) > MOST_READINGS:
        raise ValueError(
            f"A table of readings may have at most {MOST_READINGS:,} rows."
        )
    return PhoneticComparator(
        {
            symbol: [row.reading for row in group]
            for symbol, group in groupby(sorted(rows), key=itemgetter(0))
        }
    )


def match_phonetically(
    names: DataFrame,
    catalog: DataFrame,
    readings: DataFrame,
    limits: Limits | None = None,
) -> DataFrame:
    """Extend ``match_names`` with phonetic matching.

    ``readings`` has one row per ``reading`` of a single-character ``symbol``. Two characters are
    homophones if they share any reading. The best spelling match is compared with the best phonetic
    match and with the shortest longer name that the name abbreviates phonetically. ``score`` blends
    phonetic and spelling similarity, and ``matched_by`` records the winning method. A phonetic match
    is eligible only if the two names contain different characters that are homophones.
    ``spelled_id`` is the product matched by spelling alone.
    """
    comparator = _collect_readings(readings)
    normalized_name = F.lower(trim_space("name"))
    normalized_match = F.lower(trim_space("matched_name"))
    spelling_matches, phonetic_join = run_concurrently(
        names.sparkSession,
        lambda: materialize(match_names(names, catalog)),
        lambda: SimilarityJoin(
            names.withColumn("name", normalized_name),
            catalog.withColumn("name", normalized_name),
            limits,
            comparator,
        ),
    )
    phonetic_matches = phonetic_join.best().selectExpr(
        *_NAME_KEY, "'sound' AS matched_by", "explode(best.catalog_pos) AS catalog_pos"
    )
    phonetic_candidates = phonetic_matches.union(
        phonetic_join.expansions().selectExpr(
            *_NAME_KEY, "'abbreviation'", "catalog_pos"
        )
    )

    # Skip exact catalog matches, which cannot be improved.
    inexact_matches = spelling_matches.where("score < 100").select(
        *_NAME_KEY, normalized_name.alias("heard"), "catalog_pos"
    )
    inexact_candidates = join_skewed(
        inexact_matches.drop("catalog_pos"),
        phonetic_candidates.withColumnRenamed("name", "heard"),
        ["catalog_id", "heard"],
    )
    candidate_pairs = inexact_candidates.unionByName(
        inexact_matches.withColumn("matched_by", F.lit("sound"))
    ).distinct()
    products = catalog_names(phonetic_join.in_use(catalog)).withColumnRenamed(
        "name", "matched_name"
    )
    is_longer = F.length("matched_name") > F.length("name")
    is_phonetic = F.col("matched_by") == "sound"
    with_products = join_skewed(
        candidate_pairs, products, ["catalog_id", "catalog_pos"], "inner"
    )
    scored = spread(with_products, *_NAME_KEY).withColumns(
        {
            "by_spelling": similarity_score("name", "matched_name"),
            "by_sound": similarity_score("heard", normalized_match, comparator),
            "has_homophone": comparator.has_homophone("name", "matched_name"),
        }
    )
    coverage_score = ABBREVIATION_SCORE + (100 - ABBREVIATION_SCORE) * F.length(
        "heard"
    ) / F.length(normalized_match)
    score_gain = F.greatest(
        "by_spelling", "by_sound", F.when(~is_phonetic, coverage_score)
    ) - F.col("by_spelling")
    eligible = scored.where(
        F.when(is_phonetic, F.col("has_homophone")).otherwise(is_longer)
    )
    candidates = eligible.withColumn(
        "score", F.col("by_spelling") + PHONETIC_WEIGHT * score_gain
    ).unionByName(
        spelling_matches.selectExpr(
            "*", "'spelling' AS matched_by", "product_id AS spelled_id"
        ),
        allowMissingColumns=True,
    )
    # Ties are broken by the sort order of the labels: spelling > sound > abbreviation.
    best_candidate = F.expr(
        "max(struct(score, matched_by, -catalog_pos AS rank, matched_name, product_id)) AS choice"
    )
    best_matches = candidates.groupBy(*_NAME_KEY).agg(
        best_candidate, F.max("spelled_id").alias("spelled_id")
    )
    return best_matches.select(*_NAME_KEY, "choice.*", "spelled_id").drop("rank")


def count_misses(items: DataFrame) -> DataFrame:
    """Per ``matched_by``, count the items with an ``assigned_id`` and the final and spelling-only matches that miss it."""
    return (
        items.where("assigned_id IS NOT NULL")
        .groupBy("matched_by")
        .agg(
            F.expr("count(*) AS reviewed"),
            F.expr("count_if(NOT (product_id <=> assigned_id)) AS misses"),
            F.expr("count_if(NOT (spelled_id <=> assigned_id)) AS spelling_misses"),
        )
    )

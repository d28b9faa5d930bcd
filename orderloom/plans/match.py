"""Jobs for the match stage and its variants, run on saved order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions import similarity
from orderloom.operators import matching, spelling
from orderloom.operators.lines import index_lines, cast_amount_cells
from orderloom.operators.matching import DEFAULT_THRESHOLDS, MATCH_COLUMNS, Thresholds
from orderloom.operators.review import with_assigned_product
from orderloom.schemas import LINE_KEY
from orderloom.sinks.outputs import Outputs
from orderloom.sources.inputs import Inputs
from orderloom.workspace import materialize


def read_ordered_names(inputs: Inputs) -> DataFrame:
    """Read ``catalog_id, name`` from the saved lines where both are non-null, without deduplicating."""
    return inputs.deliveries("raw_lines").select("catalog_id", "name").dropna()


def compute_name_matches(inputs: Inputs) -> DataFrame:
    """Return the best-matching product for each name in the saved lines."""
    return matching.match_names(
        inputs.deliveries("raw_lines"), inputs.read("catalog_rows")
    )


def build_routed_items(
    inputs: Inputs, thresholds: Thresholds = DEFAULT_THRESHOLDS, indexed: bool = True
) -> DataFrame:
    """Cast, match and route the saved lines. ``indexed=False`` omits ``idx``, which avoids shuffling all lines."""
    lines = inputs.read("raw_lines")
    typed = cast_amount_cells(index_lines(lines) if indexed else lines)
    return matching.route_items(
        matching.attach_name_matches(typed, compute_name_matches(inputs), thresholds),
        thresholds,
    )


def fuzzy_match(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Match each line to the most similar product in its catalog and save it with a score and review flag."""
    inputs = Inputs(spark, input_dir)
    matches = matching.attach_name_matches(
        inputs.read("raw_lines"), compute_name_matches(inputs), thresholds
    )
    return Outputs.at(spark, output_dir)["match/lines"].replace(matches)


def route_by_score(
    spark: SparkSession, input_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Index each order's items and route them to acceptance or review by match score."""
    item_columns = (
        "original_input",
        "matched_name",
        "product_id",
        "quantity",
        "match_score",
    )
    return build_routed_items(Inputs(spark, input_dir), thresholds).select(
        "doc_id", "idx", "catalog_id", *item_columns, "route"
    )


def flag_low_confidence(
    spark: SparkSession, input_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the lines flagged as low-confidence matches, with their route, which the flag does not affect."""
    items = build_routed_items(Inputs(spark, input_dir), thresholds, indexed=False)
    return items.where("needs_review").select(
        *LINE_KEY, "original_input", "matched_name", "score", "route"
    )


def best_candidate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the best-matching catalog name for each distinct ordered name, with its position and unrounded score."""
    inputs = Inputs(spark, input_dir)
    matches = matching.match_names(
        read_ordered_names(inputs), inputs.read("catalog_rows")
    )
    return matches.select("catalog_id", "name", "matched_name", "catalog_pos", "score")


def scale_score(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each distinct best score with its two-decimal ``match_score`` and the number of names that have it."""
    score_counts = (
        best_candidate(spark, input_dir)
        .groupBy("score")
        .agg(F.count("*").alias("name_count"))
    )
    return score_counts.select(
        "score",
        similarity.scale_score(F.col("score")).alias("match_score"),
        "name_count",
    )


def lookup_product_id(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each matched catalog name with its product ID and the number of spellings matched to it."""
    inputs = Inputs(spark, input_dir)
    matches = matching.match_names(
        read_ordered_names(inputs), inputs.read("catalog_rows")
    ).where("matched_name IS NOT NULL")
    return matches.groupBy("catalog_id", "matched_name", "product_id").agg(
        F.count("*").alias("spelling_count")
    )


def score_pairs(spark: SparkSession, input_dir: str, cutoff: float = 60.0) -> DataFrame:
    """Pair each ordered name with every name in its catalog that scores above ``cutoff``."""
    inputs = Inputs(spark, input_dir)
    return matching.score_pairs(
        read_ordered_names(inputs), inputs.read("catalog_rows"), cutoff
    )


def explain_match_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the four similarity metrics that make up each match score."""
    return matching.explain_matches(compute_name_matches(Inputs(spark, input_dir)))


def review_candidates(
    spark: SparkSession,
    input_dir: str,
    count: int = 3,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the top ``count`` candidate products for each name whose match is flagged."""
    inputs = Inputs(spark, input_dir)
    ranked = matching.get_top_candidates(
        read_ordered_names(inputs),
        inputs.read("catalog_rows"),
        count,
        thresholds.flag_below,
    )
    return ranked.select(
        "catalog_id", "name", "candidate_rank", "candidate", "product_id", "score"
    )


def match_with_variants(
    spark: SparkSession, input_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Match each line after normalizing listed synonyms, Simplified Chinese characters and letter case."""
    inputs = Inputs(spark, input_dir)
    matches = spelling.match_with_variants(
        inputs.deliveries("raw_lines"),
        inputs.read("catalog_rows"),
        inputs.read("text_variants"),
    )
    return matching.attach_name_matches(
        inputs.read("raw_lines"), matches, thresholds
    ).select(*LINE_KEY, *MATCH_COLUMNS)


def _compute_phonetic_matches(inputs: Inputs, table: str) -> DataFrame:
    return spelling.match_phonetically(
        inputs.deliveries(table),
        inputs.read("catalog_rows"),
        inputs.read("char_readings"),
    )


def match_homophones(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Match each line, allowing for homophones (based on ``char_readings``) and ad hoc abbreviations.

    Review decisions are used only for evaluation and never affect a match. ``match/listening_gain`` records
    how often phonetic matching and spelling-only matching each miss the product that a reviewer assigned.
    """
    inputs = Inputs(spark, input_dir)
    lines = inputs.read("raw_lines")
    matches = materialize(_compute_phonetic_matches(inputs, "raw_lines"))
    reviewed = with_assigned_product(
        index_lines(lines), inputs.deliveries("review_decisions")
    )
    miss_counts = spelling.count_misses(matching.attach_name_matches(reviewed, matches))
    Outputs.at(spark, output_dir)["match/listening_gain"].replace(miss_counts)
    return matching.attach_name_matches(lines, matches, thresholds).select(
        *LINE_KEY, *MATCH_COLUMNS, "matched_by"
    )


def match_dictated_names(
    spark: SparkSession, input_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Apply the phonetic matching of ``match_homophones`` to the transcribed names in ``dictated_lines``."""
    inputs = Inputs(spark, input_dir)
    lines = inputs.read("dictated_lines")
    matches = _compute_phonetic_matches(inputs, "dictated_lines")
    return matching.attach_name_matches(lines, matches, thresholds).select(
        *LINE_KEY, *MATCH_COLUMNS, "matched_by"
    )


def approx_fuzzy_match(
    spark: SparkSession, input_dir: str, floor: float = 80.0
) -> DataFrame:
    """Match distinct names faster by skipping matches that score below ``floor``."""
    inputs = Inputs(spark, input_dir)
    matches = matching.quick_match_names(
        read_ordered_names(inputs), inputs.read("catalog_rows"), floor
    )
    return matches.select("catalog_id", "name", "matched_name", "product_id", "score")


def approx_pooled_match(
    spark: SparkSession, input_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Search across all catalogs for names whose best match in their own catalog is routed to review."""
    inputs = Inputs(spark, input_dir)
    is_routed_to_review = (
        similarity.scale_score(F.col("score")) <= thresholds.review_at_most
    )
    names = (
        compute_name_matches(inputs)
        .where(is_routed_to_review)
        .where("name IS NOT NULL")
    )
    return matching.suggest_from_all_catalogs(
        names, inputs.read("catalog_rows"), thresholds.flag_below
    )

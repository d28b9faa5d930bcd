"""Model training on saved lines and review decisions.

Every fifth document is held out of training. The models then score all documents, so they can be
evaluated on the ``held_out`` rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.learning import corrections
from orderloom.learning.match_confidence import MatchConfidence
from orderloom.learning.product_matcher import ProductMatcher
from orderloom.learning.unit_prices import DESCRIPTION_COLUMNS, UnitPrices
from orderloom.operators.lines import index_lines, cast_amount_cells
from orderloom.operators.matching import (
    DEFAULT_THRESHOLDS,
    FAIR_SCORE_THRESHOLD,
    Thresholds,
    quick_match_names,
)
from orderloom.operators.review import IS_OVERRULED_SQL, with_assigned_product
from orderloom.operators.skew import join_skewed
from orderloom.plans.match import compute_name_matches, read_ordered_names
from orderloom.plans.review import build_reviewed_items
from orderloom.schemas import ITEM_KEY, LINE_KEY
from orderloom.sinks.outputs import Outputs
from orderloom.sources.inputs import Inputs
from orderloom.workspace import materialize, run_concurrently

_HOLDOUT_SQL = "doc_id % 5 = 0 AS held_out"
_NAME_KEY = ["catalog_id", "name"]


def _read_assigned_lines(inputs: Inputs) -> DataFrame:
    return with_assigned_product(
        index_lines(inputs.read("raw_lines")), inputs.deliveries("review_decisions")
    )


def learn_name_aliases(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Store an alias for each name with a flagged match, using the majority product from review decisions."""
    inputs = Inputs(spark, input_dir)
    majority_aliases = materialize(
        corrections.find_majority_aliases(
            corrections.name_votes(_read_assigned_lines(inputs))
        )
    )
    # The flag depends only on the name, so only names with a majority alias need matching.
    matches = quick_match_names(
        majority_aliases, inputs.read("catalog_rows"), thresholds.flag_below
    )
    flagged_matches = matches.where(F.col("score") < thresholds.flag_below)
    return Outputs.at(spark, output_dir)["catalog/aliases"].replace(
        majority_aliases.join(flagged_matches, _NAME_KEY, "left_semi")
    )


def learn_char_confusions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count OCR character confusions and flag those already listed in ``text_variants``."""
    inputs = Inputs(spark, input_dir)
    votes = corrections.add_catalog_name(
        corrections.name_votes(_read_assigned_lines(inputs)),
        inputs.read("catalog_rows"),
    )
    return corrections.flag_known_confusions(
        corrections.count_character_confusions(votes), inputs.read("text_variants")
    )


def learn_match_confidence(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a model that predicts the probability of a match being correct, and score every item."""
    label_sql = f"CASE WHEN state = 'confirmed' THEN 1 WHEN {IS_OVERRULED_SQL} THEN 0 END AS label"
    feature_exprs = (
        "code",
        "name",
        "matched_name",
        "matched_id AS product_id",
        "score",
        "match_score",
    )
    items = materialize(
        build_reviewed_items(Inputs(spark, input_dir)).selectExpr(
            *ITEM_KEY, _HOLDOUT_SQL, label_sql, *feature_exprs
        )
    )
    model = MatchConfidence.train(
        items.where("NOT held_out"), Outputs.at(spark, output_dir)
    )
    return model.predict(items).select(*ITEM_KEY, "held_out", "label", "probability")


def learn_product_matcher(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a matcher on review decisions, and return each item's predicted and baseline products."""
    inputs = Inputs(spark, input_dir)
    catalog = inputs.read("catalog_rows")
    items = materialize(
        _read_assigned_lines(inputs).selectExpr(
            *ITEM_KEY, *_NAME_KEY, _HOLDOUT_SQL, "assigned_id"
        )
    )
    matches, model = run_concurrently(
        spark,
        lambda: materialize(compute_name_matches(inputs)),
        lambda: ProductMatcher.train(
            items.where("NOT held_out"), catalog, Outputs.at(spark, output_dir)
        ),
    )
    return join_skewed(items, model.predict(matches, catalog), _NAME_KEY).selectExpr(
        *ITEM_KEY,
        "held_out",
        "assigned_id AS label",
        "product_id AS baseline_id",
        "predicted_id",
    )


def impute_unit_prices(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a unit price model, and return each line's predicted and known prices."""
    inputs = Inputs(spark, input_dir)
    matches = quick_match_names(
        read_ordered_names(inputs), inputs.read("catalog_rows"), FAIR_SCORE_THRESHOLD
    )
    lines = join_skewed(
        cast_amount_cells(inputs.read("raw_lines")),
        matches.where(F.col("score") >= FAIR_SCORE_THRESHOLD),
        _NAME_KEY,
    )
    lines = materialize(
        lines.selectExpr(*LINE_KEY, _HOLDOUT_SQL, *DESCRIPTION_COLUMNS, "unit_price")
    )
    model = UnitPrices.train(lines.where("NOT held_out"), Outputs.at(spark, output_dir))
    return model.predict(lines).selectExpr(
        *LINE_KEY,
        "held_out",
        "if(unit_price > 0, unit_price, NULL) AS known_price",
        "predicted_price",
    )

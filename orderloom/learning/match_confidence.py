"""Estimate the probability that a match is correct, using logistic regression on item features."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import PRODUCT_CODE
from orderloom.sinks.files import glob
from orderloom.sinks.outputs import Outputs

_MODEL_DIR = "learned/match_confidence"

# The score is not a linear scale: 90 indicates a substring match, and 85.5 only a shared token. Each
# score band therefore gets an indicator feature in addition to the score itself.
FEATURES = (
    "match_score",
    *(
        f"score >= {threshold}"
        for threshold in (40, 50, 60.5, 70, 80, 85.5, 85.6, 90, 90.5, 100)
    ),
    "product_id IS NULL",
    "code = product_id",
    f"code != product_id AND code RLIKE '^{PRODUCT_CODE}$'",
    "length(name) = length(matched_name)",
    "length(name) < length(matched_name)",
    "length(name) <= 2",
    "startswith(name, matched_name)",
)


def _build_features() -> Column:
    return F.array(
        *(F.expr(f"coalesce(double({feature}), 0D)") for feature in FEATURES)
    )


@dataclass(frozen=True)
class MatchConfidence:
    """A fitted confidence model for matched items."""

    model: LogisticRegressionModel

    @classmethod
    def train(cls, items: DataFrame, outputs: Outputs) -> "MatchConfidence":
        """Train on items whose ``label`` is 1 (correct) or 0, save the model and return the reloaded copy."""
        # The features have low cardinality, so any number of items aggregates to a small weighted table.
        weighted_examples = (
            items.where("label IS NOT NULL")
            .groupBy(_build_features().alias("case"), "label")
            .count()
        )
        # One all-zero example per label keeps the fit well defined when there are few labels or only one class.
        prior = outputs.spark.range(2).selectExpr(
            f"array_repeat(0D, {len(FEATURES)})", "int(id)", "1L"
        )
        training_df = (
            weighted_examples.union(prior)
            .hint("rebalance")
            .withColumn("features", array_to_vector("case"))
        )
        model = LogisticRegression(weightCol="count", regParam=1e-3, maxIter=30).fit(
            training_df
        )
        model.save(f"{outputs.path(_MODEL_DIR)}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}")
        return cls.load(outputs)

    @classmethod
    def load(cls, outputs: Outputs) -> "MatchConfidence":
        """Load the most recently saved model from ``outputs``."""
        success_markers = glob(
            outputs.spark, f"{outputs.path(_MODEL_DIR)}/*/data/_SUCCESS"
        )
        if not success_markers:
            raise FileNotFoundError(
                f"No match confidence model under {outputs.folder}."
            )
        return cls(
            LogisticRegressionModel.load(
                success_markers[-1].removesuffix("/data/_SUCCESS")
            )
        )

    def predict(self, items: DataFrame) -> DataFrame:
        """Add a ``probability`` column with the predicted probability that each match is correct."""
        scored = self.model.transform(
            items.withColumn("features", array_to_vector(_build_features()))
        )
        return scored.select(
            *items.columns, vector_to_array("probability")[1].alias("probability")
        )

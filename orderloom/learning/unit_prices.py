"""Predict an order line's unit price from the prices of similar lines in other orders."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import PRODUCT_CODE
from orderloom.operators.skew import join_skewed
from orderloom.sinks.outputs import Outputs

# Columns that describe an order line. ``matched_name`` is null unless the match score is at least fair.
DESCRIPTION_COLUMNS = ("catalog_id", "code", "name", "matched_name", "unit")

# SQL expression for each feature, weighted by how well a shared value predicts the price.
FEATURE_WEIGHTS = {
    f"concat(catalog_id, ':', if(code RLIKE '^{PRODUCT_CODE}$', code, NULL))": 1000,
    "concat(catalog_id, ':', matched_name, ':', unit)": 300,
    "concat(name, ':', unit)": 100,
    "concat(matched_name, ':', unit)": 30,
    "matched_name": 3,
    "name": 3,
    "unit": 0.1,
    "'any line'": 0.01,
}


def _explode_features() -> Column:
    """Explode a line into one row per feature, with its hash (``clue``) and weight (``trust``)."""
    feature_structs = [
        f"struct(nvl2({expression}, xxhash64({index}, {expression}), NULL) AS clue, {weight}D AS trust)"
        for index, (expression, weight) in enumerate(FEATURE_WEIGHTS.items())
    ]
    return F.expr(f"inline(array({', '.join(feature_structs)}))")


@dataclass(frozen=True)
class UnitPrices:
    """Unit price model, stored as a table of the median log price for each feature seen in training.

    A prediction is the weighted mean over a line's features. Medians are robust to outliers from swapped
    cells, and the lowest-weight feature is shared by all lines, so every line gets a prediction.
    """

    prices: DataFrame

    @classmethod
    def train(cls, lines_df: DataFrame, outputs: Outputs) -> "UnitPrices":
        """Train on lines with a positive ``unit_price``, save the model and return it reloaded from ``outputs``."""
        features_df = lines_df.where(
            "unit_price > 0 AND unit_price < double('inf')"
        ).select("unit_price", _explode_features())
        by_feature = features_df.where("clue IS NOT NULL").groupBy("clue")
        outputs["learned/unit_prices"].replace(
            by_feature.agg(
                F.expr("percentile_approx(ln(unit_price), 0.5) AS log_price"),
                F.expr("max(trust) * count(*) / (count(*) + 1) AS weight"),
            )
        )
        return cls.load(outputs)

    @classmethod
    def load(cls, outputs: Outputs) -> "UnitPrices":
        """Load the most recently saved model from ``outputs``."""
        return cls(outputs["learned/unit_prices"].read())

    def predict(self, lines_df: DataFrame) -> DataFrame:
        """Add ``predicted_price`` using only ``DESCRIPTION_COLUMNS``. An untrained model predicts 1."""
        features_df = (
            lines_df.select(*DESCRIPTION_COLUMNS)
            .distinct()
            .select(*DESCRIPTION_COLUMNS, _explode_features())
            .where("clue IS NOT NULL")
        )
        predictions_df = (
            join_skewed(features_df, self.prices, ["clue"], "inner")
            .groupBy(*DESCRIPTION_COLUMNS)
            .agg(
                F.expr("exp(sum(weight * log_price) / sum(weight)) AS predicted_price")
            )
        )
        return join_skewed(lines_df, predictions_df, DESCRIPTION_COLUMNS).fillna(
            {"predicted_price": 1.0}
        )

"""Product matching model trained on manual review decisions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import replace_characters, trim_space
from orderloom.learning.corrections import (
    count_character_confusions,
    name_votes,
    add_catalog_name,
)
from orderloom.operators.catalog import catalog_names
from orderloom.operators.matching import FAIR_SCORE_THRESHOLD, quick_match_names
from orderloom.operators.skew import join_skewed
from orderloom.sinks.outputs import Outputs

_NAME_KEY = ["catalog_id", "name"]


@dataclass(frozen=True)
class ProductMatcher:
    """Match ordered names to products using two tables: review votes and common character confusions.

    Candidates in order of precedence: the top-voted product in the same catalog; an exact catalog
    match; the top-voted catalog name across all catalogs; and the baseline match, unless correcting
    misread characters gives a higher score. The order line's own product code is never used.
    """

    votes: DataFrame
    confusions: DataFrame

    @classmethod
    def train(
        cls, reviewed_df: DataFrame, catalog_df: DataFrame, outputs: Outputs
    ) -> "ProductMatcher":
        """Train on reviewed items, save the model and return it reloaded from ``outputs``."""
        votes_df = outputs["learned/name_votes"].replace(
            add_catalog_name(name_votes(reviewed_df), catalog_df)
        )
        outputs["learned/confusions"].replace(
            count_character_confusions(votes_df).where("share > 0.5")
        )
        return cls.load(outputs)

    @classmethod
    def load(cls, outputs: Outputs) -> "ProductMatcher":
        """Load the most recently saved model from ``outputs``."""
        return cls(
            outputs["learned/name_votes"].read(), outputs["learned/confusions"].read()
        )

    def predict(self, matches_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
        """Add ``predicted_id`` to the output of ``match_names``. ``matches_df`` is scanned twice."""
        top_voted_df = self.votes.groupBy(*_NAME_KEY).agg(
            F.expr("max(struct(votes, product_id)).product_id AS voted_id")
        )
        name_mapping_df = (
            self.votes.where("meant IS NOT NULL")
            .groupBy("name", "meant")
            .agg(F.sum("votes").alias("votes"))
            .groupBy("name")
            .agg(F.expr("max(struct(votes, meant)).meant AS meant"))
        )
        products_df = catalog_names(catalog_df).selectExpr(
            "catalog_id", "name AS meant", "product_id AS borrowed_id"
        )
        candidates_df = join_skewed(
            join_skewed(
                self._respelled(matches_df, catalog_df), name_mapping_df, ["name"]
            ),
            products_df,
            ["catalog_id", "meant"],
        )
        prediction_expr = """coalesce(voted_id, if(score = 100, product_id, NULL), borrowed_id,
                             if(respelled_score > score, respelled_id, NULL), product_id)"""
        return candidates_df.join(top_voted_df, _NAME_KEY, "left").selectExpr(
            *matches_df.columns, f"{prediction_expr} AS predicted_id"
        )

    def _respelled(self, matches_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
        """Add each name's match after normalizing confusable characters in both the name and the catalog."""
        # Safe to collect: one row per misread character, so bounded by the number of code points.
        normalized_name = replace_characters(
            trim_space("name"), dict(sorted(self.confusions.collect()))
        )
        rematched_df = quick_match_names(
            matches_df.withColumn("name", normalized_name),
            catalog_df.withColumn("name", normalized_name),
            FAIR_SCORE_THRESHOLD,
        )
        rematched_df = rematched_df.selectExpr(
            "catalog_id",
            "name AS folded",
            "product_id AS respelled_id",
            "score AS respelled_score",
        )
        return join_skewed(
            matches_df.withColumn("folded", normalized_name),
            rematched_df,
            ["catalog_id", "folded"],
        )

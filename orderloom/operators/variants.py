"""Lookups against the manually maintained table of text variants (``kind, variant, standard``)."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.skew import join_skewed

# A vocabulary up to this size is inlined as a literal in the query plan; a larger one is joined.
MAX_INLINE_VARIANTS = 2_000


def filter_by_kind(variants: DataFrame, kind: str) -> DataFrame:
    """Return the ``variant, standard`` pairs of the given kind."""
    return variants.where(F.col("kind") == kind).select("variant", "standard")


def collect_character_map(variants: DataFrame, kind: str) -> dict[str, str]:
    """Collect the single-character variants of the given kind. The result is bounded by the number of code points."""
    return dict(
        sorted(filter_by_kind(variants, kind).where("length(variant) = 1").collect())
    )


def look_up_standard(
    df: DataFrame, text: Column, variants: DataFrame, kind: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the standard form of ``text``, or null if it is not a known variant."""
    lookup_df = filter_by_kind(variants, kind).toDF("_variant", output_col)
    return join_skewed(df.withColumn("_variant", text), lookup_df, ["_variant"]).drop(
        "_variant"
    )


def standardize(
    df: DataFrame, column: str, variants: DataFrame, kind: str
) -> DataFrame:
    """Replace known variants in ``column`` with their standard forms."""
    with_standard = look_up_standard(df, F.col(column), variants, kind, "_standard")
    return with_standard.withColumn(column, F.coalesce("_standard", column)).drop(
        "_standard"
    )


def flag_known_variants(
    df: DataFrame, texts_by_flag: Mapping[str, Column], variants: DataFrame, kind: str
) -> DataFrame:
    """Add one boolean column per entry of ``texts_by_flag`` that is true where the text is a known variant."""
    inline_variants = [
        row.variant
        for row in filter_by_kind(variants, kind).take(MAX_INLINE_VARIANTS + 1)
    ]
    if len(inline_variants) <= MAX_INLINE_VARIANTS:
        vocabulary = F.lit(inline_variants).cast("array<string>")
        return df.withColumns(
            {
                flag: F.array_contains(vocabulary, text)
                for flag, text in texts_by_flag.items()
            }
        )
    for flag, text in texts_by_flag.items():
        df = look_up_standard(df, text, variants, kind, flag).withColumn(
            flag, F.col(flag).isNotNull()
        )
    return df

"""Exact similarity join between query names and their catalog's names, without an all-pairs comparison."""

from orderloom.operators.similarity.join import Limits, SimilarityJoin

__all__ = ["Limits", "SimilarityJoin"]

"""Select a search strategy for each catalog based on its measured size."""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.similarity import SCORE_EPSILON
from orderloom.functions.sounds import PhoneticComparator
from orderloom.operators.similarity.posting_lists import PostingListSearch
from orderloom.operators.similarity.whole_catalogs import WholeCatalogSearch
from orderloom.operators.skew import join_skewed, build_key_filter
from orderloom.workspace import materialize

# Catalog replication adds at most this many rows per query name in a task, regardless of catalog size.
_MAX_COPIES_PER_NAME = 4


class Limits(NamedTuple):
    """Size limits that control partitioning. They affect performance only, never the result."""

    catalog: int = 20_000
    """Maximum number of catalog names that a single task loads."""

    slice: int = 1_000
    """Number of query names searched per catalog replica; scaled up for large catalogs."""

    shard: int = 2_048
    """Number of names per posting list shard."""

    broadcast: int = 100_000
    """Maximum number of per-catalog size rows to broadcast; above this, a regular join is used."""

    few_shards: int = 8
    """Maximum number of task-sized shards for a shard-by-shard search; larger catalogs use posting lists."""


class SimilarityJoin:
    """Similarity join of the distinct ``names`` (``catalog_id, name``) with ``catalog`` (``catalog_id, catalog_pos, name``).

    A catalog that fits in one task is searched within the task, with its query names split into as many
    slices as needed. A larger catalog is split into task-sized shards, and every name is searched in each.
    Above ``limits.few_shards`` shards, it is distributed as posting lists instead, which prunes most pairs
    but shuffles the rest. Every strategy returns the same result as scoring all pairs. With ``phonetic``,
    names are compared phonetically and there is no shard limit.

    Both inputs may contain duplicate names. A duplicate catalog name keeps its lowest position, and score
    ties are broken by lowest position. Catalogs that no name references are filtered out at scan time;
    ``in_use`` applies the same filter to any other table with a ``catalog_id``.
    """

    def __init__(
        self,
        names: DataFrame,
        catalog: DataFrame,
        limits: Limits | None = None,
        phonetic: PhoneticComparator | None = None,
    ):
        limits = limits or Limits()
        self.in_use = build_key_filter(names, "catalog_id")
        catalog = self.in_use(catalog)
        query_names = names.selectExpr(
            "catalog_id", "name", "bigint(NULL) AS catalog_pos", "true AS asked"
        )
        catalog_names = catalog.where("name != ''").selectExpr(
            "catalog_id", "name", "catalog_pos", "false AS asked"
        )
        self._vocabulary = materialize(
            query_names.union(catalog_names)
            .groupBy("catalog_id", "name")
            .agg(
                F.expr("min(catalog_pos) AS catalog_pos"),
                F.expr("bool_or(asked) AS asked"),
            )
        )
        with_counts, shard_counts = _with_partition_counts(
            self._vocabulary.where("name != ''"), limits
        )
        max_shards = max(shard_counts, default=1)
        shard_limit = max_shards if phonetic else limits.few_shards
        self._searches = [WholeCatalogSearch(with_counts.where("shards = 1"), phonetic)]
        if any(1 < num_shards <= shard_limit for num_shards in shard_counts):
            sharded = with_counts.where(f"shards BETWEEN 2 AND {shard_limit}")
            self._searches.append(WholeCatalogSearch(sharded, phonetic, in_shards=True))
        if max_shards > shard_limit:
            self._searches.append(
                PostingListSearch(
                    with_counts.where(f"shards > {shard_limit}").drop("shards"),
                    limits.shard,
                )
            )

    def pairs(
        self, cutoff: float, inclusive: bool = False, spanning: bool = False
    ) -> DataFrame:
        """Return ``catalog_id, name, candidate, catalog_pos, score`` for every pair with a positive score above ``cutoff``.

        Set ``spanning`` if the pairs are only needed to find connected components among a catalog's names.
        It may omit pairs implied transitively through a shared word, whose number can grow quadratically.
        """
        floor = max(cutoff if inclusive else cutoff + SCORE_EPSILON, SCORE_EPSILON)
        return self._in_each_search(lambda search: search.pairs(floor, spanning))

    def best(self, count: int = 1, floor: float = 0.0) -> DataFrame:
        """Return one row per name with ``best``: up to ``count`` structs of ``catalog_pos, score``, highest score first.

        Only positive scores of at least ``floor`` are included, and a higher floor makes the search cheaper.
        A name with an exact match in its catalog skips the search and returns only that match.
        """
        matches = self._in_each_search(
            lambda search: search.best(count, max(floor, SCORE_EPSILON))
        )
        exact_or_empty = self._vocabulary.where(
            "asked AND (catalog_pos IS NOT NULL OR coalesce(name, '') = '')"
        )
        exact_match_sql = "if(catalog_pos IS NULL, array(), array(struct(catalog_pos, 100D AS score)))"
        return matches.union(
            exact_or_empty.selectExpr("catalog_id", "name", exact_match_sql)
        )

    def expansions(self) -> DataFrame:
        """For each name not in its catalog, return the ``catalog_pos`` of the shortest name it abbreviates, if any.

        A name of two or more characters abbreviates any name that contains it as a subsequence.
        """
        return self._in_each_search(lambda search: search.expansions())

    def _in_each_search(
        self, search_fn: Callable[[WholeCatalogSearch | PostingListSearch], DataFrame]
    ) -> DataFrame:
        return reduce(DataFrame.union, map(search_fn, self._searches))


def _with_partition_counts(
    vocabulary: DataFrame, limits: Limits
) -> tuple[DataFrame, set[int]]:
    """Add per-catalog ``slices`` and ``shards`` counts, and also return the distinct shard counts of the split catalogs."""
    names_per_replica = (
        f"greatest({limits.slice}, listed / shards / {_MAX_COPIES_PER_NAME})"
    )
    split_counts = (
        vocabulary.groupBy("catalog_id")
        .agg(F.expr("count_if(asked) AS asked"), F.expr("count(catalog_pos) AS listed"))
        .withColumn(
            "shards", F.expr(f"greatest(int(ceil(listed / {limits.catalog})), 1)")
        )
        .selectExpr(
            "catalog_id",
            f"greatest(int(ceil(asked / {names_per_replica})), 1) AS slices",
            "shards",
        )
        .where("slices > 1 OR shards > 1")
    )
    collected = split_counts.limit(limits.broadcast + 1).toArrow()
    if not len(collected):
        return vocabulary.selectExpr("*", "1 AS slices", "1 AS shards"), set()
    if len(collected) <= limits.broadcast:
        split_counts = F.broadcast(vocabulary.sparkSession.createDataFrame(collected))
    else:
        collected = split_counts.select("shards").distinct().toArrow()
    with_counts = join_skewed(vocabulary, split_counts, ["catalog_id"]).fillna(
        {"slices": 1, "shards": 1}
    )
    return with_counts, set(collected["shards"].to_pylist())

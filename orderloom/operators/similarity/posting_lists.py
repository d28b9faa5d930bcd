"""Search catalogs that are too large for one task by joining against an inverted index of posting lists.

1. **Index.** Each catalog name is indexed under each of its characters, within a length band.
   Long posting lists are sharded, so neither a huge catalog nor a common character causes task skew.
2. **Probe.** To reach a given score, two names need a minimum character overlap. Each query name probes
   with its characters from rarest to most common, and stops probing a band once too few remain (prefix
   filtering: Chaudhuri et al., 2006; Xiao et al., 2008).
3. **Filter.** In the join condition, two bitmaps per name bound the character overlap (Sandes
   et al., 2020). This rejects nearly all candidate pairs in generated code, before a row is emitted.
4. **Score.** The remaining pairs are scored in descending order of their upper bound, stopping once
   no bound can beat the best matches so far.

No filter has false negatives, so the result is the same as scoring all pairs. See ``bounds`` for the formulas.
"""

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from orderloom.functions.similarity import (
    SCORE_EPSILON,
    select_top_matches,
    similarity_score,
)
from orderloom.functions.text import WHITE_SPACE
from orderloom.operators.similarity import bounds
from orderloom.operators.similarity.bounds import WORD_BAND
from orderloom.operators.skew import spread
from orderloom.workspace import materialize

# Number of shards whose candidates for a given name are ranked together in one task.
_SHARDS_PER_RANKING = 16

# A higher threshold probes fewer posting lists, and larger catalogs tend to have higher-scoring best
# matches. The threshold is therefore lowered in steps, retrying only the names that are still unmatched.
_SCORE_THRESHOLDS = (85.5, 74.0, 60.0)

# Minimum length of each band of a character's posting list.
_LENGTH_BANDS = (1, 2, 3, 4, 6, 10)

# Only the longest posting lists are used to estimate character frequencies and shard counts. Any other
# list holds under a ten-thousandth of the index and is joined without sharding.
_MAX_MEASURED_LISTS = 10_000

_NAME_KEY = ("catalog_id", "name")
_UNSHARDED_LIST_ID = "xxhash64(catalog_id, key, band)"
_SCORED_MATCH_TYPE = pa.struct(
    {
        "catalog_id": pa.int64(),
        "name": pa.string(),
        "catalog_pos": pa.int64(),
        "score": pa.float64(),
    }
)


class PostingListSearch:
    """Inverted index search strategy for ``SimilarityJoin``, over rows of ``catalog_id, name, catalog_pos, asked``."""

    KEYS = "array_distinct(split(folded, ''))"

    def __init__(self, vocabulary: DataFrame, names_per_shard: int):
        profiles = materialize(bounds.with_profile(spread(vocabulary, *_NAME_KEY)))
        self._asked = profiles.where("asked")
        band_cases_sql = " ".join(
            f"WHEN core >= {min_length} THEN {min_length}"
            for min_length in reversed(_LENGTH_BANDS)
        )
        self._postings = self._by_key(
            profiles.where("catalog_pos IS NOT NULL")
        ).selectExpr(
            "*", f"CASE WHEN is_word THEN {WORD_BAND} {band_cases_sql} END AS band"
        )
        self._common_characters, self._shards = _compute_posting_list_stats(
            self._postings, names_per_shard
        )

    def pairs(self, floor: float, spanning: bool) -> DataFrame:
        """Return every pair with a score of at least ``floor``."""
        joined = self._meet(
            self._probes(self._asked, F.lit(floor)),
            bounds.CANDIDATE_FILTER,
            1 if spanning else None,
        )
        pairs = joined.selectExpr(
            "a.catalog_id", "a.name", "b.name AS candidate", "b.catalog_pos"
        )
        return (
            pairs.withColumn("score", similarity_score("name", "candidate"))
            .where(F.col("score") >= floor)
            .distinct()
        )

    def best(self, count: int, floor: float) -> DataFrame:
        """Return the ``best`` matches for each query name that is not in its catalog."""
        resolved_dfs = []
        pending = self._asked.where("catalog_pos IS NULL").withColumn(
            "reached", F.lit(0.0)
        )
        for threshold in [
            *(threshold for threshold in _SCORE_THRESHOLDS if threshold > floor),
            floor,
        ]:
            # A score found by an earlier pass, even below that pass's threshold, is a lower bound for this pass.
            results = materialize(
                self._search(pending, F.greatest("reached", F.lit(threshold)), count)
            )
            is_resolved = F.lit(threshold == floor) | (F.col("reached") >= threshold)
            resolved_dfs.append(results.where(is_resolved))
            pending = results.where(~is_resolved)
            if pending.isEmpty():
                break
        qualifying_matches = F.filter("best", lambda entry: entry["score"] >= floor)
        return reduce(DataFrame.union, resolved_dfs).select(
            *_NAME_KEY, qualifying_matches.alias("best")
        )

    def expansions(self) -> DataFrame:
        """For each query name not in its catalog, return the position of the shortest name it abbreviates.

        Any expansion must be in the posting list of the abbreviation's rarest character, so only that list is probed.
        """
        names = self._asked.where("catalog_pos IS NULL AND length > 1")
        probes = self._probes(names, F.lit(0.0)).where("rarer = '' AND NOT is_word")
        subsequence_pattern = r"concat('%', regexp_replace(regexp_replace(a.name, '[%_!]', '!$0'), '(?s)!?.', '$0%'))"
        joined = self._meet(
            probes,
            f"if((a.bits_1 & ~b.bits_1) = 0, b.name LIKE {subsequence_pattern} ESCAPE '!', false)",
            None,
        )
        shortest_pos = F.expr(
            "min(struct(b.length, b.catalog_pos)).catalog_pos AS catalog_pos"
        )
        return joined.groupBy("a.catalog_id", "a.name").agg(shortest_pos)

    def _search(self, names: DataFrame, floor: Column, count: int) -> DataFrame:
        """Return each name with its profile, its ``best`` candidates and ``reached``, the ``count``-th best score or 0."""
        candidates = (
            self._meet(self._probes(names, floor), bounds.CANDIDATE_FILTER, count)
            .selectExpr(
                "*",
                f"{bounds.OVERLAP_UPPER_BOUND} AS shared",
                f"b.shard div {_SHARDS_PER_RANKING} AS ranking",
            )
            .transform(spread, "a.catalog_id", "a.name", "ranking")
            .selectExpr(
                "a.catalog_id",
                "a.name",
                "b.name AS candidate",
                "b.catalog_pos",
                f"{bounds.SCORE_UPPER_BOUND} AS top",
            )
            .sortWithinPartitions(F.xxhash64(*_NAME_KEY), F.desc("top"), "catalog_pos")
        )
        top_matches = candidates.mapInArrow(
            partial(_keep_top_candidates, count=count),
            from_arrow_type(_SCORED_MATCH_TYPE),
        )
        best_sql = f"transform(slice(sort_array(entries), 1, {count}), e -> struct(e.catalog_pos, -e.negated AS score))"
        return (
            top_matches.selectExpr(
                *_NAME_KEY,
                "struct(-score AS negated, catalog_pos) AS entry",
                "NULL AS profile",
            )
            .union(
                names.selectExpr(
                    *_NAME_KEY, "NULL", f"struct({', '.join(bounds.PROFILE_COLUMNS)})"
                )
            )
            .groupBy(*_NAME_KEY)
            .agg(
                F.expr("collect_set(entry) AS entries"),
                F.expr("any_value(profile, true) AS profile"),
            )
            .selectExpr(*_NAME_KEY, f"{best_sql} AS best", "profile.*")
            .withColumn(
                "reached", F.expr(f"coalesce(get(best, {count - 1}).score, 0D)")
            )
        )

    def _probes(self, names: DataFrame, floor: Column) -> DataFrame:
        """Return one row for each posting list that a name must probe."""
        rare_first_sql = "array_join(sort_array(transform(split(folded, ''), c -> struct(instr(common, c), c))).c, '')"
        # Lower the threshold slightly so that rounding errors cannot prune a valid match.
        probe_columns = {
            "floor": floor - SCORE_EPSILON / 10,
            "common": F.lit(self._common_characters),
        }
        keys = self._by_key(
            names.withColumns(probe_columns).selectExpr(
                "*", f"{rare_first_sql} AS rare_first"
            )
        )
        bands_sql = (
            f"explode(if(is_word, array({WORD_BAND}), array{_LENGTH_BANDS})) AS band"
        )
        return self._worth_probing(keys.selectExpr("*", bands_sql))

    def _worth_probing(self, keys: DataFrame) -> DataFrame:
        """Split each name's frequency-sorted characters at the key and apply the prefix filter.

        ``rarer`` holds the characters before the key, ``onward`` holds the rest, and ``reach`` counts the rest.
        """
        return keys.selectExpr(
            "*",
            "length - instr(rare_first, key) + 1 AS reach",
            f"replace(substring_index(rare_first, key, 1), ' ', '{WHITE_SPACE}') AS rarer",
            f"replace(substr(rare_first, instr(rare_first, key)), ' ', '{WHITE_SPACE}') AS onward",
        ).where(bounds.PROBE_FILTER)

    def _by_key(self, profiles: DataFrame) -> DataFrame:
        """Explode each name into one row per index key: its words and its ``KEYS``."""
        keys = profiles.selectExpr(
            "*", f"posexplode(concat(words, {self.KEYS})) AS (key_no, key)"
        )
        return keys.selectExpr("*", "key_no < size(words) AS is_word")

    def _meet(
        self, probes: DataFrame, condition: str, max_per_word: int | None
    ) -> DataFrame:
        """Join probes (aliased ``a``) with the entries of their posting lists (aliased ``b``).

        Names of equal length get the same score from a shared word. If only ``max_per_word`` results are
        needed, it is therefore enough to keep that many per word and length, lowest position first.
        """
        postings = self._postings
        if max_per_word:
            window = Window.partitionBy("catalog_id", "key", "length").orderBy(
                "catalog_pos"
            )
            word_postings = postings.where("is_word").withColumn(
                "place", F.row_number().over(window)
            )
            postings = postings.where("NOT is_word").union(
                word_postings.where(f"place <= {max_per_word}").drop("place")
            )
        probes = self._in_shards(
            probes, "explode(sequence(0, coalesce(shards, 1) - 1))"
        )
        postings = self._in_shards(
            postings, "pmod(hash(catalog_pos), coalesce(shards, 1))"
        )
        same_list_sql = "a.list_id = b.list_id AND a.catalog_id = b.catalog_id"
        # Force a sort-merge join: Spark's size estimate ignores ``explode``, so it could wrongly choose a broadcast.
        return probes.alias("a").join(
            postings.hint("merge").alias("b"),
            F.expr(f"{same_list_sql} AND {condition}"),
        )

    def _in_shards(self, df: DataFrame, shard_sql: str) -> DataFrame:
        with_counts = df.join(
            F.broadcast(self._shards),
            F.expr(f"{_UNSHARDED_LIST_ID} = unsharded_id"),
            "left",
        )
        sharded = with_counts.selectExpr("*", f"{shard_sql} AS shard")
        return sharded.selectExpr(
            "*", f"xxhash64({_UNSHARDED_LIST_ID}, shard) AS list_id"
        )


def _compute_posting_list_stats(
    postings: DataFrame, names_per_shard: int
) -> tuple[str, DataFrame]:
    """Return the common characters in ascending order of frequency, and the shard count of each oversized posting list."""
    sizes = postings.groupBy(
        F.expr(f"{_UNSHARDED_LIST_ID} AS unsharded_id"),
        F.expr("if(length(key) > 1, '', key)"),
    ).count()
    longest_lists = sizes.orderBy(F.desc("count"), "unsharded_id").take(
        _MAX_MEASURED_LISTS
    )
    char_counts: Counter[str] = Counter()
    for _, character, size in longest_lists:
        char_counts[character] += size
    shard_counts = {
        list_id: math.ceil(size / names_per_shard)
        for list_id, _, size in longest_lists
        if size > names_per_shard
    }
    table = pa.table(
        {
            "unsharded_id": pa.array(shard_counts, pa.int64()),
            "shards": pa.array(shard_counts.values(), pa.int32()),
        }
    )
    return "".join(
        sorted(char_counts, key=char_counts.get)
    ), postings.sparkSession.createDataFrame(table)


def _keep_top_candidates(
    batches: Iterator[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    """Keep the top ``count`` candidates from each name's consecutive rows. Pruned rows are never deserialized."""
    for batch in filter(len, batches):
        catalog_ids, names, candidates, positions, upper_bounds = batch.columns
        key_changed = pc.or_(
            *(pc.not_equal(column[1:], column[:-1]) for column in (catalog_ids, names))
        )
        group_offsets = [
            0,
            *(i + 1 for i in pc.indices_nonzero(key_changed).to_pylist()),
            len(batch),
        ]
        positions, upper_bounds, top_matches = (
            positions.to_numpy(),
            upper_bounds.to_numpy(),
            [],
        )
        for start, end in pairwise(group_offsets):
            catalog_id, name = catalog_ids[start].as_py(), names[start].as_py()
            group = (
                (candidates[i].as_py(), positions[i], upper_bounds[i])
                for i in range(start, end)
            )
            top_matches += [
                (catalog_id, name, *match)
                for match in select_top_matches(name, group, count, SCORE_EPSILON)
            ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(top_matches, _SCORED_MATCH_TYPE)
        )

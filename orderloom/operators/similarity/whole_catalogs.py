"""Similarity search for catalogs known to fit in one task: one shuffle, and candidate pairs stay task-local.

Each slice of a catalog's query names is grouped with a replica of the catalog. An inverted character
index finds the candidates that share a character with a query, the number of shared characters gives
an upper bound on each score, and only candidates whose bound can still qualify are scored.

Phonetic search indexes readings instead. A larger catalog can be split into shards that each fit in a task.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched, chain, pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.functions.similarity import (
    PARTIAL_LENGTH_RATIO,
    SCORE_SCALES,
    LONG_PARTIAL_LENGTH_RATIO,
    EXACT_COMPARATOR,
    is_abbreviation,
    select_top_matches,
    split_words,
    weighted_ratio,
)
from orderloom.functions.sounds import PhoneticComparator
from orderloom.functions.text import WHITE_SPACE
from orderloom.operators.skew import get_task_count

_WHITESPACE_TO_SPACE = str.maketrans(dict.fromkeys(WHITE_SPACE, " "))
_CODE_SPACE_SIZE = 1 << 32

# Query names are batched so that batch size times catalog size stays roughly within this limit.
_PAIRS_PER_BATCH = 500_000


class _Postings(NamedTuple):
    """An inverted index: sorted ``keys`` and, in ``holders``, the index of the name that contains each."""

    keys: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, counts: Sequence[int]) -> "_Postings":
        order = np.argsort(keys)
        return cls(keys[order], np.repeat(np.arange(len(counts)), counts)[order])

    def meetings(self, other: "_Postings", stride: int) -> np.ndarray:
        """Join two indexes on key, encoding each match as ``name index * stride + other name index``."""
        starts, ends = (
            np.searchsorted(other.keys, self.keys, side) for side in ("left", "right")
        )
        match_counts = ends - starts
        other_indices = np.arange(match_counts.sum()) + np.repeat(
            ends - match_counts.cumsum(), match_counts
        )
        return (
            np.repeat(self.holders * stride, match_counts)
            + other.holders[other_indices]
        )


def _word_keys(
    word: str, comparator: PhoneticComparator
) -> Iterator[tuple[int, int, int]]:
    return product([len(word)], comparator.codes(word[0]), comparator.codes(word[-1]))


class _NameIndex:
    """Inverted indexes of names by character (or phonetic reading) and by word.

    ``cores`` holds the length of each name's distinct words joined by spaces.
    """

    def __init__(
        self,
        names: Sequence[str],
        comparator: PhoneticComparator | None,
        positions: Sequence[int] = (),
    ):
        self.names = names
        self.positions = positions
        self.sense = comparator or EXACT_COMPARATOR
        self.lengths = np.fromiter(map(len, names), np.int64)
        word_sets = [set(split_words(name)) for name in names]
        self.cores = np.fromiter(
            (len(" ".join(words) or name) for words, name in zip(word_sets, names)),
            np.int64,
        )
        if comparator:
            # Homophones have the same length and share a reading for both their first and last characters.
            word_sets = [
                {key for word in words for key in _word_keys(word, comparator)}
                for words in word_sets
            ]
        hashes = np.fromiter(
            (hash(word) for words in word_sets for word in words), np.int64
        )
        self.words = _Postings.of(hashes, np.fromiter(map(len, word_sets), np.int64))

        # Each occurrence of a character gets its own key, so counting shared keys counts shared characters.
        text = "".join(names).translate(_WHITESPACE_TO_SPACE)
        name_ids = np.repeat(np.arange(len(names)), self.lengths)
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        if comparator:
            phonetic_codes = list(map(comparator.codes, text))
            codes = np.fromiter(chain.from_iterable(phonetic_codes), np.int64)
            name_ids = np.repeat(
                name_ids, np.fromiter(map(len, phonetic_codes), np.int64)
            )
        packed_codes = np.sort(name_ids * _CODE_SPACE_SIZE + codes)
        occurrences = np.arange(len(packed_codes)) - np.searchsorted(
            packed_codes, packed_codes
        )
        self.characters = _Postings.of(
            occurrences * _CODE_SPACE_SIZE + packed_codes % _CODE_SPACE_SIZE,
            np.bincount(name_ids, minlength=len(names)),
        )

    def first_word_holders(self) -> _Postings:
        """Deduplicate the word postings by word and name length.

        Names of equal length get the same score from a shared word, so one representative is enough.
        """
        dedup_keys = np.stack([self.words.keys, self.lengths[self.words.holders]])
        return _Postings(
            *(
                column[np.unique(dedup_keys, axis=1, return_index=True)[1]]
                for column in self.words
            )
        )


class _CandidatePairs:
    """Pairs of a query name ``a`` and a catalog name ``b`` that share characters, sorted by ``a``, then ``b``."""

    def __init__(self, query_index: _NameIndex, catalog_index: _NameIndex):
        self.asked = query_index
        self.listed = catalog_index
        self._stride = len(catalog_index.names) or 1
        encoded_pairs = query_index.characters.meetings(
            catalog_index.characters, self._stride
        )
        self._pairs, shared_key_counts = np.unique(encoded_pairs, return_counts=True)
        self.a, self.b = np.divmod(self._pairs, self._stride)
        # Cap the count at the shorter length, since two characters may share several readings.
        self.shared = np.minimum(
            shared_key_counts,
            np.minimum(query_index.lengths[self.a], catalog_index.lengths[self.b]),
        )

    def _share_a_word(self, postings: _Postings) -> np.ndarray:
        return np.isin(
            self._pairs, self.asked.words.meetings(postings, self._stride), kind="table"
        )

    def ceilings(self, spanning: bool = False) -> np.ndarray:
        """Return each pair's upper bound: its score if all shared characters were in the same order."""
        overlap = self.shared
        lengths = (self.asked.lengths[self.a], self.listed.lengths[self.b])
        shorter = np.minimum(*lengths)
        longer = np.maximum(*lengths)
        token_set_lengths = np.maximum(overlap, self.asked.cores[self.a]), np.maximum(
            overlap, self.listed.cores[self.b]
        )
        min_combined_length = overlap + np.minimum(*token_set_lengths)

        has_shared_word = self._share_a_word(self.listed.words)
        token_bound = (
            SCORE_SCALES.tokens
            * overlap
            / np.where(has_shared_word, min_combined_length, np.add(*token_set_lengths))
        )
        if spanning:
            has_shared_word = self._share_a_word(self.listed.first_word_holders())
        is_long_partial = longer > LONG_PARTIAL_LENGTH_RATIO * shorter
        substring_bound = (
            np.where(is_long_partial, SCORE_SCALES.remote, SCORE_SCALES.partial)
            * overlap
            / (overlap + shorter)
        )
        scaled_overlap = (
            np.where(
                is_long_partial, SCORE_SCALES.remote_tokens, SCORE_SCALES.partial_tokens
            )
            * overlap
        )
        partial_bound = np.maximum(
            substring_bound,
            scaled_overlap
            / np.where(has_shared_word, 2 * overlap, min_combined_length),
        )
        full_bound = SCORE_SCALES.whole * overlap / (shorter + longer)
        return np.maximum(
            full_bound,
            np.where(
                longer < PARTIAL_LENGTH_RATIO * shorter, token_bound, partial_bound
            ),
        )

    def where(self, mask: np.ndarray) -> Iterator[tuple[str, str, int]]:
        """Yield the query name, catalog name and catalog position of each pair selected by ``mask``."""
        for a, b in zip(self.a[mask].tolist(), self.b[mask].tolist()):
            yield self.asked.names[a], self.listed.names[b], self.listed.positions[b]


def _best(found: _CandidatePairs, count: int, floor: float) -> Iterator[tuple]:
    upper_bounds, catalog_index = found.ceilings(), found.listed
    eligible = np.flatnonzero(upper_bounds >= floor)
    order = eligible[np.lexsort((-upper_bounds[eligible], found.a[eligible]))]
    name_ids, upper_bounds = found.b[order], upper_bounds[order]
    offsets = np.searchsorted(
        found.a[order], np.arange(len(found.asked.names) + 1)
    ).tolist()
    for name, span in zip(found.asked.names, pairwise(offsets)):
        candidates = (
            (
                catalog_index.names[name_ids[i]],
                catalog_index.positions[name_ids[i]],
                upper_bounds[i],
            )
            for i in range(*span)
        )
        yield name, select_top_matches(
            name, candidates, count, floor, catalog_index.sense
        )


def _iter_matches_above_threshold(
    found: _CandidatePairs, floor: float, spanning: bool
) -> Iterator[tuple]:
    for name, candidate, position in found.where(found.ceilings(spanning) >= floor):
        if (score := weighted_ratio(name, candidate, found.listed.sense)) >= floor:
            yield name, candidate, position, score


def _iter_abbreviation_matches(found: _CandidatePairs) -> Iterator[tuple]:
    shortest_by_name: dict[str, tuple[int, int]] = {}
    for name, candidate, position in found.where(
        found.shared == found.asked.lengths[found.a]
    ):
        if is_abbreviation(name, candidate, found.listed.sense):
            entry = len(candidate), position
            shortest_by_name[name] = min(shortest_by_name.get(name, entry), entry)
    yield from ((name, *entry) for name, entry in shortest_by_name.items())


class WholeCatalogSearch:
    """Runs the ``SimilarityJoin`` searches over rows of ``catalog_id, name, catalog_pos, asked, slices, shards``.

    Unless ``in_shards`` is set, each catalog must have exactly one shard.
    """

    def __init__(
        self,
        vocabulary: DataFrame,
        comparator: PhoneticComparator | None = None,
        in_shards: bool = False,
    ):
        self._vocabulary = vocabulary
        self._sounds = comparator
        self._in_shards = in_shards

    def pairs(self, floor: float, spanning: bool) -> DataFrame:
        """Return the pairs that score at least ``floor``."""
        columns_ddl = "candidate string, catalog_pos bigint, score double"
        return self._search(
            "true",
            partial(
                _iter_matches_above_threshold,
                floor=floor,
                spanning=spanning and not self._sounds,
            ),
            columns_ddl,
        )

    def best(self, count: int, floor: float) -> DataFrame:
        """Return the top ``count`` matches, as the array ``best``, for each query name not in its catalog."""
        columns_ddl = "best array<struct<catalog_pos: bigint, score: double>>"
        matches = self._search(
            "catalog_pos IS NULL", partial(_best, count=count, floor=floor), columns_ddl
        )
        if not self._in_shards:
            return matches
        ranked_sql = "sort_array(transform(flatten(collect_list(best)), e -> struct(-e.score, e.catalog_pos, e AS entry)))"
        return matches.groupBy("catalog_id", "name").agg(
            F.expr(f"slice({ranked_sql}.entry, 1, {count}) AS best")
        )

    def expansions(self) -> DataFrame:
        """For each query name not in its catalog, return the position of the shortest name it abbreviates."""
        matches = self._search(
            "catalog_pos IS NULL AND length(name) > 1",
            _iter_abbreviation_matches,
            "length int, catalog_pos bigint",
        )
        shortest_pos = F.expr(
            "min(struct(length, catalog_pos)).catalog_pos AS catalog_pos"
        )
        return (
            matches.groupBy("catalog_id", "name").agg(shortest_pos)
            if self._in_shards
            else matches.drop("length")
        )

    def _search(
        self,
        predicate: str,
        match_fn: Callable[[_CandidatePairs], Iterator[tuple]],
        columns_ddl: str,
    ) -> DataFrame:
        """Apply ``match_fn`` to the candidate pairs of the query names that satisfy the SQL ``predicate``."""
        schema = StructType.fromDDL(f"catalog_id bigint, name string, {columns_ddl}")
        row_type = pa.struct(to_arrow_schema(schema))
        comparator = self._sounds

        def search_slice(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(record_batches)
            catalog = table.filter(table["catalog_pos"].is_valid()).sort_by(
                "catalog_pos"
            )
            catalog_index = _NameIndex(
                catalog["name"].to_pylist(),
                comparator,
                catalog["catalog_pos"].to_pylist(),
            )
            catalog_id = table["catalog_id"][0].as_py()
            query_names = table["name"].filter(table["searched"]).to_pylist()
            for batch in batched(
                query_names, _PAIRS_PER_BATCH // (len(catalog) + 1) + 1
            ):
                matches = [
                    (catalog_id, *row)
                    for row in match_fn(
                        _CandidatePairs(_NameIndex(batch, comparator), catalog_index)
                    )
                ]
                yield pa.RecordBatch.from_struct_array(pa.array(matches, row_type))

        # Replicate each catalog name to every slice of its shard, and each query name to every shard of its slice.
        slice_replicas = "if(catalog_pos IS NULL, 0, slices)"
        shard_replicas = f"if(asked AND {predicate}, shards, 0)"
        return (
            self._vocabulary.where(f"{slice_replicas} + {shard_replicas} > 0")
            .selectExpr(
                "*",
                f"explode(sequence(-{shard_replicas}, {slice_replicas} - 1)) AS copy",
            )
            .selectExpr(
                "catalog_id",
                "if(copy < 0, pmod(hash(name), slices), copy) AS slice",
                "if(copy < 0, -copy - 1, pmod(hash(name), shards)) AS shard",
                "name",
                "if(copy < 0, NULL, catalog_pos) AS catalog_pos",
                "copy < 0 AS searched",
            )
            .repartition(
                get_task_count(self._vocabulary.sparkSession),
                "catalog_id",
                "slice",
                "shard",
            )
            .groupBy("catalog_id", "slice", "shard")
            .applyInArrow(search_slice, schema)
        )

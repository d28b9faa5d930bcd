"""Group spelling variants in a corpus under their most frequent forms, using blocked Gram matrices.

Two words are neighbors if their edit distance is one: a single code point insertion, deletion or
substitution. Their lengths then differ by at most one, so a block holds words of two adjacent lengths,
and ``letter_counts`` compares them with a matrix product.

Oversized blocks are split by bisecting the range of possible edit positions. Neighbors share the prefix and
suffix outside that range, so each half splits into many small blocks without losing any pairs. Splitting
repeats wherever many words share a prefix or suffix, which keeps the cost close to linear.
"""

import json
import string
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.frames import (
    ddl_to_arrow_schema,
    apply_text_udf,
    build_record_batch,
    row_key,
    text_of,
)
from orderloom.llm.letter_counts import find_one_edit_pairs, rebatch_by_block
from orderloom.operators.skew import join_skewed, spread
from orderloom.workspace import materialize

# Latin-1 letters. The range also includes the multiplication and division signs.
LATIN_LETTERS = r"A-Za-zÀ-ÿ"
BLOCK_WORDS = 2048

_NEIGHBORS_SCHEMA = "word string, near_word string, near_n bigint"
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_TO_UPPER = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return a ``doc_id`` and ``word`` row for each maximal run of at least ``min_length`` letters in ``text``.

    ``letters`` is the body of a regex character class. Only A to Z are lowercased. Null or empty text
    yields no words, duplicate rows yield duplicate words, and other columns are ignored. A text and its
    word list must fit in task memory.
    """
    matches = F.regexp_extract_all(text_of(), F.lit(f"[{letters}]{{{min_length},}}"), 0)
    word = F.col("word")
    # translate() is slow, so skip it for the majority of words that have no uppercase letters.
    lowercased = F.when(
        word.rlike("[A-Z]"),
        F.translate(word, string.ascii_uppercase, string.ascii_lowercase),
    )
    return docs.select("doc_id", F.explode(matches).alias("word")).withColumn(
        "word", lowercased.otherwise(word)
    )


def count_words(words_df: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """Return each distinct ``word`` and its count ``n``, filtered by ``min_length`` (code points) and ``min_count``."""
    counts_df = words_df.groupBy("word").agg(F.count("*").alias("n"))
    # A single predicate on both columns is not pushed below the aggregation, so it runs once per distinct word.
    return counts_df.where(
        F.when(F.col("n") >= min_count, F.length("word") >= min_length).eqNullSafe(True)
    )


def _add_blocking_key(df: DataFrame) -> DataFrame:
    """Add ``block``, a hash of the prefix and suffix shared by neighbors whose edit lies from ``low`` to ``high``."""
    affixes_sql = "left(word, low), right(word, shorter - high - 1)"
    return df.withColumn(
        "block", F.expr(f"xxhash64(shorter, low, high, {affixes_sql})")
    )


def _bisect_blocks(df: DataFrame) -> DataFrame:
    midpoint_sql = "int((low + high) DIV 2)"
    halves_sql = f"inline(array(struct(low, {midpoint_sql} AS high), struct({midpoint_sql} + 1 AS low, high)))"
    return _add_blocking_key(df.selectExpr("word", "n", "shorter", halves_sql))


def _assign_blocks(vocabulary_df: DataFrame, block_words: int) -> DataFrame:
    """Assign each word to every block that may contain one of its neighbors.

    A block has at most ``block_words`` words, unless they differ in only one position, in which case
    the alphabet bounds its size.
    """
    lengths_df = vocabulary_df.selectExpr(
        "word", "n", "explode(array(length(word) - 1, length(word))) AS shorter"
    )
    pending_df = _add_blocking_key(
        lengths_df.where("shorter >= 0").selectExpr("*", "0 AS low", "shorter AS high")
    )
    final_dfs = []
    while True:
        sizes_df = pending_df.where("low < high").groupBy("block").count()
        oversized_df = materialize(
            sizes_df.where(F.col("count") > block_words).select("block")
        )
        if oversized_df.isEmpty():
            return reduce(DataFrame.union, final_dfs, pending_df)
        final_dfs.append(join_skewed(pending_df, oversized_df, ["block"], "left_anti"))
        pending_df = materialize(
            _bisect_blocks(
                join_skewed(pending_df, oversized_df, ["block"], "left_semi")
            )
        )


def find_one_edit_neighbors(
    vocabulary_df: DataFrame, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Return one row per ``word`` and neighbor ``near_word``, with the neighbor's count as ``near_n``.

    ``vocabulary_df`` holds distinct non-null words and their counts ``n``, and is scanned more than once.
    A word has at most two neighbors per position and alphabet letter. ``block_words`` only affects performance.
    """
    schema = ddl_to_arrow_schema(_NEIGHBORS_SCHEMA)

    def find_neighbors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_block(batches):
            for left, right in find_one_edit_pairs(batch):
                src = np.append(left, right)
                dst = np.append(right, left)
                yield build_record_batch(
                    schema,
                    batch["word"].take(src),
                    batch["word"].take(dst),
                    batch["n"].take(dst),
                )

    sorted_df = spread(
        _assign_blocks(vocabulary_df, block_words), "block"
    ).sortWithinPartitions("shorter", "block")
    return sorted_df.mapInArrow(find_neighbors, _NEIGHBORS_SCHEMA)


def _resolve_roots(forms_df: DataFrame) -> DataFrame:
    """Resolve each ``word`` that has a form to its ``root`` by pointer jumping. Each join doubles the steps taken."""
    roots_df = forms_df.where("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        joined_df = join_skewed(
            roots_df, roots_df.selectExpr("word AS root", "root AS further"), ["root"]
        )
        materialized_df = materialize(joined_df)
        roots_df = materialized_df.selectExpr("word", "coalesce(further, root) AS root")
        if materialized_df.where("further IS NOT NULL").isEmpty():
            return roots_df


def group_spellings(
    words_df: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each word from ``count_words``.

    ``words_df`` has one row per occurrence of a ``word``, as returned by ``extract_words``. ``n_near`` is
    the word's number of neighbors. ``form`` is its most frequent neighbor, with ties broken by code point
    order, provided that neighbor is at least ``dominance`` times as frequent as the word; otherwise ``form``
    and its count ``form_n`` are null. ``root`` is the end of the chain of forms, which may be the word itself.

    Null words and other columns are ignored. A word may have any length that fits in task memory. Empty
    input gives an empty result.
    """
    if dominance <= 1:
        raise ValueError(
            "A form must be commoner than its variants, or following forms might never end."
        )
    vocabulary_df = materialize(count_words(words_df, min_length, min_count))
    neighbors = find_one_edit_neighbors(vocabulary_df, block_words).groupBy("word")
    neighbors = neighbors.agg(
        F.count("*").alias("n_near"),
        F.expr("min(struct(-near_n AS rank, near_word)) AS best"),
    )
    dominant_form = F.when(-F.col("best.rank") >= dominance * F.col("n"), F.col("best"))
    forms_df = materialize(
        vocabulary_df.join(neighbors, "word", "left")
        .withColumn("best", dominant_form)
        .selectExpr(
            "word",
            "best.near_word AS form",
            "n",
            "coalesce(n_near, 0) AS n_near",
            "-best.rank AS form_n",
        )
    )
    resolved_df = forms_df.join(_resolve_roots(forms_df), "word", "left")
    return resolved_df.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def _normalize_word(word: str, roots: dict[str, str]) -> str:
    """Replace a word with its root, if it has one, preserving all caps or an initial capital."""
    root = roots.get(word.translate(_TO_LOWER))
    if root is None:
        return word
    if word.translate(_TO_UPPER) == word != word.translate(_TO_LOWER):
        return root.translate(_TO_UPPER)
    return (
        root[:1].translate(_TO_UPPER) + root[1:]
        if word[0] in string.ascii_uppercase
        else root
    )


def normalize_spelling(
    docs: DataFrame, groups_df: DataFrame, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Replace each spelling variant in ``text`` with its root, leaving everything else unchanged.

    ``groups_df`` maps each distinct ``word`` to its ``root``, as returned by ``group_spellings``. A rare word
    can be one edit from a common one without being misspelled, so filter first, e.g. on ``form_n >= 20 * n``.
    Each text is joined only to the variants it contains, so the groups need not fit in task memory.

    No rows are added or dropped: null and empty texts are preserved, and a null or duplicate ``doc_id`` does
    not affect the result. Other columns pass through regardless of name. Empty input gives an empty result,
    and an empty ``groups_df`` is a no-op. A text and its word list must fit in task memory.
    """
    variants_df = materialize(groups_df.where("word != root").select("word", "root"))
    min_length = variants_df.select(F.min(F.length("word"))).first()[0] or 1
    keyed_df = docs.select(F.struct("*").alias("row"), row_key("text").alias("doc_id"))
    matched_df = join_skewed(
        extract_words(keyed_df.select("doc_id", "row.text"), min_length, letters),
        variants_df,
        ["word"],
        "inner",
    )
    roots_json = F.to_json(F.map_from_entries(F.collect_set(F.struct("word", "root"))))
    word_pattern = regex.compile(f"[{letters}]{{{min_length},}}")

    def normalize_text(text: str, roots: dict[str, str]) -> str:
        return word_pattern.sub(lambda match: _normalize_word(match[0], roots), text)

    def normalize_batch(texts: pa.Array, root_maps: pa.Array) -> list[list[str | None]]:
        pairs = zip(texts.to_pylist(), root_maps.to_pylist())
        return [
            [
                normalize_text(text, json.loads(roots)) if roots else None
                for text, roots in pairs
            ]
        ]

    joined_df = join_skewed(
        keyed_df,
        matched_df.groupBy("doc_id").agg(roots_json.alias("roots")),
        ["doc_id"],
    )
    normalized_text = apply_text_udf(
        normalize_batch,
        "text string",
        F.when(F.isnotnull("roots"), F.col("row.text")),
        "roots",
    )["text"]
    return joined_df.select(
        F.inline(
            F.array(
                F.col("row").withField("text", F.coalesce(normalized_text, "row.text"))
            )
        )
    )

"""Quality filters applied as a short-circuit cascade, ordered by rejections per unit of cost.

Every rule is profiled on a sample of the corpus. Rules are then ordered greedily: each step picks the
rule with the most rejections per second on the remaining documents. Evaluation of a document stops at
its first rejection. The order affects only the cost of a run, never which documents are kept.
"""

import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.frames import apply_text_udf, expand_struct

SYMBOLS = b"#*$%&|<>"
_ASCII_NON_LETTERS = bytes(byte for byte in range(128) if not chr(byte).isalpha())


class TextMetrics:
    """Lazily computed metrics for one text. Words are split on ASCII whitespace."""

    def __init__(self, utf8: bytes):
        self.utf8 = utf8

    @cached_property
    def words(self) -> list[bytes]:
        return self.utf8.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.utf8.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Number of code points in words."""
        return len(self.utf8.translate(None, b" \t\n\v\f\r").decode())

    @cached_property
    def n_letters(self) -> int:
        """Number of code points that are ASCII letters or non-ASCII."""
        return len(self.utf8.translate(None, _ASCII_NON_LETTERS).decode())

    @cached_property
    def n_symbols(self) -> int:
        return len(self.utf8) - len(self.utf8.translate(None, SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by a word trigram that occurs more than once."""
        trigrams = list(zip(self.words, self.words[1:], self.words[2:]))
        repeated = {
            trigram for trigram, count in Counter(trigrams).items() if count > 1
        }
        starts = (
            [start for start, trigram in enumerate(trigrams) if trigram in repeated]
            if repeated
            else []
        )
        return sum(
            min(3, next_start - start)
            for start, next_start in pairwise([*starts, self.n_words])
        )


# A rule is a predicate that returns True to reject a text.
Rules = Mapping[str, Callable[[TextMetrics], bool]]

# These defaults suit any language with space-delimited words.
DEFAULT_RULES: Rules = {
    "too_short": lambda metrics: metrics.n_words < 50,
    "repeated_phrases": lambda metrics: 2 * metrics.n_repeat_words > metrics.n_words,
    "repeated_lines": lambda metrics: 2 * metrics.n_dup_lines > len(metrics.lines),
    "many_symbols": lambda metrics: 10 * metrics.n_symbols > metrics.n_words,
    "few_letters": lambda metrics: 2 * metrics.n_letters < metrics.word_chars,
    "odd_word_length": lambda metrics: not 2 * metrics.n_words
    <= metrics.word_chars
    <= 15 * metrics.n_words,
}


class CascadeStep(NamedTuple):
    """A rule in the cascade, with the number of sampled documents it evaluates and rejects, and its runtime on them."""

    rule: str
    reached: int
    rejected: int
    seconds: float


def plan_cascade(
    docs: DataFrame, rules: Rules = DEFAULT_RULES, sample_rows: int = 2000
) -> list[CascadeStep]:
    """Order the rules by profiling them on about ``sample_rows`` documents sampled from the whole table.

    The rules are timed on the executors. Only one row per combination of rule outcomes is collected.
    """

    def profile_rules(texts: pa.Array) -> tuple[list, list]:
        rejections, durations = [], []
        for utf8 in texts.cast(pa.large_binary()).to_pylist():
            rejections.append([])
            durations.append([])
            for rule in rules.values():
                start_time = time.perf_counter()
                rejections[-1].append(bool(rule(TextMetrics(utf8))))
                durations[-1].append(time.perf_counter() - start_time)
        return rejections, durations

    sample_df = docs.select("text").sample(
        min(1.0, sample_rows / max(1, docs.count())), seed=0
    )
    profile_df = expand_struct(
        sample_df,
        apply_text_udf(
            profile_rules, "rejects array<boolean>, seconds array<double>", "text"
        ),
    )
    total_seconds = F.array(*(F.sum(F.col("seconds")[i]) for i in range(len(rules))))
    remaining = (
        profile_df.groupBy("rejects")
        .agg(F.count("*").alias("docs"), total_seconds.alias("seconds"))
        .collect()
    )

    pending_rules = {name: i for i, name in enumerate(rules)}
    cascade = []
    while pending_rules:
        reached = sum(row.docs for row in remaining)
        candidates = [
            CascadeStep(
                name,
                reached,
                sum(row.docs for row in remaining if row.rejects[i]),
                sum(row.seconds[i] for row in remaining),
            )
            for name, i in pending_rules.items()
        ]
        cascade.append(
            max(
                candidates,
                key=lambda step: (step.rejected / (step.seconds + 1e-9), -step.seconds),
            )
        )
        selected_index = pending_rules.pop(cascade[-1].rule)
        remaining = [row for row in remaining if not row.rejects[selected_index]]
    return cascade


def apply_rules(
    docs: DataFrame,
    rules: Rules = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2000,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and the ``TextMetrics`` named in ``report``, without a shuffle.

    ``rejected_by`` is the first rule in the cascade that rejects the ``text``; if several rules would, it
    may differ between runs. Reported metrics are also computed for rejected documents.

    Each row is evaluated independently on its full text, so duplicate rows get the same result and other
    columns have no effect. Null text is treated as empty. Existing columns with the output names are
    replaced. Empty input gives an empty result. Texts are never truncated and must fit in task memory.
    """
    cascade = [
        (step.rule, rules[step.rule]) for step in plan_cascade(docs, rules, sample_rows)
    ]

    def evaluate_rules(texts: pa.Array) -> list[tuple]:
        results = []
        for metrics in map(TextMetrics, texts.cast(pa.large_binary()).to_pylist()):
            rejected_by = next((name for name, rule in cascade if rule(metrics)), None)
            results.append(
                (
                    rejected_by is None,
                    rejected_by,
                    *(getattr(metrics, name) for name in report),
                )
            )
        return list(zip(*results))

    output_schema = ", ".join(
        ["kept boolean", "rejected_by string", *(f"{name} bigint" for name in report)]
    )
    return expand_struct(docs, apply_text_udf(evaluate_rules, output_schema, "text"))

"""Phonetic name matching: two characters are equal when they share any reading.

Phonetic equality is not transitive. 乾 (gan, qian) matches both 甘 (gan) and 前 (qian), which do not
match each other, so normalizing names to a phonetic key cannot replace comparing their characters.
"""

import sys
from collections.abc import Iterable, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.similarity import EXACT_COMPARATOR, Comparator, EquivalentPairs


class PhoneticComparator(Comparator):
    """A ``Comparator`` that matches characters by their ``readings``. A character with none matches only itself."""

    def __init__(self, readings: Mapping[str, Sequence[str]]):
        distinct_readings = sorted(
            {
                reading
                for char_readings in readings.values()
                for reading in char_readings
            }
        )
        reading_codes = {
            reading: code
            for code, reading in enumerate(distinct_readings, sys.maxunicode + 1)
        }
        self._codes = {
            char: sorted(map(reading_codes.get, set(char_readings)))
            for char, char_readings in readings.items()
            if char_readings
        }

    def codes(self, character: str) -> Sequence[int]:
        """Return the sorted integer codes of the character's readings, falling back to its code point."""
        return self._codes.get(character) or [ord(character)]

    def echoes(self, text: str, other: str) -> list[int]:
        code_masks, match_masks = {}, [0] * len(other)
        for position, character in enumerate(text):
            for code in self.codes(character):
                code_masks[code] = code_masks.get(code, 0) | 1 << position
        for position, character in enumerate(other):
            for code in self.codes(character):
                match_masks[position] |= code_masks.get(code, 0)
        return match_masks

    def twins(self, a: list[str], b: list[str]) -> EquivalentPairs:
        pairs = (
            (left, right)
            for left in set(a)
            for right in set(b)
            if len(left) == len(right)
        )
        return [
            pair
            for pair in pairs
            if all(
                mask >> position & 1 for position, mask in enumerate(self.echoes(*pair))
            )
        ]

    def in_order(self, words: Iterable[str], twins: EquivalentPairs = ()) -> list[str]:
        def sort_key(word: str) -> tuple:
            equivalents = [right for left, right in twins if left == word] or [word]
            return (
                min(list(map(self.codes, equivalent)) for equivalent in equivalents),
                word,
            )

        return sorted(words, key=sort_key)

    def has_homophone(self, a: Column | str, b: Column | str) -> Column:
        """Return whether a character in one column shares a reading with a different character in the other."""

        def has_homophone_pair(text: str, other: str) -> bool:
            return self.echoes(text, other) != EXACT_COMPARATOR.echoes(text, other)

        @F.pandas_udf("boolean")
        def check_homophones(left: pd.Series, right: pd.Series) -> pd.Series:
            return pd.Series(
                map(has_homophone_pair, left.fillna(""), right.fillna("")), dtype=bool
            )

        # Prevents filter pushdown from moving the UDF into a stage with fewer tasks.
        return check_homophones.asNondeterministic()(a, b)

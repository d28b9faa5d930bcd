"""Text expressions that handle all Unicode whitespace, unlike Spark's ``trim``."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
TOKEN = r"\P{IsWhite_Space}+"

# A product code: one uppercase letter followed by six digits.
PRODUCT_CODE = "[A-Z][0-9]{6}"

# The CJK Unified Ideographs block, which covers common Chinese characters.
CHINESE = "[\u4e00-\u9fff]"


def trim_space(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def has_content(text: Column | str) -> Column:
    """Return whether the text contains a non-whitespace character; false for null."""
    return F.coalesce(F.regexp_like(text, F.lit(TOKEN)), F.lit(False))


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null, leaving other values unchanged."""
    return F.nullif(text, F.lit(""))


def _find_all(text: Column | str, pattern: str) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def tokens(text: Column | str) -> Column:
    """Split the text into tokens on whitespace; an empty array for null."""
    return _find_all(text, TOKEN)


def product_codes(text: Column | str) -> Column:
    """Extract all product codes from left to right, including codes with no separator between them."""
    return _find_all(text, PRODUCT_CODE)


def split_key_value(text: Column, separators: str = ":") -> Column:
    """Split on the first separator into a trimmed ``field`` and ``field_value``; null if there is no separator."""
    parts = F.split(text, f"[{re.escape(separators)}]", 2)
    entry = F.struct(
        trim_space(F.get(parts, 0)).alias("field"),
        trim_space(F.get(parts, 1)).alias("field_value"),
    )
    return F.when(F.size(parts) == 2, entry)


def replace_characters(text: Column | str, replacements: Mapping[str, str]) -> Column:
    """Replace individual characters in a single pass, so replacements do not cascade."""
    source_chars = "".join(replacements)
    targets = list(replacements.values())
    if all(len(target) == 1 for target in targets):
        return F.translate(text, source_chars, "".join(targets))
    target_array = F.lit(targets)
    replaced = F.transform(
        F.split(text, ""),
        lambda c: F.coalesce(
            F.get(target_array, F.instr(F.lit(source_chars), c) - 1), c
        ),
    )
    return F.when(F.length(text) == 0, "").otherwise(F.array_join(replaced, ""))


def count_characters(text: Column | str, characters: str) -> Column:
    """Count the code points in the text that appear in ``characters``; 0 for null."""
    return F.coalesce(
        F.length(text) - F.length(F.translate(text, characters, "")), F.lit(0)
    )

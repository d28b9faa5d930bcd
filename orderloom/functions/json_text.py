"""Extract and strictly decode the JSON in an LLM response.

Spark's JSON parsers accept trailing text, reject duplicate keys or reformat numbers, so decoding
uses Python's ``json`` module on Arrow batches. Extracting the candidate text uses built-in
expressions.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, batched, chain

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from orderloom.functions.text import empty_to_null, trim_space

_OUTER_BRACKETS = r"(?s)\A[^\[{]*+([\[{].*[\]}])"
_FENCE = r"(?s)```(?:json)?(.*?)```"

# Decoded JSON uses tens of times more memory than its text. To bound memory, a task decodes about this
# many characters before yielding a chunk, and converts this many objects to Arrow at a time.
_PORTION_CHARS, _PORTION_OBJECTS = 1 << 17, 1_000

_MEMBER = pa.struct({"type": pa.string(), "text": pa.string()})
_OBJECT = pa.struct({"position": pa.int32(), "members": pa.list_(_MEMBER)})
_DECODED = pa.struct(
    {"kind": pa.string(), "element_count": pa.int32(), "objects": pa.list_(_OBJECT)}
)


def extract_bracketed_text(response: Column | str) -> Column:
    """Return the text from the first opening bracket through the last closing one; null if either is missing."""
    return empty_to_null(F.regexp_extract(response, _OUTER_BRACKETS, 1))


def has_code_fence(response: Column) -> Column:
    """Return whether the response contains a Markdown code fence; false for null."""
    return F.coalesce(response.rlike(_FENCE), F.lit(False))


def strip_code_fence(response: Column) -> Column:
    """Return the trimmed content of the first Markdown code fence, or of the whole response if it has none."""
    return trim_space(
        F.when(
            has_code_fence(response), F.regexp_extract(response, _FENCE, 1)
        ).otherwise(response)
    )


def _reject_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _extract_member(obj: dict, key: str) -> tuple[str, str | None]:
    value = obj.get(key)
    if isinstance(value, bytes):
        return "number", value.decode()
    if isinstance(value, str):
        # A JSON escape can produce a lone surrogate, which UTF-8 cannot encode.
        return "string", value.encode(errors="replace").decode()
    return ("other", None) if key in obj else ("absent", None)


def _decode(decoder: json.JSONDecoder, text: str, keys: Sequence[str]) -> tuple:
    try:
        value = decoder.decode(text)
    except (ValueError, RecursionError):
        value = None
    if not isinstance(value, dict | list):
        return None, None, []
    kind, count, elements = (
        ("array", len(value), value)
        if isinstance(value, list)
        else ("object", None, [value])
    )
    return (
        kind,
        count,
        [
            (pos, element)
            for pos, element in enumerate(elements)
            if keys and isinstance(element, dict)
        ],
    )


def _to_arrow(decoded: Sequence[tuple], keys: Sequence[str]) -> pa.Array:
    kinds, counts, objects = zip(*decoded)
    entries = (
        (pos, [_extract_member(obj, key) for key in keys])
        for pos, obj in chain.from_iterable(objects)
    )
    chunks = pa.chunked_array(
        [pa.array(chunk, _OBJECT) for chunk in batched(entries, _PORTION_OBJECTS)],
        _OBJECT,
    )
    object_lists = pa.ListArray.from_arrays(
        [0, *accumulate(map(len, objects))], chunks.combine_chunks()
    )
    columns = [pa.array(kinds, pa.string()), pa.array(counts, pa.int32()), object_lists]
    return pa.StructArray.from_arrays(columns, fields=list(_DECODED))


def _decode_in_chunks(
    batches: Iterable[pa.Array], keys: Sequence[str]
) -> Iterator[pa.Array]:
    # Keep numbers as bytes to preserve their original formatting and distinguish them from strings.
    decoder = json.JSONDecoder(
        parse_int=str.encode, parse_float=str.encode, parse_constant=_reject_constant
    )
    for batch in batches:
        buffer, buffered_chars = [], 0
        for row_number, value in enumerate(batch, 1):
            text = value.as_py() or ""
            buffer.append(_decode(decoder, text, keys))
            if (
                buffered_chars := buffered_chars + len(text)
            ) >= _PORTION_CHARS or row_number == len(batch):
                yield _to_arrow(buffer, keys)
                buffer, buffered_chars = [], 0


def decode_json(text: Column | str, keys: Sequence[str] = ()) -> Column:
    """Decode text that is exactly one strict JSON object or array into a struct.

    ``kind`` is ``object``, ``array`` or null, and ``element_count`` is the array length. If ``keys``
    are given, ``objects`` lists the object itself or the objects in the array, each with its
    ``position`` and one member per key. A member's ``type`` is ``string``, ``number``, ``other``
    or ``absent``; its ``text`` is the string value or the original number literal.
    """

    @F.arrow_udf(from_arrow_type(_DECODED))
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _decode_in_chunks(batches, keys)

    # Prevents the optimizer from evaluating the UDF twice, once for a filter and once for the projection.
    return decode.asNondeterministic()(text)

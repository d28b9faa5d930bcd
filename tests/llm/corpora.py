"""Synthetic test documents and reference implementations of logic shared by several operators."""

import functools
import os
import random
import re
import string
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F
from tokenizers import Tokenizer

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"

CONFLICTING_COLUMN_NAMES = (
    "row row_key row_no Shard slot position place arc node label digest signature n_shingles size weight kept "
    "rejected_by n_words fingerprint toxicity toxic_spans pii_spans ids start length offset file _origin a.b "
    "vector sketch cell cells crowd block copies n_links component_id Whitened word n form root"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(seed, count, vocab_size=5000):
    """Generate ``count`` random words, deterministically for a given seed."""
    return random.Random(seed).choices(_vocabulary(vocab_size), k=count)


@functools.cache
def _vocabulary(size):
    rng = random.Random(size)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        for _ in range(size)
    ]


def random_prose(seed, count):
    """Generate text from ``random_words`` with 8 words per sentence and 24 words per line."""
    separators = ([" "] * 7 + [". "]) * 2 + [" "] * 7 + [".\n"]
    return "".join(
        word + separators[i % 24] for i, word in enumerate(random_words(seed, count))
    ).strip()


EDGE_CASE_ROWS = [
    (1, random_prose(1, 120), "web"),
    (2, None, "web"),
    (3, "", "books"),
    (4, " \t\n\r\v\f ", None),
    (5, "word", None),
    (6, random_prose(6, 90), "books"),
    (6, random_prose(6, 90), "books"),
    (7, random_prose(7, 70), "web"),
    (7, random_prose(70, 60), "Web"),
    (None, random_prose(8, 80), "web"),
    (None, None, None),
    (
        -(2**63),
        "Größe naïve 訂單 😀\N{NO-BREAK SPACE}x\N{IDEOGRAPHIC SPACE} \0 y\r\n\r\nit's <|endoftext|>",
        "é",
    ),
    (2**63 - 1, random_prose(9, 200_000), "web"),
    (10, "x" * 30_000, ""),
    (11, "again " * 3000, "books"),
]


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def to_multiset(rows):
    """Convert rows to a multiset of tuples for order-insensitive comparison."""
    return Counter(map(tuple, rows))


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@functools.cache
def library_tokenizer(name="byte_bpe_50k.json"):
    return Tokenizer.from_file(get_tokenizer_path(name))


@functools.cache
def plain_ids(text):
    return tuple(library_tokenizer().encode(text or "", add_special_tokens=False).ids)


def get_explain_output(df, capsys):
    df.explain()
    return capsys.readouterr().out

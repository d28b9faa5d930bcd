"""Synthetic labelled examples for bootstrapping the PII tagger. All values are randomly generated."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.frames import large_literal

LABELLED_TEXT_SCHEMA = (
    "struct<text:string, spans:array<struct<kind:string, start:bigint, end:bigint>>>"
)

# Format templates for each PII kind. Placeholders: # is a digit, <w> a word, <t> a top-level domain,
# <b> a number below 256 and <h> a group of hexadecimal digits.
PII_TEMPLATES = {
    "email": [
        "<w>@<w>.<t>",
        "<w>.<w>@<w>.<w>.<t>",
        "<w>.##@<w>#.<w>.<t>",
        "<w>_<w>#@<w>-<w>.<t>",
        "<w> @ <w>.<t>",
        "<w> at <w> dot <t>",
        "<w>## at <w> dot <w> dot <t>",
        "<w>.<w> at <w> dot <t>",
        "<w> dot <w> at <w> dot <t>",
        "<w> AT <w> DOT <t>",
        "<w> [at] <w> [dot] <t>",
        "<w> [at] <w>.<t>",
        "<w>(at)<w>(dot)<t>",
        "<w> (at) <w> (dot) <t>",
    ],
    "ip": [
        "<b>.<b>.<b>.<b>",
        "<h>:<h>:<h>:<h>:<h>:<h>:<h>:<h>",
        "<h>:<h>::<h>:<h>",
        "<h>:<h>:<h>::<h>",
    ],
    "card": [
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "#### ###### #####",
    ],
    "phone": [
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "(###) ### ####",
        "(0#) #### ####",
        "###-###-####",
        "###.###.####",
        "#-###-###-####",
        "0## #### ####",
        "0###-###-###",
        "0# ## ## ## ##",
    ],
}
# Formats that resemble PII but are not personal data.
HARD_NEGATIVE_TEMPLATES = [
    "####-##-##",
    "##/##/####",
    "##.##.####",
    "####-##-## ##:##:##",
    "at ##:##",
    "####-####",
    "(####)",
    "#.#",
    "v#.##.#",
    "$#,###.##",
    "###,###,###",
    "# ### ### ###",
    "##.#%",
    "##.######, ##.######",
    "978-#-###-#####-#",
    "#",
    "###",
    "#####",
    "##########",
    "## ## ##",
    "#### ####",
    "pp. ###-###",
    "<w>=<h><h><h>",
    "<w>::<w>",
    "@<w>",
    "https://<w>.<t>/<w>/####",
    "at <w>",
    "at <w>. <w>",
    "at <w>.<t>",
    "at <w> <w> at <w>",
    "<w> dot <w>",
]
# Keywords that may precede each kind of PII.
CONTEXT_KEYWORDS = {
    "email": ["email", "mail", "contact"],
    "ip": ["ip", "host", "server"],
    "card": ["card", "visa", "mastercard"],
    "phone": ["tel", "phone", "call", "fax", "mobile"],
}
TOP_LEVEL_DOMAINS = ["com", "org", "net", "edu", "io"]


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(1, 10)))


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "<w>": lambda: _random_word(rng),
        "<t>": lambda: rng.choice([*TOP_LEVEL_DOMAINS, _random_word(rng)[:2]]),
        "<b>": lambda: str(rng.randrange(rng.choice([10, 256]))),
        "<h>": lambda: f"{rng.randrange(rng.choice([256, 65536])):x}",
    }
    return re.sub("|".join(generators), lambda match: generators[match[0]](), template)


def _random_filler_text(rng: random.Random) -> str:
    words = [
        rng.choice([str, str, str, str.title, str.upper])(_random_word(rng))
        for _ in range(rng.randint(0, 6))
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ": ", " | "], [20, 2, 2, 1, 1])[0]
        for word in words
    )


def _generate_example(rng: random.Random) -> dict:
    text, spans = _random_filler_text(rng), []
    for _ in range(rng.randint(1, 3)):
        kind = rng.choice([*PII_TEMPLATES, "email", "phone"])
        if rng.random() < 0.2:
            text += rng.choice(CONTEXT_KEYWORDS[kind]) + rng.choice([" ", ": "])
        if rng.random() < 0.5:
            value = _fill_template(rng.choice(PII_TEMPLATES[kind]), rng)
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        else:
            value = _fill_template(rng.choice(HARD_NEGATIVE_TEMPLATES), rng)
        text += value + rng.choice([" ", " ", ", ", ". "]) + _random_filler_text(rng)
    return {"text": text, "spans": spans}


def generate_synthetic_examples(
    spark: SparkSession, num_examples: int = 1500, seed: int = 0
) -> DataFrame:
    """Generate ``text`` and ``spans`` rows from ``PII_TEMPLATES``, ``HARD_NEGATIVE_TEMPLATES`` and random filler words."""
    rng = random.Random(seed)
    rows = [_generate_example(rng) for _ in range(num_examples)]
    return spark.range(1, numPartitions=1).select(
        F.inline(large_literal(rows, f"array<{LABELLED_TEXT_SCHEMA}>"))
    )

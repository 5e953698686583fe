"""Small synthetic corpora for testing the text operators."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "id row key hash size count words n_words block bucket band slot template profile digest "
    "copies spans start kept host path rule verdict offsets ids fingerprint component_id taken"
).split()


def random_text(seed: int, num_words: int) -> str:
    """Generate text from random synthetic words, with almost no repeated word n-grams."""
    rng = Random(seed)
    syllables = "ka lo mi ne su tä rö vi po chu dé an ir ost wel".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: int = 0) -> str:
    """The text with that many words replaced."""
    rng, words = Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "two words",
    "\0 nul \0\0",
    "Ünï çödé 😀 日本語 \u00a0 \u2028 İ K",
    "a" * 3000,
    "ab " * 700,
    random_text(100, 40_000),
]


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case texts, duplicate rows, ids with conflicting texts, and null/extreme ids."""
    text_a = random_text(101, 60)
    text_b = random_text(102, 60)
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, text_a)] * 3,
        (50, text_b),
        (51, text_b),
        (52, None),
        (52, None),
        (None, text_a),
        (None, random_text(103, 60)),
        (-(2**63), random_text(104, 30)),
        (2**63 - 1, random_text(104, 30)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = ""
) -> DataFrame:
    """Build a document DataFrame with extra columns that collide with operators' internal ones."""
    df = spark.createDataFrame(list(rows), schema or "doc_id long, text string")
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS}).coalesce(3)


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()

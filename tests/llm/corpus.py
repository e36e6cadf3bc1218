"""Small synthetic test corpora, including deliberately malformed texts."""

from __future__ import annotations

import random
from itertools import count, cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from penstock.sources.tables import create_literal_table

SCHEMA = "doc_id long, text string, lang string, source string"

# Two synthetic languages: their stopwords, and the syllables used to build all other words.
LANGUAGES = {
    "aa": ("the of and to in is".split(), "th er on an re ing st ou ble".split()),
    "bb": ("der die und zu ist für".split(), "sch ung ei ä ge keit ver ß lich".split()),
}


def generate_text(seed: int, num_words: int = 120, lang: str = "aa") -> str:
    """Generate sentences of stopwords and synthetic words."""
    rng, (stopwords, syllables) = random.Random(seed), LANGUAGES[lang]

    def random_word() -> str:
        synthetic_word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        return rng.choice(stopwords) if rng.random() < 0.35 else synthetic_word

    lengths = [min(12, num_words - offset) for offset in range(0, num_words, 12)]
    return " ".join(
        " ".join(random_word() for _ in range(n)).capitalize() + "." for n in lengths
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "One",
    "two  words",
    "12 345 !!! ###",
    "a\x00b\x1cc\x85d\xa0e\u2028f",
    "ΟΔΟΣ İstanbul Straße É e\u0301 \u212a 日本語 🌊",
    "it's <|endoftext|> THEY'RE<|startoftext|>x <|ENDOFTEXT|>",
    "same line\nsame line\n\n \nsame line \nsame line",
    "x" * 30_000,
    generate_text(0, 30_000),
]
# The edge-case texts, then a duplicate row, an ID with two different texts, and a null ID.
EDGE_CASE_ROWS = [
    *zip(count(), EDGE_CASE_TEXTS, cycle([None, "aa", "aa"]), cycle([None, "s"])),
    *[(50, generate_text(1), "aa", "s")] * 2,
    (51, generate_text(2), "aa", "s"),
    (51, generate_text(3, lang="bb"), "bb", "t"),
    (None, generate_text(4), "aa", "t"),
]


def table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text, lang, source)`` tuples."""
    return create_literal_table(spark, SCHEMA, rows)


def create_documents(
    spark: SparkSession, texts: list[str | None], lang: str = "aa"
) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(
        spark, [(doc_id, text, lang, "s") for doc_id, text in enumerate(texts)]
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    names = """
        key row words at score ids kept fingerprint root ticket epoch weight rank block shard part
        n_words n_tokens lang_pred subwords path paths host_key common prompt chosen found a.b
    """
    return df.select("*", *(F.lit("clash").alias(name) for name in names.split()))

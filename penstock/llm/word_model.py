"""A word-level unigram model with add-one smoothing, used as a baseline for the attention model.

The vocabulary is exact and unbounded, so it is stored in a table. A bounded set of the most
frequent words is scored map-side. The remaining words are looked up with a join, so only rare
words appear as join keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from penstock.llm.texts import (
    SLICE_BYTES,
    slice_by_bytes,
    document_key,
    gathered,
    limit_arrow_batch_size,
    split_lowercase_words,
    sizes_to_offsets,
    sanitised_text,
    with_computed_columns,
)
from penstock.sources.tables import materialise

# End-of-text token. Words are never empty, so it cannot collide with one.
END_TOKEN = ""
# Together with the cap on word count, this bounds the size of the lookup sent to every task.
MAX_FREQUENT_WORD_BYTES = 32


@dataclass(frozen=True)
class WordModel:
    """Materialised ``counts`` (``word``, ``n``) with total, distinct and end-token counts."""

    counts: DataFrame
    tokens: int
    distinct: int
    ends: int


def fit_word_model(docs: DataFrame) -> WordModel:
    """Count the ASCII-lowercased words in ``text``, plus one end token per row."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(pa.concat_batches, gathered(batches, 2 * SLICE_BYTES)):
            words = [
                split_lowercase_words(batch["text"][row_slice])[0]
                for row_slice in slice_by_bytes(batch["text"])
            ]
            yield pa.record_batch(
                pa.chunked_array(words).value_counts().flatten(), ["word", "n"]
            )
            yield pa.record_batch({"word": [END_TOKEN], "n": [len(batch)]})

    texts = limit_arrow_batch_size(docs).select(sanitised_text().alias("text"))
    partial_counts = texts.mapInArrow(count_words, "word string, n long")
    counts = materialise(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
    )
    end_token_count = F.sum(F.when(F.col("word") == END_TOKEN, F.col("n")))
    totals = counts.agg(F.sum("n"), F.count("*"), end_token_count).first()
    return WordModel(counts, *(total or 0 for total in totals))


def score_words(
    docs: DataFrame, model: WordModel, max_frequent_words: int = 500_000
) -> DataFrame:
    """Score each distinct pair of ``doc_id`` and full ``text``, ignoring other columns.

    Returns ``key``, ``n_tokens`` (words plus the end token), ``n_known`` (tokens seen in training)
    and ``log10_probability``. A null or empty text contains only the end token.
    ``max_frequent_words`` affects only shuffle volume, not the results.
    """
    short_words = model.counts.where(F.octet_length("word") <= MAX_FREQUENT_WORD_BYTES)
    frequent_counts = (
        short_words.orderBy(F.desc("n")).limit(max_frequent_words).toArrow()
    )
    frequent_words = frequent_counts["word"].combine_chunks()
    log_counts = np.log10(frequent_counts["n"].to_numpy() + 1)

    def score_frequent(texts: pa.Array) -> dict:
        words, text_indices = split_lowercase_words(texts)
        word_ids = pc.index_in(words, frequent_words).fill_null(-1).to_numpy()
        is_rare, n_texts = word_ids < 0, len(texts)
        rare_offsets = sizes_to_offsets(
            np.bincount(text_indices[is_rare], minlength=n_texts)
        )
        return {
            "n_words": np.bincount(text_indices, minlength=n_texts),
            "frequent_logs": np.bincount(
                text_indices[~is_rare], log_counts[word_ids[~is_rare]], n_texts
            ),
            "rare": pa.ListArray.from_arrays(rare_offsets, words.filter(is_rare)),
        }

    keyed = docs.select(document_key().alias("key"), "text")
    schema = "n_words long, frequent_logs double, rare array<string>"
    partial_scores = with_computed_columns(
        keyed, sanitised_text(), score_frequent, schema
    ).drop("text")
    partial_scores = materialise(partial_scores.distinct(), "word-scores")
    rare_stats = partial_scores.select("key", F.explode("rare").alias("word")).join(
        model.counts, "word"
    )
    rare_stats = rare_stats.groupBy("key").agg(
        F.count("*").alias("rare_known"),
        F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"),
    )
    n_tokens = F.col("n_words") + 1
    n_known = (
        F.col("n_words") - F.size("rare") + F.col("rare_known") + int(model.ends > 0)
    )
    log_numerator = (
        F.col("frequent_logs") + F.col("rare_logs") + math.log10(model.ends + 1)
    )
    log_denominator = n_tokens * math.log10(model.tokens + model.distinct + 1)
    return (
        partial_scores.join(rare_stats, "key", "left")
        .fillna(0, ["rare_known", "rare_logs"])
        .select(
            "key",
            n_tokens.alias("n_tokens"),
            n_known.alias("n_known"),
            (log_numerator - log_denominator).alias("log10_probability"),
        )
    )

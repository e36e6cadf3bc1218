"""Quality filtering based on repetition counts and divergence from per-language references.

Each text is represented by two histograms: character classes and common words. Prose has a small
Jensen-Shannon distance to its language's reference on both; navigation menus, all-caps text, symbol
noise and keyword lists do not. The reference distributions are fitted on the corpus itself.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from penstock.llm.texts import (
    slice_by_bytes,
    gathered,
    limit_arrow_batch_size,
    split_lowercase_words,
    sanitised_text,
    with_computed_columns,
)
from penstock.sources.tables import materialise

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
CHARACTER_CLASSES = ("letter", "capital", "digit", "space", "punctuation", "symbol")

# Character class shares are quantised to 1 / SHARE_STEPS before their median is computed.
SHARE_STEPS = 800
# Total weight split across the words of each text, so long and short texts contribute equally.
TEXT_WEIGHT = 1 << 20
TOP_WORD_BUCKETS = 256
# Number of references compared at a time, which bounds the memory used by the distance matrices.
REFERENCE_BATCH_SIZE = 32

VERDICT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, reference_lang string, char_distance double,
    word_distance double
"""


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Distances range from 0 (identical) to 1 (disjoint).

    ``max_distance`` bounds the L2 norm of the character and word distances, so prose may contain a
    few long numbers or use unusual words, but cannot deviate much on both.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_distance: float = 0.27
    # Below these lengths a histogram is unreliable, so the corresponding check is skipped.
    min_chars_to_compare: int = 200
    min_words_to_compare: int = 50


def js_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance from each row of ``counts`` to a reference histogram."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    def normalise(histogram: np.ndarray) -> np.ndarray:
        total = histogram.sum(axis=-1, keepdims=True)
        return histogram / np.where(total > 0, total, 1)

    p, q = normalise(counts), normalise(reference)
    return np.sqrt((entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2).clip(0, 1))


def _bias_corrected_divergence(
    distance: np.ndarray, sample_size: np.ndarray, n_bins, min_size: int
) -> np.ndarray:
    """Return the squared distance minus its sampling bias, or 0 for samples below ``min_size``."""
    sampling_bias = (n_bins - 1) / (8 * math.log(2) * np.maximum(sample_size, 1))
    return np.maximum(distance**2 - sampling_bias, 0) * (sample_size >= min_size)


def _character_class(character: str) -> str:
    category = unicodedata.category(character)
    if character.isspace():
        return "space"
    if category in ("Lu", "Lt"):
        return "capital"
    if character in SYMBOLS.decode():
        return "symbol"
    classes = {"L": "letter", "M": "letter", "N": "digit", "P": "punctuation"}
    return classes.get(category[0], "symbol")


def character_histograms(texts: pa.Array) -> np.ndarray:
    """Count the code points in each of ``CHARACTER_CLASSES`` for every text."""
    code_points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), "<u4")
    class_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    class_lookup[code_points] = 1
    for code_point in np.flatnonzero(class_lookup):
        class_lookup[code_point] = CHARACTER_CLASSES.index(
            _character_class(chr(code_point))
        )
    classes_by_text = np.split(
        class_lookup[code_points], np.cumsum(pc.utf8_length(texts).to_numpy())[:-1]
    )
    return np.array(
        [
            np.bincount(class_ids, minlength=len(CHARACTER_CLASSES))
            for class_ids in classes_by_text
        ]
    )


def base_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Count words, word code points, symbols, duplicate lines and words in repeated trigrams."""
    words = text.split()
    word_chars = len(text.translate(None, WHITE_SPACE).decode())
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    starts = (
        []
        if len(counts) == len(trigrams)
        else [i for i, t in enumerate(trigrams) if counts[t] > 1]
    )
    repeated_positions = {start + offset for start in starts for offset in range(3)}
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@dataclass(frozen=True)
class LanguageReference:
    """A language's reference distributions. The last ``word_shares`` bin covers all other words."""

    lang: str | None
    class_shares: np.ndarray
    words: list[str]
    word_shares: np.ndarray


def _count_text_features(
    texts: pa.Array,
) -> Iterator[tuple[str, pa.Array, np.ndarray, np.ndarray]]:
    """Yield feature counts for a batch as (kind, values, document frequencies, weights)."""
    words, text_indices = split_lowercase_words(texts)
    weights = -(-TEXT_WEIGHT // np.bincount(text_indices)[text_indices])
    yield "total", pa.array([""]), np.array([len(texts)]), np.array([weights.sum()])

    encoded = words.dictionary_encode()
    word_ids = encoded.indices.to_numpy().astype(np.int64)
    pair_keys = np.sort(word_ids * len(texts) + text_indices)
    deduped_word_ids = pair_keys[np.diff(pair_keys, prepend=-1) > 0] // len(texts)
    word_weights = np.bincount(word_ids, weights).astype(np.int64)
    yield "word", encoded.dictionary, np.bincount(deduped_word_ids), word_weights

    class_counts = character_histograms(texts)
    quantised_shares = np.rint(
        SHARE_STEPS * class_counts / class_counts.sum(axis=1, keepdims=True)
    ).astype(np.int64)
    for name, column in zip(CHARACTER_CLASSES, quantised_shares.T):
        values, counts = np.unique(column, return_counts=True)
        yield name, pa.array(values).cast(pa.string()), counts, counts


def _count_corpus_features(docs: DataFrame) -> DataFrame:
    """Count the features of all non-empty texts by language, pre-aggregating within each task."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["lang", "kind", "value", "texts", "weight"]
        for batch in map(pa.concat_batches, gathered(batches)):
            langs = batch["lang"].dictionary_encode("encode")
            for lang_index, lang in enumerate(langs.dictionary):
                texts = batch["text"].filter(pc.equal(langs.indices, lang_index))
                for row_slice in slice_by_bytes(texts):
                    for kind, values, *counts in _count_text_features(texts[row_slice]):
                        labels = [
                            pa.repeat(label, len(values)) for label in (lang, kind)
                        ]
                        yield pa.record_batch([*labels, values, *counts], names)

    texts = docs.select(F.col("lang").cast("string"), sanitised_text().alias("text"))
    schema = "lang string, kind string, value string, texts long, weight long"
    partial_counts = (
        limit_arrow_batch_size(texts)
        .where(F.col("text") != "")
        .mapInArrow(count_features, schema)
    )
    totals = [F.sum(name).alias(name) for name in ("texts", "weight")]
    return partial_counts.groupBy("lang", "kind", "value").agg(*totals)


def _prune_to_top_words(feature_counts: DataFrame, top_k: int) -> DataFrame:
    """Drop words that cannot be in a language's top k by document frequency; keep other features.

    Each task emits only its local top k, which is ranked again within a fixed number of buckets.
    No single task receives a language's whole vocabulary or the candidates from every task.
    """
    bucket = F.when(
        F.col("kind") == "word",
        (F.spark_partition_id() % TOP_WORD_BUCKETS).cast("string"),
    )
    bucketed = feature_counts.withColumn("heat", F.coalesce(bucket, "value"))
    rank_window = Window.partitionBy("lang", "kind", "heat").orderBy(
        F.desc("texts"), "value"
    )
    ranked = bucketed.withColumn("place", F.row_number().over(rank_window))
    return ranked.where(F.col("place") <= top_k).select(feature_counts.columns)


def _median_class_shares(feature_counts: DataFrame) -> DataFrame:
    window = Window.partitionBy("lang", "kind")
    quantised_share = F.col("value").try_cast("int")
    is_upper = 2 * F.sum("texts").over(window.orderBy(quantised_share)) >= F.sum(
        "texts"
    ).over(window)
    shares = feature_counts.where(F.col("kind").isin(*CHARACTER_CLASSES)).withColumn(
        "is_upper", is_upper
    )
    return (
        shares.where("is_upper")
        .groupBy("lang", "kind")
        .agg(F.min(quantised_share) / SHARE_STEPS)
    )


def fit_references(
    docs: DataFrame, n_common_words: int = 32, min_texts: int = 10
) -> list[LanguageReference]:
    """Fit one reference per ``lang`` from ``text``, ordered by descending document count.

    References are robust to low-quality documents: class shares are medians across texts, and
    common words are selected by document frequency. A group needs a language label and at least
    ``min_texts`` texts, so a few outliers cannot pass by matching their own reference. The largest
    group always gets one. See ``assess_quality`` for how the other groups are evaluated.
    """
    feature_counts = materialise(
        _prune_to_top_words(_count_corpus_features(docs), n_common_words),
        "quality-tallies",
    )
    groups = feature_counts.where(F.col("kind") == "total")
    size_order = [F.desc("texts"), "lang"]
    eligible_groups = groups.where(
        F.col("lang").isNotNull() & (F.col("texts") >= min_texts)
    )
    groups = eligible_groups.union(groups.orderBy(*size_order).limit(1)).distinct()
    selected_groups = groups.orderBy(*size_order).collect()
    langs = groups.select(F.col("lang").alias("chosen"))
    feature_counts = feature_counts.join(
        langs, F.col("lang").eqNullSafe(F.col("chosen")), "semi"
    )
    medians = {
        (lang, kind): share
        for lang, kind, share in _median_class_shares(feature_counts).collect()
    }
    ranked_words = F.sort_array(
        F.array_agg(F.struct(-F.col("texts"), "value", "weight"))
    )
    candidates = feature_counts.where(F.col("kind") == "word").groupBy("lang")
    top_words = dict(candidates.agg(F.slice(ranked_words, 1, n_common_words)).collect())

    references = []
    for group in selected_groups:
        class_shares = np.array(
            [medians[group.lang, name] for name in CHARACTER_CLASSES]
        )
        word_weights = {
            word.value: word.weight for word in top_words.get(group.lang, ())
        }
        counts = np.array(
            [*word_weights.values(), group.weight - sum(word_weights.values())]
        )
        word_shares = counts / max(group.weight, 1)
        references.append(
            LanguageReference(group.lang, class_shares, list(word_weights), word_shares)
        )
    return references


def _word_distances(
    words: pa.Array,
    text_indices: np.ndarray,
    n_words: np.ndarray,
    references: list[LanguageReference],
) -> np.ndarray:
    """Return the common-word histogram distances as a matrix of shape (texts, references)."""
    common_words = pa.array([word for r in references for word in r.words], pa.string())
    is_common = pc.is_in(words, common_words)
    words = words.filter(is_common)
    text_indices = text_indices[is_common.to_numpy(zero_copy_only=False)]
    distances = []
    for reference in references:
        n_bins = len(reference.word_shares)
        bin_indices = pc.index_in(
            words, pa.array(reference.words, pa.string())
        ).fill_null(n_bins - 1)
        flat_counts = np.bincount(
            text_indices * n_bins + bin_indices.to_numpy(),
            minlength=len(n_words) * n_bins,
        )
        counts = flat_counts.reshape(-1, n_bins)
        counts[:, -1] = n_words - counts[:, :-1].sum(axis=1)
        distances.append(js_distance(counts, reference.word_shares))
    return np.column_stack(distances)


def _divergence(
    texts: pa.Array,
    use_word_distance: np.ndarray,
    references: list[LanguageReference],
    rules: QualityRules,
) -> dict:
    """Find each text's nearest reference, preferring those within the distance threshold.

    Common words are compared only for texts where ``use_word_distance`` is true.
    """
    if not references:
        null_columns = dict.fromkeys(
            ("reference_lang", "char_distance", "word_distance")
        )
        return {"kept": True} | {name: [None] * len(texts) for name in null_columns}
    class_counts, (words, text_indices) = character_histograms(
        texts
    ), split_lowercase_words(texts)
    n_chars = class_counts.sum(axis=1, keepdims=True)
    n_words = np.bincount(text_indices, minlength=len(texts))
    best = None
    for start in range(0, len(references), REFERENCE_BATCH_SIZE):
        reference_batch = references[start : start + REFERENCE_BATCH_SIZE]
        char_dist = np.column_stack(
            [js_distance(class_counts, r.class_shares) for r in reference_batch]
        )
        word_dist = (
            _word_distances(words, text_indices, n_words, reference_batch)
            * use_word_distance[:, None]
        )
        word_bins = np.array(
            [len(reference.word_shares) for reference in reference_batch]
        )
        char_divergence = _bias_corrected_divergence(
            char_dist, n_chars, len(CHARACTER_CLASSES), rules.min_chars_to_compare
        )
        word_divergence = _bias_corrected_divergence(
            word_dist, n_words[:, None], word_bins, rules.min_words_to_compare
        )
        is_outlier = char_divergence + word_divergence > rules.max_distance**2
        langs = np.broadcast_to(
            np.array([r.lang for r in reference_batch], object), char_dist.shape
        )
        if best:
            is_outlier, langs, char_dist, word_dist = map(
                np.hstack, zip(best, (is_outlier, langs, char_dist, word_dist))
            )
        nearest = np.lexsort((char_dist + word_dist, is_outlier))[:, :1]
        best = [
            np.take_along_axis(matrix, nearest, 1)
            for matrix in (is_outlier, langs, char_dist, word_dist)
        ]
    (is_outlier, langs, char_dist, word_dist), is_blank = (
        map(np.ravel, best),
        n_words == 0,
    )
    return {
        "kept": ~is_outlier,
        "reference_lang": np.where(is_blank, None, langs),
        "char_distance": np.ma.array(char_dist, mask=is_blank),
        "word_distance": np.ma.array(word_dist, mask=is_blank | ~use_word_distance),
    }


def assess_quality(
    docs: DataFrame,
    references: list[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Evaluate each full ``text`` and add or replace the columns in ``VERDICT_SCHEMA``.

    ``base_failed`` flags texts that are too short or too repetitive. Any other text is ``kept`` if
    its histograms match any reference, regardless of its own label, or if there are no references.
    If its ``lang`` has no reference, that language's common words are unknown, so only character
    classes are checked and ``word_distance`` is null. A text without a ``lang`` is checked on both
    histograms. A null or blank text has zero counts and null distances, and fails as too short.
    Duplicate rows are preserved.
    """
    known_langs = {None, *(reference.lang for reference in references)}

    def assess_batch(batch: pa.StructArray) -> dict:
        texts = batch.field("text")
        use_word_distance = np.array(
            [lang in known_langs for lang in batch.field("lang").to_pylist()]
        )
        counts = np.array(
            [base_counts(text) for text in texts.cast(pa.binary()).to_pylist()]
        )
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        metrics = dict(zip(names, counts.T))
        n_words = metrics["n_words"]
        is_repetitive = (
            100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
        )
        base_failed = (n_words < rules.min_words) | is_repetitive
        metrics |= _divergence(texts, use_word_distance, references, rules)
        return metrics | {
            "base_failed": base_failed,
            "kept": metrics["kept"] & ~base_failed,
        }

    lang_col = F.col("lang") if "lang" in docs.columns else F.lit(None)
    input_col = F.struct(
        sanitised_text().alias("text"), lang_col.cast("string").alias("lang")
    )
    return with_computed_columns(docs, input_col, assess_batch, VERDICT_SCHEMA)

"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily split into the longest phrases that occur in a language's reference text. A
closer language match yields fewer, longer phrases. A suffix automaton built from the reference
finds these phrases with one table lookup per byte.
"""

from __future__ import annotations

import heapq
import math
import string
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from penstock.llm.texts import (
    slice_by_bytes,
    limit_arrow_batch_size,
    sanitised_text,
    with_computed_columns,
)

UNDETERMINED = "und"

# Texts are split into fixed-size lanes for vectorised parsing. Each lane starts a new phrase.
LANE_BYTES = 256
PADDING = b"\0"
PASSAGE_BYTES = 256

_NOT_LETTERS = bytes(byte for byte in range(128) if not chr(byte).isalpha())
_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _NOT_LETTERS,
    string.ascii_lowercase.encode() + b" " * len(_NOT_LETTERS),
)


def normalise(text: bytes) -> bytes:
    """Lowercase A-Z, collapse runs of ASCII non-letters to a space, and space-pad both ends."""
    return b" ".join([b"", *text.translate(_NORMALISATION_TABLE).split(), b""])


def _build_suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Build the suffix automaton of ``text`` and return the transitions of each state."""
    transitions: list[dict[int, int]] = [{}]
    suffix_link, length, last = [-1], [0], 0
    for byte in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        length.append(length[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = transitions[state][byte]
        if length[target] == length[state] + 1:
            suffix_link[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_link.append(suffix_link[target])
        length.append(length[state] + 1)
        while state >= 0 and transitions[state].get(byte) == target:
            transitions[state][byte] = clone
            state = suffix_link[state]
        suffix_link[target] = suffix_link[last] = clone
    return transitions


class CrossParser:
    """Counts the phrases of a greedy longest-match parse against one reference text."""

    def __init__(self, reference: bytes) -> None:
        # A phrase is encoded as an offset into the reference or as one of 256 literal bytes.
        self.bits_per_phrase = math.log2(len(reference) + 256)
        alphabet = sorted(set(reference))
        # Column 0 is for padding and column 1 for bytes that are not in the reference.
        byte_to_column = {0: 0} | {
            byte: index for index, byte in enumerate(alphabet, start=2)
        }
        self._columns = bytes(byte_to_column.get(byte, 1) for byte in range(256))
        self._width = width = len(alphabet) + 2

        # Row c < width is the state "a new phrase just started with the byte of column c".
        states = _build_suffix_automaton(reference)
        rows = [{}, {}, *(states[states[0][byte]] for byte in alphabet), *states]
        self._rows = len(rows)
        table_entries = [
            (row * width + byte_to_column[byte], (target + width) * width)
            for row, transitions in enumerate(rows)
            for byte, target in transitions.items()
        ]
        self._cells, self._targets = np.array(table_entries, np.int32).reshape(-1, 2).T

    def count_phrases(self, lanes: bytes) -> np.ndarray:
        """Count phrases per lane. ``lanes`` is interleaved: byte 0 of each lane, then byte 1, etc.

        The dense transition table is built per call, so only one language's is in memory at a time.
        """
        width = self._width
        table = np.tile(np.arange(width, dtype=np.int32) * width, self._rows)
        table[self._cells] = self._targets
        columns = np.frombuffer(lanes.translate(self._columns), np.uint8).reshape(
            LANE_BYTES, -1
        )
        state = np.zeros(columns.shape[1], np.int32)
        is_phrase_start = np.empty(columns.shape, bool)
        for step, column in enumerate(columns):
            state = table.take(state + column)
            np.less(state, width * width, out=is_phrase_start[step])
        return (is_phrase_start & (columns != 0)).sum(axis=0, dtype=np.int16)


class LanguageModel:
    """Language classifier with one cross-parser per language."""

    def __init__(self, references: Mapping[str, bytes]) -> None:
        self.languages = sorted(references)
        self._parsers = [
            CrossParser(normalise(references[lang])) for lang in self.languages
        ]

    def bits_per_byte(self, texts: list[bytes]) -> np.ndarray:
        """Estimate the cross entropy of each text (rows) under each language (columns)."""
        normalised = [normalise(text) for text in texts]
        sizes = np.array([len(text) for text in normalised])
        padded = b"".join(
            text + PADDING * (-len(text) % LANE_BYTES) for text in normalised
        )
        lanes = np.frombuffer(padded, np.uint8).reshape(-1, LANE_BYTES).T.tobytes()
        text_indices = np.repeat(np.arange(len(texts)), -(-sizes // LANE_BYTES))
        bits = [
            np.bincount(text_indices, parser.count_phrases(lanes))
            * parser.bits_per_phrase
            for parser in self._parsers
        ]
        return np.column_stack(bits) / sizes[:, None]

    def predict(self, texts: pa.Array) -> dict:
        """Return the predicted language and score for each text. Texts must be non-null."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        raw_texts = texts.cast(pa.binary()).to_pylist()
        has_letter = np.array(
            [any(map(str.isalpha, text.decode())) for text in raw_texts]
        )
        entropy = self.bits_per_byte(raw_texts)
        # Pad with the uncompressed cost (8 bits per byte) so even a single language has a baseline.
        ranked = np.sort(np.pad(entropy, ((0, 0), (0, 2)), constant_values=8), axis=1)
        best_lang = np.array(self.languages, object)[entropy.argmin(axis=1)]
        return {
            "lang_pred": np.where(has_letter, best_lang, UNDETERMINED),
            "score": np.where(has_letter, 1 - ranked[:, 0] / ranked[:, 1], 0.0),
        }


def _sample_passages(labelled: DataFrame, sample_size: int) -> DataFrame:
    """Sample the distinct passages with the lowest hashes for each language.

    The sample is unaffected by duplicate rows or partitioning.
    """

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples: dict[str, set[bytes]] = defaultdict(set)
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"]):
                for lang, text in zip(*batch[chunk].to_pydict().values()):
                    starts = range(0, len(text), PASSAGE_BYTES)
                    samples[lang].update(
                        text[start : start + PASSAGE_BYTES] for start in starts
                    )
                for lang, passages in samples.items():
                    samples[lang] = set(
                        heapq.nsmallest(sample_size, passages, key=xxh64_digest)
                    )
        for lang, passages in samples.items():
            rows = [
                {"lang": lang, "order": xxh64_digest(p), "passage": p} for p in passages
            ]
            yield pa.RecordBatch.from_pylist(rows)

    texts = labelled.select(
        F.col("lang").cast("string"), sanitised_text().cast("binary").alias("text")
    )
    valid = limit_arrow_batch_size(texts).where(
        F.col("lang").isNotNull() & (F.length("text") > 0)
    )
    candidates = valid.mapInArrow(
        sample_partition, "lang string, order binary, passage binary"
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("order", "passage"))
    return (
        candidates.distinct()
        .withColumn("place", rank)
        .where(F.col("place") <= sample_size)
    )


def fit_languages(labelled: DataFrame, reference_bytes: int = 32_768) -> LanguageModel:
    """Fit a language classifier on the rows that have both ``text`` and ``lang``.

    ``reference_bytes`` limits the sample size per language. Passages are sampled from all parts of
    all texts, and only the sample is collected to the driver.
    """
    references: dict[str, bytes] = defaultdict(bytes)
    for row in sorted(
        _sample_passages(labelled, -(-reference_bytes // PASSAGE_BYTES)).collect()
    ):
        references[row.lang] += row.passage + b" "
    return LanguageModel(references)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` columns, computed from the full ``text``.

    The prediction is the language with the lowest cost: its phrase count weighted by the log of its
    reference size. Ties are broken by language name. The score, from 0 to 1, is the relative cost
    margin over the runner-up. Null texts and texts without letters get ``und`` with score 0, as do
    all texts if the model has no languages. Duplicate rows are preserved.
    """
    return with_computed_columns(
        docs, sanitised_text(), model.predict, "lang_pred string, score double"
    )

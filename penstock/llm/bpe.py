"""Byte-pair encoding and decoding with the vocabulary of a ``tokenizer.json`` file.

Each task reads a few megabytes of text at a time, splits it into chunks and words, and applies BPE
merges once per distinct word (``merges.py``). Intermediate token ids are packed into binary values
so Arrow can gather and concatenate them natively. No shuffle is required.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from penstock.llm.merges import MergeTable
from penstock.llm.texts import (
    SLICE_BYTES,
    sizes_to_offsets,
    slice_by_size,
    sanitised_text,
    with_computed_columns,
)

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Preprocessing stages and split pattern of tokenizers that mark word ends and drop whitespace.
WORD_END_STAGES = ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]
WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# This byte never occurs in UTF-8, so it distinguishes a special token from an identical word.
SPECIAL_MARK = b"\xff"


def _byte_symbols() -> list[str]:
    """Map each byte to a character: itself if printable, otherwise one from U+0100 upwards."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


def _marks_word_ends(spec: dict) -> bool:
    """Return whether a tokenizer uses end-of-word markers. Raise ``ValueError`` if unsupported."""
    normalizer = spec["normalizer"] or {"normalizers": []}
    pre_tokenizer = spec["pre_tokenizer"] or {}
    pre_tokenizers = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    stages = [
        stage.get("type")
        for stage in normalizer.get("normalizers", [normalizer]) + pre_tokenizers
    ]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    if spec["model"]["type"] == "BPE" and not any(
        map(spec["model"].get, unsupported_options)
    ):
        if stages == WORD_END_STAGES and pre_tokenizers[0]["pattern"] == {
            "Regex": WORD_END_PATTERN
        }:
            return True
        if (
            stages == ["ByteLevel"]
            and pre_tokenizer["use_regex"]
            and not pre_tokenizer["add_prefix_space"]
        ):
            return False
    raise ValueError(
        "Only byte-level BPE files, with or without word ends, are supported"
    )


def _pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer((offsets * ids.itemsize).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(values: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Unpack non-null binary values into a flat numeric array and each value's offset in it."""
    sizes = pc.binary_length(values).to_numpy() // np.dtype(dtype).itemsize
    single_list = pa.ListArray.from_arrays([0, len(values)], values.cast(pa.binary()))
    return np.frombuffer(
        pc.binary_join(single_list, b"")[0].as_py(), dtype
    ), sizes_to_offsets(sizes)


def _concat_by_list(
    lists: pa.ListArray, values: pa.Array, separator: bytes = b""
) -> pa.Array:
    """Concatenate binary values per list. ``values`` must align with the flattened ``lists``."""
    offsets = sizes_to_offsets(lists.value_lengths().to_numpy())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, values), separator)


def _map_distinct(
    transform: Callable[[pa.Array], pa.Array], values: pa.Array
) -> pa.Array:
    dict_encoded = values.dictionary_encode()
    return transform(dict_encoded.dictionary).take(dict_encoded.indices)


class Vocabulary:
    """The tokens and merges of a byte-level BPE file, with or without end-of-word markers.

    The file is read on the driver and the vocabulary is serialised to the executors. The
    default is ``word_bpe_49k.json`` in the directory set by ``TOKENIZER_DIR``.
    """

    def __init__(self, path: str | Path | None = None) -> None:
        tokenizer_path = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        spec = json.loads(tokenizer_path.read_bytes())
        self._marks_word_ends = _marks_word_ends(spec)
        self._restores_bytes = spec["decoder"] is not None
        tokenizer = Tokenizer.from_file(str(tokenizer_path))
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer

        vocab = spec["model"]["vocab"]
        suffix = spec["model"]["end_of_word_suffix"] or ""
        merge_pairs = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        self._merges = MergeTable(
            {(vocab[a], vocab[b]): vocab[a + b] for a, b in merge_pairs}
        )
        symbols = _byte_symbols()
        self._byte_of = {symbol: byte for byte, symbol in enumerate(symbols)}
        self._inner_ids = np.array([vocab[symbol] for symbol in symbols], np.int32)
        self._final_ids = np.array(
            [vocab[symbol + suffix] for symbol in symbols], np.int32
        )

        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self.size = max([*vocab.values(), *special_tokens.values()]) + 1
        self.id_type = np.uint16 if self.size <= 1 << 16 else np.int32
        alternatives = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._special_pattern = re.compile(f"({alternatives or '(?!)'})")
        self._special_words = pa.array(
            [SPECIAL_MARK + s.encode() for s in special_tokens], pa.binary()
        )
        packed_ids = [
            self.id_type(token_id).tobytes() for token_id in special_tokens.values()
        ]
        self._special_ids = pa.array(packed_ids, pa.binary())
        reserved_chars = {"'", *(token[0] for token in special_tokens)}
        self._letters = "".join(
            sorted(set(filter(str.isalpha, map(chr, range(256)))) - reserved_chars)
        )
        self._marks = "".join(sorted(set(string.punctuation) - reserved_chars))

        id_to_bytes = {
            token_id: self._spell(token) for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_tokens.items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(n, b"") for n in range(self.size)], pa.binary()
        )

    def encode_packed(self, texts: pa.Array) -> pa.Array:
        """Encode each non-null text as a binary value of packed ``id_type`` ids; see ``unpack``."""
        # Chunks end only at word boundaries, so each can be encoded independently.
        if self._marks_word_ends:
            chunks = pc.ascii_split_whitespace(texts)
        else:
            split_texts = [
                re.split("(?= [A-Za-z])", text) for text in texts.to_pylist()
            ]
            chunks = pa.array(split_texts, pa.list_(pa.string()))
        return _concat_by_list(
            chunks, _map_distinct(self._encode_chunks, chunks.flatten())
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each non-null text as a list of token ids."""
        ids, offsets = unpack(self.encode_packed(texts), self.id_type)
        return pa.ListArray.from_arrays(offsets, ids.astype(np.int32))

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of valid token ids to text.

        If the tokenizer file defines no decoder, the raw token strings are joined with spaces.
        """
        separator = b"" if self._restores_bytes else b" "
        texts = _concat_by_list(ids, self._spellings.take(ids.flatten()), separator)
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    def _spell(self, token: str) -> bytes:
        return (
            bytes(map(self._byte_of.get, token))
            if self._restores_bytes
            else token.encode()
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode chunks, splitting the common case (Latin-1 letters, then punctuation) in Arrow."""
        if not self._marks_word_ends:
            return self._encode_any_chunks(chunks)
        letters = pc.utf8_rtrim(chunks, self._marks)
        punctuation = pc.utf8_ltrim(chunks, self._letters)
        combined_length = pc.add(
            pc.binary_length(letters), pc.binary_length(punctuation)
        )
        needs_fallback = pc.not_equal(combined_length, pc.binary_length(chunks))
        parts = (
            pc.if_else(needs_fallback, "", part)
            for part in (pc.utf8_lower(letters), punctuation)
        )
        fast_path_ids = pc.binary_join_element_wise(
            *(self._encode_words(part) for part in parts), b""
        )
        fallback_ids = self._encode_any_chunks(chunks.filter(needs_fallback))
        return pc.replace_with_mask(fast_path_ids, needs_fallback, fallback_ids)

    def _encode_any_chunks(self, chunks: pa.Array) -> pa.Array:
        words = pa.array(map(self._words, chunks.to_pylist()), pa.list_(pa.binary()))
        return _concat_by_list(words, self._encode_words(words.flatten()))

    def _words(self, chunk: str) -> list[bytes]:
        """Normalise and split with the tokenizer, as letter classes vary by Unicode version."""
        words = []
        for index, segment in enumerate(self._special_pattern.split(chunk)):
            if index % 2:
                words.append(SPECIAL_MARK + segment.encode())
                continue
            normalized = (
                segment
                if self._normalizer is None
                else self._normalizer.normalize_str(segment)
            )
            for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized):
                words.append(bytes(map(self._byte_of.get, word)))
        return words

    def _encode_words(self, words: pa.Array) -> pa.Array:
        return _map_distinct(self._encode_distinct_words, words.cast(pa.binary()))

    def _encode_distinct_words(self, words: pa.Array) -> pa.Array:
        word_bytes, offsets = unpack(words, np.uint8)
        symbol_ids = self._inner_ids[word_bytes]
        last_byte_indices = offsets[1:][np.diff(offsets) > 0] - 1
        symbol_ids[last_byte_indices] = self._final_ids[word_bytes[last_byte_indices]]
        special_ids = self._special_ids.take(pc.index_in(words, self._special_words))
        ids, offsets = self._merges.apply(symbol_ids, offsets)
        return pc.coalesce(special_ids, _pack_ids(ids.astype(self.id_type), offsets))


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full ``text`` into an ``ids`` column, replacing it if it already exists.

    Null or empty text yields an empty array. No special tokens are added, but any that appear in
    the text are mapped to their ids. Every row is encoded independently, including duplicates.
    """
    return with_computed_columns(
        docs_df,
        sanitised_text(),
        lambda texts: {"ids": vocabulary.encode(texts)},
        "ids array<int>",
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, keeping special tokens.

    A null array yields an empty string. Null and out-of-vocabulary ids are skipped.
    """

    @F.arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for row_slice in slice_by_size(
                ids.value_lengths().to_numpy(), SLICE_BYTES // 4
            ):
                yield pa.array(vocabulary.decode(ids[row_slice]), pa.string())

    valid_ids = F.filter(
        "ids", lambda token_id: token_id.between(0, vocabulary.size - 1)
    )
    return encoded_df.withColumn(
        "decoded", decode_ids(F.coalesce(valid_ids, F.array()).cast("array<int>"))
    )


def round_trip(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``ids`` and ``decoded`` like ``decode(encode(docs_df))``, in a single Python pass."""

    def encode_and_decode(texts: pa.Array) -> dict:
        ids = vocabulary.encode(texts)
        return {"ids": ids, "decoded": vocabulary.decode(ids)}

    return with_computed_columns(
        docs_df, sanitised_text(), encode_and_decode, "ids array<int>, decoded string"
    )

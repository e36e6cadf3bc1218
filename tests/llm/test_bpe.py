"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import hashlib
import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from penstock.llm import bpe, queries
from penstock.llm.merges import SHORT_WORD_PARTS, MergeTable
from penstock.sources.tables import create_literal_table
from tests.compare import assert_rows, fetch_sql_rows
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS


def get_tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


def expected(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(get_tokenizer_path(bpe.DEFAULT_VOCABULARY)))


@pytest.fixture(scope="module", params=[bpe.DEFAULT_VOCABULARY, "byte_bpe_50k.json"])
def assert_agrees(request):
    path = get_tokenizer_path(request.param)
    vocabulary = bpe.Vocabulary(path)
    tokenizer = Tokenizer.from_file(str(path))

    def assert_matches_reference(texts):
        ids = vocabulary.encode(pa.array(texts, pa.string()))
        actual = list(zip(ids.to_pylist(), vocabulary.decode(ids)))
        assert actual == [expected(tokenizer, text) for text in texts]

    return assert_matches_reference


def test_matches_reference_on_edge_cases_and_short_word_boundary(assert_agrees):
    lengths = range(SHORT_WORD_PARTS - 2, SHORT_WORD_PARTS + 3)
    assert_agrees(
        [*EDGE_CASE_TEXTS[1:], *(("theretoing" * 9)[:length] for length in lengths)]
    )


def test_matches_reference_on_low_code_points_in_every_word_position(assert_agrees):
    assert_agrees(
        [f"{c}Ab a{c}B aB{c} a.{c} a{c}! {c}{c}" for c in map(chr, range(0x250))]
    )


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text() | st.text("aAs't <|>endofx\n1.é"), min_size=1))
def test_matches_reference_on_arbitrary_text(assert_agrees, texts):
    assert_agrees(texts)


def test_byte_level_round_trip_is_lossless():
    vocabulary = bpe.Vocabulary(get_tokenizer_path("byte_bpe_50k.json"))
    assert (
        vocabulary.decode(vocabulary.encode(pa.array(EDGE_CASE_TEXTS[1:])))
        == EDGE_CASE_TEXTS[1:]
    )


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    merges = MergeTable({(2, 3): 4, (1, 2): 5, (1, 1): 6, (1, 4): 7})
    ids, offsets = merges.apply(
        np.array([1, 2, 3, 1, 1, 1], np.int32), np.array([0, 3, 3, 6])
    )
    assert (ids.tolist(), offsets.tolist()) == ([7, 6, 1], [0, 1, 1, 3])


def test_rejects_unsupported_tokenizer_file(tmp_path):
    spec = {
        "normalizer": None,
        "pre_tokenizer": {"type": "Whitespace"},
        "model": {"type": "BPE"},
    }
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="Only byte-level"):
        bpe.Vocabulary(tmp_path / "other.json")


def test_round_trip_handles_edge_cases_and_empty_input(
    odd_docs, no_docs, vocabulary, library
):
    expected_rows = [
        (doc_id, *expected(library, text)) for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    decoded_df = bpe.decode(bpe.encode(odd_docs, vocabulary), vocabulary)
    for result in (decoded_df, bpe.round_trip(odd_docs, vocabulary)):
        assert_rows(result.select("doc_id", "ids", "decoded"), expected_rows)
    assert bpe.round_trip(no_docs, vocabulary).isEmpty()


def test_decode_skips_invalid_token_ids(spark, vocabulary):
    df = create_literal_table(
        spark, "ids array<long>", [(None,), ([None, -1, 256, 2**40],)]
    )
    assert_rows(bpe.decode(df, vocabulary).select("decoded"), [("",), ("!</w>",)])


def test_token_digests_match_reference(spark, small_dir, library):
    def compute_digests(text):
        ids, decoded = expected(library, text)
        hash_inputs = (" ".join(map(str, ids)), decoded)
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs
        )

    rows = fetch_sql_rows("SELECT doc_id, text FROM documents", small_dir)
    assert_rows(
        queries.token_digests(spark, small_dir),
        [(doc_id, *compute_digests(text)) for doc_id, text in rows],
    )

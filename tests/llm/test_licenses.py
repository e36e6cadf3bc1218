"""Test license scanning against a naive phrase search and on synthetic edited notices."""

import random
import re

import pytest

from penstock.llm import queries
from penstock.llm.license_templates import KEY_PHRASES, Template
from penstock.llm.licenses import find_license_spans, summarise_licenses
from tests.compare import assert_rows, collect_rows, fetch_sql_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents,
    generate_text,
    table,
    add_conflicting_columns,
)

BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
NOTICE_WORDS = [f"w{i}" for i in range(20)]


def expected_base_matches(doc_id, text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    phrases = {phrase.label: phrase.text.lower().split() for phrase in KEY_PHRASES}
    matches = [
        (i, label)
        for i in range(len(words))
        for label, phrase in phrases.items()
        if words[i : i + len(phrase)] == phrase
    ]
    positions = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    bounds = min(positions, default=None), max(positions, default=None)
    return doc_id, len(words), len(matches), *bounds, labels


def scan_licenses(docs_df):
    return summarise_licenses(docs_df, find_license_spans(docs_df))


def test_matches_key_phrases_in_edge_case_rows(spark, no_docs):
    rng = random.Random(0)
    words = "cc CC by all rights Reserved general public license é".split()
    texts = [
        "cc by cc by CC-BY",
        "All\nrights_reserved. all rights reservedé all\xa0rights reserved",
        "general public public license",
        f"{generate_text(5, 20_000)} cc by",
        *(" ".join(rng.choices(words, k=2000)) for _ in range(5)),
    ]
    rows = (
        EDGE_CASE_ROWS
        + [(n // 2 or None, text, None, None) for n, text in enumerate(texts)] * 2
    )
    result_df = scan_licenses(add_conflicting_columns(table(spark, rows)))
    assert_rows(
        result_df.select(*BASE_COLUMNS),
        [expected_base_matches(*row[:2]) for row in rows],
    )
    assert scan_licenses(no_docs).isEmpty()


def test_merges_nearby_alignment_diagonals_into_one_span(spark):
    edited_notices = [
        ["x", *NOTICE_WORDS, *NOTICE_WORDS],
        [*NOTICE_WORDS[:8], "three", "more", "words", *NOTICE_WORDS[8:]],
        [*NOTICE_WORDS[:5], *NOTICE_WORDS[7:12], "changed", *NOTICE_WORDS[13:]],
        [*NOTICE_WORDS[:10], *["far"] * 5, *NOTICE_WORDS[10:]],
        NOTICE_WORDS[:16],
        [
            word
            for i in range(0, 20, 4)
            for word in NOTICE_WORDS[i + 2 : i + 4] + NOTICE_WORDS[i : i + 2]
        ],
    ]
    docs_df = create_documents(spark, [" ".join(words) for words in edited_notices])
    spans_df = find_license_spans(docs_df, [Template("own", " ".join(NOTICE_WORDS))])
    assert_rows(
        spans_df.select("doc_id", "start_word", "end_word", "coverage"),
        [
            (0, 1, 21, 1.0),
            (0, 21, 41, 1.0),
            (1, 0, 23, 1.0),
            (2, 0, 18, 0.85),
            (3, 0, 25, 1.0),
        ],
    )


def test_detects_notice_with_long_insertion(spark):
    text = (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted (subject to the limitations in the disclaimer below) provided that the"
        " following conditions are met:"
    )
    assert_rows(
        scan_licenses(create_documents(spark, [text])).select("labels", "score"),
        [("bsd", 1.0)],
    )


def test_spans_are_robust_to_spurious_matches_and_repeated_notices(spark):
    modified_notice = [*NOTICE_WORDS[:8], "two", "others", *NOTICE_WORDS[10:]]
    edited_notices = [
        [*NOTICE_WORDS[15:17], *modified_notice],
        [*NOTICE_WORDS[:8], "x", *NOTICE_WORDS[16:18], "y", "z", *NOTICE_WORDS[8:]],
        [*NOTICE_WORDS[:17], *modified_notice],
        [*NOTICE_WORDS[:10], *["far"] * 20, *NOTICE_WORDS[10:]],
        [*NOTICE_WORDS[:10], *["far"] * 21, *NOTICE_WORDS[10:]],
        [*NOTICE_WORDS[10:], *NOTICE_WORDS[:10]],
    ]
    docs_df = create_documents(spark, [" ".join(words) for words in edited_notices])
    spans_df = find_license_spans(docs_df, [Template("own", " ".join(NOTICE_WORDS))])
    assert_rows(
        spans_df.select("doc_id", "start_word", "end_word", "coverage"),
        [
            (0, 2, 22, 0.9),
            (1, 0, 25, 1.0),
            (2, 0, 17, 0.85),
            (2, 17, 37, 0.9),
            (3, 0, 40, 1.0),
        ],
    )


def test_adds_notice_labels_and_preserves_key_phrase_labels(spark):
    texts = [
        "Licensed under CC BY-NC 4.0. Parts are under the MIT License.",
        "Redistribution and use in source or binary forms, with or without any modification, are"
        " permitted provided that the following conditions are met:",
        generate_text(1),
    ]
    assert_rows(
        scan_licenses(create_documents(spark, texts)).select(
            "doc_id", "base_labels", "labels", "score"
        ),
        [
            (0, "cc-by", "cc-by,cc-by-nc,mit", 1.0),
            (1, "", "bsd", 20 / 21),
            (2, "", "", 0.0),
        ],
    )


def test_rejects_template_shorter_than_one_ngram(no_docs):
    with pytest.raises(ValueError, match="at least 2 words"):
        find_license_spans(no_docs, [Template("short", "word")])


def test_corpus_scan_matches_reference_without_python_udfs(spark, medium_dir, capsys):
    result_df = queries.license_scan(spark, medium_dir)
    result_df.explain()
    assert not re.search("Python|Pandas|Arrow|RDD", capsys.readouterr().out)
    rows = fetch_sql_rows("SELECT doc_id, text FROM documents", medium_dir)
    assert set(collect_rows(result_df, *BASE_COLUMNS)) == {
        expected_base_matches(*row) for row in rows
    }

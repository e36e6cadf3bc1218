"""Test quality rules against a reference implementation and labelled documents."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from corpus_pipeline import keep_good_texts
from penstock.llm import queries
from penstock.llm.quality import (
    QualityRules,
    assess_quality,
    character_histograms,
    fit_references,
    js_distance,
)
from penstock.llm.texts import WORD
from tests.compare import assert_rows, collect_rows, fetch_sql_rows
from tests.llm.corpus import (
    LANGUAGES,
    EDGE_CASE_ROWS,
    create_documents,
    generate_text,
    table,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_base_metrics(text):
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeat_words = sum(
        any(trigram_counts[trigram] > 1 for trigram in trigrams[max(i - 2, 0) : i + 1])
        for i in range(len(words))
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        n_repeat_words,
        len(words) < 50 or 2 * n_repeat_words > len(words),
    )


@pytest.fixture(scope="module")
def references(spark):
    clean_rows = [
        (n, generate_text(n, lang=lang), lang, "s")
        for n in range(30)
        for lang in LANGUAGES
    ]
    # Synthetic low-quality rows, including one with a spurious language label.
    low_quality_rows = [(n, "BUY$$$ " * 5000, "aa", "s") for n in range(8)]
    low_quality_rows += [(0, "| " * 99, lang, "s") for lang in ["zz", *[None] * 12]]
    return fit_references(table(spark, clean_rows + low_quality_rows))


def test_js_distance_for_identical_disjoint_and_overlapping_distributions():
    distances = js_distance(np.array([[3, 0], [0, 7], [1, 1]]), np.array([1.0, 0.0]))
    assert distances == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


def test_classifies_characters_by_code_point():
    histograms = character_histograms(pa.array(["aÉ日 7,|🌊", ""]))
    assert histograms.tolist() == [[2, 1, 1, 1, 1, 2], [0] * 6]


def test_references_exclude_low_quality_documents(references):
    assert {r.lang: set(r.words[:6]) for r in references} == {
        lang: set(stopwords) for lang, (stopwords, _) in LANGUAGES.items()
    }
    assert all(reference.class_shares[-1] == 0 for reference in references)
    assert all(reference.word_shares[:6].sum() > 0.2 for reference in references)


def test_keeps_prose_regardless_of_label_and_drops_low_quality_text(spark, references):
    text = generate_text(99, 400)
    stopwords = LANGUAGES["aa"][0]
    keywords = [
        word for word in text.split() if word.lower().strip(".") not in stopwords
    ]
    low_quality_texts = [
        text.upper(),
        text.replace(" ", "### "),
        " ".join(keywords),
        " | ".join(keywords),
    ]
    docs_df = create_documents(
        spark,
        [text, generate_text(98, 50), generate_text(97, lang="bb"), *low_quality_texts],
    )
    results = assess_quality(docs_df, references).collect()
    assert not any(row.base_failed for row in results)
    assert [row.kept for row in results] == [True] * 3 + [False] * 4
    assert [row.reference_lang for row in results[:3]] == ["aa", "aa", "bb"]


def test_keeps_prose_in_low_resource_language(spark, tmp_path):
    rows = [(n, generate_text(n, 400), "aa", "s") for n in range(30)]
    rows += [(n, generate_text(n, 400, "bb"), "bb", "s") for n in range(30, 39)]
    # Synthetic low-quality rows: all-caps text with a spurious label, and unlabelled keywords.
    text = generate_text(99, 400)
    stopwords = LANGUAGES["aa"][0]
    keywords = " ".join(
        word for word in text.split() if word.lower().strip(".") not in stopwords
    )
    docs_df = table(
        spark, [*rows, (39, text.upper(), "zz", "s"), (40, keywords, None, "s")]
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    results = sorted(queries.quality_verdicts(spark, str(tmp_path)).collect())
    assert sum(row.kept for row in results[30:39]) == 9
    assert [row.doc_id for row in results if not row.kept] == [39, 40]
    assert [row.doc_id for row in results if row.word_distance is None] == list(
        range(30, 40)
    )
    assert_rows(keep_good_texts(spark, docs_df, str(tmp_path)), rows)


def test_fits_one_reference_per_language_for_many_languages(spark):
    def generate_language_text(language_id, seed):
        suffix = "".join(chr(ord("a") + int(digit)) for digit in f"{language_id:03}")
        return re.sub(r"\w+", rf"\g<0>{suffix}", generate_text(seed))

    docs_df = table(
        spark,
        [
            (n, generate_language_text(n // 10, n % 10), f"l{n // 10}", "s")
            for n in range(5200)
        ],
    )
    references = fit_references(docs_df)
    assert len(references) == 520
    assert (
        assess_quality(docs_df, references)
        .where("kept AND reference_lang = lang")
        .count()
        == 5200
    )


def test_short_texts_are_exempt_from_histogram_checks(spark, references):
    docs_df = create_documents(
        spark, ["ALL CAPITALS HERE", generate_text(1, 60).upper()]
    )
    result_df = assess_quality(docs_df, references, QualityRules(min_words=1))
    assert collect_rows(result_df, "doc_id", "kept") == [(0, True), (1, False)]


def test_base_rules_at_threshold_boundaries(spark):
    def build_text(n_unique, n_repeated):
        return " ".join([*map(str, range(n_unique)), *["x"] * n_repeated])

    docs_df = create_documents(
        spark,
        [build_text(49, 0), build_text(50, 0), build_text(25, 25), build_text(25, 26)],
    )
    results = assess_quality(docs_df, []).collect()
    assert [row.kept for row in results] == [False, True, True, False]


def test_handles_edge_case_rows(odd_docs, no_docs):
    result_df = assess_quality(odd_docs, fit_references(odd_docs))
    expected = [
        (doc_id, *expected_base_metrics(text or ""))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_rows(result_df.select("doc_id", *BASE_COLUMNS), expected)
    assert (
        collect_rows(result_df.where("n_words = 0"), "kept", "word_distance")
        == [(False, None)] * 3
    )
    assert assess_quality(no_docs, fit_references(no_docs)).isEmpty()


def test_quality_predictions_agree_with_labels(spark, medium_dir):
    labels = dict(fetch_sql_rows("SELECT doc_id, quality = 1 FROM labels", medium_dir))
    result_df = queries.quality_verdicts(spark, medium_dir).where("NOT base_failed")
    confusion_matrix = Counter(
        (labels.get(n), is_kept)
        for n, is_kept in collect_rows(result_df, "doc_id", "kept")
    )
    assert confusion_matrix[True, False] <= 0.01 * confusion_matrix[True, True]
    assert confusion_matrix[False, True] <= 0.1 * confusion_matrix[False, False]

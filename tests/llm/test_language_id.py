"""Test cross-parsing against a naive substring search, and accuracy on held-out documents."""

from hypothesis import given, settings
from hypothesis import strategies as st

from penstock.llm import queries
from penstock.llm.language_id import (
    LANE_BYTES,
    CrossParser,
    fit_languages,
    identify_language,
)
from tests.compare import collect_rows, fetch_sql_rows
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents, generate_text, table

LABELLED_ROWS = [
    (n, generate_text(n, lang=lang), lang, "s")
    for n in range(20)
    for lang in ("aa", "bb")
]


def greedy_phrases(text, reference):
    phrase_count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        phrase_count, start = phrase_count + 1, end
    return phrase_count


@settings(deadline=None)
@given(st.text("abc ", min_size=1, max_size=80), st.text("abcd ", max_size=LANE_BYTES))
def test_phrase_count_matches_greedy_longest_match(reference, text):
    lane = text.encode().ljust(LANE_BYTES, b"\0")
    assert CrossParser(reference.encode()).count_phrases(lane) == [
        greedy_phrases(text, reference)
    ]


def test_accuracy_on_held_out_documents(spark, medium_dir):
    labels = dict(fetch_sql_rows("SELECT doc_id, lang FROM documents", medium_dir))
    predictions = queries.language_predictions(spark, medium_dir).toPandas()
    held_out = predictions[predictions.held_out]
    assert (
        len(predictions) == len(labels)
        and 0.15 < len(held_out) / len(predictions) < 0.25
    )
    assert (held_out.lang_pred == held_out.doc_id.map(labels)).mean() >= 0.98
    assert predictions.score.between(0, 1).all()


def test_uses_full_text_and_scores_mixed_or_unknown_languages_lower(spark):
    model = fit_languages(table(spark, [*LABELLED_ROWS, (99, "er", "tiny", "s")]))
    texts = [
        generate_text(90, 600, "bb"),
        generate_text(91, 600) + " " + generate_text(92, 1200, "bb"),
        "Привет, мир",
    ]
    monolingual, mixed, unknown = identify_language(
        create_documents(spark, texts), model
    ).collect()
    assert (monolingual.lang_pred, mixed.lang_pred) == ("bb", "bb")
    assert monolingual.score > mixed.score > unknown.score == 0


def test_sampling_is_independent_of_ids_duplicates_and_partitioning(spark):
    def fit_and_predict(labelled_df):
        model = fit_languages(labelled_df, reference_bytes=2000)
        return collect_rows(identify_language(table(spark, LABELLED_ROWS), model))

    duplicate_rows = [(None, *row[1:]) for row in LABELLED_ROWS[::-1]] + [
        LABELLED_ROWS[0]
    ] * 50
    assert fit_and_predict(table(spark, LABELLED_ROWS)) == fit_and_predict(
        table(spark, duplicate_rows).repartition(3)
    )


def test_handles_edge_case_rows(spark, odd_docs, no_docs):
    predictions = identify_language(odd_docs, fit_languages(odd_docs)).collect()
    assert [row.doc_id for row in predictions] == [row[0] for row in EDGE_CASE_ROWS]
    assert [
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    ] == [(doc_id, 0.0) for doc_id in (0, 1, 2, 5)]
    untrained_df = identify_language(odd_docs, fit_languages(no_docs))
    assert collect_rows(untrained_df.select("lang_pred", "score").distinct()) == [
        ("und", 0.0)
    ]
    assert identify_language(no_docs, fit_languages(odd_docs)).isEmpty()

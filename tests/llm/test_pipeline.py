"""Per-stage and end-to-end tests for the corpus pipeline."""

import pyarrow as pa

import corpus_pipeline
from penstock.sources.tables import materialise
from tests.compare import collect_rows, fetch_sql_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_text,
    table,
    add_conflicting_columns,
)


def run_stages(spark, docs_df):
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialise(stage(spark, docs_df, "unused"), name)
        yield docs_df


def collect_doc_ids(docs_df):
    return {doc_id for (doc_id,) in collect_rows(docs_df, "doc_id")}


def test_each_stage_drops_expected_documents(spark):
    clean_rows = [
        (n, generate_text(n, 600), "aa", "hot" if n % 4 else "small") for n in range(40)
    ]
    texts_to_drop = {
        100: None,
        101: "1234 5678",
        102: "Совсем другой язык. " * 30,
        110: generate_text(50, 20),
        111: generate_text(51, 600).upper(),
        120: clean_rows[1][1],
        121: clean_rows[2][1] + " More.",
    }
    docs_df = table(
        spark,
        clean_rows + [(n, text, None, "hot") for n, text in texts_to_drop.items()],
    )
    known_language_df, high_quality_df, deduplicated_df, mixed_df, encoded_df = (
        run_stages(spark, docs_df)
    )
    assert collect_doc_ids(docs_df) - collect_doc_ids(known_language_df) == {
        100,
        101,
        102,
    }
    assert collect_doc_ids(known_language_df) - collect_doc_ids(high_quality_df) == {
        110,
        111,
    }
    assert collect_doc_ids(high_quality_df) - collect_doc_ids(deduplicated_df) == {
        120,
        121,
    }
    assert set(collect_rows(mixed_df)) < set(clean_rows)
    assert dict(collect_rows(mixed_df.groupBy("source").count())) == {
        "hot": 19,
        "small": 13,
    }
    assert collect_rows(encoded_df, "doc_id") == collect_rows(mixed_df, "doc_id")


def test_preserves_columns_of_edge_case_rows(spark):
    docs_df = add_conflicting_columns(table(spark, EDGE_CASE_ROWS))
    *filtered_dfs, encoded_df = run_stages(spark, docs_df)
    assert all(
        set(collect_rows(stage_df)) <= set(collect_rows(docs_df))
        for stage_df in filtered_dfs
    )
    assert encoded_df.count() == filtered_dfs[-1].count() > 0


def test_handles_empty_corpus(spark, no_docs):
    assert all(stage_df.isEmpty() for stage_df in run_stages(spark, no_docs))


def test_pipeline_outputs_token_ids_of_retained_documents(spark, small_dir, vocabulary):
    texts = dict(fetch_sql_rows("SELECT doc_id, text FROM documents", small_dir))
    doc_ids, token_ids = zip(
        *collect_rows(corpus_pipeline.run(spark, small_dir), "doc_id", "ids")
    )
    assert len(texts) / 2 < len(doc_ids) < len(texts)
    assert (
        list(token_ids)
        == vocabulary.encode(pa.array(map(texts.get, doc_ids))).to_pylist()
    )

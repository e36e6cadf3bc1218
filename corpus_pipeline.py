"""Corpus pipeline: filter by language and quality, deduplicate, mix sources and tokenise.

Each stage takes a session, the output of the previous stage, and the raw table directory.
All but the last return rows of ``docs`` with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from penstock.llm import bpe
from penstock.llm.language_id import UNDETERMINED, fit_languages, identify_language
from penstock.llm.mixing import plan_mixture
from penstock.llm.quality import assess_quality, fit_references
from penstock.llm.simhash import drop_near_duplicates
from penstock.sources.tables import load_table, materialise


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus a ``row`` struct that protects the input from being overwritten."""
    return docs.select(*columns, F.struct("*").alias("row"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no best-matching language.

    Languages are learned from the labelled documents, so a document does not need its own label.
    If no document is labelled, all are kept.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs
    identified = identify_language(_select_with_row_struct(docs, "text"), model)
    is_known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") > 0)
    return identified.where(is_known).select("row.*")


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive, or atypical of every language."""
    assessed = assess_quality(
        _select_with_row_struct(docs, "text", "lang"), fit_references(docs)
    )
    return assessed.where("kept").select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the corpus by word count using smoothed source weights, in training order.

    A document sampled in two epochs appears twice.
    """
    rows = _select_with_row_struct(docs, "doc_id", "source", "text")
    return plan_mixture(rows).draw(rows).orderBy("position", "doc_id").select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's id, language, source and BPE token ids. Null text has no tokens."""
    encoded = bpe.encode(docs, bpe.Vocabulary())
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", "lang", "source", n_tokens, "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_texts),
    ("simhash_near_dedup", keep_one_per_group),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs

"""Predefined queries over a directory of ``documents``, ``embeddings`` and ``pages`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from penstock.llm import bpe
from penstock.llm.language_id import fit_languages, identify_language
from penstock.llm.language_model import (
    fit_attention_model,
    score_subwords,
    store_subwords,
)
from penstock.llm.licenses import find_license_spans, summarise_licenses
from penstock.llm.main_text import select_consensus_paths, extract_main_text
from penstock.llm.mixing import plan_mixture
from penstock.llm.neighbours import build_index
from penstock.llm.quality import assess_quality, fit_references
from penstock.llm.simhash import near_duplicates
from penstock.llm.texts import document_key, in_fold
from penstock.llm.word_model import fit_word_model, score_words
from penstock.sources.tables import load_table


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours, by cosine, of each vector whose id is divisible by 50."""
    vectors = load_table(spark, data_dir, "embeddings")
    return build_index(vectors).search(vectors.where(F.col("vec_id") % 50 == 0), k=5)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the license phrases and notices found in each document."""
    docs = load_table(spark, data_dir, "documents")
    return summarise_licenses(docs, find_license_spans(docs))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenised = bpe.round_trip(
        load_table(spark, data_dir, "documents"), bpe.Vocabulary()
    )
    return tokenised.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and its near-duplicate group's smallest id and size."""
    groups = near_duplicates(load_table(spark, data_dir, "documents"))
    hex_fingerprint = F.format_string("%016x", "fingerprint").alias("fingerprint")
    return groups.select("doc_id", hex_fingerprint, "component_id", "component_size")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition counts, reference distances and quality filter result."""
    docs = load_table(spark, data_dir, "documents")
    verdicts = assess_quality(
        docs.select("doc_id", "text", "lang"), fit_references(docs)
    )
    return verdicts.drop("text", "lang")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents with smoothed source weights to fill a budget of 80% of the corpus."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    mixture = plan_mixture(docs)
    return (
        mixture.draw(docs).drop("text").withColumn("exponent", F.lit(mixture.exponent))
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of five folds from training."""
    docs = load_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(0, 5)
    )
    model = fit_languages(docs.where("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the unigram and attention models.

    One of seven folds is held out from training.
    """
    docs = load_table(spark, data_dir, "documents").select(
        document_key().alias("key"), "doc_id", "text", in_fold(2, 7).alias("held_out")
    )
    word_model = fit_word_model(docs.where("NOT held_out"))
    word_scores = score_words(docs, word_model)
    vocabulary = bpe.Vocabulary()
    encoded = store_subwords(docs, vocabulary)
    scores = score_subwords(
        encoded, fit_attention_model(encoded.where("NOT held_out"), vocabulary)
    )
    return scores.join(word_scores, "key").select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(word_model.tokens).cast("long").alias("train_tokens"),
        F.col("log10_probability").alias("base_score"),
        "score",
        "n_subwords",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = load_table(spark, data_dir, "pages")
    n_chars = F.length("text").cast("long").alias("n_chars")
    texts = extract_main_text(pages, select_consensus_paths(pages))
    return texts.select("page_id", "url", "text", n_chars, "by_consensus")

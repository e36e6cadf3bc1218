"""Test mixture weights against their formulas and sampled token counts against their budgets."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from penstock.llm import queries
from penstock.llm.mixing import MixTarget, plan_mixture
from tests.compare import collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents, table

MAX_WORDS = 9
ROWS = [
    (1000 * source_index + n, "word " * (1 + n % MAX_WORDS), "aa", source)
    for source_index, (source, size) in enumerate(
        [("hot", 900), ("mid", 200), (None, 60), ("rare", 25)]
    )
    for n in range(size)
]


def run_mixture(docs_df, target):
    mixture = plan_mixture(docs_df, target)
    return (
        mixture.exponent,
        mixture.sources.toPandas(),
        mixture.draw(docs_df).toPandas(),
    )


def normalised_entropy(weights):
    return -(weights * np.log(weights)).sum() / np.log(len(weights))


@pytest.fixture(scope="module")
def flattened(spark):
    return run_mixture(
        table(spark, ROWS), MixTarget(entropy=0.9, max_epochs=50, budget_share=1)
    )


def test_exponent_meets_target_entropy(flattened):
    exponent, sources, _ = flattened
    raw_weights = sources.tokens**exponent
    assert 0 < exponent < 1
    assert list(sources.weight) == pytest.approx(list(raw_weights / raw_weights.sum()))
    assert normalised_entropy(sources.weight) == pytest.approx(0.9, abs=1e-5)


def test_fills_each_source_budget_with_full_epochs_first(flattened):
    _, sources, samples = flattened
    for source in sources.fillna("none").itertuples():
        source_samples = samples[samples.source.fillna("none") == source.source]
        assert (
            abs(source_samples.n_tokens.sum() - source.weight * sources.tokens.sum())
            <= MAX_WORDS / 2 + 0.5
        )
        tokens_per_epoch = source_samples.groupby("epoch").n_tokens.sum()
        assert (tokens_per_epoch.iloc[: source.last_epoch] == source.tokens).all()
        assert source_samples.sort_values("position").epoch.is_monotonic_increasing
    assert not samples.duplicated(["doc_id", "epoch"]).any()


def test_epochs_differ_in_order_and_sources_are_interleaved(flattened):
    _, sources, samples = flattened
    rare_samples = samples[samples.source == "rare"].sort_values(["position", "doc_id"])
    assert (
        rare_samples[rare_samples.epoch < 3]
        .groupby("epoch")
        .doc_id.agg(tuple)
        .nunique()
        > 1
    )
    first_half = samples[samples.position < 0.5]
    share = (
        first_half[first_half.source == "hot"].n_tokens.sum()
        / first_half.n_tokens.sum()
    )
    assert share == pytest.approx(sources.weight.max(), abs=0.08)


def test_max_epochs_limits_upsampling(spark):
    _, sources, samples = run_mixture(
        table(spark, ROWS), MixTarget(entropy=1, max_epochs=3)
    )
    assert (sources.budget / sources.tokens).max() == pytest.approx(3, abs=0.01)
    assert (
        samples.doc_id.value_counts().max() == 3
        and normalised_entropy(sources.weight) < 1
    )


@pytest.mark.parametrize(("entropy", "exponent"), [(0.1, 1.0), (1.0, 0.0)])
def test_exponent_is_clamped_between_proportional_and_uniform(spark, entropy, exponent):
    assert (
        plan_mixture(table(spark, ROWS), MixTarget(entropy, max_epochs=99)).exponent
        == exponent
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    def collect_samples(docs_df, seed):
        return collect_rows(plan_mixture(docs_df, MixTarget(seed=seed)).draw(docs_df))

    baseline = collect_samples(table(spark, ROWS), 1)
    assert baseline == collect_samples(table(spark, ROWS[::-1]).repartition(5), 1)
    assert baseline != collect_samples(table(spark, ROWS), 2)


def test_handles_edge_case_rows(spark, odd_docs, no_docs):
    full_corpus_target = MixTarget(entropy=0, max_epochs=1, budget_tokens=10**9)
    samples_df = plan_mixture(
        odd_docs, full_corpus_target, tokens=F.length("text")
    ).draw(odd_docs)
    assert collect_rows(samples_df, "doc_id", "text", "lang", "source") == collect_rows(
        table(spark, EDGE_CASE_ROWS)
    )
    assert collect_rows(samples_df.select("epoch", "ticket").distinct()) == [
        (0, "clash")
    ]
    for no_tokens_df in (no_docs, create_documents(spark, [None, " "])):
        assert plan_mixture(no_tokens_df).draw(no_tokens_df).isEmpty()
    with pytest.raises(ValueError, match="at most 1"):
        MixTarget(entropy=2)


def test_sampled_token_shares_match_source_weights(spark, medium_dir):
    samples = queries.source_mix(spark, medium_dir).toPandas()
    sources = samples.groupby("source").agg({"n_tokens": "sum", "weight": "first"})
    shares = sources.n_tokens / sources.n_tokens.sum()
    assert list(shares) == pytest.approx(list(sources.weight), abs=0.01)

"""Temperature sampling: fill a token budget from multiple sources using smoothed weights.

A source's weight is its share of the tokens raised to an exponent: 1 for proportional sampling and
0 for uniform weights. Its documents are hashed into blocks, and each epoch visits the blocks in a
new permutation until the source's budget is reached. Planning uses only token counts, and sampling
is a filter, so no text is sorted or shuffled.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from penstock.llm.texts import word_count
from penstock.operators.layout import with_join_hint
from penstock.sources.tables import materialise

# Each Spark job evaluates every midpoint that this many bisection steps could visit.
HALVINGS_PER_JOB = 7
BISECTION_JOBS = 3


@dataclass(frozen=True)
class MixTarget:
    """Entropy, repetition and token budget targets for a mixture.

    The exponent is lowered from 1 until the normalised entropy of the weights (1 for uniform)
    reaches ``entropy``, or until any source would be repeated more than ``max_epochs`` times.
    The budget is ``budget_tokens`` if set, otherwise ``budget_share`` of the corpus, and is capped
    at ``max_epochs`` times the corpus size.
    """

    entropy: float = 0.97
    max_epochs: float = 2.0
    budget_share: float = 0.8
    budget_tokens: int | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        values = (
            self.entropy,
            self.max_epochs,
            self.budget_share,
            self.budget_tokens or 0,
        )
        if min(values) < 0 or self.entropy > 1:
            raise ValueError(
                "No target may be negative, and the entropy is a share of at most 1"
            )

    def budget(self, corpus_tokens: int) -> int:
        """Return the number of tokens to sample from a corpus of the given size."""
        default_budget = self.budget_share * corpus_tokens
        requested = default_budget if self.budget_tokens is None else self.budget_tokens
        return round(min(requested, self.max_epochs * corpus_tokens))


def _assign_sampling_keys(
    docs: DataFrame, tokens: Column, seed: int, *extra_cols: Column
) -> DataFrame:
    """Select each row's fixed-width source key, random sampling key (``ticket``) and token count."""
    return docs.select(
        F.unhex(F.md5(F.to_json(F.struct("source")))).alias("source_key"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("ticket"),
        F.greatest(tokens.cast("long"), F.lit(0)).alias("n_tokens"),
        *extra_cols,
    )


def _block_rank(epoch_col: str, seed: int) -> Column:
    """Return the rank of a row's block in the epoch's permutation.

    The block count is a power of two, so any odd multiplier gives a permutation.
    """
    epoch_hash = F.xxhash64(F.lit(seed), "source_key", epoch_col)
    multiplier = F.pmod(epoch_hash, "blocks")
    offset = F.pmod(F.shiftright(epoch_hash, 32), "blocks")
    return F.pmod(
        F.pmod("ticket", "blocks") * multiplier.bitwiseOR(1) + offset, "blocks"
    )


def _bisect_exponent(sources: DataFrame, budget: int, target: MixTarget) -> float:
    """Find the lowest exponent within the entropy and epoch limits, or 1 if there is none.

    Both metrics decrease as the exponent increases. The aggregations run in Spark because the
    number of sources can be very large.
    """
    low = 0.0
    high = 1.0
    num_steps = 2**HALVINGS_PER_JOB
    raw_weight = F.pow("tokens", "exponent")
    entropy = F.log(F.sum(raw_weight)) - F.sum(raw_weight * F.log(raw_weight)) / F.sum(
        raw_weight
    )
    epochs = budget * F.max(raw_weight / F.col("tokens")) / F.sum(raw_weight)
    within_limits = entropy <= target.entropy * F.log(F.count("*")) + 1e-12
    within_limits &= epochs <= target.max_epochs
    for _ in range(BISECTION_JOBS):
        step = F.explode(F.sequence(F.lit(0), F.lit(num_steps))).alias("step")
        exponent = low + (high - low) / num_steps * F.col("step")
        grid = sources.select("tokens", step).withColumn("exponent", exponent)
        results = sorted(
            grid.groupBy("exponent").agg(within_limits.alias("is_within")).collect()
        )
        first_valid = bisect_left(
            results, True, hi=num_steps, key=lambda row: row.is_within
        )
        if first_valid == 0:
            return low
        low = results[first_valid - 1].exponent
        high = results[first_valid].exponent
    return high


def _find_budget_cutoffs(df: DataFrame, group_col: str) -> DataFrame:
    """Find each source's first ``group_col`` value whose running token total exceeds ``rest``.

    In the result, ``rest`` is the budget remaining at the start of that group.
    """
    groups = df.groupBy("source_key", "rest", group_col).agg(
        F.sum("n_tokens").alias("size")
    )
    prior_tokens = F.sum("size").over(
        Window.partitionBy("source_key").orderBy(group_col)
    ) - F.col("size")
    remaining = groups.withColumn("rest", F.col("rest") - prior_tokens)
    return remaining.where((F.col("rest") >= 0) & (F.col("rest") < F.col("size")))


@dataclass(frozen=True)
class Mixture:
    """A sampling plan. ``sources`` holds each source's ``tokens``, ``weight`` and ``budget``."""

    exponent: float
    sources: DataFrame
    source_count: int
    tokens: Column
    seed: int

    def draw(self, docs: DataFrame) -> DataFrame:
        """Sample the documents the plan was built from, returning one row per sample.

        Adds ``epoch`` (zero-based), ``n_tokens``, the source's ``weight`` and ``position``,
        replacing any input columns with those names. Ordering by ``position`` (0 to 1) visits each
        source's permutations in sequence and interleaves the sources in proportion to their weights.
        """
        plan = with_join_hint(self.sources.drop("source"), self.source_count)
        keyed = _assign_sampling_keys(
            docs, self.tokens, self.seed, F.struct("*").alias("row")
        )
        epoch = F.explode(F.sequence(F.lit(0), F.col("last_epoch")))
        candidates = keyed.join(plan, "source_key").withColumn("epoch", epoch)
        candidates = candidates.withColumn("rank", _block_rank("epoch", self.seed))
        sort_key = F.array("epoch", "rank", "ticket")
        cutoff = F.array("last_epoch", "last_rank", "last_ticket")
        sampled = candidates.where(
            (sort_key < cutoff) | ((sort_key == cutoff) & F.col("takes_last"))
        )
        prior_blocks = F.col("epoch") * F.col("blocks") + F.col("rank")
        total_blocks = F.col("last_epoch") * F.col("blocks") + F.col("last_rank") + 1
        sampled = sampled.withColumn("position", (prior_blocks + 0.5) / total_blocks)
        added_cols = ("epoch", "n_tokens", "weight", "position")
        input_cols = [
            F.col("row")[name].alias(name) for name in docs.drop(*added_cols).columns
        ]
        return sampled.select(*input_cols, *added_cols)


def plan_mixture(
    docs: DataFrame, target: MixTarget = MixTarget(), tokens: Column | None = None
) -> Mixture:
    """Compute per-source weights and cutoffs for ``docs`` (``doc_id``, ``source``, ``text``).

    ``tokens`` is the per-row token count and defaults to the word count; null or negative values
    count as 0. A null source is treated as a separate source, and sources with no tokens are not
    sampled. Duplicate rows are all counted and are sampled together. Duplicates aside, every source
    meets its budget to within half a document. The plan is deterministic for the given rows and
    seed, regardless of row order or partitioning.
    """
    tokens = word_count() if tokens is None else tokens
    keyed = materialise(
        _assign_sampling_keys(docs, tokens, target.seed, F.col("source")), "mix-tickets"
    )
    # Use about sqrt(n) blocks to keep the window partitions small for both running totals below.
    num_blocks = (
        F.pow(F.lit(2), F.ceil(F.log2(F.count("*")) / 2)).cast("long").alias("blocks")
    )
    sources = keyed.groupBy("source_key", "source").agg(
        F.sum("n_tokens").alias("tokens"), num_blocks
    )
    sources = materialise(sources.where("tokens > 0"), "mix-sources")
    source_count, total_tokens = sources.agg(
        F.count("*"), F.coalesce(F.sum("tokens"), F.lit(0))
    ).first()

    budget = target.budget(total_tokens)
    exponent = _bisect_exponent(sources, budget, target) if source_count > 1 else 1.0
    raw_weight = F.pow("tokens", F.lit(exponent))
    weighted = sources.withColumn(
        "weight", raw_weight / (sources.agg(F.sum(raw_weight)).first()[0] or 1.0)
    )
    budgets = weighted.withColumn(
        "budget", F.round(F.col("weight") * budget).cast("long")
    )
    budgets = budgets.withColumns(
        {
            "last_epoch": F.expr("int(budget DIV tokens)"),
            "rest": F.expr("budget % tokens"),
        }
    )

    ranked = keyed.join(
        with_join_hint(budgets.drop("source"), source_count), "source_key"
    )
    ranked = ranked.withColumn("last_rank", _block_rank("last_epoch", target.seed))
    last_blocks = with_join_hint(
        _find_budget_cutoffs(ranked, "last_rank").drop("size"), source_count
    )
    last_block_rows = ranked.drop("rest").join(last_blocks, ["source_key", "last_rank"])
    last_block_rows = last_block_rows.withColumn("end", F.array("last_rank", "ticket"))
    cutoffs = _find_budget_cutoffs(last_block_rows, "end").select(
        "source_key",
        F.col("end")[0].alias("last_rank"),
        F.col("end")[1].alias("last_ticket"),
        (2 * F.col("rest") >= F.col("size")).alias("takes_last"),
    )
    plan = materialise(budgets.drop("rest").join(cutoffs, "source_key"), "mix-plan")
    return Mixture(exponent, plan, source_count, tokens, target.seed)

"""License detection by diagonal voting, using only Spark SQL expressions.

Every word n-gram of a text is hashed and joined to the template n-grams. Each hit votes for a
diagonal: its position in the text minus its position in the template. An exact match puts all of a
template's hits on one diagonal. Inserted or deleted words shift later hits to neighbouring
diagonals, which are merged. The words of each span are then verified against the template. Only
hits are shuffled, and no group holds more than one document's hits.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from penstock.llm.license_templates import TEMPLATES, Template
from penstock.llm.texts import document_key, sanitised_text
from penstock.operators.layout import evaluate_once, with_join_hint

# A word is a sequence of ASCII letters, ASCII digits and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Lower bound on the default drift: one edit may insert this many words into any template.
MIN_DRIFT = 4


def _words(text: Column) -> Column:
    # Unlike ``lower``, this leaves non-ASCII letters unchanged.
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(WORD), 0)


def _ngram_words(n: int) -> list[Column]:
    """Return the ``n`` words starting at position ``at``, with nulls past the end."""
    return [F.get("words", F.col("at") + offset) for offset in range(n)]


def _explode_ngrams(df: DataFrame, n: int) -> DataFrame:
    """Explode ``words`` into one row per n-gram, with its start position ``at`` and its hash."""
    max_start = F.size("words") - n
    exploded = df.withColumn(
        "at", F.explode(F.when(max_start >= 0, F.sequence(F.lit(0), max_start)))
    )
    return exploded.withColumn("gram_hash", F.xxhash64(*_ngram_words(n)))


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template], n: int
) -> DataFrame:
    literals = [
        F.struct(*map(F.lit, (template_id, *t)))
        for template_id, t in enumerate(templates)
    ]
    df = spark.range(1, numPartitions=1).select(F.inline(F.array(*literals)))
    df = df.toDF("id", *Template._fields).withColumn("words", _words(F.col("text")))
    template = F.struct("id", "label", "is_key_phrase", F.size("words").alias("length"))
    return _explode_ngrams(df, n).select(
        "gram_hash",
        template.alias("template"),
        F.col("at").alias("template_at"),
        F.concat_ws(" ", *_ngram_words(n)).alias("expected"),
    )


def _group_hits_by_diagonal(
    docs: DataFrame, template_ngrams: DataFrame, n: int
) -> DataFrame:
    """Collect the distinct ``hits`` for each document, template and diagonal."""
    texts = docs.select(
        document_key().alias("key"), _words(sanitised_text()).alias("words")
    )
    hit = F.struct(
        "at",
        "template_at",
        F.concat_ws(" ", *_ngram_words(n)).alias("found"),
        "expected",
    )
    diagonal = (F.col("at") - F.col("template_at")).alias("diagonal")
    hits = _explode_ngrams(texts, n).join(template_ngrams, "gram_hash")
    # Evaluate before aggregating, or each hit would carry the full words array through the sort.
    hits = evaluate_once(
        hits.select("key", "template", diagonal, hit.alias("hit")), "hit"
    )
    return hits.groupBy("key", "template", "diagonal").agg(
        F.collect_set("hit").alias("hits")
    )


def _merge_nearby_diagonals(
    diagonals: DataFrame, n: int, max_drift: Column
) -> DataFrame:
    """Merge the hits of nearby diagonals into bands. Each complete match gets its own band."""
    is_complete = F.size("hits") == F.col("template.length") - n + 1
    df = diagonals.withColumn("is_complete", is_complete)
    df = df.where(F.col("is_complete") | ~F.col("template.is_key_phrase"))
    group_cols = ["key", "template", "is_complete"]
    window = Window.partitionBy(*group_cols).orderBy("diagonal")
    exceeds_drift = F.col("diagonal") - F.lag("diagonal").over(window) > max_drift
    df = df.withColumn("opens_band", F.col("is_complete") | exceeds_drift)
    bands = df.withColumn("band", F.count_if("opens_band").over(window))
    return bands.groupBy(*group_cols, "band").agg(
        F.flatten(F.collect_list("hits")).alias("hits")
    )


def _verified_spans(
    hits: Column, n: int, max_drift: Column, min_coverage: float
) -> Column:
    """Verify hits against the template, chain them into spans and count the matched words.

    Chained hits must advance in both the text and the template. Each hit extends the best chain
    within the drift limit, so a spurious hit does not affect the others. A band can contain several
    matches; when chains overlap, the one with the most matched words is kept.
    """
    length = F.col("template.length")

    def make_chain(matched: Column, first: Column, hit: Column) -> Column:
        values = {
            "matched": matched,
            "first": first,
            "at": hit.at,
            "template_at": hit.template_at,
        }
        return F.struct(
            *(value.cast("int").alias(name) for name, value in values.items())
        )

    def find_best_chain(chains: Column, hit: Column) -> Column:
        def extend(chain: Column) -> Column:
            text_gap = hit.at - chain.at
            template_gap = hit.template_at - chain.template_at
            gain = F.least(text_gap, template_gap, F.lit(n))
            can_extend = (gain > 0) & (F.abs(text_gap - template_gap) <= max_drift)
            return F.when(
                can_extend, make_chain(chain.matched + gain, chain["first"], hit)
            )

        return F.greatest(
            F.array_max(F.transform(chains, extend)), make_chain(F.lit(n), hit.at, hit)
        )

    def update_state(state: Column, best: Column) -> Column:
        spans = state.spans
        last = F.get(spans, F.size(spans) - 1)

        def is_active(chain: Column) -> Column:
            # Prune chains that would reuse words from the previous span or treat more than half of
            # another match as an insertion.
            is_consumed = chain.at < F.coalesce(last.at, F.lit(0))
            is_superseded = (2 * best.matched > length) & (chain.at < best["first"])
            return (
                (best.at - chain.at <= length + max_drift)
                & ~is_consumed
                & ~is_superseded
            )

        earlier_spans = F.slice(spans, 1, F.size(spans) - 1)
        spans = (
            F.when(best.matched / length < min_coverage, spans)
            .when(
                last.isNull() | (best["first"] >= last.at + n),
                F.array_append(spans, best),
            )
            .when(best.matched > last.matched, F.array_append(earlier_spans, best))
            .otherwise(spans)
        )
        chains = F.array_append(F.filter(state.chains, is_active), best)
        return F.struct(chains.alias("chains"), spans.alias("spans"))

    def merge_hit(state: Column, hit: Column) -> Column:
        # Bind the best chain to a lambda argument so that it is evaluated only once.
        best = F.array(find_best_chain(state.chains, hit))
        return F.transform(best, lambda chain: update_state(state, chain))[0]

    empty = F.array().cast(
        "array<struct<matched: int, first: int, at: int, template_at: int>>"
    )
    initial_state = F.struct(empty.alias("chains"), empty.alias("spans"))
    verified = F.sort_array(F.filter(hits, lambda hit: hit.found == hit.expected))
    return F.aggregate(verified, initial_state, merge_hit, lambda state: state.spans)


def find_license_spans(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    ngram_size: int = 2,
    max_drift: int | None = None,
    min_coverage: float = 0.85,
) -> DataFrame:
    """Return one row per template match in each document's full ``text``.

    Each row has the document's ``key`` and ``doc_id``, the template's ``label`` and
    ``is_key_phrase``, ``start_word`` and ``end_word`` (zero-based, end-exclusive), and
    ``coverage``, the fraction of template words matched in order. ``max_drift`` is the maximum
    number of words that one edit may insert or delete; it defaults to the larger of the template
    length and ``MIN_DRIFT``. Null and empty texts have no spans, and spans from duplicate rows are
    deduplicated.
    """
    lengths = [len(re.findall(WORD, template.text)) for template in templates]
    if min(lengths, default=0) < ngram_size:
        raise ValueError(f"Templates are needed, each of at least {ngram_size} words")
    ngrams = with_join_hint(
        _build_template_ngrams(docs.sparkSession, templates, ngram_size), sum(lengths)
    )
    default_drift = F.greatest("template.length", F.lit(MIN_DRIFT))
    drift = default_drift if max_drift is None else F.lit(max_drift)
    bands = _merge_nearby_diagonals(
        _group_hits_by_diagonal(docs, ngrams, ngram_size), ngram_size, drift
    )
    has_enough_hits = F.size("hits") * ngram_size >= min_coverage * F.col(
        "template.length"
    )
    verified = _verified_spans(F.col("hits"), ngram_size, drift, min_coverage)
    spans = bands.where(has_enough_hits).withColumn("span", F.explode(verified))
    return spans.select(
        "key",
        "key.doc_id",
        "template.label",
        "template.is_key_phrase",
        F.col("span.first").cast("long").alias("start_word"),
        (F.col("span.at") + ngram_size).cast("long").alias("end_word"),
        (F.col("span.matched") / F.col("template.length")).alias("coverage"),
    )


def summarise_licenses(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Aggregate license spans into one summary row per row of ``docs``, including duplicates.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover key phrases only, while
    ``labels`` covers all templates. ``score`` is the maximum coverage. Documents without spans get
    a count and score of 0, null positions and empty labels. Other columns of ``docs`` are ignored.
    """

    def concat_labels(label: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(label)), ",")

    is_key_phrase = F.col("is_key_phrase")
    summary = spans.groupBy("key").agg(
        F.count_if(is_key_phrase).alias("n_base"),
        F.min(F.when(is_key_phrase, F.col("start_word"))).alias("first_word"),
        F.max(F.when(is_key_phrase, F.col("start_word"))).alias("last_word"),
        concat_labels(F.when(is_key_phrase, F.col("label"))).alias("base_labels"),
        concat_labels(F.col("label")).alias("labels"),
        F.max("coverage").alias("score"),
    )
    n_words = (
        F.regexp_count(sanitised_text(), F.lit(WORD)).cast("long").alias("n_words")
    )
    joined = docs.select(document_key().alias("key"), "doc_id", n_words).join(
        summary, "key", "left"
    )
    return joined.drop("key").fillna(
        {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    )

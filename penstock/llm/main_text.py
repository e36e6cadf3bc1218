"""Main-content extraction from web pages by per-host consensus.

Per-page extraction picks the wrong container when a short article sits beside a long sidebar. Pages
on the same host share a layout, so each page votes for the tag-and-class path of its best
container, and a second pass extracts text from the winning paths. Only votes are shuffled; pages
are never grouped by host.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from penstock.llm.page_layout import Page
from penstock.llm.texts import (
    slice_by_bytes,
    limit_arrow_batch_size,
    with_computed_columns,
)
from penstock.operators.layout import with_join_hint
from penstock.sources.tables import materialise

HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"


def _host_key() -> Column:
    """Hash the host of ``url`` into a fixed-width join key, or null if there is no host."""
    host = F.lower(F.regexp_extract("url", HOST, 1))
    return F.when(host != "", F.xxhash64(host))


def _sanitised_html() -> Column:
    return F.make_valid_utf8(F.coalesce(F.col("html"), F.lit("")))


def _compute_path_vote(html: str) -> tuple[int | None, bytes]:
    """Return the path of the page's best container and a digest of its text."""
    page = Page(html)
    path = page.best_path()
    return path, xxh64_digest(page.text_of(page.find(path)).encode())


def select_consensus_paths(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.2
) -> DataFrame:
    """Return the consensus ``paths`` per ``host_key``, ordered by votes, then hash, descending.

    A path needs at least ``min_votes`` votes and ``min_share`` of its host's total, so a host can
    have several layouts. Votes are deduplicated by extracted text, so neither duplicate pages nor a
    long static sidebar can dominate. Pages without a host or without text do not vote.
    """

    def compute_votes(html_batch: pa.Array) -> dict:
        return dict(
            zip(
                ("path", "finding"),
                zip(*map(_compute_path_vote, html_batch.to_pylist())),
            )
        )

    host_pages = pages.select(_host_key().alias("host_key"), "html").where(
        "host_key IS NOT NULL"
    )
    page_votes = with_computed_columns(
        host_pages, _sanitised_html(), compute_votes, "path long, finding binary"
    )
    vote_counts = page_votes.groupBy("host_key", "path").agg(
        F.count_distinct("finding").alias("n")
    )
    vote_counts = materialise(vote_counts, "path-votes").where("path IS NOT NULL")
    host_totals = vote_counts.groupBy("host_key").agg(F.sum("n").alias("turnout"))
    candidates = vote_counts.where(F.col("n") >= min_votes).join(
        host_totals, "host_key"
    )
    selected = candidates.where(F.col("n") >= min_share * F.col("turnout"))
    ranking = F.sort_array(F.collect_list(F.struct("n", "path")), asc=False)
    return materialise(
        selected.groupBy("host_key").agg(ranking.path.alias("paths")), "host-paths"
    )


def _extract_page_text(html: str, paths: list[int] | None) -> dict:
    page = Page(html)
    for path in paths or ():
        if containers := page.find(path):
            return {"text": page.text_of(containers), "by_consensus": True}
    return {"text": page.text_of(page.find(page.best_path())), "by_consensus": False}


def extract_main_text(pages: DataFrame, host_paths: DataFrame) -> DataFrame:
    """Add or replace the ``text`` and ``by_consensus`` columns, computed from ``url`` and ``html``.

    Text comes from the first of the host's paths present in the page, falling back to the page's
    own best container. Menus, headers, footers, sidebars, notices, adverts, forms and comments are
    removed. HTML entities are decoded, whitespace within a block is collapsed, and blocks are
    separated by a blank line. Null, empty or boilerplate-only HTML yields an empty string. Unclosed
    tags are closed with their parent. Duplicate rows are preserved.
    """

    @F.arrow_udf("text string, by_consensus boolean")
    def extract_udf(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for html, paths in batches:
            for chunk in slice_by_bytes(html):
                yield pa.array(
                    map(
                        _extract_page_text,
                        html[chunk].to_pylist(),
                        paths[chunk].to_pylist(),
                    )
                )

    pages = limit_arrow_batch_size(pages).drop("text", "by_consensus")
    df = pages.select(
        _host_key().alias("host_key"),
        _sanitised_html().alias("html"),
        F.struct("*").alias("row"),
    )
    df = df.join(with_join_hint(host_paths, host_paths.count()), "host_key", "left")
    return df.select("row", extract_udf("html", "paths").alias("found")).select(
        "row.*", "found.*"
    )

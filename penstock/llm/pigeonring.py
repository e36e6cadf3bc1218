"""Hamming distance similarity join on 64-bit fingerprints, using the pigeonring principle.

The bits are split into ``distance + 1`` segments that form a ring. If two fingerprints differ in at
most ``distance`` bits, there is a starting segment from which every chain of consecutive segments
stays within its threshold: no differing bits in one segment, one in two, two in three, and so on
(Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search", 2018).

The chain prefix is used as the shuffle key, and the remainder prunes candidate pairs within each
bucket before the full Hamming check. There are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from penstock.llm.texts import enumerate_parts, sizes_to_offsets, slice_by_size
from penstock.operators.layout import with_join_hint
from penstock.sources.tables import materialise

BITS = 64

# Buckets with more fingerprints than this are salted into blocks; each pair of blocks is a tile.
BLOCK_ROWS = 1024
MAX_PAIRS_PER_BATCH = 1 << 20
# The key length is chosen so that the expected bucket size for random fingerprints is at most this.
EXPECTED_BUCKET_ROWS = 32


@dataclass(frozen=True)
class Ring:
    """Segment layout for a maximum Hamming distance. Each segment is split into two halves."""

    distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.distance < BITS // 2:
            raise ValueError(f"The distance must be from 0 to {BITS // 2 - 1} bits")

    @property
    def segments(self) -> int:
        """The minimum number of segments that guarantees one of them matches exactly."""
        return self.distance + 1

    def _halves(self, start: int) -> list[int]:
        """Return the bit masks of all half segments, in ring order from segment ``start``."""
        bounds = [
            1 << BITS * half // (2 * self.segments)
            for half in range(2 * self.segments + 1)
        ]
        masks = [high - low for low, high in zip(bounds, bounds[1:])]
        return masks[2 * start :] + masks[: 2 * start]

    def chain_masks(self) -> np.ndarray:
        """Return the chain bit masks by distance threshold (rows) and start segment (columns)."""
        chains = [
            list(accumulate(self._halves(start)))[1::2]
            for start in range(self.segments)
        ]
        return np.array(chains, np.uint64).T

    def key_masks(self, length: int) -> list[tuple[int, int]]:
        """Return (start, mask) pairs such that any viable chain of this length matches under one.

        The n-th differing bit of a viable chain cannot occur before its segment n. Each mask
        excludes one combination of half segments that could contain the differing bits.
        """
        masks = []
        for start in range(self.segments):
            halves = self._halves(start)[: 2 * length]
            for excluded in combinations(range(2 * length), length - 1):
                if all(half >= 2 * n for n, half in enumerate(excluded, start=1)):
                    masks.append(
                        (start, sum(halves) - sum(halves[half] for half in excluded))
                    )
        return masks

    def key_length(self, num_fingerprints: int) -> int:
        """Return the shortest chain length that keeps buckets small. Affects performance only."""
        for length in range(1, self.segments):
            key_bits = BITS * (length + 1) / (2 * self.segments)
            if num_fingerprints <= EXPECTED_BUCKET_ROWS * 2**key_bits:
                return length
        return self.segments


def _spanning_links(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to a forest with the same connected components, one edge per non-root node."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_child = parent != np.arange(len(nodes))
    return nodes[is_child], nodes[parent[is_child]]


def _link_tiles(
    tiles: pa.RecordBatch, chain_masks: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Compare each tile's left and right blocks in bounded batches and yield links for matches."""
    left, right = (tiles[side].flatten().to_numpy() for side in ("left", "right"))
    left_sizes, right_sizes = (
        tiles[s].value_lengths().to_numpy() for s in ("left", "right")
    )
    tile_idx, left_pos = enumerate_parts(left_sizes)
    # When a block is paired with itself, compare each fingerprint only with earlier ones.
    is_diagonal = tiles["is_diagonal"].to_numpy(zero_copy_only=False)[tile_idx]
    pair_counts = np.where(is_diagonal, left_pos, right_sizes[tile_idx])
    right_offsets = sizes_to_offsets(right_sizes)[tile_idx]
    starts = tiles["start"].to_numpy()[tile_idx]
    for chunk in slice_by_size(pair_counts, MAX_PAIRS_PER_BATCH):
        left_idx, right_pos = enumerate_parts(pair_counts[chunk])
        left_idx += chunk.start
        diff_bits = (left[left_idx] ^ right[right_offsets[left_idx] + right_pos]).view(
            np.uint64
        )
        # The key guarantees that the first segment matches. The last chain covers all the bits.
        for threshold in range(1, len(chain_masks)):
            is_viable = (
                np.bitwise_count(diff_bits & chain_masks[threshold][starts[left_idx]])
                <= threshold
            )
            left_idx = left_idx[is_viable]
            diff_bits = diff_bits[is_viable]
        links = _spanning_links(
            left[left_idx], left[left_idx] ^ diff_bits.view(np.int64)
        )
        yield pa.record_batch(list(links), ["one", "other"])


def _build_tiles(keyed: DataFrame, block_rows: int) -> DataFrame:
    """Build bounded ``left`` and ``right`` block pairs covering each bucket's candidate pairs."""
    bucket_cols = ["start", "mask", "key"]
    num_blocks = F.ceil(F.count("*") / block_rows).cast("int").alias("blocks")
    skewed = materialise(
        keyed.groupBy(*bucket_cols).agg(num_blocks).where("blocks > 1"),
        "crowded-buckets",
    )
    salted = keyed.join(
        with_join_hint(skewed, skewed.count()), bucket_cols, "left"
    ).fillna({"blocks": 1})
    salt = F.pmod(F.hash("fingerprint"), F.col("blocks")).alias("block")
    blocks = salted.groupBy(*bucket_cols, "blocks", salt).agg(
        F.array_agg("fingerprint").alias("all")
    )

    unsplit = blocks.where((F.col("blocks") == 1) & (F.size("all") > 1))
    other_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    replicated = blocks.where("blocks > 1").withColumn("partner", other_block)
    pair_key = F.sort_array(F.array("block", "partner")).alias("pair")
    sides = F.min_by("all", "block").alias("left"), F.max_by("all", "block").alias(
        "right"
    )
    split = replicated.groupBy(*bucket_cols, pair_key).agg(
        (F.count("*") == 1).alias("is_diagonal"), *sides
    )
    return split.select("start", "is_diagonal", "left", "right").union(
        unsplit.select("start", F.lit(True), "all", "all")
    )


def find_hamming_links(
    fingerprints: DataFrame,
    distance: int,
    *,
    key_length: int | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return links (``one``, ``other``) between the distinct, non-null ``fingerprint`` values.

    The links form the same connected components as all pairs within ``distance`` bits. Each task
    emits only a spanning forest of its matching pairs, so dense clusters produce few links.
    """
    ring = Ring(distance)
    masks = ring.key_masks(key_length or ring.key_length(fingerprints.count()))
    keys = [
        F.struct(
            F.lit(start).alias("start"),
            F.lit(mask_id).alias("mask"),
            F.col("fingerprint")
            .bitwiseAND(int(np.uint64(mask).view(np.int64)))
            .alias("key"),
        )
        for mask_id, (start, mask) in enumerate(masks)
    ]
    tiles = _build_tiles(
        fingerprints.select("fingerprint", F.inline(F.array(*keys))), block_rows
    )
    chain_masks = ring.chain_masks()

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _link_tiles(batch, chain_masks)

    return tiles.mapInArrow(find_links, "one long, other long")

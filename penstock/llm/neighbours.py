"""Approximate nearest neighbour search by cosine similarity, using binary quantisation.

Implements RaBitQ (Gao and Long, 2024). Each unit vector is centred on the corpus mean, randomly
rotated and reduced to its sign bits. Popcounts against a four-bit quantised query, combined with a
few correction factors, give an unbiased cosine estimate with an error bound. A vector is rescored
exactly only if its upper bound reaches the best exact scores found so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from penstock.sources.tables import materialise

QUERY_BITS = 4
CODE_SCHEMA = "code array<long>, ones int, base double, scale double, error double"
MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pa.chunked_array(list_array)
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(list_array), -1)
    )


def _to_unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = _to_matrix(embeddings).astype(np.float64)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1).view(np.uint64)


class Quantiser:
    """Binary quantiser that centres, zero-pads to the code length and randomly rotates vectors."""

    def __init__(self, centre: np.ndarray, min_bits: int, seed: int) -> None:
        self.centre = centre
        self.bits = 64 * math.ceil(max(len(centre), min_bits) / 64)
        rng = np.random.default_rng(seed)
        self._rotation = np.linalg.qr(rng.normal(size=(self.bits, len(centre))))[0].T
        self._dither = rng.random(self.bits)

    def encode(self, unit_vectors: np.ndarray) -> dict[str, np.ndarray]:
        """Encode unit vectors as packed sign bits plus correction factors for cosine estimation."""
        residuals = unit_vectors - self.centre
        rotated = residuals @ self._rotation
        l2_norm = np.linalg.norm(residuals, axis=1)
        l1_norm = np.maximum(np.abs(rotated).sum(axis=1), np.finfo(float).tiny)
        # Tangent of the angle between a rotated residual and its sign vector.
        tangent = np.sqrt(np.maximum(self.bits * (l2_norm / l1_norm) ** 2 - 1, 0))
        return {
            "code": _pack_bits(rotated > 0),
            "ones": (rotated > 0).sum(axis=1, dtype=np.int32),
            "base": residuals @ self.centre,
            "scale": l2_norm * (l2_norm / l1_norm),
            "error": l2_norm * tangent / math.sqrt(self.bits - 1),
        }

    def estimate(self, query: np.ndarray, codes: dict) -> tuple[np.ndarray, np.ndarray]:
        """Return cosine estimates and standard errors for a unit query against encoded vectors."""
        rotated = (query - self.centre) @ self._rotation
        low = rotated.min()
        step = np.ptp(rotated) / (2**QUERY_BITS - 1)
        levels = ((rotated - low) / (step or 1) + self._dither).astype(np.uint8)
        dot_products = np.zeros(len(codes["code"]), np.int32)
        for bit_plane in reversed(range(QUERY_BITS)):
            dot_products *= 2
            for code_word, query_word in zip(
                codes["code"].T, _pack_bits(levels >> bit_plane & 1)
            ):
                dot_products += np.bitwise_count(code_word & query_word)
        masked_sum = step * dot_products + low * codes["ones"]
        signed_sum = 2 * masked_sum - (step * levels.sum() + low * self.bits)
        cosine = codes["base"] + query @ self.centre + codes["scale"] * signed_sum
        return cosine, codes["error"] * np.linalg.norm(rotated)


def _search_tile(
    queries: pa.Table, shard: pa.Table, quantiser: Quantiser, k: int, z_score: float
) -> pa.Table:
    """Return the top ``k`` matches in an index shard for each query in a block."""
    ids = shard["vec_id"].to_numpy()
    unit_vectors = _to_unit_vectors(shard["embedding"])
    codes = {
        name: shard[name].to_numpy() for name in ("ones", "base", "scale", "error")
    }
    codes["code"] = np.asfortranarray(_to_matrix(shard["code"]).view(np.uint64))
    matches = []
    for query_id, query in zip(
        queries["vec_id"].to_numpy(), _to_unit_vectors(queries["embedding"])
    ):
        cosine, std_error = quantiser.estimate(query, codes)
        candidates = np.flatnonzero(ids != query_id)
        if len(candidates) > 4 * k:
            shortlist = candidates[np.argpartition(-cosine[candidates], 4 * k)[: 4 * k]]
            threshold = np.sort(unit_vectors[shortlist] @ query)[-k]
            cosine[shortlist] = np.inf
            candidates = candidates[
                (cosine + z_score * std_error)[candidates] >= threshold - 1e-12
            ]
        # Unlike a matrix product, this scores identical vectors equally regardless of row position.
        scores = (unit_vectors[candidates] * query).sum(axis=1)
        top_k = np.lexsort((ids[candidates], -scores))[:k]
        matches.append(
            (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*matches)], schema=MATCH_SCHEMA
    )


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return one finite, non-zero ``embedding`` per non-null ``vec_id``, keeping the minimum."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda v: v != 0)
    )
    grouped = vectors.where(is_valid).groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    )
    return grouped.agg(F.min("embedding").alias("embedding"))


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


@dataclass(frozen=True)
class VectorIndex:
    """Materialised ``rows`` (``vec_id``, ``embedding``, ``CODE_SCHEMA``) and their quantiser."""

    rows: DataFrame
    row_count: int
    quantiser: Quantiser

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        z_score: float = 3.0,
        tile_values: int = 1 << 20,
    ) -> DataFrame:
        """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id``, ``score``.

        Queries have the same schema and validation rules as indexed vectors. A query never matches
        the vector with its own id. The score is the exact cosine similarity, with ties broken by
        the smaller id. ``z_score`` is the width of the error bound in standard errors.

        Query blocks are cogrouped with index shards into tiles with about ``tile_values``
        components on the larger side. Both sides are hash-partitioned by id, so duplicate vectors
        cause no skew, and no vectors are collected to the driver.
        """
        quantiser = self.quantiser
        dimensions = len(quantiser.centre)
        query_df = materialise(
            _get_valid_vectors(queries).where(F.size("embedding") == dimensions),
            "queries",
        )
        num_shards = max(1, math.ceil(self.row_count * dimensions / tile_values))
        num_blocks = max(1, math.ceil(query_df.count() * dimensions * 16 / tile_values))
        query_df = query_df.select(
            "*",
            _hash_partition_id(num_blocks).alias("block"),
            _explode_partition_ids(num_shards).alias("shard"),
        )
        index_df = self.rows.select(
            "*",
            _explode_partition_ids(num_blocks).alias("block"),
            _hash_partition_id(num_shards).alias("shard"),
        )

        def search_tile(query_block: pa.Table, shard: pa.Table) -> pa.Table:
            if not len(query_block) or not len(shard):
                return MATCH_SCHEMA.empty_table()
            return _search_tile(query_block, shard, quantiser, k, z_score)

        tiles = query_df.groupBy("block", "shard").cogroup(
            index_df.groupBy("block", "shard")
        )
        matches = tiles.applyInArrow(
            search_tile, "query_id long, vec_id long, score double"
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window).alias("rank")
        return matches.select("query_id", rank, "vec_id", "score").where(
            F.col("rank") <= k
        )


def build_index(vectors: DataFrame, min_bits: int = 256, seed: int = 0) -> VectorIndex:
    """Build a quantised index from ``vec_id`` and ``embedding``; other columns are ignored.

    A row is dropped if its id is null, or if its vector is null, is zero, has a null or non-finite
    component, or does not have the most common dimension. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. Empty input produces an index that returns no matches.
    """
    valid_df = materialise(_get_valid_vectors(vectors), "vectors")
    dimension_counts = valid_df.groupBy(F.size("embedding").alias("dimensions")).count()
    dimensions, row_count = dimension_counts.orderBy(
        F.desc("count"), "dimensions"
    ).first() or (1, 0)
    valid_df = valid_df.where(F.size("embedding") == dimensions)

    def sum_unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(dimensions)
        for batch in batches:
            total += _to_unit_vectors(batch["embedding"]).sum(axis=0)
        yield pa.record_batch({"axis": np.arange(dimensions), "total": total})

    centre = np.zeros(dimensions)
    sums = (
        valid_df.mapInArrow(sum_unit_vectors, "axis long, total double")
        .groupBy("axis")
        .sum("total")
    )
    for axis, total in sums.collect():
        # Round off floating-point differences caused by the order of the partial sums.
        centre[axis] = round(total / max(row_count, 1), 6)
    quantiser = Quantiser(centre, min_bits, seed)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = quantiser.encode(_to_unit_vectors(batch["embedding"]))
            codes["code"] = list(codes["code"].view(np.int64))
            yield pa.record_batch(dict(zip(batch.column_names, batch.columns)) | codes)

    encoded_df = valid_df.mapInArrow(
        encode_batches, f"{valid_df.schema.toDDL()}, {CODE_SCHEMA}"
    )
    return VectorIndex(materialise(encoded_df, "vector-index"), row_count, quantiser)

"""Near-duplicate detection using SimHash fingerprints of word shingles.

Texts are read once and never shuffled. Fingerprints are deduplicated before the Hamming distance
search (``pigeonring.py``), so any number of exact duplicates adds only one row to that search.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from penstock.llm.pigeonring import BITS, find_hamming_links
from penstock.llm.texts import document_key, sanitised_text, with_computed_columns
from penstock.operators.components import connected_components
from penstock.operators.layout import with_join_hint
from penstock.sources.tables import materialise

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def fingerprint(text: bytes, shingle_size: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed integer: the bits set in over half of the shingle hashes.

    Shingles are hashed with XXH64 after ASCII lowercasing, and every occurrence counts. A text with
    fewer than ``shingle_size`` words is a single shingle. A text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(*(words[offset:] for offset in range(min(shingle_size, len(words)))))
    hashes = b"".join(map(xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED)))
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS)
    majority = bits.sum(axis=0, dtype=np.int32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def with_fingerprint(docs: DataFrame, shingle_size: int = SHINGLE_WORDS) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed over each full ``text``."""

    def fingerprint_batch(texts: pa.Array) -> dict:
        return {
            "fingerprint": [
                fingerprint(text, shingle_size) for text in texts.to_pylist()
            ]
        }

    return with_computed_columns(
        docs, sanitised_text().cast("binary"), fingerprint_batch, "fingerprint long"
    )


def near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_distance`` bits.

    Returns one row per input row, including duplicates, with ``key``, ``doc_id``, ``fingerprint``,
    ``component_id`` (the group's smallest id), ``component_size`` (its row count) and ``root``
    (its smallest fingerprint). Null, empty and blank texts have fingerprint 0 and are linked like
    any other text. ``component_id`` is null only if every id in the group is null.
    """
    keyed = docs.select(document_key().alias("key"), "text")
    fingerprints = materialise(
        with_fingerprint(keyed, shingle_size).drop("text"), "fingerprints"
    )
    fingerprint_counts = fingerprints.groupBy("fingerprint").agg(
        F.min("key.doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    distinct_fingerprints = materialise(fingerprint_counts, "distinct-fingerprints")

    edges = find_hamming_links(distinct_fingerprints, max_distance)
    roots = connected_components(edges, F.col("one"), F.col("other")).toDF(
        "fingerprint", "root"
    )
    duplicates = distinct_fingerprints.join(roots, "fingerprint", "left").where(
        "root IS NOT NULL OR copies > 1"
    )
    duplicates = duplicates.withColumn("root", F.coalesce("root", "fingerprint"))
    groups = duplicates.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.sum("copies").alias("component_size")
    )
    groups = materialise(groups, "duplicate-groups")
    members = duplicates.select("fingerprint", "root").join(
        with_join_hint(groups, groups.count()), "root"
    )
    members = materialise(members, "duplicate-members")
    return fingerprints.join(
        with_join_hint(members, members.count()), "fingerprint", "left"
    ).select(
        "key",
        "key.doc_id",
        "fingerprint",
        F.coalesce("component_id", "key.doc_id").alias("component_id"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
        F.coalesce("root", "fingerprint").alias("root"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep one row per ``near_duplicates`` group, with all its columns unchanged.

    The row with the smallest ``doc_id`` is kept, with ties broken by the lowest text hash. As long
    as the duplicate keys are small enough to broadcast, unique documents are not shuffled.
    """
    groups = near_duplicates(docs, shingle_size, max_distance).where(
        "component_size > 1"
    )
    has_min_id = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("leads")
    duplicate_keys = materialise(
        groups.select("key", "root", has_min_id).distinct(), "contested"
    )
    keyed = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    flagged = keyed.join(
        with_join_hint(duplicate_keys, duplicate_keys.count()), "key", "left"
    )
    canonical_docs = (
        flagged.where("leads").groupBy("root").agg(F.min_by("row", "key").alias("row"))
    )
    return (
        flagged.where("root IS NULL")
        .select("row.*")
        .union(canonical_docs.select("row.*"))
    )

"""Test SimHash fingerprints and near-duplicate groups against an all-pairs comparison."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from penstock.llm import queries
from penstock.llm.pigeonring import Ring, find_hamming_links
from penstock.llm.simhash import drop_near_duplicates, near_duplicates
from penstock.llm.texts import WORD
from penstock.sources.tables import create_literal_table
from tests.compare import assert_rows, collect_rows, fetch_sql_rows
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents, generate_text


def unsigned_fingerprint(text):
    words = re.findall(
        WORD, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def signed(value):
    return value - (value >> 63 << 64)


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def expected_groups(rows):
    doc_fingerprints = [
        (doc_id, unsigned_fingerprint(text)) for doc_id, text, *_ in rows
    ]
    fingerprints = {value for _, value in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 4)
    )
    for doc_id, value in doc_fingerprints:
        member_ids = [
            n
            for n, other in doc_fingerprints
            if other in components[value] and n is not None
        ]
        yield doc_id, value, min(member_ids, default=None)


@settings(deadline=None)
@given(st.sets(st.integers(0, 63), max_size=4), st.integers(1, 5))
def test_pairs_within_distance_share_a_key_and_pass_chain_filter(
    flipped_bits, key_length
):
    ring = Ring(4)
    difference = sum(1 << bit for bit in flipped_bits)
    chains = ring.chain_masks().tolist()
    assert any(
        not difference & mask
        and all(
            (difference & chain[start]).bit_count() <= n
            for n, chain in enumerate(chains)
        )
        for start, mask in ring.key_masks(key_length)
    )


@pytest.mark.parametrize(
    ("distance", "key_length", "block_rows"),
    [(4, None, 1024), (4, 3, 16), (7, 2, 40), (0, 1, 5)],
)
def test_connected_components_match_all_pairs_comparison(
    spark, distance, key_length, block_rows
):
    rng = random.Random(distance)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    chain = [rng.getrandbits(64)]
    for _ in range(150):
        chain.append(
            flip_random_bits(chain[-1], rng.choice([distance, distance, distance + 1]))
        )
    cluster = [flip_random_bits(2**63, rng.randint(0, 4)) for _ in range(400)]
    fingerprints = set(map(signed, chain + cluster))
    fingerprints_df = create_literal_table(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    edges = collect_rows(
        find_hamming_links(
            fingerprints_df, distance, key_length=key_length, block_rows=block_rows
        )
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_simhash_groups_query_matches_reference(spark, small_dir):
    expected = expected_groups(
        fetch_sql_rows("SELECT doc_id, text FROM documents", small_dir)
    )
    assert_rows(
        queries.simhash_groups(spark, small_dir).drop("component_size"),
        [
            (doc_id, f"{value:016x}", component_id)
            for doc_id, value, component_id in expected
        ],
    )


def test_handles_edge_case_rows(odd_docs, no_docs):
    assert_rows(
        near_duplicates(odd_docs).select("doc_id", "fingerprint", "component_id"),
        [
            (doc_id, signed(value), component_id)
            for doc_id, value, component_id in expected_groups(EDGE_CASE_ROWS)
        ],
    )
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert_rows(
        deduplicated_df.select(deduplicated_df.columns[:4]),
        {row for row in EDGE_CASE_ROWS if row[0] not in (1, 2)},
    )
    assert drop_near_duplicates(no_docs).isEmpty()


def test_removes_near_duplicates_and_keeps_distinct_texts(spark):
    text = generate_text(1, 3000)
    docs_df = create_documents(
        spark,
        [
            generate_text(2),
            text,
            text.upper(),
            text + " the end",
            generate_text(3),
            text,
        ],
    )
    assert collect_rows(drop_near_duplicates(docs_df), "doc_id") == [(0,), (1,), (4,)]

"""Test SimHash grouping against bit-by-bit reference fingerprints and brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    ascii_lower,
    create_documents_df,
    id_order,
    tokenize_whitespace,
    generate_corpus_with_duplicates,
    with_conflicting_columns,
)
from wakeline.llm.gray_index import gray_rank, find_spanning_edges
from wakeline.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    near_duplicate_groups,
    table_masks,
)


def reference_simhash(text):
    words = tokenize_whitespace(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_components(fingerprints, edges):
    components = {fp: frozenset([fp]) for fp in fingerprints}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def brute_force_components(fingerprints, max_distance):
    return find_components(
        fingerprints,
        (
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if (a ^ b).bit_count() <= max_distance
        ),
    )


def generate_clustered_fingerprints(seed, n_fingerprints):
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64) for _ in range(8)] + [0, 2**64 - 1]
    while len(fingerprints) < n_fingerprints:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    return sorted(set(fingerprints))


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_groups_match_brute_force(request, session):
    rows = generate_corpus_with_duplicates(6) + [
        (doc_id, "one copy of many") for doc_id in range(9000, 9060)
    ]
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = brute_force_components({fp for _, fp in fingerprints}, 4)
    assert sum(len(component) > 1 for component in components.values()) > 5
    expected = [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in fingerprints
                    if other_fp in components[fp]
                ),
                key=id_order,
            ),
        )
        for doc_id, fp in fingerprints
    ]
    actual = near_duplicate_groups(
        create_documents_df(request.getfixturevalue(session), rows)
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual],
        expected,
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    long_text = " ".join(map(str, range(200_000)))
    rows = [
        (3, "A b"),
        (3, "A b"),
        (4, "a  B"),
        (3, "other"),
        (None, "x"),
        (None, "x"),
        (6, None),
        (7, ""),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*rows, (9, long_text), (8, long_text + " more")])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [
        (3, "A b"),
        (3, "other"),
        (None, "x"),
        (6, None),
        (8, long_text + " more"),
    ]
    assert_same_rows(deduplicated_df.select("doc_id", "text").collect(), expected)
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_splitting_oversized_buckets_preserves_components(spark):
    fingerprints = generate_clustered_fingerprints(7, 700)
    signed_df = spark.createDataFrame(
        [(fp - (fp >> 63 << 64),) for fp in fingerprints], "fingerprint long"
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in find_hamming_edges(signed_df, 2, bucket_rows=4).collect()
    ]
    assert find_components(fingerprints, edges) == brute_force_components(
        fingerprints, 2
    )


@pytest.mark.parametrize("max_distance", [0, 1, 4, 7])
def test_index_components_match_brute_force(max_distance):
    fingerprints = generate_clustered_fingerprints(max_distance, 900)
    edges = find_spanning_edges(
        np.zeros(len(fingerprints), int),
        np.array(fingerprints, np.uint64),
        max_distance,
    )
    assert find_components(
        fingerprints, zip(*(endpoints.tolist() for endpoints in edges))
    ) == brute_force_components(fingerprints, max_distance)


def test_dense_cluster_yields_one_edge_per_non_root_fingerprint():
    members, roots = find_spanning_edges(
        np.zeros(2**16, int), np.arange(2**16, dtype=np.uint64), 4
    )
    assert len(members) == 2**16 - 1 and len(set(roots)) == 1


@pytest.mark.parametrize("n_fingerprints", [1, 10**7, 10**9, 10**12])
def test_similar_fingerprints_share_a_bucket_at_any_corpus_size(n_fingerprints):
    rng = random.Random(8)
    masks = table_masks(n_fingerprints, 4)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flipped_bits for mask in masks)


def test_gray_rank_inverts_gray_code():
    ranks = np.random.default_rng(9).integers(0, 2**64, 100, np.uint64)
    assert np.array_equal(gray_rank(ranks ^ (ranks >> np.uint64(1))), ranks)

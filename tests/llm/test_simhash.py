import itertools
import random

import pytest
import xxhash

from shelfmatch.llm import simhash
from tests.llm.corpora import (
    make_documents,
    random_text,
    sorted_tuples,
    with_conflicting_columns,
)

MASK = 2**64 - 1


def reference_fingerprint(text, width=4):
    words = (text or "").encode().lower().split()
    shingles = (
        [
            words[start : start + width]
            for start in range(max(1, len(words) - width + 1))
        ]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def partition(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a, b in itertools.combinations(set(fingerprints), 2)
        if ((a ^ b) & MASK).bit_count() <= radius
    ]


def collect_links(spark, fingerprints, radius):
    signed_rows = [
        (fingerprint - (fingerprint >> 63 << 64),) for fingerprint in fingerprints
    ]
    edges_df = simhash.link_fingerprints(
        spark.createDataFrame(signed_rows, "fingerprint bigint"), radius
    )
    return [(a & MASK, b & MASK) for a, b in edges_df.collect()]


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 5])
def test_edges_connect_exactly_the_fingerprints_within_hamming_radius(spark, radius):
    rng = random.Random(radius)
    fingerprints = {0, MASK}
    for _ in range(40):
        fingerprint = rng.getrandbits(64)
        for _ in range(8):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 2))
            )
            fingerprints.add(fingerprint)
    fingerprints |= {rng.getrandbits(64) & 0xF000_F00F_00F0_0F0F for _ in range(300)}
    edges = collect_links(spark, fingerprints, radius)
    expected = pairs_within_radius(fingerprints, radius)
    assert partition(fingerprints, edges) == partition(fingerprints, expected)
    assert len(set(map(frozenset, edges))) == len(edges)
    assert all((a ^ b).bit_count() <= radius for a, b in edges)


def test_dense_cluster_is_connected_without_emitting_all_pairs(spark):
    dense_cluster = {
        sum(1 << bit for bit in bits) for bits in itertools.combinations(range(40), 2)
    }
    edges = collect_links(spark, dense_cluster, 4)
    assert len(set(partition(dense_cluster, edges).values())) == 1
    assert len(edges) < len(pairs_within_radius(dense_cluster, 4)) / 3


@pytest.fixture(scope="module")
def corpus(odd_rows):
    """Build a corpus of edge-case rows, many exact duplicates, and chains of successive one-word edits."""
    rows = [*odd_rows, *((500 + n, random_text(77, 50)) for n in range(60))]
    for chain in range(6):
        words = random_text(chain, 400, "bb").split()
        for step in range(8):
            words[step * 40] = "changed"
            rows.append((400 - 10 * chain - step, " ".join(words)))
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    return (
        rows,
        fingerprints,
        partition(fingerprints, pairs_within_radius(fingerprints, 4)),
    )


def test_groups_match_brute_force(spark, corpus, either_plan):
    rows, fingerprints, groups = corpus

    def get_min_doc_id(fingerprint):
        return min(
            (
                row[0]
                for row, fp in zip(rows, fingerprints)
                if fp in groups[fingerprint] and row[0]
            ),
            default=None,
        )

    actual = simhash.group_near_duplicates(
        with_conflicting_columns(make_documents(spark, rows))
    ).collect()
    expected = [
        (doc_id, fp, get_min_doc_id(fp)) for (doc_id, _), fp in zip(rows, fingerprints)
    ]
    assert sorted_tuples(
        (doc_id, fp & MASK, min_id) for doc_id, fp, min_id in actual
    ) == sorted_tuples(expected)
    assert max(map(len, groups.values())) > 3


def test_keeps_exactly_one_row_per_group(spark, corpus):
    rows, fingerprints, groups = corpus
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    first_row_by_group = {}
    for row, fingerprint in sorted(
        zip(rows, fingerprints), key=lambda pair: (pair[0][0] is None, pair[0][0] or 0)
    ):
        first_row_by_group.setdefault(groups[fingerprint], row)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted_tuples(deduplicated_df.select("doc_id", "text")) == sorted_tuples(
        first_row_by_group.values()
    )


def test_empty_input_returns_empty_result(no_docs):
    assert simhash.group_near_duplicates(no_docs).collect() == []

"""Test SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

import random

import pytest
from xxhash import xxh64_intdigest

from feedtally.llm import lookups, queries
from feedtally.llm.hamming import find_spanning_edges
from feedtally.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, prose
from tests.support import rows, read_table_rows


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [f"{xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * bit.count("1") > len(hashes)] for bit in zip(*hashes)), 2
    )


def signed(value):
    return (value + 2**63) % 2**64 - 2**63


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_near_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and hamming_distance(a, b) <= max_distance
    ]


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_groups(docs):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in docs]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = reference_components(
        fingerprints, reference_near_pairs(fingerprints, 3)
    )
    min_doc_ids = {}
    for doc_id, fingerprint in sorted(
        row for row in doc_fingerprints if row[0] is not None
    ):
        min_doc_ids.setdefault(components[fingerprint], doc_id)
    return [
        (doc_id, fingerprint, min_doc_ids.get(components[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    ]


def generate_clustered_fingerprints():
    """Generate dense clusters and long chains with Hamming distances around the test thresholds."""
    rng, fingerprints = random.Random(5), set()
    for start in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))):
        variable_bits = rng.sample(range(64), 20)
        chain_tail = start
        for _ in range(70):
            flipped_bits = rng.sample(variable_bits, rng.randint(0, 6))
            fingerprints.add(start ^ sum(1 << bit for bit in flipped_bits))
            chain_tail ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))
            )
            fingerprints.add(chain_tail)
    return set(map(signed, fingerprints))


@pytest.mark.parametrize(
    ("most", "crowded"), [(0, 2048), (1, 3), (3, 2048), (3, 1), (4, 2048)]
)
def test_spanning_edges_yield_same_components_as_all_near_pairs(spark, most, crowded):
    fingerprints = generate_clustered_fingerprints()
    fingerprints_df = spark.createDataFrame(
        zip(fingerprints), "fingerprint bigint"
    ).coalesce(2)
    edges = rows(find_spanning_edges(fingerprints_df, most, crowded))
    assert all(0 < hamming_distance(*edge) <= most for edge in edges)
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, reference_near_pairs(fingerprints, most)
    )


def test_dense_cluster_yields_far_fewer_edges_than_near_pairs(spark):
    cluster = range(1 << 12)
    neighbours_per_node = 12 + 66 + 220
    edges = rows(find_spanning_edges(spark.range(len(cluster)).toDF("fingerprint"), 3))
    assert len(set(edges)) < len(cluster) * neighbours_per_node / 2 / 5
    assert set(reference_components(cluster, edges).values()) == {0}


def test_edge_cases_match_reference_groups(odd_docs):
    expected = [
        (doc_id, signed(fingerprint), min_id)
        for doc_id, fingerprint, min_id in reference_groups(EDGE_CASE_ROWS)
    ]
    assert rows(find_near_duplicate_groups(odd_docs)) == rows(expected)


@pytest.mark.parametrize("broadcast_facts", [0, lookups.BROADCAST_FACTS])
def test_keeps_one_complete_row_per_group(odd_docs, monkeypatch, broadcast_facts):
    monkeypatch.setattr(lookups, "BROADCAST_FACTS", broadcast_facts)
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    actual = rows(deduped_df.select("doc_id", "text", "lang", "source"))
    assert actual == rows(EDGE_CASE_ROWS[i] for i in (0, 1, 4, 7, 8, 9, 10))


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    expected = [(None, prose(1)), (None, prose(2)), (4, prose(3)), (4, prose(4))]
    docs_df = create_documents_df(
        spark, [*expected, (None, prose(1)), (None, prose(3)), (4, prose(4), "en")]
    )
    assert rows(drop_near_duplicates(docs_df).select("doc_id", "text")) == rows(
        expected
    )


def test_drops_slightly_edited_duplicate(spark):
    text = prose(1, 3000)
    docs_df = create_documents_df(
        spark, [(7, text), (3, text.upper() + " more"), (5, prose(2, 30))]
    )
    assert rows(drop_near_duplicates(docs_df).select("doc_id")) == [(3,), (5,)]


def test_empty_input_returns_no_groups(no_docs):
    assert (
        find_near_duplicate_groups(no_docs).collect()
        == drop_near_duplicates(no_docs).collect()
        == []
    )


def test_query_matches_reference_groups(spark, sample_dir):
    docs = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", min_id)
        for doc_id, fingerprint, min_id in reference_groups(docs)
    ]
    assert rows(queries.near_duplicates(spark, sample_dir)) == rows(expected)

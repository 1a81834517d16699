import random

import numpy as np
import pytest

from rotorwatch.llm import graph, queries
from rotorwatch.llm.simhash_dedup import (
    link_similar_fingerprints,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from rotorwatch.sources.tables import create_small_dataframe
from tests.llm.support import (
    row_multiset,
    documents,
    preserves_conflicting_columns,
    min_id_per_component,
    reference_simhash,
    prose,
)

LONG = prose(1, 30_000)
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "One"),
    (5, "oNE\x0b"),
    (6, "É two\xa0words"),
    (7, "é two\xa0words"),
    (9, LONG),
    (8, LONG + " more"),
    (10, prose(2, 40)),
    (10, prose(2, 40)),
    (10, prose(3, 40)),
    (None, prose(3, 40)),
    (None, prose(4, 40)),
]


def reference_duplicate_groups(rows):
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_simhash(text) for _, text in rows]
    return list(
        zip(
            ids,
            fingerprints,
            min_id_per_component(
                ids, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 3
            ),
        )
    )


@pytest.mark.parametrize("max_distance", [1, 3, 4])
def test_connected_components_match_all_pairs_comparison(spark, max_distance):
    rng = random.Random(max_distance)
    fingerprints = set()
    for _ in range(150):
        base_hash = rng.getrandbits(64)
        fingerprints |= {
            base_hash,
            base_hash
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6))),
        }
    fingerprints |= {base_hash ^ rng.getrandbits(18) for _ in range(120)} | {
        base_hash ^ 1 << 63
    }
    signed = np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()

    fingerprints_df = create_small_dataframe(
        spark, [(value,) for value in signed], "fingerprint LONG"
    )
    edges_df = create_small_dataframe(
        spark,
        link_similar_fingerprints(
            fingerprints_df, max_distance, block_size=16
        ).collect(),
        graph.EDGE_SCHEMA,
    )
    roots = dict(graph.connected_components(edges_df, links_per_task=100).collect())
    expected = min_id_per_component(
        signed,
        lambda i, j: ((signed[i] ^ signed[j]) % 2**64).bit_count() <= max_distance,
    )
    assert [roots.get(value, value) for value in signed] == expected


def test_star_edges_connect_shuffled_chain_to_min_node():
    nodes = np.random.default_rng(0).permutation(1000)
    members, roots = graph.to_star_edges(nodes[:-1], nodes[1:])
    assert members.tolist() == list(range(1, 1000)) and not roots.any()


def test_groups_edge_case_rows(spark):
    actual = find_near_duplicate_groups(documents(spark, EDGE_CASE_DOCUMENTS)).collect()
    assert row_multiset(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == row_multiset(reference_duplicate_groups(EDGE_CASE_DOCUMENTS))


def test_keeps_one_row_per_duplicate_group(spark):
    actual = drop_near_duplicates(documents(spark, EDGE_CASE_DOCUMENTS)).collect()
    assert row_multiset(row[:2] for row in actual) == row_multiset(
        EDGE_CASE_DOCUMENTS[i] for i in (0, 3, 5, 6, 8, 9, 11, 13)
    )
    assert preserves_conflicting_columns(actual)


def test_query_matches_brute_force(spark, sample_tables, sample_documents):
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_duplicate_groups(
            sample_documents
        )
    ]
    assert row_multiset(
        queries.simhash_near_duplicates(spark, sample_tables).collect()
    ) == row_multiset(expected)

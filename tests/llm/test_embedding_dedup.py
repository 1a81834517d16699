import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from rotorwatch.llm import pivot_tiles, queries
from rotorwatch.llm.embedding_dedup import (
    PivotIndex,
    estimate_link_recall,
    find_near_duplicate_vectors,
)
from rotorwatch.sources.tables import create_small_dataframe
from tests.llm.support import (
    row_multiset,
    min_id_per_component,
    with_conflicting_columns,
)


def table(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(
            spark, rows, "vec_id LONG, embedding ARRAY<DOUBLE>, label INT"
        )
    )


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def sample_vectors_at_cosine(rng, centres, cosine):
    """Sample one vector per centre with exactly the given cosine similarity to it."""
    noise = rng.standard_normal(centres.shape)
    orthogonal = normalize_vectors(
        noise - (noise * centres).sum(axis=1, keepdims=True) * centres
    )
    return cosine * centres + np.sqrt(1 - cosine**2) * orthogonal


def reference_adjacency_matrix(vectors, labels):
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    return adjacency & ~np.eye(len(vectors), dtype=bool)


def run(spark, vectors, **options):
    rows = [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)]
    return sorted(find_near_duplicate_vectors(table(spark, rows), **options).collect())


def test_recalls_pairs_just_above_threshold_without_false_positives(spark):
    rng = np.random.default_rng(1)
    centres = normalize_vectors(rng.standard_normal((1500, 64)))
    vectors = np.vstack(
        [
            centres,
            sample_vectors_at_cosine(rng, centres[:1000], 0.9301),
            sample_vectors_at_cosine(rng, centres[1000:], 0.9299),
        ]
    )
    actual = np.array([row.n_links for row in run(spark, vectors)])
    expected = reference_adjacency_matrix(vectors, np.zeros(len(vectors))).sum(axis=1)
    assert (actual <= expected).all()
    assert actual.sum() >= 0.97 * expected.sum()


def test_large_near_duplicate_cluster_is_exact_with_small_block_size(spark):
    rng = np.random.default_rng(2)
    centre = np.repeat(normalize_vectors(rng.standard_normal((1, 32))), 150, axis=0)
    tight = sample_vectors_at_cosine(rng, centre, 0.995)
    loose = sample_vectors_at_cosine(rng, centre[:60], 0.955)
    vectors = np.vstack(
        [rng.standard_normal((200, 32)), tight, loose, tight[:20], loose[:5]]
    )
    adjacency = reference_adjacency_matrix(vectors, np.zeros(len(vectors)))
    result = run(spark, vectors, index=PivotIndex(block_size=40))
    assert [row.n_links for row in result] == adjacency.sum(axis=1).tolist()
    assert [row.component_id for row in result] == min_id_per_component(
        range(len(vectors)), lambda i, j: adjacency[i, j]
    )


def test_borderline_pairs_are_verified_at_full_precision_and_counted_once(spark):
    step = np.arccos(0.93) / 3
    angles = step * np.arange(40) + np.random.default_rng(3).uniform(-1e-9, 1e-9, 40)
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    adjacency = reference_adjacency_matrix(vectors, np.zeros(len(vectors)))
    assert 5 < np.diagonal(adjacency, 3).sum() < 32
    assert [row.n_links for row in run(spark, vectors)] == adjacency.sum(
        axis=1
    ).tolist()


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1).filter(
            any
        ),
        min_size=1,
    )
)
def test_quantisation_error_is_within_bound(vectors):
    for vector, code, error_bound in zip(
        vectors, *pivot_tiles.quantise_vectors(pa.array(vectors))
    ):
        direction = normalize_vectors(
            np.frombuffer(code.as_py(), np.int8).astype(float)
        )
        assert (
            np.linalg.norm(
                pivot_tiles.normalise_vectors(pa.array([vector]), len(vector))
                - direction
            )
            <= error_bound
        )


def test_multi_batch_tile_returns_all_links_and_one_spanning_forest():
    rng, size = np.random.default_rng(4), 1500
    assert size**2 > 2 * pivot_tiles.MAX_PAIRS_PER_BATCH
    cluster_ids = rng.integers(0, 100, size)
    vectors = sample_vectors_at_cosine(
        rng, normalize_vectors(rng.standard_normal((100, 32)))[cluster_ids], 0.99
    )
    codes, error_bounds = pivot_tiles.quantise_vectors(pa.array(list(vectors)))
    columns = dict.fromkeys(["tile", *pivot_tiles.TILE_BLOCK_KEY], [0] * size) | {
        "code": codes,
        "slack": error_bounds,
    }
    columns |= {
        "node": np.arange(size),
        "copies": [1] * size,
        "core": [-1] * size,
        "permutation": [[0]] * size,
    }
    (result,) = pivot_tiles.search_tiles(0.93, 1, 1, [pa.record_batch(columns)])
    assert (
        result["links"].to_pylist()
        == (np.bincount(cluster_ids)[cluster_ids] - 1).tolist()
    )
    assert (
        result["b"].to_pylist()
        == (cluster_ids[:, None] == cluster_ids).argmax(axis=1).tolist()
    )


def test_recall_is_measured_against_brute_force(spark):
    rows = [
        (1, [1.0, 0.0], 1),
        (2, [1.0, 0.1], 1),
        (3, [1.0, 0.2], 1),
        (4, [1.0, 0.0], 2),
        (5, None, 1),
    ]
    link_counts = create_small_dataframe(
        spark, [(1, 1), (2, 2), (3, 1), (4, 0), (5, 0)], "vec_id LONG, n_links LONG"
    )
    assert (
        estimate_link_recall(table(spark, rows), link_counts, label_col="label")
        == 4 / 6
    )


def test_handles_edge_case_rows(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [1.0, inf]]
    rows = [
        (10 + 2 * index + copy, vector, 1)
        for index, vector in enumerate(invalid_vectors)
        for copy in (0, 1)
    ]
    rows += [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (None, [1e300, 1e298], 1),
        (2, [1e-300, 0.0], 1),
    ]
    rows += [(3, [1.0, 0.0], 2), (4, [1.0, 0.0], None), (5, [1.0, 0.0], None)]
    rows += [(6, [1.0, 0.0, 0.0], 1), (7, [1.0, 0.0, 0.1], 1), (8, [1.0, 0.0, 9.0], 1)]
    expected = [(1, 3, 1, True), (1, 3, 1, True), (None, 3, 1, False), (2, 3, 1, False)]
    expected += [(6, 1, 6, True), (7, 1, 6, False)]
    expected += [(vec_id, 0, vec_id, True) for vec_id in (3, 4, 5, 8, *range(10, 22))]
    assert row_multiset(
        find_near_duplicate_vectors(table(spark, rows), label_col="label").collect()
    ) == row_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(table(spark, [])).collect() == []


def test_job_matches_brute_force(spark, sample_tables):
    embeddings = pq.read_table(f"{sample_tables}/embeddings.parquet").sort_by("vec_id")
    ids = embeddings["vec_id"].to_pylist()
    adjacency = reference_adjacency_matrix(
        np.array(embeddings["embedding"].to_pylist()), embeddings["label"].to_numpy()
    )
    components = min_id_per_component(ids, lambda i, j: adjacency[i, j])
    expected = [
        (vec_id, n_links, min_id, vec_id == min_id)
        for vec_id, n_links, min_id in zip(ids, adjacency.sum(axis=1), components)
    ]
    assert row_multiset(
        queries.embedding_near_duplicates(spark, sample_tables).collect()
    ) == row_multiset(expected)

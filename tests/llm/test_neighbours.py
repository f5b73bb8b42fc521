import numpy as np
import pytest

from placelake.llm.neighbours import build_forest, recall, search_forest
from placelake.llm.queries import nearest_neighbours
from placelake.llm.vantage_tree import TreeSearch, build_tree
from tests.helpers import make_df, collect_sorted
from tests.llm.corpus import add_conflicting_columns


def embeddings(spark, rows):
    return make_df(spark, "vec_id bigint, embedding array<double>", rows)


def reference_nearest_neighbours(rows, query_ids, k):
    ids = np.array([i for i, _ in rows])
    vectors = np.array([vector for _, vector in rows])
    result = []
    for query_id in query_ids:
        scores = np.cumsum(vectors * vectors[ids == query_id], axis=1)[:, -1]
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        result += [
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_k, 1)
        ]
    return result


def test_unrelaxed_search_is_exact_with_varying_norms_ties_and_duplicates(spark):
    rng = np.random.default_rng(1)
    scaled_vectors = rng.normal(size=(600, 3)) * rng.lognormal(size=(600, 1))
    vectors = rng.permutation(
        [*scaled_vectors, *rng.integers(1, 4, size=(200, 3)), *[[3.1, 0.7, -2.3]] * 400]
    )
    rows = list(enumerate(vectors.tolist()))
    embeddings_df = embeddings(spark, rows)
    forest = build_forest(embeddings_df, shard_values=1500, leaf_size=8)
    neighbours_df = search_forest(
        forest,
        embeddings_df.filter("vec_id % 10 = 0"),
        7,
        relaxation=1,
        queries_per_block=50,
    )
    assert forest.n_shards == 3 and forest.trees.count() == len(rows)
    assert collect_sorted(neighbours_df) == reference_nearest_neighbours(
        rows, range(0, 1200, 10), 7
    )


@pytest.mark.parametrize("leaf_size", [2, 16])
def test_relaxed_search_compares_fewer_vectors_and_meets_approximation_bound(leaf_size):
    vectors = np.random.default_rng(2).normal(size=(2000, 4))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    order, distance_bounds = build_tree(vectors, leaf_size)
    exact, relaxed = (
        TreeSearch(order, vectors[order], distance_bounds, leaf_size).run(
            np.arange(50), vectors[:50], 5, relaxation
        )
        for relaxation in (1, 3)
    )
    assert exact.ids.ravel().tolist() == [
        row[2]
        for row in reference_nearest_neighbours(list(enumerate(vectors)), range(50), 5)
    ]
    assert relaxed.n_compared.mean() < exact.n_compared.mean() < len(vectors) / 5
    assert (np.sqrt(2 - 2 * relaxed.scores) <= 3 * np.sqrt(2 - 2 * exact.scores)).all()


def test_handles_edge_case_rows_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 10),
        (None, [9.0, 9.0]),
        (1, [1.0, 0.0]),
        (2, [-1.0, 1.0]),
        (2, [-1.0, 1.0]),
    ]
    rows += [(3, [1.0] * 5000), (4, [2.0] * 5000), (5, [1.0])]
    embeddings_df = add_conflicting_columns(
        embeddings(spark, rows), "vector", "shard", "score", "rank"
    )
    neighbours_df = search_forest(build_forest(embeddings_df), embeddings_df, 20)
    assert collect_sorted(neighbours_df) == [
        (1, 1, 2, -1.0),
        (2, 1, 1, -1.0),
        (3, 1, 4, 10_000.0),
        (4, 1, 3, 10_000.0),
    ]
    assert recall(neighbours_df.filter("query_id = 1"), neighbours_df) == 0.25
    assert (
        search_forest(build_forest(embeddings_df.limit(0)), embeddings_df, 20).count()
        == 0
    )


def test_recall_on_sample_embeddings(spark, any_dir):
    rows = collect_sorted(
        spark.read.parquet(f"{any_dir}/embeddings.parquet")
        .select("vec_id", "embedding")
        .dropna()
    )
    expected = {
        (q, i, score)
        for q, _, i, score in reference_nearest_neighbours(
            rows, [i for i, _ in rows if i % 20 == 0], 20
        )
    }
    actual = set(
        collect_sorted(
            nearest_neighbours(spark, any_dir), "query_id", "vec_id", "score"
        )
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.99 * len(
        expected
    )

"""Test approximate nearest neighbour search on a k-means tree against brute force."""

import numpy as np
import pytest

from flowmart.llm.corpus import EMBEDDINGS
from flowmart.llm.kmeans_tree import KMeansTree
from flowmart.llm.neighbours import build_index, calibrate_visits, nearest_neighbours
from flowmart.llm.queries import similar_embeddings
from flowmart.sources.tables import literal_table
from tests.llm.samples import read_records, write_table
from tests.support import sorted_rows


def recall(results, vectors, query_ids, k):
    """Return recall@k, also asserting the ranks, scores and ordering of each query's results."""
    hits = 0
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        neighbours = [row for row in results if row[0] == query_id]
        assert [rank for _, rank, _, _ in neighbours] == list(range(1, k + 1))
        assert [score for *_, score in neighbours] == pytest.approx(
            [scores[vec_id] for _, _, vec_id, _ in neighbours], rel=1e-12
        )
        assert neighbours == sorted(neighbours, key=lambda row: (-row[3], row[2]))
        hits += len(
            {vec_id for _, _, vec_id, _ in neighbours}
            & set(sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k])
        )
    assert len(results) == k * len(query_ids)
    return hits / len(results)


def test_recall_on_sample_embeddings(spark, large_data_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_records(large_data_dir, "embeddings")
    }
    results = sorted_rows(similar_embeddings(spark, large_data_dir))
    assert (
        recall(results, vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20)
        >= 0.9
    )


def test_unnormalized_clusters_need_few_leaf_visits_and_skewed_leaf_is_split(spark):
    rng = np.random.default_rng(0)
    points = (
        rng.normal(size=(20, 16))[rng.integers(20, size=1500)]
        + rng.normal(0, 0.2, (1500, 16))
    ).astype("float32")
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    embeddings_df = literal_table(spark, vectors.items(), EMBEDDINGS)
    index = build_index(embeddings_df, leaf_rows=8, sample_rows=900)
    assert calibrate_visits(index, index.vectors, 10, 0.95, 64) < index.tree.leaves / 3
    results = sorted_rows(
        nearest_neighbours(
            index,
            embeddings_df.filter("vec_id % 7 = 0"),
            10,
            calibration_queries=64,
            block_rows=50,
        )
    )
    assert recall(results, vectors, range(0, 1500, 7), 10) >= 0.9


def test_traversal_visits_every_leaf_once():
    points = np.random.default_rng(1).normal(size=(2000, 8))
    tree = KMeansTree(points, leaf_rows=10, branching=4, seed=0)
    assert sorted(tree.best_bins(points[0])) == list(range(tree.leaves))


def test_excludes_invalid_rows_and_breaks_ties_by_lowest_id(spark, tmp_path):
    valid_records = [
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (1, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [9.0, 9.0, 9.0],
    ]
    records = [
        *valid_records,
        (None, [9.0, 9.0]),
        *((20 * i, vector) for i, vector in enumerate(invalid_vectors, 1)),
    ]
    result_df = similar_embeddings(
        spark, write_table(tmp_path, records, "embeddings", EMBEDDINGS)
    )
    assert sorted_rows(result_df) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]


@pytest.mark.parametrize("records", [[], [(0, [1.0], "a", "b", "c")]])
def test_no_candidates_returns_no_rows_despite_column_name_collisions(
    spark, tmp_path, records
):
    schema = f"{EMBEDDINGS}, id string, leaf string, score string"
    assert (
        similar_embeddings(
            spark, write_table(tmp_path, records, "embeddings", schema)
        ).collect()
        == []
    )

"""Approximate nearest neighbour search by inner product, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every vector is assigned to a leaf. Brute-force search on a sample
of the queries provides the ground truth, and the number of probed leaves is increased until the target recall
is met. All queries then traverse the tree best-bin-first and are routed to the shards that hold their leaves.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    desc,
    exists,
    forall,
    lit,
    xxhash64,
)

from flowmart.functions.lanes import explode_salts, hash_salt
from flowmart.llm.batches import lengths_to_offsets
from flowmart.llm.kmeans_tree import KMeansTree
from flowmart.operators.relational import broadcast_if_small, top_k_per_group
from flowmart.sources.workspace import materialize, materialize_next_state

_HITS_SCHEMA = "query_id bigint, id bigint, leaf int, score double"
_SCORE_BATCH_SIZE = 1 << 20
_MIN_SAMPLE_PER_LEAF = 8

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Index:
    """A vector index: the `tree`, the indexed `vectors` (`id`, `vector`, `leaf`) and the number of `rows` per leaf."""

    tree: KMeansTree
    vectors: DataFrame
    rows: np.ndarray
    dimensions: int


def build_index(
    df: DataFrame,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
    leaf_rows: int = 32,
    branching: int = 16,
    sample_rows: int = 65_536,
    seed: int = 0,
) -> Index:
    """Index all valid rows, using a tree fitted on at most `sample_rows` of them.

    A row is skipped if its key is null, or if its vector is null, is all zeros, contains a null or non-finite
    value, or is not of the most common length. Rows are deduplicated by key, keeping the smallest vector.
    """
    vectors = materialize(_valid_vectors(df, key_col, vector_col))
    most_common = (
        vectors.groupBy(F.size("vector").alias("size"))
        .count()
        .orderBy(desc("count"), "size")
        .first()
    )
    dimensions, total = most_common or (1, 0)
    valid = vectors.filter(F.size("vector") == dimensions)

    raw_sample = _sample(valid, total, sample_rows, seed)
    # Deduplicate the sample so that a very frequent vector does not take up most of the leaves.
    sample = (
        np.unique(_to_matrix(raw_sample["vector"]), axis=0)
        if total
        else np.zeros((1, 1))
    )
    sample_per_leaf = max(
        leaf_rows * len(raw_sample) // max(total, 1),
        min(leaf_rows, _MIN_SAMPLE_PER_LEAF),
    )
    tree = KMeansTree(sample, sample_per_leaf, branching, seed)

    def assign_leaves(batch: pa.Array) -> pa.Array:
        return pa.array(tree.assign(_to_matrix(batch)))

    indexed = materialize_next_state(
        vectors, valid.withColumn("leaf", arrow_udf(assign_leaves, "int")("vector"))
    )
    counts = dict(indexed.groupBy("leaf").count().collect())
    return Index(
        tree,
        indexed,
        np.array([counts.get(leaf, 0) for leaf in range(tree.leaves)]),
        dimensions,
    )


def nearest_neighbours(
    index: Index,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
    calibration_queries: int = 256,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's approximate top `k` as `query_id`, one-based `rank`, `key_col` and the exact `score`.

    A query never matches the row with its own key, and returns all other rows if there are fewer than `k`.
    Ties are broken by the smaller key. Queries that `build_index` would skip return no rows. `recall` is
    calibrated on at most `calibration_queries` queries. Each task holds about `block_rows` vectors and as
    many queries at a time, regardless of skew in leaf sizes or in queries per leaf.
    """
    queries = materialize(
        _valid_vectors(queries, key_col, vector_col).filter(
            F.size("vector") == index.dimensions
        )
    )
    num_probes = calibrate_visits(index, queries, k, recall, calibration_queries)
    shards = _Shards(index.rows, block_rows)
    probes = materialize(_build_probes(index, queries, shards, num_probes, k))

    salt_counts = broadcast_if_small(
        probes.groupBy("shard").agg(F.ceil(count("*") / block_rows).alias("lanes"))
    )
    indexed = index.vectors.withColumn("shard", shards.of_row("leaf", "id")).join(
        salt_counts, "shard"
    )
    indexed = indexed.select(
        "id",
        "vector",
        "leaf",
        col("shard").alias("home"),
        explode_salts(col("lanes")).alias("lane"),
    )
    salted = (
        probes.join(salt_counts, "shard")
        .withColumn("lane", hash_salt("id", col("lanes")))
        .drop("lanes")
    )

    def search(shard_queries: pa.Table, shard_vectors: pa.Table) -> pa.Table:
        return _top_k_hits(shard_queries, shard_vectors, k)

    hits = (
        salted.groupBy("shard", "lane")
        .cogroup(indexed.groupBy("home", "lane"))
        .applyInArrow(search, _HITS_SCHEMA)
    )
    return _rank_hits(hits, k).select(
        "query_id", col("position").alias("rank"), col("id").alias(key_col), "score"
    )


def calibrate_visits(
    index: Index, queries: DataFrame, k: int, recall: float, sample_rows: int
) -> int:
    """Return the fewest leaves to probe so that mean sample recall minus two standard errors reaches `recall`."""
    sample = _sample(queries, queries.count(), sample_rows, seed=-1)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_k_hits(sample, pa.table(batch), k).to_batches()

    ground_truth = _rank_hits(
        index.vectors.mapInArrow(brute_force_search, _HITS_SCHEMA), k
    )
    true_leaves = dict(
        ground_truth.groupBy("query_id").agg(collect_list("leaf")).collect()
    )
    if not true_leaves:
        return index.tree.leaves

    vector_by_id = dict(zip(sample["id"].to_pylist(), _to_matrix(sample["vector"])))
    recalls = np.array(
        [
            np.bincount(leaves, minlength=index.tree.leaves)[
                list(index.tree.best_bins(vector_by_id[query_id]))
            ]
            / len(leaves)
            for query_id, leaves in sorted(true_leaves.items())
        ]
    ).cumsum(axis=1)
    lower_bounds = recalls.mean(axis=0) - 2 * recalls.std(axis=0) / np.sqrt(
        len(recalls)
    )
    num_probes = next(
        (n for n, bound in enumerate(lower_bounds, 1) if bound >= recall),
        index.tree.leaves,
    )
    _log.info(
        "%d of %d leaves give a recall of %.3f",
        num_probes,
        index.tree.leaves,
        recalls[:, num_probes - 1].mean(),
    )
    return num_probes


class _Shards:
    """Partitions the concatenated leaves into equal shards of at most `block_rows`. A large leaf spans several."""

    def __init__(self, rows: np.ndarray, block_rows: int) -> None:
        total = max(int(rows.sum()), 1)
        self._rows = rows
        self._starts = lengths_to_offsets(rows)
        self._shard_rows = ceil(total / ceil(total / block_rows))

    def of_row(self, leaf_col: str, key_col: str) -> Column:
        """Return the shard of an indexed vector by hashing its key to an offset within its leaf."""

        def assign_shards(leaves: pa.Array, hashes: pa.Array) -> pa.Array:
            leaf_ids = leaves.to_numpy()
            return pa.array(
                (self._starts[leaf_ids] + hashes.to_numpy() % self._rows[leaf_ids])
                // self._shard_rows
            )

        return arrow_udf(assign_shards, "bigint")(leaf_col, xxhash64(key_col))

    def holding(self, leaves: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Group `leaves` by shard, listing each leaf under every shard it spans."""
        leaves = np.sort(leaves[self._rows[leaves] > 0])
        first_shards = self._starts[leaves] // self._shard_rows
        spans = (self._starts[leaves + 1] - 1) // self._shard_rows - first_shards + 1
        shards = np.repeat(
            first_shards - lengths_to_offsets(spans)[:-1], spans
        ) + np.arange(spans.sum())
        unique_shards, offsets = np.unique(shards, return_index=True)
        return zip(
            unique_shards.tolist(), np.split(np.repeat(leaves, spans), offsets[1:])
        )


def _build_probes(
    index: Index, queries: DataFrame, shards: _Shards, num_probes: int, k: int
) -> DataFrame:
    """Return one row per query and `shard`, with the `leaves` to probe in that shard."""
    tree, leaf_sizes = index.tree, index.rows.tolist()
    chunk_size = max(_SCORE_BATCH_SIZE // (num_probes * index.dimensions), 1)

    def select_leaves(query: np.ndarray) -> np.ndarray:
        leaves, num_candidates = [], 0
        for leaf in tree.best_bins(query):
            leaves.append(leaf)
            num_candidates += leaf_sizes[leaf]
            if len(leaves) >= num_probes and num_candidates > k:
                break
        return np.array(leaves, np.int32)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            probes = [
                (row, *probe)
                for row, query in enumerate(_to_matrix(chunk["vector"]))
                for probe in shards.holding(select_leaves(query))
            ]
            if probes:
                query_idx, shard_ids, leaves = zip(*probes)
                routed = chunk.take(list(query_idx)).append_column(
                    "shard", pa.array(shard_ids, pa.int64())
                )
                yield routed.append_column(
                    "leaves", pa.array(leaves, pa.list_(pa.int32()))
                )

    # Tree traversal is expensive relative to row size, so repartition the queries however small the input is.
    repartitioned = queries.repartition(
        int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")), "id"
    )
    return repartitioned.mapInArrow(
        route, "id bigint, vector array<double>, shard bigint, leaves array<int>"
    )


def _top_k_hits(queries: pa.Table, indexed: pa.Table, k: int) -> pa.Table:
    """Return each query's top `k` indexed rows, restricted to its `leaves` if that column is present."""
    hits = [
        pa.schema(
            {"query_id": "int64", "id": "int64", "leaf": "int32", "score": "double"}
        ).empty_table()
    ]
    if not len(queries) or not len(indexed):
        return hits[0]
    ids = indexed["id"].to_numpy()
    leaves = indexed["leaf"].to_numpy()
    vectors = _to_matrix(indexed["vector"])
    chunk_size = max(_SCORE_BATCH_SIZE // len(ids), 1)
    for start in range(0, len(queries), chunk_size):
        chunk = queries.slice(start, chunk_size)
        query_ids = chunk["id"].to_numpy()
        mask = query_ids[:, None] != ids
        if "leaves" in chunk.column_names:
            mask &= np.array(
                [
                    np.isin(leaves, probed.values.to_numpy(), kind="table")
                    for probed in chunk["leaves"]
                ]
            )
        query_idx, vector_idx, scores = _top_scores(
            _to_matrix(chunk["vector"]), vectors, ids, mask, k
        )
        hits.append(
            pa.table(
                {
                    "query_id": query_ids[query_idx],
                    "id": ids[vector_idx],
                    "leaf": leaves[vector_idx],
                    "score": scores,
                }
            )
        )
    return pa.concat_tables(hits)


def _top_scores(
    queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, vector indices and scores of each query's top `k` pairs where `mask` is true.

    Matrix multiplication may round identical vectors differently, so it is only used to select candidates.
    Their scores are then recomputed deterministically by summing in component order.
    """
    approx_scores = np.where(mask, queries @ vectors.T, -np.inf)
    kth_score = np.partition(approx_scores, -min(k, len(ids)), axis=1)[
        :, -min(k, len(ids))
    ]
    tolerance = (
        1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
    )
    query_idx, vector_idx = np.nonzero(
        mask & ~(approx_scores < (kth_score - tolerance)[:, None])
    )
    scores = np.zeros(len(query_idx))
    for query_component, vector_component in zip(queries.T, vectors.T):
        scores += query_component[query_idx] * vector_component[vector_idx]
    order = np.lexsort((ids[vector_idx], -scores, query_idx))
    top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
    return query_idx[top_k], vector_idx[top_k], scores[top_k]


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(hits, ["query_id"], [desc("score"), "id"], k)


def _sample(rows: DataFrame, total: int, size: int, seed: int) -> pa.Table:
    """Sample at most `size` of `total` rows by hashing `id`. A pre-filter keeps tasks from emitting many extra rows."""
    uniform_hash = xxhash64(lit(seed), "id") / 2.0**64 + 0.5
    return (
        rows.filter(uniform_hash * total <= 1.25 * size)
        .orderBy(uniform_hash, "id")
        .limit(size)
        .toArrow()
    )


def _valid_vectors(df: DataFrame, key_col: str, vector_col: str) -> DataFrame:
    rows = df.select(
        col(key_col).cast("bigint").alias("id"),
        col(vector_col).cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda x: F.abs(x) < float("inf"))
    valid = rows.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )
    return valid.groupBy("id").agg(F.min("vector").alias("vector"))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return combined.flatten().to_numpy().reshape(len(vectors), -1)

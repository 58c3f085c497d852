"""N-gram Jaccard similarity self-join using MinHash LSH banding, with verification on the full sets.

1. Documents with identical n-gram sets are deduplicated into one node, so duplicates add no further work.
2. Nodes are shuffled by band hash. Nodes that share a bucket are candidates.
3. Candidates are partitioned into blocks of bounded size, co-locating nodes from the same bucket where possible.
   A tile is a pair of blocks that share a bucket, or a block paired with itself.
4. One task verifies the candidate pairs of a tile. Each pair belongs to exactly one tile, large buckets are
   spread across many tiles, and a task only needs to emit a count and one link per node.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from flowmart.functions.lanes import hash_salt
from flowmart.llm.batches import map_texts, lengths_to_offsets
from flowmart.llm.columns import digest, record, whole_text
from flowmart.llm.minhash import Banding, ngram_sets, set_digests, similar_sets
from flowmart.operators.graphs import connected_components
from flowmart.operators.relational import broadcast_if_small, lookup_join
from flowmart.sources.workspace import (
    make_unique_name,
    materialize,
    materialize_next_state,
)

_CHUNK_BYTES = 1 << 20
# Minimum weight of a set, in n-grams. This also bounds the number of sets per block.
_MIN_WEIGHT = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose word `n`-gram sets have a Jaccard similarity of at least `threshold`.

    A pair exactly at the threshold is found with probability `recall`, and more similar pairs with higher probability.
    There are no false positives. `block_grams`, the average number of n-grams per block, only affects partitioning.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    seed: int = 0
    block_grams: int = 1 << 18

    @property
    def banding(self) -> Banding:
        """The LSH band and row counts that achieve the target recall."""
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)


def link_documents(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Cluster near-duplicates, returning `key`, `class_id`, `n_links` and `copy_of` for each input row.

    `n_links` counts the other rows linked to this one, including exact duplicates. A cluster is a connected
    component of links, and `class_id` is its smallest key. `copy_of` is the smallest key with an identical
    n-gram set. Texts that are null or have no words are never linked. Repeated rows count as exact
    duplicates, and keys may be null or non-unique.
    """
    rows, nodes = _sketch(docs, config, text, key)
    candidates = _find_candidates(docs, nodes, config, text, key)
    link_summary = _summarise(candidates, _all_tiles(candidates), config.threshold)
    return _assign_clusters(rows, nodes, link_summary).select(
        col("key").alias(key), "class_id", "n_links", "copy_of"
    )


def similar_pairs(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Return all linked pairs of distinct n-gram sets as `left_id`, `right_id` and `jaccard`.

    The ids are the `copy_of` values from `link_documents`. Unlike that output, this one is quadratic in cluster size.
    """

    def verify_pairs(tile: pa.Table) -> pa.Table:
        nodes, _, links = _verify_tile(tile, config.threshold)
        matches = [
            (nodes[node_idx], nodes[neighbours], scores)
            for node_idx, neighbours, scores in links
        ]
        schema = pa.schema(
            {
                "node": pa.int64(),
                "partners": pa.list_(pa.int64()),
                "jaccard": pa.list_(pa.float64()),
            }
        )
        return pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in matches], schema
        )

    _, nodes = _sketch(docs, config, text, key)
    candidates = _find_candidates(docs, nodes, config, text, key)
    pairs = (
        _group_sets_by_tile(candidates, _all_tiles(candidates))
        .applyInArrow(
            verify_pairs, "node bigint, partners array<bigint>, jaccard array<double>"
        )
        .select(
            "node",
            inline(arrays_zip("partners", "jaccard")).alias("partner", "jaccard"),
        )
    )
    node_keys = nodes.select("node", "copy_of")
    keyed_pairs = pairs.join(node_keys.toDF("node", "one"), "node").join(
        node_keys.toDF("partner", "other"), "partner"
    )
    return keyed_pairs.select(
        least("one", "other").alias("left_id"),
        greatest("one", "other").alias("right_id"),
        "jaccard",
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Keep the row with the smallest key in each cluster, with all its columns. Texts with no words are always kept.

    Clusters match those of `link_documents`. Link counts are not needed here, so pairs already known to be in the
    same cluster skip verification, and the cost of a very large near-duplicate cluster is roughly linear in its size.
    """
    rows, nodes = _sketch(docs, config, text, key)
    link_summary = _link_candidates(
        _find_candidates(docs, nodes, config, text, key), config
    )
    cluster_members = _assign_clusters(rows, nodes, link_summary).filter("n_links > 0")
    row_counts = materialize(cluster_members.groupBy("row", "is_first").count())
    digest_col = make_unique_name("row")
    keyed_docs = docs.withColumn(digest_col, _row_digest(text, key))
    excluded_digests = broadcast_if_small(
        row_counts.filter("NOT is_first OR count > 1").select("row").toDF(digest_col)
    )
    repeated_digests = broadcast_if_small(
        row_counts.filter("is_first AND count > 1").select("row").toDF(digest_col)
    )
    deduplicated = keyed_docs.join(
        repeated_digests, digest_col, "left_semi"
    ).dropDuplicates([digest_col])
    return (
        keyed_docs.join(excluded_digests, digest_col, "left_anti")
        .union(deduplicated)
        .drop(digest_col)
    )


def _assign_clusters(
    rows: DataFrame, nodes: DataFrame, link_summary: DataFrame
) -> DataFrame:
    """Build the `link_documents` output, plus the `row` digest and an `is_first` flag for cluster representatives."""
    nodes = materialize(
        nodes.drop("bands")
        .join(
            link_summary.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(_components(link_summary), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    representative = F.min(
        record(unnamed=col("copy_of").isNull(), key=col("copy_of"), row=col("row"))
    )
    clusters = lookup_join(
        nodes.drop("row"),
        nodes.groupBy("component").agg(representative.alias("first")),
        ["component"],
    )
    return (
        rows.select("key", "row", "grams")
        .join(clusters, "grams", "left")
        .select(
            "key",
            "row",
            coalesce("first.key", "key").alias("class_id"),
            (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias(
                "n_links"
            ),
            coalesce("copy_of", "key").alias("copy_of"),
            (col("first.row") == col("row")).alias("is_first"),
        )
    )


def _sketch(
    docs: DataFrame, config: SimilarityConfig, text: str, key: str
) -> tuple[DataFrame, DataFrame]:
    """Compute MinHash sketches and deduplicate identical n-gram sets.

    Returns all rows with their set digest (`grams`), and one `node` per distinct set with its
    representative `row` and row count (`copies`).
    """
    sketch = _ngram_set_struct(text, config, with_grams=False)
    rows = materialize(
        docs.select(
            col(key).alias("key"),
            _row_digest(text, key).alias("row"),
            inline(array(sketch)),
        )
    )
    representative = F.min(struct(col("key").isNull(), "key", "row", "size", "bands"))
    nodes = (
        rows.filter("size > 0")
        .groupBy("grams")
        .agg(representative.alias("first"), count("*").alias("copies"))
        .select(
            "grams",
            col("first.key").alias("copy_of"),
            "first.row",
            "first.size",
            "first.bands",
            "copies",
        )
    )
    return rows, materialize(nodes.withColumn("node", monotonically_increasing_id()))


class _Candidates(NamedTuple):
    """Nodes sharing an LSH bucket: bucket membership (`mates`), block assignments (`blocks`) and full n-gram `sets`."""

    mates: DataFrame
    blocks: DataFrame
    sets: DataFrame


def _find_candidates(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig, text: str, key: str
) -> _Candidates:
    """Find nodes that share a bucket and group them by `leader`, the minimum node hash within two bucket hops.

    N-grams are recomputed only for these candidates.
    """
    postings = nodes.select("node", explode("bands").alias("band"))
    buckets = postings.groupBy("band").agg(
        F.min(xxhash64("node")).alias("leader"), count("*").alias("members")
    )
    shared_postings = materialize(
        postings.join(
            broadcast_if_small(buckets.filter("members > 1").drop("members")), "band"
        )
    )

    bucket_members = shared_postings.drop("leader")
    min_leader = F.min("leader").alias("leader")
    propagated_leaders = (
        bucket_members.join(shared_postings.groupBy("node").agg(min_leader), "node")
        .groupBy("band")
        .agg(min_leader)
    )
    weights = nodes.select("node", greatest("size", lit(_MIN_WEIGHT)).alias("weight"))
    node_groups = (
        lookup_join(bucket_members, propagated_leaders, ["band"])
        .groupBy("node")
        .agg(min_leader)
        .join(weights, "node")
    )
    blocks = _assign_blocks(node_groups, config.block_grams)

    candidate_rows = broadcast_if_small(
        nodes.join(blocks, "node").select("row", "node", "copies", "block")
    )
    texts = docs.select(
        _row_digest(text, key).alias("row"), col(text).alias("text")
    ).join(candidate_rows, "row")
    full_set = _ngram_set_struct("text", config, with_grams=True).alias("set")
    sets = materialize(
        texts.dropDuplicates(["node"]).select("node", "copies", "block", full_set)
    )
    return _Candidates(bucket_members, blocks, sets)


def _assign_blocks(node_groups: DataFrame, block_grams: int) -> DataFrame:
    """Assign each node a `block`, salting each `leader` group into `lanes` blocks based on its total `weight`."""
    node_groups = materialize(node_groups)
    salt_counts = node_groups.groupBy("leader").agg(
        ceil(F.sum("weight") / block_grams).alias("lanes")
    )
    block = xxhash64("leader", hash_salt("node", col("lanes")))
    return materialize_next_state(
        node_groups,
        lookup_join(node_groups, salt_counts, ["leader"]).withColumn("block", block),
    )


def _all_tiles(candidates: _Candidates) -> DataFrame:
    band_blocks = materialize(
        candidates.mates.join(candidates.blocks, "node")
        .select("band", "block")
        .distinct()
    )
    return _distinct_tiles(
        band_blocks.toDF("band", "one").join(band_blocks.toDF("band", "other"), "band")
    )


def _distinct_tiles(block_pairs: DataFrame) -> DataFrame:
    ordered_pair = least("one", "other").alias("left"), greatest("one", "other").alias(
        "right"
    )
    return materialize(block_pairs.select(*ordered_pair).distinct())


def _link_candidates(candidates: _Candidates, config: SimilarityConfig) -> DataFrame:
    """Find enough links to produce the same clusters as `_summarise` over all tiles, skipping redundant comparisons.

    Each `leader` group spanning several blocks is first compared with its own first block. Any resulting
    component larger than one block is a core and is repartitioned into dedicated blocks. Tiles within
    a single core are then skipped, since its nodes are already connected.
    """
    salted_nodes = candidates.blocks.filter("lanes > 1")
    star_tiles = _distinct_tiles(
        salted_nodes.select(xxhash64("leader", lit(0).cast("bigint")), "block").toDF(
            "one", "other"
        )
    )
    initial_links = _summarise(candidates, star_tiles, config.threshold)
    node_components = materialize(
        candidates.blocks.join(_components(initial_links), "node", "left")
    )
    cores = (
        node_components.groupBy("component")
        .agg((F.sum("weight") > config.block_grams).alias("is_core"))
        .filter("is_core")
    )
    core_id = when(col("is_core"), xxhash64("component", "is_core"))
    flagged_nodes = node_components.join(materialize(cores), "component", "left")
    blocks = _assign_blocks(
        flagged_nodes.select(
            "node",
            "weight",
            core_id.alias("core"),
            coalesce(core_id, "leader").alias("leader"),
        ),
        config.block_grams,
    )

    band_blocks = materialize(
        candidates.mates.join(blocks, "node").select("band", "core", "block").distinct()
    )
    left_blocks = band_blocks.toDF("band", "core", "one")
    right_blocks = band_blocks.toDF("band", "rival", "other")
    core_pairs = (
        left_blocks.drop("one")
        .distinct()
        .join(right_blocks.drop("other").distinct(), "band")
        .filter("core < rival")
    )
    cross_core_blocks = core_pairs.join(left_blocks, ["band", "core"]).join(
        right_blocks, ["band", "rival"]
    )
    tiles = _distinct_tiles(
        left_blocks.filter("core IS NULL")
        .join(right_blocks, "band")
        .unionByName(cross_core_blocks)
    )
    reassigned = candidates._replace(
        sets=candidates.sets.drop("block").join(blocks.select("node", "block"), "node")
    )
    return initial_links.union(_summarise(reassigned, tiles, config.threshold))


def _group_sets_by_tile(candidates: _Candidates, tiles: DataFrame) -> GroupedData:
    """Join each tile to the n-gram sets in its `left` and `right` blocks, and group by tile."""
    tile_blocks = tiles.select(
        "left", "right", explode(array_distinct(array("left", "right"))).alias("block")
    )
    tile_sets = candidates.sets.join(tile_blocks, "block").withColumn(
        "is_right", col("block") != col("left")
    )
    return tile_sets.select(
        "left", "right", "is_right", "node", "copies", "set.*"
    ).groupBy("left", "right")


def _summarise(
    candidates: _Candidates, tiles: DataFrame, threshold: float
) -> DataFrame:
    """Verify the tiles and return one row per tile and linked `node`.

    `links` counts the rows linked to the node, and `root` is the smallest node reachable from it, both within the tile.
    """

    def summarise_tile(tile: pa.Table) -> pa.Table:
        nodes, row_counts, links = _verify_tile(tile, threshold)
        link_counts = np.zeros_like(row_counts)
        roots = nodes.copy()
        for node_idx, neighbours, _ in links:
            link_counts[node_idx] += row_counts[neighbours].sum()
            link_counts[neighbours] += row_counts[node_idx]
            if (roots[neighbours] != roots[node_idx]).any():
                roots_to_merge = np.append(roots[neighbours], roots[node_idx])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        return pa.table({"node": nodes, "links": link_counts, "root": roots}).filter(
            link_counts > 0
        )

    return materialize(
        _group_sets_by_tile(candidates, tiles).applyInArrow(
            summarise_tile, "node bigint, links bigint, root bigint"
        )
    )


def _components(link_summary: DataFrame) -> DataFrame:
    return connected_components(
        link_summary.filter("node != root")
        .select("node", "root")
        .toDF("source", "target")
    )


def _verify_tile(
    tile: pa.Table, threshold: float
) -> tuple[np.ndarray, np.ndarray, Iterator]:
    """Return a tile's node ids, their row counts, and the `similar_sets` matches between its two sides."""
    tile = tile.sort_by("is_right")
    ngrams = tile["grams"].combine_chunks()
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    right_start = len(tile) - int(tile["is_right"].to_numpy().sum())
    offsets = lengths_to_offsets(ngrams.value_lengths().to_numpy())
    links = similar_sets(
        ngrams.flatten().to_numpy(), offsets, bands, right_start, threshold
    )
    return tile["node"].to_numpy(), tile["copies"].to_numpy(), links


def _ngram_set_struct(text: str, config: SimilarityConfig, with_grams: bool) -> Column:
    """Return a struct of the n-gram set's `size`, `bands` and `grams` (the set if `with_grams`, else its digest)."""
    banding = config.banding

    def sketch_batch(texts: pa.Array) -> pa.Array:
        ngrams, offsets = ngram_sets(texts, config.n)
        hashes = banding.hashes(ngrams, offsets, config.seed)
        bands = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * banding.bands, hashes.reshape(-1)
        )
        if with_grams:
            grams_field = pa.ListArray.from_arrays(offsets, ngrams.view(np.int64))
        else:
            grams_field = pa.array(set_digests(ngrams, offsets), pa.binary())
        return pa.StructArray.from_arrays(
            [np.diff(offsets), bands, grams_field], ["size", "bands", "grams"]
        )

    result_type = f"size bigint, bands array<bigint>, grams {'array<bigint>' if with_grams else 'binary'}"
    return map_texts(sketch_batch, result_type, text, max_bytes=_CHUNK_BYTES)


def _row_digest(text: str, key: str) -> Column:
    return digest(
        concat_ws("\0", coalesce(col(key).cast("string"), lit("")), whole_text(text))
    )

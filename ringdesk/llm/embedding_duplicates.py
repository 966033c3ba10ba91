"""Near-duplicate detection for embeddings, using Euclidean p-stable locality-sensitive hashing.

For unit vectors, a minimum cosine similarity is equivalent to a maximum distance. Each hash table
projects the vectors onto random Gaussian directions and quantizes the results, so nearby vectors
tend to share a bucket (Datar et al., 2004). Candidates are verified by exact cosine similarity.

Identical vectors are deduplicated into one node. The first table's buckets define the groups, and
two groups are compared if their members collide in any table. Each pair of vectors thus appears in
at most one tile, however many tables it collides in, so edges can be counted without being
materialized. The dense core of a large group needs no tiles. Only a large group whose spread is
near the threshold requires all pairwise dot products, and those are distributed across the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringdesk.functions.columns import (
    false_if_null,
    is_finite,
    alias_columns,
    zero_if_null,
)
from ringdesk.llm import tiles
from ringdesk.llm.arrays import limit_arrow_batch_bytes, lengths_to_offsets, splitmix64
from ringdesk.llm.vector_crowds import find_cores, link_core_pairs
from ringdesk.operators.components import connected_components
from ringdesk.operators.joins import lookup, sparse_lookup
from ringdesk.session import get_shuffle_partitions
from ringdesk.sources.scratch import (
    materialize,
    materialize_table,
    get_materialised_bytes,
)

BLOCK_VECTORS = 512
# Bucket width as a multiple of the maximum match distance. This best separates near and far pairs.
RELATIVE_BUCKET_WIDTH = 6.0
# Expected number of unrelated vectors that collide with a given vector in one table.
FALSE_POSITIVES_PER_BUCKET = 0.05
# Number of vectors projected at a time.
VECTORS_PER_CHUNK = 512


@dataclass(frozen=True)
class LSHParams:
    """The bucket `width`, the number of `projections` per table and the number of `tables`."""

    width: float
    projections: int
    tables: int

    @classmethod
    def plan(cls, n_vectors: int, threshold: float, miss: float) -> LSHParams:
        """Choose parameters that keep buckets sparse and recall constant as `n_vectors` grows."""
        max_distance = math.sqrt(2 - 2 * threshold)
        width = RELATIVE_BUCKET_WIDTH * max_distance
        p_unrelated = _collision_probability(width / math.sqrt(2))
        projections = math.ceil(
            math.log(FALSE_POSITIVES_PER_BUCKET / max(n_vectors, 1), p_unrelated)
        )
        p_collision = _collision_probability(RELATIVE_BUCKET_WIDTH) ** projections
        return cls(
            width, projections, math.ceil(math.log(miss) / math.log1p(-p_collision))
        )

    def buckets(self, unit_vectors: np.ndarray, seed: int) -> np.ndarray:
        """Return each row's bucket per table. Buckets differ across tables and vector sizes."""
        shape = (self.tables, self.projections)
        rng = np.random.default_rng([seed, unit_vectors.shape[1]])
        directions = (
            rng.normal(size=(unit_vectors.shape[1], math.prod(shape))) / self.width
        )
        shifts = rng.random(math.prod(shape))
        multipliers = rng.integers(2**63, size=shape) | 1
        salts = rng.integers(2**63, size=self.tables)
        hashes = []
        for start in range(0, len(unit_vectors), VECTORS_PER_CHUNK):
            quantized = np.floor(
                unit_vectors[start : start + VECTORS_PER_CHUNK] @ directions + shifts
            )
            hashes.append(
                (quantized.astype(np.int64).reshape(-1, *shape) * multipliers).sum(
                    axis=2
                )
            )
        return splitmix64((np.concatenate(hashes) + salts).view(np.uint64)).view(
            np.int64
        )


def find_embedding_duplicate_groups(
    vectors: DataFrame,
    *,
    threshold: float = 0.95,
    miss: float = 1e-4,
    seed: int = 0,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return one row per input row, with its `key`, `n_links`, `component_id` and `kept` flag.

    Rows match if their double-precision cosine similarity is at least `threshold`. The false
    negative rate is `miss` for pairs exactly at the threshold, and much lower for closer pairs.
    `component_id` is the minimum key in the connected component, and rows with that key are kept.

    Null, empty and zero vectors never match, nor do vectors with null or non-finite elements or
    vectors of different dimensions. Duplicate rows match each other like any identical vectors.
    Null keys sort last, so `component_id` is null only if the component has no non-null key. Empty
    input produces empty output, and other columns are ignored.
    """
    if not (0 < threshold < 1 and 0 < miss < 1):
        raise ValueError("threshold and miss must lie between 0 and 1")
    spark = vectors.sparkSession
    limit_arrow_batch_bytes(spark)
    values = F.col(vector).cast("array<double>")
    rows = vectors.select(
        *alias_columns(key=F.col(key), digest=_digest(values), vector=values)
    )
    lsh_params = LSHParams.plan(vectors.count(), threshold, miss)
    group_fields = alias_columns(
        size=F.size("vector"), bucket=F.col("buckets")[0], is_core=F.lit(False)
    )
    nodes = materialize_table(
        rows.dropna(subset="digest")
        .groupBy("digest", "vector")
        .agg(*alias_columns(first_id=F.min("key"), copies=F.count("*")))
        .repartition(get_shuffle_partitions(spark), "digest")
        .withColumn("buckets", _hash_to_buckets(F.col("vector"), lsh_params, seed))
        .withColumn("group", F.struct(*group_fields))
        .withColumn("node", F.monotonically_increasing_id())
    )
    matches = materialize(_find_similar_nodes(nodes, threshold))
    edges = matches.filter(F.col("node") != F.col("anchor")).select("node", "anchor")
    components = materialize(connected_components(edges))
    digest_stats = lookup(
        tiles.with_component_stats(
            nodes.select("digest", "node", "first_id", "copies"), components
        ),
        matches.groupBy("node").agg(F.sum("links").alias("links")),
        ["node"],
    ).select(
        "digest",
        "component_id",
        (zero_if_null("links") + F.col("copies") - 1).alias("n_links"),
    )
    component = F.coalesce("component_id", "key")
    return lookup(rows.drop("vector"), digest_stats, ["digest"]).select(
        F.col("key").alias(key),
        *alias_columns(
            n_links=zero_if_null("n_links"),
            component_id=component,
            kept=component.eqNullSafe(F.col("key")),
        ),
    )


def _collision_probability(ratio: float) -> float:
    """Return the probability that two points share a bucket of `ratio` times their distance."""
    tail = 2 * (1 - math.exp(-(ratio**2) / 2)) / (math.sqrt(2 * math.pi) * ratio)
    return math.erf(ratio / math.sqrt(2)) - tail


def _digest(values: Column) -> Column:
    """Return a 128-bit hash of a finite, non-zero vector, or null for any other vector."""
    all_finite = F.forall(values, lambda x: false_if_null(is_finite(x)))
    is_valid = all_finite & F.exists(values, lambda x: x != 0)
    return F.when(is_valid, F.struct(F.xxhash64(values), F.xxhash64(F.lit(1), values)))


def _normalize_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized vectors as a flat array, and their offsets."""
    values = vectors.flatten().to_numpy()
    sizes = pc.list_value_length(vectors).to_numpy()
    offsets = lengths_to_offsets(sizes)
    # Scale by the maximum absolute value first to avoid overflow or underflow when squaring.
    values = values / np.repeat(
        np.maximum.reduceat(np.abs(values), offsets[:-1]), sizes
    )
    return (
        values / np.repeat(np.sqrt(np.add.reduceat(values**2, offsets[:-1])), sizes),
        offsets,
    )


def _hash_to_buckets(vector: Column, lsh_params: LSHParams, seed: int) -> Column:
    @F.arrow_udf("array<bigint>")
    def compute_buckets(vectors: pa.Array) -> pa.Array:
        values, offsets = _normalize_vectors(vectors)
        sizes = np.diff(offsets)
        bucket_ids = np.empty((len(vectors), lsh_params.tables), np.int64)
        for size in np.unique(sizes):
            unit_vectors = values[offsets[:-1][sizes == size, None] + np.arange(size)]
            bucket_ids[sizes == size] = lsh_params.buckets(unit_vectors, seed)
        return pa.array(list(bucket_ids), pa.list_(pa.int64()))

    return compute_buckets.asNondeterministic()(vector)


def _find_similar_nodes(nodes: DataFrame, threshold: float) -> DataFrame:
    """Return each matched `node` per tile, with its `links` count and local component `anchor`."""
    large_groups = materialize(
        nodes.groupBy("group").count().filter(F.col("count") > BLOCK_VECTORS)
    )
    if not get_materialised_bytes(large_groups):
        return _compare_in_tiles(*_pair_groups(nodes), threshold)
    large_group_nodes = lookup(
        nodes.select("node", "group", "copies", "vector"),
        large_groups,
        ["group"],
        "inner",
    )
    core_nodes, cores = find_cores(large_group_nodes, threshold)
    regrouped = lookup(
        nodes, core_nodes.select("node", F.col("group").alias("core")), ["node"]
    )
    members, pairs = _pair_groups(
        regrouped.withColumn("group", F.coalesce("core", "group"))
    )
    pairs, core_matches = link_core_pairs(pairs, core_nodes, cores, threshold)
    return _compare_in_tiles(members, pairs, threshold).union(core_matches)


def _pair_groups(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the nodes with their block assignments, and the group pairs that share a bucket."""
    block_fraction = F.lit(1 / BLOCK_VECTORS)
    assignments = materialize(
        tiles.assign_blocks(nodes.select("node", "group"), block_fraction)
    )
    members = lookup(nodes.drop("group"), assignments, ["node"], "inner")
    postings = members.select("group", F.explode("buckets").alias("list"))
    bucket_sizes = (
        nodes.select(F.explode("buckets").alias("list")).groupBy("list").count()
    )
    shared_postings = sparse_lookup(
        postings, bucket_sizes.filter(F.col("count") > 1).select("list"), ["list"]
    )
    self_join_groups = (
        assignments.filter("group.members > 1 OR group.id.is_core")
        .select("group")
        .distinct()
    )
    return members, tiles.find_candidate_group_pairs(shared_postings.distinct()).union(
        self_join_groups.select("group", "group")
    )


def _compare_in_tiles(
    members: DataFrame, pairs: DataFrame, threshold: float
) -> DataFrame:
    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [np.empty((3, 0), np.int64)]
            for one, other in zip(_blocks(batch["ones"]), _blocks(batch["others"])):
                edges += _find_tile_edges(one, other, threshold)
            yield pa.record_batch(list(np.hstack(edges)), ["node", "links", "anchor"])

    filled_tiles = tiles.fill_tiles(
        tiles.generate_block_pairs(pairs), members, "node", "copies", "vector"
    )
    return filled_tiles.mapInArrow(
        find_edges, "node bigint, links bigint, anchor bigint"
    )


@dataclass(frozen=True)
class _Block:
    nodes: np.ndarray
    copies: np.ndarray
    units: np.ndarray


def _blocks(lists: pa.Array) -> Iterator[_Block | None]:
    nodes, copies, vectors = lists.flatten().flatten()
    nodes, copies, (values, offsets) = (
        nodes.to_numpy(),
        copies.to_numpy(),
        _normalize_vectors(vectors),
    )
    for start, end in pairwise(
        lengths_to_offsets(pc.list_value_length(lists).to_numpy()).tolist()
    ):
        if start == end:
            yield None
        else:
            unit_vectors = values[offsets[start] : offsets[end]].reshape(
                end - start, -1
            )
            yield _Block(nodes[start:end], copies[start:end], unit_vectors)


def _find_tile_edges(
    one: _Block, other: _Block | None, threshold: float
) -> list[np.ndarray]:
    if other is None:
        nodes, copies = one.nodes, one.copies
        adjacency = np.triu(one.units @ one.units.T >= threshold, 1)
    elif one.units.shape[1] != other.units.shape[1]:
        return []
    else:
        is_similar = one.units @ other.units.T >= threshold
        if not is_similar.any():
            return []
        nodes = np.append(one.nodes, other.nodes)
        copies = np.append(one.copies, other.copies)
        adjacency = np.pad(is_similar, ((0, len(other.nodes)), (len(one.nodes), 0)))
    adjacency = adjacency | adjacency.T
    degrees = adjacency @ copies
    roots = np.full(len(nodes), -1)
    for start in np.flatnonzero(degrees):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return [np.array([nodes, degrees, nodes[roots]])[:, degrees > 0]]

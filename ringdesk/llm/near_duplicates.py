"""Near-duplicate document detection with bottom-k MinHash.

1. Exact duplicates collapse into one node with one sketch.
2. An inverted index of sketch hashes finds candidate nodes whose sketches overlap. Two sketches
   that overlap enough to pass the estimate share one of their rarest hashes, so only those are
   indexed (prefix filtering). This keeps common phrases and boilerplate from creating long lists.
3. The nodes of a posting list are compared in tiles (block pairs): the union sketch filters the
   candidates and the full shingle sets verify them. The first pass uses a linear number of tiles
   and connects nearly all of a large near-duplicate group. The second pass covers all nodes that
   share a posting list but are still in different components, so no edge is missed.

Nothing is capped or collected to the driver. Work is quadratic, in tiles distributed across the
cluster, only among texts that share most of their shingles but remain unconnected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringdesk.functions.columns import alias_columns, zero_if_null, positive_part
from ringdesk.llm import tiles
from ringdesk.llm.arrays import limit_arrow_batch_bytes
from ringdesk.llm.bottom_k import SimilarityConfig, find_spanning_edges
from ringdesk.llm.columns import digest, pack_rows, text_or_empty, unpack_rows
from ringdesk.operators.components import connected_components
from ringdesk.operators.joins import lookup, salted_join, sparse_lookup
from ringdesk.sources.scratch import (
    materialize,
    materialize_table,
    get_materialised_bytes,
)

# Approximate block size limits, in texts and in bytes of text; whichever is reached first applies.
BLOCK_TEXTS = 512
BLOCK_BYTES = 2**20


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the `key`, `n_shingles`, `component_id` and `kept` flag for each input row.

    Words are compared with A-Z lowercased, and a text shorter than a shingle counts as one shingle.
    `component_id` is the minimum key in the connected component, and rows with that key are kept.

    A null or wordless text has no shingles and matches nothing. Rows are grouped by text only, so
    a duplicate key does not merge groups and duplicate rows get the same result. Null keys sort
    last: `component_id` is null only if the component has no other key. Texts are never truncated.
    Empty input returns an empty DataFrame, and other columns are ignored.
    """
    clusters = _cluster_distinct_texts(docs, similarity, key, text).select(
        "digest", "n_shingles", "component_id"
    )
    rows = lookup(
        docs.select(*alias_columns(key=F.col(key), digest=digest(text))),
        clusters,
        ["digest"],
    )
    component_id = F.coalesce("component_id", "key")
    return rows.select(
        F.col("key").alias(key),
        *alias_columns(
            n_shingles=zero_if_null("n_shingles"),
            component_id=component_id,
            kept=component_id.eqNullSafe(F.col("key")),
        ),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, the one with the minimum key, per `find_near_duplicate_groups` group.

    Ties are broken by a hash of the whole row. All null or wordless texts are kept. Empty input
    returns an empty DataFrame, and all columns are preserved unchanged, regardless of their names.
    """
    clusters = _cluster_distinct_texts(docs, similarity, key, text).filter(
        F.col("component_rows") > 1
    )
    rows = lookup(
        pack_rows(docs, key=key, digest=digest(text)),
        clusters.select("digest", "component", "component_id"),
        ["digest"],
    )
    is_singleton = F.col("component").isNull()
    representatives = (
        rows.filter(~is_singleton & F.col("key").eqNullSafe(F.col("component_id")))
        .groupBy("component")
        .agg(F.min_by("row", digest("row")).alias("row"))
    )
    return unpack_rows(
        rows.filter(is_singleton).select("row").union(representatives.select("row"))
    )


def _cluster_distinct_texts(
    docs: DataFrame, similarity: SimilarityConfig, key: str, text: str
) -> DataFrame:
    """Return the connected component of each distinct text that has at least one word."""
    limit_arrow_batch_bytes(docs.sparkSession)
    rows = docs.select(
        *alias_columns(key=F.col(key), digest=digest(text), text=text_or_empty(text))
    )
    nodes = materialize_table(_compute_sketches(rows, similarity))
    postings = materialize_table(_build_posting_lists(nodes, similarity))
    initial_groups = postings.groupBy("node").agg(F.min("hub").alias("home"))
    candidates = lookup(
        nodes.select("digest", "node", "share"), initial_groups, ["node"], "inner"
    )
    candidate_rows = sparse_lookup(rows.drop("key"), candidates, ["digest"])
    texts = materialize_table(candidate_rows.drop("digest").dropDuplicates(["node"]))

    assignments = _assign_blocks(
        texts.withColumns({"group": F.col("home"), "component": F.col("node")})
    )
    entries = lookup(postings, assignments.drop("component"), ["node"], "inner")
    edges = materialize(
        _find_similarity_edges(
            _plan_initial_tiles(entries), assignments, texts, similarity
        )
    )
    components = materialize(connected_components(edges))

    unresolved_lists = materialize(
        _find_unresolved_lists(tiles.with_component(entries, components))
    )
    if get_materialised_bytes(unresolved_lists):
        postings = lookup(postings, unresolved_lists, ["list"], "left_semi")
        pending = lookup(
            texts, postings.select("node").distinct(), ["node"], "left_semi"
        )
        assignments = _assign_blocks(
            _regroup_large_components(
                tiles.with_component(pending.drop("text"), components)
            )
        )
        entries = lookup(postings, assignments, ["node"], "inner")
        new_edges = materialize(
            _find_similarity_edges(
                _plan_remaining_tiles(entries), assignments, texts, similarity
            )
        )
        if get_materialised_bytes(new_edges):
            components = materialize(connected_components(edges.union(new_edges)))
    return tiles.with_component_stats(nodes.drop("sketch"), components)


def _compute_sketches(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    @F.arrow_udf("struct<n_shingles: bigint, sketch: array<bigint>>")
    def sketch_udf(texts: pa.Array) -> pa.Array:
        shingle_sets = similarity.shingle_sets(texts)
        sizes = pa.array(map(len, shingle_sets), pa.int64())
        bottom_k_hashes = [hashes[: similarity.sketch_size] for hashes in shingle_sets]
        sketches = pa.array(bottom_k_hashes, pa.list_(pa.int64()))
        return pa.StructArray.from_arrays([sizes, sketches], ["n_shingles", "sketch"])

    block_fraction = F.greatest(
        F.octet_length("text") / BLOCK_BYTES, F.lit(1 / BLOCK_TEXTS)
    )
    return (
        rows.select(
            "key",
            "digest",
            *alias_columns(share=block_fraction, summary=sketch_udf("text")),
        )
        .groupBy("digest", "share", "summary.n_shingles", "summary.sketch")
        .agg(*alias_columns(first_id=F.min("key"), copies=F.count("*")))
        .withColumn("node", F.monotonically_increasing_id())
        .filter(F.col("n_shingles") > 0)
    )


def _build_posting_lists(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the `node`s of each multi-node posting `list`, with its minimum node as `hub`."""
    min_overlap = F.ceil(
        F.size("sketch") * similarity.least_shared() / similarity.sketch_size
    )
    sketch_hashes = nodes.select(
        "node", min_overlap.alias("needed"), F.explode("sketch").alias("list")
    )
    frequencies = sketch_hashes.groupBy("list").count().filter(F.col("count") > 1)
    # Hashes unique to one sketch count as the rarest, but need no posting list.
    rarest = F.slice(
        "shared", 1, positive_part(F.size("shared") - F.col("needed") + 1).cast("int")
    )
    postings = materialize_table(
        salted_join(sketch_hashes, frequencies, ["list"], "inner")
        .groupBy("node", "needed")
        .agg(F.sort_array(F.collect_list(F.struct("count", "list"))).alias("shared"))
        .select("node", F.explode(rarest.list).alias("list"))
    )
    list_stats = postings.groupBy("list").agg(
        *alias_columns(hub=F.min("node"), members=F.count("*"))
    )
    return lookup(
        postings,
        list_stats.filter(F.col("members") > 1).drop("members"),
        ["list"],
        "inner",
    )


def _assign_blocks(members: DataFrame) -> DataFrame:
    projected = members.select("node", "group", "component", "share")
    return materialize(tiles.assign_blocks(projected, F.col("share")).drop("share"))


def _plan_initial_tiles(entries: DataFrame) -> DataFrame:
    """Pair each group's blocks as a binary tree, and pair groups with each list's largest group.

    Hashing can leave a block empty, which drops its tiles, so each block is also paired with itself.
    """
    self_pairs = entries.select(
        *alias_columns(one=F.col("block"), other=F.col("block"))
    ).distinct()
    parent_pairs = self_pairs.withColumn(
        "other", tiles.block_key("one.group", F.shiftright("one.number", 1))
    )
    group_ranges = entries.groupBy("list").agg(
        *alias_columns(least=F.min("group"), largest=F.max("group"))
    )
    cross_group_pairs = (
        lookup(
            entries,
            group_ranges.filter(F.col("least") != F.col("largest")),
            ["list"],
            "inner",
        )
        .filter(F.col("group") != F.col("largest"))
        .select(
            tiles.hash_block_key("group", "largest"),
            tiles.hash_block_key("largest", "group"),
        )
    )
    return self_pairs.union(parent_pairs).union(cross_group_pairs).distinct()


def _find_unresolved_lists(entries: DataFrame) -> DataFrame:
    """Return the posting lists that span both multiple components and multiple blocks."""
    has_multiple = (F.min(column) != F.max(column) for column in ("component", "block"))
    return (
        entries.groupBy("list")
        .agg(F.least(*has_multiple).alias("open"))
        .filter("open")
        .select("list")
    )


def _regroup_large_components(members: DataFrame) -> DataFrame:
    """Give each large component its own group with a negative id; others keep their `home` group."""
    large_components = (
        members.groupBy("component")
        .agg((F.sum("share") > 0.5).alias("large"))
        .filter("large")
    )
    group = F.when(F.col("large"), -1 - F.col("component")).otherwise(F.col("home"))
    return lookup(members, large_components, ["component"]).withColumn("group", group)


def _plan_remaining_tiles(entries: DataFrame) -> DataFrame:
    """Return all tiles of groups that share a posting list, except within a connected group."""
    list_groups = entries.select("list", "group").distinct()
    unconnected_groups = (
        list_groups.filter(F.col("group.id") >= 0).select("group").distinct()
    )
    return tiles.generate_block_pairs(
        tiles.find_candidate_group_pairs(list_groups).union(
            unconnected_groups.select("group", "group")
        )
    )


def _find_similarity_edges(
    block_pairs: DataFrame,
    assignments: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    min_overlap = similarity.least_shared()

    def find_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = []
            for left_block, right_block in zip(batch["ones"], batch["others"]):
                nodes, labels, tile_texts = pa.concat_arrays(
                    [left_block.values, right_block.values]
                ).flatten()
                shingle_sets, nodes = (
                    similarity.shingle_sets(tile_texts),
                    nodes.to_numpy(),
                )
                tile_edges = find_spanning_edges(
                    shingle_sets, labels.to_numpy(), similarity, min_overlap
                )
                edges += [(nodes[src], nodes[dst]) for src, dst in tile_edges]
            endpoints = np.array(edges, np.int64).reshape(-1, 2)
            yield pa.record_batch({"one": endpoints[:, 0], "other": endpoints[:, 1]})

    members = lookup(texts.select("node", "text"), assignments, ["node"], "inner")
    filled_tiles = tiles.fill_tiles(block_pairs, members, "node", "component", "text")
    return filled_tiles.mapInArrow(find_tile_edges, "one bigint, other bigint")

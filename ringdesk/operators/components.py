"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringdesk.operators.joins import lookup
from ringdesk.sources.scratch import (
    materialize,
    materialize_table,
    get_materialised_bytes,
)

# Maximum number of edges that a task holds in memory at a time.
EDGES_PER_CHUNK = 1_000_000


def connected_components(edges: DataFrame, chunk: int = EDGES_PER_CHUNK) -> DataFrame:
    """Label each `node` of a two-column edge table with a representative node of its `component`.

    Uses randomised contraction. Each iteration assigns new random priorities and merges every node
    into the connected node with the smallest priority value found by any task. This shrinks the
    graph by a constant fraction, so even a long path takes a logarithmic number of iterations. Tasks
    process one chunk of edges at a time, so high-degree nodes do not cause skew.
    """
    graph = materialize(edges.toDF("one", "other"))
    label_history = []
    while True:
        labels = materialize(_label_nodes(graph, len(label_history), chunk))
        label_history.append(labels)
        for endpoint in graph.columns:
            labelled = lookup(
                graph, labels.withColumnRenamed("node", endpoint), [endpoint], "inner"
            )
            graph = labelled.withColumn(endpoint, F.col("component")).drop("component")
        graph = materialize_table(
            graph.where(F.col("one") != F.col("other"))
            .select(
                F.least("one", "other").alias("one"),
                F.greatest("one", "other").alias("other"),
            )
            .distinct()
        )
        if not get_materialised_bytes(graph):
            break
    result = label_history.pop()
    for labels in reversed(label_history):
        result = lookup(
            labels, result.toDF("component", "later"), ["component"]
        ).select("node", F.coalesce("later", "component").alias("component"))
    return result


def _label_nodes(graph: DataFrame, seed: int, chunk: int) -> DataFrame:
    node_type = graph.schema["one"].dataType.simpleString()

    def label_chunk(edges: pd.DataFrame) -> pd.DataFrame:
        endpoints, nodes = pd.factorize(np.concatenate([edges["one"], edges["other"]]))
        priorities = np.empty(len(nodes), dtype="int64")
        priorities[endpoints] = np.concatenate([edges["one_lot"], edges["other_lot"]])
        order = np.argsort(priorities, kind="stable")
        src, dst = np.split(np.argsort(order)[endpoints], 2)
        parent = np.arange(len(nodes))
        while (parent[src] != parent[dst]).any():
            endpoints = np.sort([parent[src], parent[dst]], axis=0)
            np.minimum.at(parent, endpoints[1], endpoints[0])
            while (parent != parent[parent]).any():
                parent = parent[parent]
        roots = order[parent]
        return pd.DataFrame(
            {"node": nodes[order], "lot": priorities[roots], "component": nodes[roots]}
        )

    def label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for batch in batches:
            for start in range(0, len(batch), chunk):
                buffer.append(batch[start : start + chunk])
                if sum(map(len, buffer)) >= chunk:
                    yield label_chunk(pd.concat(buffer))
                    buffer = []
        if buffer:
            yield label_chunk(pd.concat(buffer))

    priority_cols = {
        f"{endpoint}_lot": F.xxhash64(F.lit(seed), endpoint)
        for endpoint in graph.columns
    }
    return (
        graph.withColumns(priority_cols)
        .mapInPandas(
            label_partition, f"node {node_type}, lot bigint, component {node_type}"
        )
        .groupBy("node")
        .agg(F.min(F.struct("lot", "component")).component.alias("component"))
    )

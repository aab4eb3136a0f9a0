"""Connected components of a graph of any size."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilemill.functions.arrays import rebatch
from profilemill.operators.skew import lookup_join
from profilemill.runtime import map_batches, materialize

# A task merges at most this many edges at a time.
EDGE_BATCH_SIZE = 1_000_000


def connected_components(
    edges: DataFrame, edges_held: int = EDGE_BATCH_SIZE
) -> DataFrame:
    """Return `node, component` for each node in the edge list `a, b` that is connected to another node.

    The graph is contracted until no edges remain. Each iteration assigns random ranks to nodes, finds local
    components within each task, and maps every node to the lowest-ranked representative proposed by any task.
    On average, an iteration removes at least a quarter of the nodes, regardless of graph diameter.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    levels: list[DataFrame] = []
    for level in count():
        edges = materialize(
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        if not (num_tasks := math.ceil(edges.count() / edges_held)):
            break
        ranked = edges.selectExpr(
            "a",
            "b",
            f"xxhash64({level}, a) AS a_rank",
            f"xxhash64({level}, b) AS b_rank",
        )
        propose_fn = partial(_propose_representatives, edges_held)
        proposals = map_batches(
            ranked.coalesce(num_tasks),
            propose_fn,
            f"node {node_type}, leader {node_type}",
        )
        if num_tasks == 1:
            levels.append(materialize(proposals))
            break
        representative = F.min_by("leader", F.xxhash64(F.lit(level), "leader"))
        levels.append(
            materialize(proposals.groupBy("node").agg(representative.alias("leader")))
        )
        edges = edges.withColumn("edge", F.xxhash64("a", "b"))
        for endpoint in ("a", "b"):
            edges = _replace_with_representative(
                edges, levels[-1], endpoint, row_key="edge"
            )

    components = levels.pop() if levels else edges.toDF("node", "leader")
    while levels:
        components = materialize(
            _replace_with_representative(
                levels.pop(), components, "leader", row_key="node"
            )
        )
    return components.withColumnRenamed("leader", "component")


def _replace_with_representative(
    df: DataFrame, representatives: DataFrame, column: str, row_key: str
) -> DataFrame:
    """Replace the node in `column` with its representative, if it has one."""
    joined = lookup_join(df, representatives.toDF(column, "_next"), [column], row_key)
    return joined.withColumn(column, F.coalesce("_next", column)).select(*df.columns)


def _propose_representatives(
    edges_held: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for edges in rebatch(batches, edges_held):
        endpoints = pa.concat_arrays(
            [*edges["a"].chunks, *edges["b"].chunks]
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[codes] = np.concatenate([edges["a_rank"], edges["b_rank"]])
        order = np.argsort(ranks)
        nodes = endpoints.dictionary.take(order)
        roots = label_local_components(
            *np.argsort(order)[codes].reshape(2, -1), len(nodes)
        )
        yield pa.record_batch({"node": nodes, "leader": nodes.take(roots)})


def label_local_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node from 0 to `num_nodes` - 1 with the smallest node in its connected component."""
    roots = np.arange(num_nodes)
    while not np.array_equal(roots[src], roots[dst]):
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots

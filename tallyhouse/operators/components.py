"""Graph algorithms on edge tables: connected components and shortest paths to a target."""

from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, min_by, struct, when, xxhash64

from tallyhouse.operators.joins import lookup_join
from tallyhouse.storage import materialize

# Number of Arrow batches of edges that a task processes at a time, regardless of partition size.
_BATCHES_PER_CHUNK = 200


def find_component_roots(edges: np.ndarray, node_count: int) -> np.ndarray:
    """Return the smallest node index in each node's component, given a 2 x N array of edges."""
    parent = np.arange(node_count)
    while (parent[edges[0]] != parent[edges[1]]).any():
        low, high = np.sort(parent[edges], axis=0)
        np.minimum.at(parent, high, low)
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield (node, root) for one partition; a root has the lowest hash in its local component."""
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        edges = pa.Table.from_batches(chunk)
        nodes = pa.concat_arrays(
            [*edges["a"].chunks, *edges["b"].chunks]
        ).dictionary_encode()
        hashes = np.empty(len(nodes.dictionary), np.int64)
        hashes[nodes.indices] = np.concatenate([edges["lot_a"], edges["lot_b"]])
        order = np.argsort(hashes)
        roots = find_component_roots(
            np.argsort(order)[nodes.indices].reshape(2, -1), len(hashes)
        )
        node_ids = nodes.dictionary.take(order)
        yield pa.record_batch([node_ids, node_ids.take(roots)], ["node", "root"])


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return (node, leader, disputed); the leader is the node's local root with the lowest hash."""
    both_directions = "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    node_type = edges.schema["a"].dataType.simpleString()
    local_roots = (
        edges.selectExpr(both_directions)
        .hint("rebalance", col("a"))
        .selectExpr(
            "*", f"xxhash64(a, {seed}) AS lot_a", f"xxhash64(b, {seed}) AS lot_b"
        )
        .mapInArrow(_find_local_roots, f"node {node_type}, root {node_type}")
    )
    return local_roots.groupBy("node").agg(
        min_by("root", xxhash64("root", lit(seed))).alias("leader"),
        (F.min("root") != F.max("root")).alias("disputed"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for undirected (a, b) edges; a component's id is one of its nodes.

    Each iteration partitions the edges by node, finds the local components in each task, and
    assigns each node to its adjacent component with the lowest seeded hash. The contracted graph
    feeds the next iteration, so the iteration count is logarithmic in the longest path and each
    iteration is cheaper than the last. Very high-degree nodes are split across tasks.
    `edges` may be read several times.
    """
    leader_mappings = []
    for seed in count():
        leaders = materialize(_select_leaders(edges, seed), "leaders")
        leader_mappings.append(leaders.select("node", "leader"))
        if leaders.filter("disputed").isEmpty():
            break
        for end in ("a", "b"):
            edges = lookup_join(
                edges, leader_mappings[-1].toDF(end, f"leader_{end}"), [end]
            )
        contracted_edges = edges.filter("leader_a != leader_b").selectExpr(
            "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
        )
        edges = materialize(contracted_edges.distinct(), "links")

    components = leader_mappings.pop().toDF("node", "component")
    for mapping in reversed(leader_mappings):
        joined = lookup_join(
            mapping, components.toDF("leader", "component"), ["leader"], "left"
        )
        labelled = joined.selectExpr("node", "coalesce(component, leader) AS component")
        components = materialize(labelled, "components")
    return components


def find_nearest_targets(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return (start, hops, end) for each node that reaches a target by directed (start, end) edges.

    `targets` has one column. `hops` is the shortest path length, and ties go to the smallest
    target. Each iteration extends unfinished paths with a self-join, doubling their length. The
    search stops once no shortest path has the maximum length covered so far, so cycles are safe.
    """
    targets = targets.toDF("start")
    paths = targets.selectExpr(
        "start", "start AS end", "0 AS hops", "true AS arrived"
    ).union(
        edges.toDF("start", "end")
        .dropna()
        .join(targets, "start", "left_anti")
        .selectExpr("*", "1 AS hops", "false AS arrived")
    )
    order_by = [desc("arrived"), when(col("arrived"), struct("hops", "end"))]
    rank = F.rank().over(Window.partitionBy("start").orderBy(*order_by))
    for iteration in count(1):
        extended = (
            paths.filter("NOT arrived")
            .selectExpr("start AS origin", "end AS start", "hops AS walked")
            .join(paths, "start")
            .selectExpr("origin", "end", "walked + hops", "arrived")
        )
        ranked = paths.filter("arrived").union(extended).withColumn("rank", rank)
        paths = materialize(ranked.filter("rank = 1").drop("rank").distinct(), "walks")
        if paths.filter(f"arrived AND hops = {2**iteration - 1}").isEmpty():
            break
    return paths.filter("arrived").select("start", "hops", "end")

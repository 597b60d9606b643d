"""Graph algorithms on edge DataFrames with string node IDs in ``src`` and ``dst``.

All three use a graph-centric model (Tian et al., "From 'Think Like a Vertex' to 'Think Like a Graph'", 2013).
Spark partitions the edges into blocks of bounded size, each task runs its block to local convergence, and
a shuffle propagates the results across blocks. This takes far fewer shuffles than one per hop.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.staging import distribute_package, shuffled, stage, stage_with_metrics

EDGES_PER_BLOCK_SETTING = "spark.kerbline.graphBlockLinks"
DEFAULT_EDGES_PER_BLOCK = 500_000
ORIGINS_PER_TASK = 24
NODE_ROOT_SCHEMA = "node string, root string"


def _get_edges_per_block(edges: DataFrame) -> int:
    return int(
        edges.sparkSession.conf.get(
            EDGES_PER_BLOCK_SETTING, str(DEFAULT_EDGES_PER_BLOCK)
        )
    )


def _node_block_id(node_col: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(node_col), F.lit(num_blocks))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by one of its members. Edge direction is ignored.

    Each iteration contracts task-local components into single nodes. Because a task sees its nodes'
    neighbours and picks representatives at random, the graph shrinks by a constant factor per iteration.
    """
    distribute_package(edges.sparkSession)
    edges_per_block = _get_edges_per_block(edges)
    label_maps = []
    for seed in count():
        edges, metrics = stage_with_metrics(edges, ends=2 * F.count("*"))
        num_blocks = math.ceil(metrics["ends"] / edges_per_block)
        find_roots = _make_local_root_finder(seed, edges_per_block)
        if num_blocks <= 1:
            label_maps.append(
                stage(
                    edges.repartition(1).mapInPandas(find_roots, NODE_ROOT_SCHEMA)
                ).toDF("node", "component")
            )
            break
        symmetric_edges = edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")
        partitioned = symmetric_edges.withColumn(
            "block", _node_block_id("src", num_blocks)
        ).hint("rebalance", "block")
        local_roots = stage(partitioned.mapInPandas(find_roots, NODE_ROOT_SCHEMA))
        parents = stage(
            local_roots.groupBy("node").agg(
                F.min("root").alias("component"), F.max("root").alias("rival")
            )
        )
        label_maps.append(parents.select("node", "component"))
        edges = (
            local_roots.join(shuffled(parents.where("component != rival")), "node")
            .where("root != component")
            .selectExpr("root AS src", "component AS dst")
            .distinct()
        )

    labels = label_maps.pop()
    for parents in reversed(label_maps):
        joined = parents.join(
            shuffled(labels.toDF("component", "merged")), "component", "left"
        )
        labels = joined.selectExpr("node", "coalesce(merged, component) AS component")
    return labels


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge the components in ``roots`` along the edges (local union-find). Each root is the smallest member."""
    roots = roots.copy()
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _make_local_root_finder(
    seed: int, edges_per_block: int
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def find_block_roots(block: pd.DataFrame) -> pd.DataFrame:
        codes, nodes = pd.factorize(np.concatenate([block["src"], block["dst"]]))
        permutation = np.argsort(pd.util.hash_array(nodes, hash_key=f"{seed:016d}"))
        roots = merge_roots(
            np.arange(len(nodes)), *np.argsort(permutation)[codes].reshape(2, -1)
        )
        return pd.DataFrame(
            {"node": nodes[permutation], "root": nodes[permutation][roots]}
        )

    def find_partition_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_block:
                yield find_block_roots(pd.concat(buffer))
                buffer = []
        if buffer:
            yield find_block_roots(pd.concat(buffer))

    return find_partition_roots


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` from distinct edges with a positive ``weight``. Scores sum to 1.

    A dangling node distributes its score uniformly, just as teleportation does. The scores are therefore
    proportional to the solution of ``mass = 1 + damping * inflow``, which needs no global sum per iteration.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outflow"))
    damped_weight = damping * F.col("weight") / F.col("outflow")
    transitions = edges.join(shuffled(out_weights), "src").select(
        "src", "dst", damped_weight.alias("share")
    )
    # Add zero-weight self-loops so that nodes without incoming edges appear in the result.
    transitions = transitions.unionByName(
        out_weights.selectExpr("src", "src AS dst", "0D AS share")
    )
    transitions, edge_metrics = stage_with_metrics(transitions, links=F.count("*"))
    num_blocks = max(math.ceil(edge_metrics["links"] / _get_edges_per_block(edges)), 1)

    def solve_block(in_edges: pd.DataFrame) -> pd.DataFrame:
        dst, nodes = pd.factorize(in_edges["dst"])
        src = nodes.get_indexer(in_edges["src"])
        weights = in_edges["share"].to_numpy()
        external_mass = in_edges["mass"].to_numpy()
        mass = np.ones(len(nodes))
        for _ in range(math.ceil(math.log(tolerance / 100) / math.log(damping))):
            mass = 1 + np.bincount(
                dst, weights * np.where(src >= 0, mass[src], external_mass)
            )
        return pd.DataFrame({"node": nodes, "mass": mass})

    # Masses increase monotonically from a lower bound, so the change in the total bounds each node's change.
    in_edges, prev_total = transitions.withColumn("mass", F.lit(1.0)), 0.0
    while True:
        solved = in_edges.groupBy(_node_block_id("dst", num_blocks)).applyInPandas(
            solve_block, "node string, mass double"
        )
        masses, metrics = stage_with_metrics(solved, total=F.sum("mass"))
        if (
            num_blocks == 1
            or metrics["total"] - prev_total <= tolerance * metrics["total"]
        ):
            return masses.select(
                "node", (F.col("mass") / F.lit(metrics["total"])).alias("score")
            )
        in_edges, prev_total = (
            transitions.join(shuffled(masses.withColumnRenamed("node", "src")), "src"),
            metrics["total"],
        )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the minimum ``cost`` from each ``src`` to every other reachable ``dst``, for positive integer costs.

    Each task relaxes one block of edges for a small batch of origins. Only paths whose cost improved are
    extended in the next iteration.
    """
    stats = edges.agg(
        F.count("*").alias("links"), F.approx_count_distinct("src").alias("origins")
    ).first()
    num_blocks = max(math.ceil(stats["links"] / _get_edges_per_block(edges)), 1)
    num_batches = max(math.ceil(stats["origins"] / ORIGINS_PER_TASK), 1)
    grouped_edges = edges.select(
        F.explode(F.sequence(F.lit(0), F.lit(num_batches - 1).cast("long"))).alias(
            "road_batch"
        ),
        _node_block_id("src", num_blocks).alias("road_block"),
        *(
            F.col(name).alias(alias)
            for name, alias in (("src", "tail"), ("dst", "head"), ("cost", "length"))
        ),
    ).groupBy("road_batch", "road_block")

    def relax_edges(paths: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        origin_codes, origins = pd.factorize(paths["src"])
        codes, nodes = pd.factorize(
            np.concatenate([block["tail"], block["head"], paths["dst"]])
        )
        tail, head, path_ends = np.split(codes, [len(block), 2 * len(block)])
        cost = np.full((len(origins), len(nodes)), np.inf)
        length = block["length"].to_numpy()
        np.minimum.at(cost, (origin_codes, path_ends), paths["cost"].to_numpy())
        for distances in cost:
            while (improved := distances[tail] + length < distances[head]).any():
                np.minimum.at(
                    distances,
                    head[improved],
                    distances[tail[improved]] + length[improved],
                )
        row, column = np.nonzero(np.isfinite(cost))
        return pd.DataFrame(
            {
                "src": origins[row],
                "dst": nodes[column],
                "cost": cost[row, column].astype("int64"),
            }
        )

    best_paths = edges.select("src", "dst", "cost", F.lit(True).alias("is_new"))
    while True:
        frontier = best_paths.where("is_new").groupBy(
            _node_block_id("src", num_batches), _node_block_id("dst", num_blocks)
        )
        extended = frontier.cogroup(grouped_edges).applyInPandas(
            relax_edges, "src string, dst string, cost long"
        )
        best_paths, metrics = stage_with_metrics(
            extended.selectExpr("*", "NULL AS known")
            .unionByName(best_paths.selectExpr("src", "dst", "cost", "cost AS known"))
            .where("src != dst")
            .groupBy("src", "dst")
            .agg(
                F.min("cost").alias("cost"),
                F.expr("NOT min(known) <=> min(cost) AS is_new"),
            ),
            shortened=F.count_if("is_new"),
        )
        if num_blocks == 1 or not metrics["shortened"]:
            return best_paths.drop("is_new")

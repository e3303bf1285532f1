"""Graph algorithms implemented as iterative joins and aggregations.

No step collects all of a node's neighbors in one task, so a high-degree node costs no more than its edges.
Intermediate results are checkpointed to shared storage, which truncates lineage and tolerates executor loss.
"""

from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.sources.scratch import ScratchSpace, materialize

_ARROW_BATCHES_PER_MERGE = 50
_RANK_CHECKPOINT_INTERVAL = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component`, a representative node of its component, for undirected edges (`a`, `b`).

    Nodes that have only self-loops are omitted. Uses randomized contraction: each iteration hashes every
    node, picks as its leader the node with the lowest hash reachable through the edges in the same task,
    and rewrites the edges to connect the leaders. Even a path graph halves on average, so few iterations
    are needed and each processes less data than the last.
    """
    leader_maps = []
    with ScratchSpace() as scratch:
        active_edges = scratch.store(_normalize_edges(edges))
        while not active_edges.isEmpty():
            leader_maps.append(
                materialize(_choose_leaders(active_edges, salt=len(leader_maps)))
            )
            contracted = active_edges
            for endpoint in ("a", "b"):
                contracted = contracted.join(
                    leader_maps[-1].toDF(endpoint, "leader"), endpoint
                )
                contracted = contracted.withColumn(endpoint, F.col("leader")).drop(
                    "leader"
                )
            active_edges = scratch.store(
                _normalize_edges(contracted), replacing=active_edges
            )

    labels = (
        leader_maps.pop() if leader_maps else edges.select("a", "b").limit(0)
    ).toDF("node", "component")
    for leaders in reversed(leader_maps):
        resolved = leaders.join(labels.toDF("leader", "component"), "leader", "left")
        labels = resolved.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _choose_leaders(edges: DataFrame, salt: int) -> DataFrame:
    """Map each `node` to a `leader` in its component whose salted hash is no higher than its own or any neighbor's."""

    def find_local_leaders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in batched(batches, _ARROW_BATCHES_PER_MERGE):
            edges_pdf = pd.concat(chunk)
            endpoint_ids, nodes = pd.factorize(
                np.concatenate([edges_pdf["node"], edges_pdf["leader"]])
            )
            hashes = np.empty(len(nodes), np.int64)
            hashes[endpoint_ids] = np.concatenate(
                [edges_pdf["node_lot"], edges_pdf["lot"]]
            )
            order = np.argsort(hashes)
            nodes, hashes, (src, dst) = (
                nodes[order],
                hashes[order],
                np.argsort(order)[endpoint_ids].reshape(2, -1),
            )
            root = np.arange(len(nodes))
            while (root[src] != root[dst]).any():
                np.minimum.at(
                    root,
                    np.maximum(root[src], root[dst]),
                    np.minimum(root[src], root[dst]),
                )
                while (root != root[root]).any():
                    root = root[root]
            yield pd.DataFrame(
                {"node": nodes, "leader": nodes[root], "lot": hashes[root]}
            )

    # The rebalance hint co-locates each node's edges, but splits skewed high-degree nodes across several tasks.
    directed_edges = (
        edges.select(F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "leader"))
        .hint("rebalance", "node")
        .withColumns(
            {
                "lot": F.xxhash64(F.lit(salt), "leader"),
                "node_lot": F.xxhash64(F.lit(salt), "node"),
            }
        )
    )
    local_leaders = directed_edges.mapInPandas(
        find_local_leaders, directed_edges.drop("node_lot").schema
    )
    return local_leaders.groupBy("node").agg(
        F.min(F.struct("lot", "leader"))["leader"].alias("leader")
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute weighted PageRank over distinct edges (`source`, `target`, `weight`).

    Returns `node`, `score`, `in_degree` and `out_degree`. Dangling nodes distribute their score uniformly,
    which only rescales the solution of rank = 1 + damping * inflow. That equation is iterated on the edges
    between source nodes only, usually a small subgraph, until no relative change exceeds `tolerance`.
    A final pass propagates the scores to all other nodes.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    edges = materialize(edges)
    sources = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("outgoing")
    )
    damped_share = (
        damping * F.col("weight").cast("double") / F.col("outgoing").cast("double")
    )
    edges = edges.join(sources, F.equal_null("source", "node")).select(
        "source", "target", damped_share.alias("share")
    )
    core_edges = materialize(
        edges.join(sources.select("node"), F.equal_null("target", "node"), "left_semi")
    )

    def compute_contributions(weighted_edges: DataFrame, ranks: DataFrame) -> DataFrame:
        """Return each edge's rank contribution (`inflow`) and its increase in the latest iteration (`change`)."""
        source_ranks = ranks.toDF("sender", "inflow", "change")
        joined = weighted_edges.join(
            source_ranks, F.equal_null("source", "sender"), "left"
        ).fillna(0.0)
        share = F.col("share")
        return joined.withColumns(
            {"inflow": share * (1 + F.col("inflow")), "change": share * F.col("change")}
        )

    ranks = core_edges.groupBy("target").agg(
        F.sum("share").alias("inflow"), F.sum("share").alias("change")
    )
    with ScratchSpace() as scratch:
        checkpoint = None
        for iteration in count(1):
            ranks = (
                compute_contributions(core_edges, ranks)
                .groupBy("target")
                .sum("inflow", "change")
                .toDF(*ranks.columns)
            )
            if iteration % _RANK_CHECKPOINT_INTERVAL == 0:
                ranks = checkpoint = scratch.store(ranks, replacing=checkpoint)
                if ranks.where(
                    F.col("change") > tolerance * (1 + F.col("inflow"))
                ).isEmpty():
                    break
        scratch.keep(ranks)

    endpoints = F.stack(F.lit(2), "target", "inflow", "source", F.lit(None)).alias(
        "node", "inflow"
    )
    nodes = materialize(
        compute_contributions(edges, ranks)
        .select(endpoints)
        .groupBy("node")
        .agg(
            (1 + F.coalesce(F.sum("inflow"), F.lit(0))).alias("score"),
            F.count("inflow").alias("in_degree"),
            F.count_if(F.col("inflow").isNull()).alias("out_degree"),
        )
    )
    return nodes.withColumn(
        "score", F.col("score") / nodes.agg(F.sum("score")).scalar()
    )

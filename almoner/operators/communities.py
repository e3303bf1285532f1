"""Community detection in a bipartite graph of members and venues.

The algorithm maximizes Barber's bipartite modularity (Physical Review E 76, 2007) by label propagation,
and merges communities to escape local optima (Liu and Murata, Physica A 389, 2010). It operates directly
on the edge list and never builds the member-to-member projection.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.sources.scratch import ScratchSpace, materialized


def detect_bipartite_communities(edges: DataFrame, min_gain: float = 0.01) -> DataFrame:
    """Assign each `member` a numeric community `label`, given distinct edges (`member`, `venue`, integer `weight`).

    Stops when an iteration improves modularity (at most 1) by less than `min_gain`, and returns the best labeling.
    """
    with ScratchSpace() as scratch:
        stored_edges = scratch.store(edges)
        total_weight = stored_edges.agg(F.sum("weight")).first()[0]
        if total_weight is None:
            return edges.select("member", F.xxhash64("member").alias("label"))

        labeled_edges = stored_edges.withColumn("label", F.xxhash64("member"))
        prev_modularity, best_labels, venue_labels, merged_labels = (
            0.0,
            None,
            None,
            None,
        )
        while True:
            venue_labels = scratch.store(
                _assign_best_labels(labeled_edges, "venue", total_weight),
                replacing=venue_labels,
            )
            venue_labeled_edges = stored_edges.join(venue_labels.drop("gain"), "venue")
            member_labels = scratch.store(
                _assign_best_labels(venue_labeled_edges, "member", total_weight)
            )
            modularity = member_labels.agg(F.sum("gain")).first()[0] / total_weight
            if best_labels is None or modularity >= prev_modularity:
                scratch.free(best_labels)
                best_labels = member_labels
            if modularity - prev_modularity < min_gain:
                return scratch.keep(best_labels).drop("gain")
            prev_modularity, member_labels = modularity, member_labels.drop("gain")
            label_pairs = venue_labeled_edges.withColumnRenamed("label", "other").join(
                member_labels, "member"
            )
            with materialized(
                label_pairs.groupBy("label", "other").agg(
                    F.sum("weight").alias("weight")
                )
            ) as community_edges:
                merges = _find_community_merges(
                    community_edges, total_weight
                ).withColumnRenamed("label", "joining")
                joined = member_labels.join(
                    merges, F.equal_null("label", "joining"), "left"
                )
                merged_labels = scratch.store(
                    joined.select(
                        "member", F.coalesce("other", "label").alias("label")
                    ),
                    merged_labels,
                )
            labeled_edges = stored_edges.join(merged_labels, "member")


def _assign_best_labels(
    labeled_edges: DataFrame, node_col: str, total_weight: int
) -> DataFrame:
    """Assign each node in `node_col` the label with the highest modularity gain (observed minus expected weight)."""
    label_weights = labeled_edges.groupBy(node_col, "label").agg(
        F.sum("weight").alias("weight")
    )
    volumes = label_weights.groupBy(F.col("label").alias("community")).agg(
        F.sum("weight").alias("volume")
    )
    degrees = label_weights.groupBy(F.col(node_col).alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    gain = F.col("weight") - F.col("degree") * (F.col("volume") / total_weight)
    best = F.max(F.struct(gain.alias("gain"), "label"))
    candidates = label_weights.join(volumes, F.equal_null("label", "community")).join(
        degrees, F.equal_null(node_col, "node")
    )
    return candidates.groupBy(node_col).agg(
        best["label"].alias("label"), best["gain"].alias("gain")
    )


def _find_community_merges(community_edges: DataFrame, total_weight: int) -> DataFrame:
    """Return the communities to merge, as a mapping from `label` to its merge target `other`.

    `community_edges` holds the weight between each member community `label` and venue community `other`.
    A community merges into its highest-gain neighbor only if that neighbor is larger and is not itself merging.
    """
    zero = F.lit(0).cast("bigint")
    both_directions = F.stack(
        F.lit(2), "label", "other", "weight", zero, "other", "label", zero, "weight"
    )
    symmetric_edges = community_edges.select(
        both_directions.alias("label", "other", "sent", "received")
    )
    volumes = symmetric_edges.groupBy("label").agg(
        F.sum("sent").alias("sent"), F.sum("received").alias("received")
    )
    pairs = symmetric_edges.groupBy("label", "other").agg(
        F.sum(F.col("sent") + F.col("received")).alias("weight")
    )
    pairs = pairs.join(
        volumes.toDF("community", "sent", "received"),
        F.equal_null("label", "community"),
    )
    pairs = pairs.join(
        volumes.toDF("partner", "other_sent", "other_received"),
        F.equal_null("other", "partner"),
    )

    sent, received, other_sent, other_received = map(
        F.col, ("sent", "received", "other_sent", "other_received")
    )
    gain = (
        F.col("weight")
        - sent * (other_received / total_weight)
        - other_sent * (received / total_weight)
    )
    is_larger = F.array(other_sent + other_received, "other") > F.array(
        sent + received, "label"
    )
    candidates = (
        pairs.filter((F.col("label") != F.col("other")) & (gain > 0))
        .groupBy("label")
        .agg(F.max(F.struct(gain, "other", is_larger.alias("is_larger"))).alias("best"))
        .filter(F.col("best.is_larger"))
        .select("label", "best.other")
    )
    return candidates.join(
        candidates.select(F.col("label").alias("moving")),
        F.equal_null("other", "moving"),
        "left_anti",
    )

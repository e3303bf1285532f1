"""Graph analysis of donors and the organizations that deliver their grants.

A name maps to the same node whether it is a donor or a channel, so funding can be traced across multiple hops.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.operators.cleaning import (
    clean_grants,
    drop_null_rows,
    filter_grants,
    filter_paid_grants,
)
from almoner.operators.communities import detect_bipartite_communities
from almoner.operators.graph import connected_components, page_rank
from almoner.operators.totals import roll_up_totals, aggregate_funding, top_name_by
from almoner.schema import AMOUNT, CHANNEL, DONOR
from almoner.sources.scratch import materialize


def funding_network_rank(
    spark: SparkSession, folder: str, **filters: Collection
) -> DataFrame:
    """Compute weighted PageRank over donor-to-channel payments, with each organization's in-degree and out-degree."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    grants = filter_grants(clean_grants(raw), **filters)

    payments = filter_paid_grants(grants, [DONOR, CHANNEL]).filter(
        F.col(DONOR) != F.col(CHANNEL)
    )
    edges = (
        payments.groupBy(DONOR, CHANNEL)
        .agg(F.sum(AMOUNT))
        .toDF("source", "target", "weight")
    )
    return page_rank(edges).toDF(
        "organization", "score", "funder_count", "fundee_count"
    )


def cofunding_components(
    spark: SparkSession, folder: str, **filters: Collection
) -> DataFrame:
    """Return the connected components of the funding graph, to reveal isolated groups of organizations."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    grants = filter_grants(clean_grants(raw), **filters)
    return find_connected_organizations(grants)


def find_connected_organizations(grants: DataFrame) -> DataFrame:
    """Assign each organization to a connected component, labelled with its lexicographically smallest member."""
    edges = materialize(
        drop_null_rows(grants, [DONOR, CHANNEL])
        .select(DONOR, CHANNEL)
        .distinct()
        .toDF("a", "b")
    )
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labelled = nodes.join(connected_components(edges), "node", "left")
    members = materialize(
        labelled.select("node", F.coalesce("component", "node")).toDF(
            "organization", "id"
        )
    )
    components = members.groupBy(F.col("id").alias("group_id")).agg(
        F.min("organization").alias("component"), F.count("*").alias("component_size")
    )
    return members.join(components, F.equal_null("id", "group_id")).select(
        "organization", "component", "component_size"
    )


def cofunding_communities(
    spark: SparkSession, folder: str, **filters: Collection
) -> DataFrame:
    """Return communities of donors that fund the same delivery organizations, as candidates for collaboration."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    grants = filter_grants(clean_grants(raw), **filters)
    return detect_donor_communities(grants)


def detect_donor_communities(grants: DataFrame) -> DataFrame:
    """Detect communities of donors that fund the same channels more often than expected by chance.

    Returns one row per donor with a channel. `community` is the name of the member with the most grants.
    `shared_channels` counts the donor's channels that another member also funds, and `meeting_point` is
    the shared channel funded by the most members. A donor with no shared channel forms a singleton community.
    """
    edges = materialize(
        aggregate_funding(drop_null_rows(grants, [DONOR, CHANNEL]), DONOR, CHANNEL)
    )
    cofunded_channels = (
        edges.groupBy(F.col(CHANNEL).alias("cofunded"))
        .count()
        .filter(F.col("count") > 1)
    )
    shared_edges = edges.join(
        cofunded_channels, F.equal_null(CHANNEL, "cofunded"), "left_semi"
    )
    labels = detect_bipartite_communities(
        shared_edges.select(DONOR, CHANNEL, "grant_count").toDF(
            "member", "venue", "weight"
        )
    )
    labelled = edges.join(labels.toDF(DONOR, "label"), DONOR, "left")
    labelled = labelled.withColumn(
        "loner", F.when(F.col("label").isNull(), F.col(DONOR))
    )

    community_keys = ["label", "loner"]
    donor_counts = labelled.groupBy(*community_keys, CHANNEL).agg(
        F.count("*").alias("backers")
    )
    same_channel = [
        F.equal_null(f"link.{key}", f"backed.{key}")
        for key in (*community_keys, CHANNEL)
    ]
    labelled = (
        labelled.alias("link")
        .join(donor_counts.alias("backed"), same_channel)
        .select("link.*", "backers")
    )
    is_shared = F.col("backers") > 1
    donors = materialize(
        roll_up_totals(
            labelled.groupBy(*community_keys, DONOR),
            channel_count=F.count("*"),
            shared_channels=F.count_if(is_shared),
            meeting_point=top_name_by(F.when(is_shared, F.col(CHANNEL)), "backers"),
        )
    )
    communities = donors.groupBy(*community_keys).agg(
        top_name_by(DONOR, "grant_count").alias("community"),
        F.count("*").alias("community_size"),
    )
    measures = (
        "funding",
        "grant_count",
        "channel_count",
        "shared_channels",
        "meeting_point",
    )
    same_community = [
        F.equal_null(f"member.{key}", f"whole.{key}") for key in community_keys
    ]
    members = donors.alias("member").join(communities.alias("whole"), same_community)
    return members.select(DONOR, "community", "community_size", *measures)

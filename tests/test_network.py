"""Tests for graph algorithms and the funding network against reference implementations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from almoner.operators.graph import connected_components, page_rank
from almoner.queries import donors, network
from almoner.schema import AMOUNT, CHANNEL, DONOR, ISO3, SECTOR
from tests.builders import make_prepared_grants
from tests.comparing import expected
from tests.direct import find_connected_components


def solve_pagerank(edges):
    """Solve the PageRank linear system for a pandas DataFrame with source, target and weight columns."""
    nodes = sorted({*edges.source, *edges.target})
    weights = (
        edges.pivot_table("weight", "source", "target", "sum")
        .reindex(index=nodes, columns=nodes)
        .fillna(0)
    )
    transitions = (
        weights.div(weights.sum(axis=1), axis=0).fillna(1 / len(nodes)).to_numpy()
    )
    return pd.Series(
        np.linalg.solve(
            np.eye(len(nodes)) - 0.85 * transitions.T,
            np.full(len(nodes), 0.15 / len(nodes)),
        ),
        nodes,
    )


def load_expected_grants(dataset):
    return expected(
        dataset.folder,
        "coded_grants",
        ", ".join([DONOR, CHANNEL, ISO3, SECTOR, AMOUNT]),
    ).to_pandas()


def test_connected_components_on_chain_star_and_random_edges(spark, many_tasks):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(300)] + [
        (1000, leaf) for leaf in range(1001, 1300)
    ]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2200, 2400)) for _ in range(200)
    ] + [(1, 0), (0, 1)]
    components = defaultdict(set)
    for node, component in connected_components(
        spark.createDataFrame([*edges, (-1, -1)], "a int, b int")
    ).collect():
        components[component].add(node)
    assert set(map(frozenset, components.values())) == find_connected_components(edges)
    assert all(component in nodes for component, nodes in components.items())


def test_page_rank_converges_on_a_closed_cycle(spark):
    rows = [
        ("a", "b", 1.0),
        ("b", "a", 2.0),
        ("c", "a", 1.0),
        ("c", "sink", 3.0),
        ("d", "c", 1.0),
    ]
    edges = pd.DataFrame(rows, columns=["source", "target", "weight"])
    actual = (
        page_rank(spark.createDataFrame(edges), tolerance=1e-3)
        .toPandas()
        .set_index("node")
        .sort_index()
    )
    np.testing.assert_allclose(actual.score, solve_pagerank(edges), rtol=5e-3)


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_funding_network_rank(request, tables):
    dataset = request.getfixturevalue(tables)
    edges = (
        load_expected_grants(dataset)[[DONOR, CHANNEL, AMOUNT]]
        .dropna()
        .set_axis(["source", "target", "weight"], axis=1)
    )
    edges = edges.query("weight > 0 and source != target")
    actual = (
        network.funding_network_rank(dataset.spark, dataset.folder)
        .toPandas()
        .set_index("organization")
        .sort_index()
    )
    pd.testing.assert_series_equal(
        actual.score, solve_pagerank(edges), check_names=False, rtol=1e-8, atol=0
    )
    assert (
        actual.funder_count[actual.funder_count > 0].to_dict()
        == edges.groupby("target").source.nunique().to_dict()
    )
    assert (
        actual.fundee_count[actual.fundee_count > 0].to_dict()
        == edges.groupby("source").target.nunique().to_dict()
    )


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_cofunding_components(request, tables):
    dataset = request.getfixturevalue(tables)
    components = find_connected_components(
        load_expected_grants(dataset)[[DONOR, CHANNEL]]
        .dropna()
        .drop_duplicates()
        .to_numpy()
    )
    expected_rows = sorted(
        (name, min(component), len(component))
        for component in components
        for name in component
    )
    assert (
        sorted(
            map(
                tuple,
                network.cofunding_components(dataset.spark, dataset.folder).collect(),
            )
        )
        == expected_rows
    )


def test_organization_with_only_a_self_loop_is_a_component(spark):
    grants = make_prepared_grants(
        spark, [DONOR, CHANNEL], [("Solo", " Solo "), ("Lone", None)]
    )
    assert [
        tuple(row) for row in network.find_connected_organizations(grants).collect()
    ] == [("Solo", "Solo", 1)]


def test_detects_planted_communities_despite_hub_and_noise(spark):
    rng = random.Random(0)
    rows = [("loner", "own channel")]
    for community in "ABCD":
        for member in range(12):
            target_communities = [community] * 14 + rng.choices("ABCD", k=2)
            rows += [
                (f"{community}{member}", f"{target} channel {rng.randrange(10)}")
                for target in target_communities
            ]
            rows += [(f"{community}{member}", "hub")] * 2
    actual = network.detect_donor_communities(
        make_prepared_grants(spark, [DONOR, CHANNEL], rows)
    ).collect()
    assert sorted(Counter(row.community for row in actual).values()) == [
        1,
        12,
        12,
        12,
        12,
    ]
    for row in actual:
        assert row.community[0] == row[DONOR][0]
        assert (row.community_size, row.shared_channels > 0) == (
            (1, False) if row[DONOR] == "loner" else (12, True)
        )


def assert_near_optimal_neighbors(actual, weights, k, min_ratio):
    """Assert that cosine similarities are correct, descending, and total at least `min_ratio` of the top-k optimum."""
    normalized = weights.div(np.linalg.norm(weights, axis=1), axis=0)
    cosines = (normalized @ normalized.T).mask(np.eye(len(normalized), dtype=bool), 0)
    item_col, neighbor_col = actual.columns[:2]
    assert (actual.similarity > 0).all() and not actual.duplicated(
        [item_col, neighbor_col]
    ).any()
    np.testing.assert_allclose(
        actual.similarity,
        [cosines.at[pair] for pair in zip(actual[item_col], actual[neighbor_col])],
        rtol=1e-9,
    )
    for _, neighbors in actual.sort_values("position").groupby(item_col):
        assert (
            list(neighbors.position) == list(range(1, len(neighbors) + 1))
            and len(neighbors) <= k
        )
        assert neighbors.similarity.is_monotonic_decreasing
    assert actual.similarity.sum() >= min_ratio * np.sort(cosines, axis=1)[:, -k:].sum()


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_similar_donors(request, tables):
    dataset = request.getfixturevalue(tables)
    portfolios = (
        load_expected_grants(dataset)
        .query(f"{AMOUNT} > 0")
        .pivot_table(AMOUNT, DONOR, [ISO3, SECTOR], "sum", fill_value=0)
    )
    assert_near_optimal_neighbors(
        donors.similar_donors(dataset.spark, dataset.folder).toPandas(),
        portfolios,
        5,
        0.95,
    )


def generate_sparse_vectors(spark):
    """Return up to 1,500 random vectors with about 8 of 40 features set, as a matrix and a long-format DataFrame."""
    rng = np.random.default_rng(0)
    weights = rng.lognormal(0, 2, (1500, 40)) * (rng.random((1500, 40)) < 0.2)
    weights = pd.DataFrame(weights[weights.any(axis=1)])
    entries = (
        weights.stack()
        .reset_index()
        .set_axis(["item", "feature", "weight"], axis=1)
        .query("weight > 0")
    )
    return weights, spark.createDataFrame(entries)

"""Tests for fuzzy name matching against brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from almoner.operators.spelling import fuzzy_join, find_single_edit_links
from almoner.queries import audits
from almoner.schema import DONOR
from tests.comparing import expected
from tests.direct import find_connected_components


def distance(left, right):
    prev_row = range(len(right) + 1)
    for i, left_char in enumerate(left, 1):
        curr_row = [i]
        for j, right_char in enumerate(right):
            curr_row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    curr_row[-1] + 1,
                )
            )
        prev_row = curr_row
    return prev_row[-1]


def generate_random_texts(count, seed):
    rng = random.Random(seed)
    return sorted(
        {"".join(rng.choices("abé😀", k=rng.randrange(9))) for _ in range(count)}
    )


def test_single_edit_links_yield_same_components_as_brute_force(spark):
    texts = generate_random_texts(250, seed=0)
    edges = find_single_edit_links(
        spark.createDataFrame([(text,) for text in texts], ["text"]), "text", "text"
    ).collect()
    assert all(distance(*edge) == 1 for edge in edges)
    assert find_connected_components(edges) == find_connected_components(
        pair for pair in combinations(texts, 2) if distance(*pair) == 1
    )


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_fuzzy_join_finds_all_pairs_within_edit_distance(spark, limit):
    texts = generate_random_texts(120, seed=1)
    candidates = generate_random_texts(80, seed=2)
    left_df, right_df = (
        spark.createDataFrame([(text,) for text in values], [name])
        for values, name in ((texts, "x"), (candidates, "y"))
    )
    expected_pairs = [
        (x, y, edits)
        for x in texts
        for y in candidates
        if (edits := distance(x, y)) <= limit
    ]
    assert (
        sorted(map(tuple, fuzzy_join(left_df, "x", right_df, "y", limit).collect()))
        == expected_pairs
    )


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_donor_name_clusters(request, tables):
    dataset = request.getfixturevalue(tables)
    counts = Counter(
        filter(None, expected(dataset.folder, "clean_labels")[DONOR].to_pylist())
    )
    normalized = {name: re.sub(r"\s+", " ", name.lower()) for name in counts}
    candidates = [
        (a, b)
        for a, b in combinations(counts, 2)
        if abs(len(normalized[a]) - len(normalized[b])) <= 1
    ]
    clusters = find_connected_components(
        [(a, b) for a, b in candidates if distance(normalized[a], normalized[b]) <= 1]
        + [(a, a) for a in counts]
    )
    expected_rows = [
        (
            name,
            counts[name],
            min(cluster, key=lambda member: (-counts[member], member)),
            len(cluster),
        )
        for cluster in clusters
        for name in cluster
    ]
    assert sorted(
        map(tuple, audits.donor_name_clusters(dataset.spark, dataset.folder).collect())
    ) == sorted(expected_rows)

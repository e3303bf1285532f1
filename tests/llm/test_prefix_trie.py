"""Tests for the conversation prefix trie, checked against a brute-force reference. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from almoner.llm.prefix_trie import build_trie, with_ending_digests, with_last_turns
from almoner.session import temporary_settings


def table(spark, rows):
    turns = spark.createDataFrame(
        list(rows), "conv_id long, turn long, role string, text string"
    )
    return turns.withColumns(
        dict.fromkeys(["depth", "path", "step", "shard", "a.b"], F.lit("extra"))
    )


def build_reference_trie(conversations):
    """Return the expected trie nodes, without `n_bytes`, for a mapping of conversation ID to (role, text) turns."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    nodes = []
    for prefix, ids in ids_by_prefix.items():
        subtree = [path for path in ids_by_prefix if path[: len(prefix)] == prefix]
        leaf_count = sum(not children[path] for path in subtree)
        saved_bytes = sum(
            (len(ids_by_prefix[path]) - 1) * len(path[-1][1].encode())
            for path in subtree
            if path
        )
        ending_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        parent_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        stats = len(ids), len(children[prefix]), leaf_count, saved_bytes
        nodes.append(
            (
                ids[0],
                len(prefix),
                parent_id,
                *stats,
                hashlib.sha256(ending_ids.encode()).hexdigest(),
            )
        )
    return sorted(nodes)


def test_trie_matches_hand_computed_example(spark):
    rows = [
        (7, 0, "user", "hé"),
        (7, 1, "bot", "yes"),
        (3, 5, "bot", "no"),
        (3, None, "user", "hé"),
    ]
    trie = build_trie(table(spark, [*rows, (9, 0, "user", "hé")]))
    assert sorted(trie.nodes.collect()) == [
        (3, 0, None, 3, 1, 2, 6, 0),
        (3, 1, 3, 3, 2, 2, 6, 3),
        (3, 2, 3, 1, 0, 1, 0, 2),
        (7, 2, 3, 1, 0, 1, 0, 3),
    ]
    assert sorted(trie.endings.collect()) == [(3, 3, 2), (7, 7, 2), (9, 3, 1)]


@pytest.mark.parametrize("matrix_cells", [1, 20, 1 << 20])
def test_trie_is_independent_of_sharding_on_skewed_data(
    spark, many_tasks, matrix_cells
):
    rng = random.Random(matrix_cells)
    turns = [("user", "a"), ("bot", "a"), ("use", "ra"), ("", "水" * 9)]
    ids = rng.sample(range(-500, 500), 240)
    conversations = {
        conv_id: rng.choices(turns, [6, 2, 1, 1], k=rng.randrange(7)) for conv_id in ids
    }
    conversations |= dict.fromkeys(ids[:80], turns[:2]) | {2**63 - 1: turns[:1] * 150}
    rows = [
        (conv_id, position, *turn)
        for conv_id, conv_turns in conversations.items()
        for position, turn in enumerate(conv_turns)
    ]
    rng.shuffle(rows)
    conv_ids = spark.createDataFrame(zip(conversations), "conv_id long")
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}
    ):
        actual = (
            with_ending_digests(build_trie(table(spark, rows), conv_ids, matrix_cells))
            .drop("n_bytes")
            .collect()
        )
    assert sorted(actual) == build_reference_trie(conversations)


def test_handles_nulls_ties_duplicate_rows_and_long_text(spark):
    long_text = "x" * 3_000_000
    rows = [
        (1, 0, None, None),
        (2, None, "", ""),
        (None, 0, "user", "lost"),
        *[(3, 0, "user", long_text)] * 2,
    ]
    rows += [(4, 0, "user", long_text), (5, 0, "user", f"{long_text}y")]
    conversations = {
        1: [("", "")],
        2: [("", "")],
        3: [("user", long_text)] * 2,
        4: [("user", long_text)],
    }
    conversations[5] = [("user", f"{long_text}y")]
    actual = (
        with_ending_digests(build_trie(table(spark, rows))).drop("n_bytes").collect()
    )
    assert sorted(actual) == build_reference_trie(conversations)

    tied_turns = table(
        spark,
        [
            (1, 0, "user", "a"),
            (1, 0, "user", "b"),
            (2, 4, "user", "b"),
            (2, 4, "user", "a"),
        ],
    )
    assert sorted(build_trie(tied_turns).endings.collect()) == [(1, 1, 2), (2, 1, 2)]


def test_handles_empty_input_and_conversations_without_turns(spark):
    assert with_ending_digests(build_trie(table(spark, []))).collect() == []
    root_only_trie = build_trie(table(spark, []), spark.range(2).toDF("conv_id"))
    assert with_ending_digests(root_only_trie).drop(
        "n_bytes"
    ).collect() == build_reference_trie({0: [], 1: []})


def test_conversations_can_be_reconstructed_from_nodes(spark):
    rng = random.Random(1)
    turn_choices = [("user", "a"), ("bot", "a"), (None, None), ("bot", "水" * 9)]
    conversations = {
        conv_id: rng.choices(turn_choices, k=rng.randint(1, 5))
        for conv_id in range(-30, 30)
    }
    conversations[99] = [("user", "x" * 2_000_000)] * 2
    rows = [
        (conv_id, position or None, *turn)
        for conv_id, conv_turns in conversations.items()
        for position, turn in enumerate(conv_turns)
    ]
    tied_rows = [
        (conv_id, 0, "tied", text)
        for conv_id, texts in ((70, "pqrs"), (71, "srqp"))
        for text in texts
    ]
    turns = table(spark, [*rows[::-1], *tied_rows, (None, 0, "user", "lost")])
    trie = build_trie(turns, matrix_cells=20)
    nodes = {
        (node.conv_id, node.depth): node
        for node in with_last_turns(trie.nodes, turns).collect()
    }

    def reconstruct_turns(conv_id, depth):
        node = nodes[conv_id, depth]
        return (
            [*reconstruct_turns(node.parent_conv_id, depth - 1), (node.role, node.text)]
            if depth
            else []
        )

    actual = {
        member_id: reconstruct_turns(conv_id, depth)
        for member_id, conv_id, depth in trie.endings.collect()
    }
    assert actual[70] == actual.pop(71) and sorted(actual.pop(70)) == [
        ("tied", text) for text in "pqrs"
    ]
    assert actual == {
        conv_id: [(role or "", text or "") for role, text in conv_turns]
        for conv_id, conv_turns in conversations.items()
    }
    assert nodes[-30, 0][-2:] == (None, None)

    shared_nodes = with_last_turns(
        trie.nodes.filter(F.col("n_convs") > 1).withColumn("text", F.lit("extra")),
        turns,
    )
    assert sorted(shared_nodes.collect()) == sorted(
        node for node in nodes.values() if node.n_convs > 1
    )
    assert with_last_turns(trie.nodes.limit(0), turns.limit(0)).collect() == []

"""Prefix trie over conversation turns, used to find prefixes that can be shared in training or serving.

Each conversation is encoded as a path of 128-bit turn digests, so no text is shuffled. The paths are range
partitioned into shards, and each shard becomes a padded matrix of turn ids with one row per conversation. Once
the rows are sorted, a node is a run of consecutive rows, starting wherever the prefix differs from the previous
row. `reduceat` then aggregates the runs at all depths at once.

Only boundary nodes, those on a shard's first or last path, can span shards, so only they need merging. This
handles skew: a first turn, or a whole conversation, shared by a third of the rows is spread over many shards.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almoner.llm.arrays import lengths_to_offsets, run_offsets
from almoner.llm.blocks import Blocks, arrow_schema, to_record_batch, rows_to_batches
from almoner.sources.scratch import materialize

METRIC_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")

_DIGEST_BYTES = 16
_PARTIAL_NODES_SCHEMA = (
    "shard long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, n_bytes long, prefix binary, parent_prefix binary, ends array<long>"
)
_ENDING_DIGESTS_SCHEMA = "conv_id long, depth long, ends_sha256 string"


class Trie(NamedTuple):
    """A prefix trie whose nodes are keyed by `depth` and the minimum `conv_id` of their member conversations.

    `nodes` also has `parent_conv_id` (null for the root), `n_convs` (member count), `n_children`, `n_leaves` (leaves
    in the subtree), `n_bytes` (size of the last turn's text) and `saved_tokens` (bytes saved across the subtree by
    storing each turn once instead of once per member). `endings` maps each `member` to its terminal node.
    """

    nodes: DataFrame
    endings: DataFrame


def build_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None, matrix_cells: int = 1 << 20
) -> Trie:
    """Build a trie with one node per distinct turn prefix from a table of `conv_id`, `turn`, `role` and `text`.

    Turns are compared by role and text, with nulls treated as empty strings. They are ordered by `turn`, nulls
    first, with ties broken by content digest; a duplicate row counts as another turn. Rows with a null `conv_id`
    are dropped. `conv_ids` may include conversations with no turns, which end at the root. If there are no
    conversations, the trie has no nodes. Other columns are ignored.

    Texts are hashed in full, whatever their length. A task holds at most `matrix_cells` turn ids at a time,
    unless a single conversation exceeds that.
    """
    schema = arrow_schema(_PARTIAL_NODES_SCHEMA)

    def aggregate_shards(batches: Blocks) -> Blocks:
        for shard_idx, shard in enumerate(_split_into_shards(batches, matrix_cells)):
            sizes = shard["sizes"].flatten().to_numpy()
            columns = build_shard_nodes(
                shard["conv_id"].to_numpy(), shard["path"].to_pylist(), sizes
            )
            yield to_record_batch(
                [
                    np.full(
                        len(columns[0]), shard["range"][0].as_py() << 32 | shard_idx
                    ),
                    *columns,
                ],
                schema,
            )

    sorted_paths = (
        _build_paths(turns, conv_ids)
        .repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path")
    )
    partial_nodes = materialize(
        sorted_paths.withColumn("range", F.spark_partition_id()).mapInArrow(
            aggregate_shards, _PARTIAL_NODES_SCHEMA
        )
    )
    boundary_nodes = materialize(
        _merge_boundary_nodes(partial_nodes.filter(F.col("prefix").isNotNull()))
    )

    def resolve_boundary_ids(df: DataFrame, id_col: str, prefix_col: str) -> DataFrame:
        """Replace shard-local ids of boundary nodes with the merged node's minimum `conv_id`."""
        id_lookup = boundary_nodes.select(
            F.col("prefix").alias(prefix_col), F.col("conv_id").alias(id_col)
        )
        return df.filter(F.col(prefix_col).isNull()).unionByName(
            df.drop(id_col).join(id_lookup, prefix_col)
        )

    nodes = (
        partial_nodes.filter(F.col("prefix").isNull())
        .select(*boundary_nodes.columns)
        .union(boundary_nodes)
    )
    nodes = resolve_boundary_ids(nodes, "parent_conv_id", "parent_prefix")
    endings = resolve_boundary_ids(
        partial_nodes.select("conv_id", "depth", "prefix", "ends"), "conv_id", "prefix"
    )
    return Trie(
        nodes.select("conv_id", "depth", "parent_conv_id", *METRIC_COLUMNS, "n_bytes"),
        endings.select(F.explode("ends").alias("member"), "conv_id", "depth"),
    )


def with_ending_digests(trie: Trie) -> DataFrame:
    """Return the nodes with `ends_sha256`, the hash of the sorted, comma-separated ids that end at each node.

    SHA-256 cannot be partially aggregated, so each node's ids are streamed through one task, a batch at a time.
    """
    schema = arrow_schema(_ENDING_DIGESTS_SCHEMA)

    def iter_id_chunks(batches: Blocks) -> Iterator[tuple[tuple[int, int], str]]:
        for batch in batches:
            conv_ids, depths, members = (
                batch[name].to_numpy() for name in ("conv_id", "depth", "member")
            )
            for start, end in pairwise(run_offsets(conv_ids, depths).tolist()):
                yield (conv_ids[start], depths[start]), ",".join(
                    map(str, members[start:end].tolist())
                )

    def iter_digests(batches: Blocks) -> Iterator[tuple]:
        for node_key, chunks in groupby(
            iter_id_chunks(batches), key=lambda chunk: chunk[0]
        ):
            hasher = hashlib.sha256(next(chunks)[1].encode())
            for _, text in chunks:
                hasher.update(f",{text}".encode())
            yield *node_key, hasher.hexdigest()

    sorted_endings = trie.endings.repartition("conv_id", "depth").sortWithinPartitions(
        "conv_id", "depth", "member"
    )
    digests = sorted_endings.mapInArrow(
        lambda batches: rows_to_batches(iter_digests(batches), schema),
        _ENDING_DIGESTS_SCHEMA,
    )
    return trie.nodes.join(digests, ["conv_id", "depth"], "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )


def with_last_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the last turn's `role` and `text` to any subset of nodes, using the `turns` the trie was built from.

    Both are null for the root; elsewhere nulls become empty strings. Existing columns with these names are replaced.
    Each turn is read only from the node's minimum `conv_id`, so a shared prefix is not fetched once per member.
    """
    role, text, digest = _turn_content()
    content = turns.select(
        F.col("conv_id").cast("long"), "turn", role.alias("role"), text.alias("text")
    )
    matched_turns = content.join(
        nodes.select("conv_id").distinct(), "conv_id", "left_semi"
    )
    depth = (
        F.row_number()
        .over(Window.partitionBy("conv_id").orderBy("turn", digest))
        .cast("long")
    )
    numbered_turns = matched_turns.select(
        "conv_id", depth.alias("depth"), "role", "text"
    )
    return nodes.drop("role", "text").join(numbered_turns, ["conv_id", "depth"], "left")


def _turn_content() -> tuple[Column, Column, Column]:
    """Return column expressions for a turn's role, text and content digest."""
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    digest = F.substring(
        F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256),
        1,
        2 * _DIGEST_BYTES,
    )
    return role, text, F.unhex(digest)


def _build_paths(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Return each conversation's `path` of concatenated turn digests and the byte `sizes` of its texts."""
    _, text, digest = _turn_content()
    step = F.struct("turn", digest.alias("digest"), F.octet_length(text).alias("size"))
    steps = turns.select(F.col("conv_id").cast("long"), step.alias("step"))
    if conv_ids is not None:
        steps = steps.unionByName(
            conv_ids.select(F.col("conv_id").cast("long")), allowMissingColumns=True
        )
    sorted_steps = F.sort_array(F.collect_list("step")).alias("steps")
    conversations = steps.dropna(subset="conv_id").groupBy("conv_id").agg(sorted_steps)
    path = F.unhex(F.concat_ws("", F.transform("steps.digest", F.hex)))
    return conversations.select(
        "conv_id", path.alias("path"), F.col("steps.size").alias("sizes")
    )


def _split_into_shards(batches: Blocks, max_cells: int) -> Blocks:
    """Yield slices of consecutive rows (at least one) that fit in `max_cells` when padded to the longest row."""
    for batch in batches:
        widths = pc.list_value_length(batch["sizes"]).to_numpy() + 1
        start = 0
        while start < len(batch):
            padded_cells = np.maximum.accumulate(widths[start:]) * np.arange(
                1, len(batch) - start + 1
            )
            n_rows = max(1, np.searchsorted(padded_cells, max_cells, "right"))
            yield batch.slice(start, n_rows)
            start += n_rows


def build_shard_nodes(
    conv_ids: np.ndarray, paths: list[bytes], sizes: np.ndarray
) -> list:
    """Return a shard's nodes as the `_PARTIAL_NODES_SCHEMA` columns after `shard`. `sizes` is flattened across paths."""
    n_convs = len(paths)
    lengths = np.array([len(path) // _DIGEST_BYTES for path in paths])
    depths = np.arange(lengths.max() + 1)
    has_turn = (0 < depths) & (depths <= lengths[:, None])
    turn_ids, n_bytes = np.zeros((2, *has_turn.shape), np.int64)
    turn_ids[has_turn] = (
        1
        + np.unique(
            np.frombuffer(b"".join(paths), f"S{_DIGEST_BYTES}"), return_inverse=True
        )[1]
    )
    n_bytes[has_turn] = sizes

    # Sort and transpose to one row per depth, so that each node's members are contiguous.
    order = np.lexsort(turn_ids.T[::-1])
    conv_ids = conv_ids[order]
    lengths = lengths[order]
    turn_ids = turn_ids[order].T
    n_bytes = n_bytes[order].T
    is_run_start = np.logical_or.accumulate(np.diff(turn_ids, prepend=-1) != 0)
    is_node = is_run_start & (depths[:, None] <= lengths)
    run_starts = np.flatnonzero(is_run_start)
    is_node_run = is_node.ravel()[run_starts]
    depth, conv_idx = np.nonzero(is_node)

    def reduce_by_node(
        values: np.ndarray | int, ufunc: np.ufunc = np.add
    ) -> np.ndarray:
        return ufunc.reduceat(
            np.broadcast_to(values, is_run_start.shape).ravel(),
            run_starts,
            dtype=np.int64,
        )[is_node_run]

    min_conv_ids = reduce_by_node(conv_ids, np.minimum)
    n_children = reduce_by_node(np.pad(is_node[1:], ((0, 1), (0, 0))))
    n_leaves = reduce_by_node(np.bincount(conv_idx[n_children == 0], minlength=n_convs))
    saved_bytes = reduce_by_node(
        np.cumsum((n_bytes * ~is_run_start)[::-1], axis=0)[::-1]
    )
    is_end = depths[:, None] == lengths
    ends = pa.ListArray.from_arrays(
        lengths_to_offsets(reduce_by_node(is_end)).astype(np.int32),
        conv_ids[np.nonzero(is_end)[1]],
    )

    node_idx = np.cumsum(is_node).reshape(is_run_start.shape) - 1
    prefixes = np.full(len(depth), None)
    for boundary_idx in (0, n_convs - 1):
        digests = _prefix_digests(paths[boundary_idx])
        prefixes[node_idx[: len(digests), np.flatnonzero(order == boundary_idx)[0]]] = (
            np.array(digests, object)
        )
    prefixes = pa.array(prefixes, pa.binary())
    parent_idx = pa.array(node_idx[depth - 1, conv_idx], mask=depth == 0)
    metrics = (
        reduce_by_node(1),
        n_children,
        n_leaves,
        saved_bytes,
        n_bytes[depth, conv_idx],
    )
    return [
        min_conv_ids,
        depth,
        pa.array(min_conv_ids).take(parent_idx),
        *metrics,
        prefixes,
        prefixes.take(parent_idx),
        ends,
    ]


def _prefix_digests(path: bytes) -> list[bytes]:
    hasher, digests = hashlib.sha256(), []
    for offset in range(0, len(path) + 1, _DIGEST_BYTES):
        digests.append(hasher.digest()[:_DIGEST_BYTES])
        hasher.update(path[offset : offset + _DIGEST_BYTES])
    return digests


def _merge_boundary_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Merge the per-shard partial aggregates of each boundary node, correcting for double counting.

    The nodes that a shard continues from earlier shards form a chain from the root. Each saves one more copy of
    its text, and each except the deepest has a child that was already counted. If the deepest had no children in
    earlier shards, it was counted there as a leaf; that leaf is subtracted because this shard recounts its leaves.
    """
    shard = F.col("shard")
    continued = F.col("continued")
    first_shards = partial_nodes.groupBy(F.col("prefix").alias("whole")).agg(
        F.min(shard).alias("first_shard"),
        F.min(F.when(F.col("n_children") > 0, shard)).alias("first_with_child"),
    )
    partial_nodes = partial_nodes.join(
        first_shards, F.equal_null("prefix", "whole")
    ).withColumn("continued", shard > F.col("first_shard"))
    bottom_up_window = Window.partitionBy(shard, continued).orderBy(F.desc("depth"))
    was_leaf = F.coalesce(F.col("first_with_child") >= shard, F.lit(True))
    corrections = {
        "saved_tokens": F.sum("n_bytes").over(bottom_up_window),
        "n_children": -(F.row_number().over(bottom_up_window) > 1).cast("int"),
        "n_leaves": -F.first(was_leaf.cast("int")).over(bottom_up_window),
    }
    partial_nodes = partial_nodes.withColumns(
        {
            name: F.col(name) + continued.cast("int") * delta
            for name, delta in corrections.items()
        }
    )
    return partial_nodes.groupBy("prefix", "parent_prefix", "depth", "n_bytes").agg(
        *(F.min(name).alias(name) for name in ("conv_id", "parent_conv_id")),
        *(F.sum(name).alias(name) for name in METRIC_COLUMNS),
    )

"""Cluster near-duplicate documents using ProbMinHash (Ertl, 2020), LSH banding and exact verification.

1. Compute a signature for every document, and collapse exact duplicates into one node.
2. Put nodes that agree on a band in the same bucket. Each node is verified against one pivot per bucket,
   so the number of pairs is linear rather than quadratic. The verified links connect nodes into groups.
3. Resolve buckets that still span several groups, such as that of a widely quoted passage, without
   truncating them. Their nodes go through two lossless filters, a prefix filter on the rarest shingles and
   a parity bitmap filter, and the remaining pairs are verified. This avoids shuffling the text of each
   near miss once for every other near miss.
4. Merge the groups connected by these additional links to form the final duplicate classes.

Aggregates per bucket, shingle or class are joined back with `equal_null`. This makes the join use its own
shuffles instead of reusing the aggregation's, which adaptive query execution needs to split a skewed key.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almoner.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
)
from almoner.llm.blocks import Blocks, map_blocks, to_strings
from almoner.llm.bloom import BloomFilter
from almoner.llm.parities import min_symmetric_differences, parity_bitmap
from almoner.llm.words import split_words
from almoner.operators.graph import connected_components
from almoner.operators.ordering import top_n_per_group
from almoner.sources.scratch import ScratchSpace, materialize

_EPSILON = 1e-9

# Pivots per shingle in the first iteration, and per panel (a batch of pivots compared together).
# For limits up to 1,000, Spark applies the top-N filter before the shuffle.
_FIRST_PIVOTS, _PANEL_PIVOTS = 250, 1000

# Approximate number of probe nodes compared against a panel in one tile.
_TILE_PROBE_ROWS = 500


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each row of the documents table to a class of exact and near duplicates."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return duplicate_classes(docs)


class SimilarityConfig(NamedTuple):
    """Similarity threshold, shingle size and LSH parameters.

    Two texts are linked if the probability Jaccard similarity of their shingles is at least `threshold`.
    Repeated shingles have a higher weight. A pair with similarity s shares no band with probability
    (1 - s ** rows) ** bands: by default 3e-6 at s = 0.8, and 4e-13 at s = 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows: int = 5


def duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Return `doc_id`, `class_id` and `class_size` for each document.

    A class is a connected component of the similarity graph. `class_id` is its minimum `doc_id`, and is
    null only if all its ids are null. A text shorter than one shingle matches only texts with the same
    words, and a text with no words matches only its exact duplicates; null and empty texts form one class.
    Repeated input rows count as duplicates, and each produces an output row. Other columns are ignored.
    """
    assignments = _assign_groups(docs, similarity or SimilarityConfig())
    classes = assignments.groupBy(F.col("group").alias("class")).agg(
        _canonical_row()["doc_id"].alias("class_id"), F.count("*").alias("class_size")
    )
    return assignments.join(classes, F.equal_null("group", "class")).select(
        "doc_id", "class_id", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the minimum `doc_id` in each of the `duplicate_classes`.

    Null ids sort last, and ties on id are broken by a hash of the text. Among rows with the same id and text,
    an arbitrary one is kept. Rows with no duplicates pass through without a shuffle.
    """
    assignments = _assign_groups(docs, similarity or SimilarityConfig())
    size = F.count("*").alias("size")
    classes = materialize(
        assignments.groupBy(F.col("group").alias("class")).agg(
            _canonical_row().alias("first"), size
        )
    )
    duplicates = assignments.join(
        classes.filter(F.col("size") > 1), F.equal_null("group", "class"), "left_semi"
    )
    maybe_duplicate = _might_contain_doc_id(duplicates)
    canonical_docs = _join_documents(
        docs.filter(maybe_duplicate), classes.select("first.doc_id", "first.digest")
    )
    return docs.filter(~maybe_duplicate).union(canonical_docs.select("row.*"))


def _assign_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's `doc_id`, text `digest`, and the `group` that identifies its duplicate class."""
    if not 0 < similarity.threshold <= 1 or min(similarity) <= 0:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and all counts positive"
        )
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    with ScratchSpace() as scratch:
        sketches = scratch.store(_compute_sketches(docs, similarity))
        distinct_sketches = top_n_per_group(
            sketches, ["digest"], [F.col("doc_id").asc_nulls_last()], 1
        )
        nodes = scratch.store(
            distinct_sketches.withColumn("node", F.monotonically_increasing_id())
        )
        members = scratch.store(_find_shared_buckets(nodes))
        candidates = nodes.select("doc_id", "digest", "node").join(
            members.select("node").distinct(), "node"
        )
        candidates = scratch.store(candidates)
        texts = scratch.store(
            _join_documents(
                docs.filter(_might_contain_doc_id(candidates)), candidates
            ).select("node", "row.text")
        )

        members = scratch.store(_with_pivots(members), replacing=members)
        links = _verify_pairs(
            members.select("node", "pivot").distinct(), texts, similarity
        )
        groups = scratch.store(
            connected_components(links.toDF("a", "b")).toDF("node", "group")
        )
        texts = scratch.store(
            texts.join(_find_unresolved_nodes(_with_groups(members, groups)), "node"),
            replacing=texts,
        )

        empty_links = groups.limit(0).toDF("a", "b")
        group_mapping = connected_components(
            reduce(
                DataFrame.union,
                _find_cross_group_links(texts, similarity, scratch),
                empty_links,
            )
        )
        classes = _merge_groups(_with_groups(nodes, groups), group_mapping).select(
            "digest", "group"
        )
        return scratch.keep(
            scratch.store(sketches.drop("buckets").join(classes, "digest"))
        )


def _canonical_row() -> Column:
    return F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "digest"))


def _digest(text_col: str) -> Column:
    return F.unhex(F.md5(F.coalesce(F.col(text_col).cast("string"), F.lit(""))))


def _might_contain_doc_id(df: DataFrame) -> Column:
    """Build a Bloom filter predicate that matches every `doc_id` in `df`, with a few false positives."""
    return BloomFilter(df.select(_id_hash())).passes(df.sparkSession, _id_hash())


def _id_hash() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"))


def _join_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Join each (`doc_id`, `digest`) to its document as the struct `row`, deduplicating documents on that key."""

    def join_key(id_col: str, digest: Column) -> Column:
        return F.concat(
            digest, F.concat_ws("", F.col(id_col).cast("long")).cast("binary")
        )

    keyed_docs = docs.select(F.struct("*").alias("row")).withColumn(
        "key", join_key("row.doc_id", _digest("row.text"))
    )
    doc_keys = doc_keys.withColumn("key", join_key("doc_id", F.col("digest")))
    return top_n_per_group(keyed_docs, ["key"], ["key"], 1).join(doc_keys, "key")


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_blocks(blocks: Blocks) -> Iterator[list]:
        for block in blocks:
            shingles = weighted_shingles(
                to_strings(block["text"]), similarity.shingle_words
            )
            yield [
                block["doc_id"],
                block["digest"],
                list(lsh_band_keys(shingles, similarity.bands, similarity.rows)),
            ]

    schema = "doc_id long, digest binary, buckets array<long>"
    return map_blocks(docs.withColumn("digest", _digest("text")), sketch_blocks, schema)


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return `node` and `bucket` for buckets with at least two nodes, plus `reach`, their total size per node."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_sizes = (
        members.groupBy(F.col("bucket").alias("shared_bucket"))
        .count()
        .filter(F.col("count") > 1)
    )
    shared_members = members.join(bucket_sizes, F.equal_null("bucket", "shared_bucket"))
    return shared_members.select(
        "node", "bucket", F.sum("count").over(Window.partitionBy("node")).alias("reach")
    )


def _with_pivots(members: DataFrame) -> DataFrame:
    """Pair each bucket's `pivot` with its other members.

    The pivot is the node with the highest `reach`, which is typically the original that the others copy.
    """
    pivot = F.max_by("node", F.struct("reach", "node")).alias("pivot")
    pivots = members.groupBy(F.col("bucket").alias("pivot_bucket")).agg(pivot)
    paired = members.join(pivots, F.equal_null("bucket", "pivot_bucket"))
    return paired.filter(F.col("node") != F.col("pivot")).select(
        "node", "bucket", "pivot"
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the pairs where the exact similarity of the `node` and `pivot` texts meets the threshold."""
    columns = pairs.columns

    def verify_blocks(blocks: Blocks) -> Iterator[list]:
        for block in blocks:
            encoded_texts = pa.concat_arrays(
                [block["text"], block["pivot_text"]]
            ).dictionary_encode()
            shingles = weighted_shingles(
                to_strings(encoded_texts.dictionary), similarity.shingle_words
            )
            index_pairs = encoded_texts.indices.to_numpy().reshape(2, -1).T
            scores = np.array(
                [
                    probability_jaccard(shingles.of_text(a), shingles.of_text(b))
                    for a, b in index_pairs
                ]
            )
            yield block.select(columns).filter(
                scores >= similarity.threshold - _EPSILON
            ).columns

    # Join the pivot texts last: by then row size reflects processing cost, so Spark splits a skewed pivot's rows.
    texts = texts.select("node", "text")
    pairs_with_texts = pairs.join(texts, "node").join(
        texts.toDF("pivot", "pivot_text"), "pivot"
    )
    return map_blocks(
        pairs_with_texts,
        verify_blocks,
        pairs.schema.simpleString(),
        measured=["text", "pivot_text"],
    )


def _with_groups(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Add each node's `group`, defaulting to the node's own id if it has no links."""
    return df.join(groups, "node", "left").withColumn(
        "group", F.coalesce("group", "node")
    )


def _merge_groups(df: DataFrame, group_mapping: DataFrame) -> DataFrame:
    """Relabel `group` using a mapping from old to new group ids."""
    joined = df.join(
        group_mapping.toDF("old", "new"), F.equal_null("group", "old"), "left"
    )
    return joined.withColumn("group", F.coalesce("new", "group")).drop("old", "new")


def _has_multiple_groups() -> Column:
    return (F.min("group") != F.max("group")).alias("mixed")


def _find_unresolved_nodes(members: DataFrame) -> DataFrame:
    mixed_buckets = (
        members.groupBy(F.col("bucket").alias("mixed_bucket"))
        .agg(_has_multiple_groups())
        .filter(F.col("mixed"))
    )
    unresolved = members.join(
        mixed_buckets, F.equal_null("bucket", "mixed_bucket"), "left_semi"
    )
    return unresolved.select("node", "group").distinct()


def _find_cross_group_links(
    texts: DataFrame, similarity: SimilarityConfig, scratch: ScratchSpace
) -> Iterator[DataFrame]:
    """Yield enough links between groups to connect every similar pair in `texts`.

    For each shingle, only nodes outside its largest group need to be pivots. Each iteration compares some of
    them against all nodes in other groups that contain the shingle, then removes them from its postings.
    Early iterations use few pivots, so mutually similar texts merge before many of their pairs are verified.
    The number of pivots quadruples with each iteration.
    """
    max_ratio_sum = 1 + 1 / (similarity.threshold - 2 * _EPSILON)
    postings = stored_postings = scratch.store(
        _select_prefix_shingles(texts, similarity)
    )
    columns, pivots = postings.columns, None
    for iteration in count():
        if (
            stored_postings := scratch.store(
                _prune_by_similarity_bound(postings, max_ratio_sum),
                replacing=stored_postings,
            )
        ).isEmpty():
            return
        num_pivots = _FIRST_PIVOTS * 4**iteration
        panel_size = min(num_pivots, _PANEL_PIVOTS)
        pivots = scratch.store(
            _assign_panels(
                stored_postings, max_ratio_sum, num_pivots // panel_size, panel_size
            ),
            replacing=pivots,
        )
        active_texts = texts.drop("group").join(
            stored_postings.select("node", "group").distinct(), "node"
        )
        bitmaps = scratch.store(_build_bitmaps(active_texts, similarity))
        # Materialize the pairs so that candidate generation and verification don't run two Python workers in one task.
        pairs = scratch.store(
            _find_candidate_pairs(stored_postings, pivots, bitmaps, max_ratio_sum),
            replacing=bitmaps,
        )
        links = scratch.store(_verify_pairs(pairs, texts, similarity), replacing=pairs)
        yield links.select("a", "b")

        if (
            saturated_shingles := pivots.filter(F.col("position") == panel_size).select(
                "shingle"
            )
        ).isEmpty():
            return
        pending = stored_postings.join(saturated_shingles, "shingle", "left_semi").join(
            pivots, ["shingle", "node"], "left_anti"
        )
        group_mapping = links.groupBy(F.greatest("a", "b")).agg(
            F.min(F.least("a", "b"))
        )
        postings = _merge_groups(pending.select(*columns), group_mapping)


def _assign_panels(
    postings: DataFrame, max_ratio_sum: float, num_parts: int, panel_size: int
) -> DataFrame:
    """Select pivots for each shingle and batch them into panels, returning `shingle`, `node`, `position` and `panel`.

    Nodes outside the shingle's largest group are hashed into `num_parts` parts, and up to `panel_size` are
    taken from each. In any similar pair, one text has `weight` / `open_weight` of at most half `max_ratio_sum`.
    Those nodes are selected first, since the rest cannot link to each other. All shingles use the same node
    hash, so they mostly select the same nodes. Each node belongs to one panel: that of its most frequent shingle.
    """
    node_hash = F.xxhash64("node")
    pivot_candidates = postings.filter(F.col("group") != F.col("largest")).withColumn(
        "part", F.pmod(node_hash, num_parts)
    )
    has_high_ratio = F.col("weight") / F.col("open_weight") > max_ratio_sum / 2
    pivots = top_n_per_group(
        pivot_candidates, ["shingle", "part"], [has_high_ratio, node_hash], panel_size
    )
    most_frequent = F.max(F.struct("holders", "shingle")).over(
        Window.partitionBy("node")
    )
    return pivots.select(
        "shingle",
        "node",
        "position",
        F.xxhash64(most_frequent["shingle"], "part").alias("panel"),
    )


def _build_bitmaps(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each `node` and `group` with the total `weight`, count (`size`) and parity `bitmap` of its shingles."""

    def summarize_blocks(blocks: Blocks) -> Iterator[list]:
        for block in blocks:
            hashes, weights, offsets = weighted_shingles(
                to_strings(block["text"]), similarity.shingle_words
            )
            bitmaps = [
                parity_bitmap(hashes[start:end]) for start, end in pairwise(offsets)
            ]
            yield [
                block["node"],
                block["group"],
                np.add.reduceat(weights, offsets[:-1]),
                np.diff(offsets),
                bitmaps,
            ]

    return map_blocks(
        texts,
        summarize_blocks,
        "node long, group long, weight long, size long, bitmap binary",
    )


def _find_candidate_pairs(
    postings: DataFrame, pivots: DataFrame, bitmaps: DataFrame, max_ratio_sum: float
) -> DataFrame:
    """Return the (`node`, `pivot`) pairs that pass the bitmap filter, with their groups as `a` and `b`.

    A node probes each panel containing a pivot for one of its shingles once, however many shingles they share.
    A panel's probe rows are hash-partitioned into tiles, so no task has to load all nodes that contain a shingle.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        pivot_rows = tile.filter(tile["is_pivot"])
        probe_rows = tile.filter(pc.invert(tile["is_pivot"]))
        pivot_idx, probe_idx = np.nonzero(
            _passes_bitmap_filter(pivot_rows, probe_rows, max_ratio_sum)
        )
        columns = [
            side[name].take(idx)
            for name in ("node", "group")
            for side, idx in ((probe_rows, probe_idx), (pivot_rows, pivot_idx))
        ]
        return pa.table(columns, ["node", "pivot", "a", "b"])

    shingle_panels = pivots.select(
        F.col("shingle").alias("offered"), "panel"
    ).distinct()
    probes = (
        postings.join(shingle_panels, F.equal_null("shingle", "offered"))
        .select("node", "panel")
        .distinct()
    )
    tile_counts = probes.groupBy(F.col("panel").alias("visited")).agg(
        F.ceil(F.count("*") / _TILE_PROBE_ROWS).alias("tiles")
    )
    panel_pivots = (
        pivots.select("node", "panel").distinct().withColumn("is_pivot", F.lit(True))
    )
    panel_rows = panel_pivots.union(probes.withColumn("is_pivot", F.lit(False))).join(
        tile_counts, F.equal_null("panel", "visited")
    )
    probe_tile = F.pmod(F.xxhash64("node", "panel"), "tiles")
    all_tiles = F.sequence(F.lit(0), F.col("tiles") - 1)
    tile = F.explode(
        F.when(F.col("is_pivot"), all_tiles).otherwise(F.array(probe_tile))
    )
    tiled = panel_rows.join(bitmaps, "node").select(
        "panel", tile.alias("tile"), "is_pivot", *bitmaps.columns
    )
    return tiled.groupBy("panel", "tile").applyInArrow(
        compare_tile, "node long, pivot long, a long, b long"
    )


def _select_prefix_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Apply the prefix filter: keep shingles that could be the rarest one shared with a similar node in another group.

    `weight` and `size` are the total weight and count of the node's shingles. `open_weight` and `open_size`
    cover only this shingle and more frequent ones, which bounds the overlap if this is the rarest one shared.
    """

    def explode_shingles(blocks: Blocks) -> Iterator[list]:
        for block in blocks:
            hashes, weights, offsets = weighted_shingles(
                to_strings(block["text"]), similarity.shingle_words
            )
            text_ids = parent_indices(offsets)
            totals = [
                np.add.reduceat(weights, offsets[:-1])[text_ids],
                np.diff(offsets)[text_ids],
            ]
            yield [
                hashes.view(np.int64),
                weights,
                block["node"].take(text_ids),
                block["group"].take(text_ids),
                *totals,
            ]

    postings = map_blocks(
        texts,
        explode_shingles,
        "shingle long, times int, node long, group long, weight int, size int",
    )
    doc_frequencies = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), _has_multiple_groups()
    )
    shared_shingles = doc_frequencies.filter(F.col("mixed")).select(
        F.col("shingle").alias("shared_shingle"), "holders"
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "shingle")
    cumulative_window = frequency_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        postings.join(shared_shingles, F.equal_null("shingle", "shared_shingle"))
        .withColumns(
            {
                "open_weight": F.sum("times").over(cumulative_window),
                "open_size": F.row_number().over(cumulative_window),
            }
        )
        .filter(
            F.col("open_weight")
            >= (similarity.threshold - 2 * _EPSILON) * F.col("weight")
        )
        .drop("times", "shared_shingle", "holders")
    )


def _passes_bitmap_filter(
    left: pa.Table, right: pa.Table, max_ratio_sum: float
) -> np.ndarray:
    """Return a mask of the left-right pairs of `_build_bitmaps` rows that are in different groups and may be similar.

    Texts that share fractions p and q of their weights have a similarity of at most 1 / (1 / p + 1 / q - 1).
    """
    groups, weights, sizes = (
        (left[name].to_numpy()[:, None], right[name].to_numpy())
        for name in ("group", "weight", "size")
    )
    min_differences = min_symmetric_differences(
        left["bitmap"].to_pylist(), right["bitmap"].to_pylist()
    )
    max_overlap = np.clip((sum(sizes) - min_differences) // 2, 1, np.minimum(*sizes))
    ratios = (
        weight / (max_overlap + (weight - size))
        for weight, size in zip(weights, sizes, strict=True)
    )
    return np.not_equal(*groups) & (sum(ratios) <= max_ratio_sum)


def _prune_by_similarity_bound(postings: DataFrame, max_ratio_sum: float) -> DataFrame:
    """Keep postings that can meet the `_passes_bitmap_filter` bound against a best-case node with the same shingle.

    Adds `holders`, the number of nodes with that shingle, and `largest`, the largest group among them.
    """
    ratio = F.col("weight") / F.col("open_weight")
    group_stats = postings.groupBy("shingle", "group").agg(
        F.count("*").alias("holders"),
        F.min(ratio).alias("least_ratio"),
        F.min("size").alias("least_size"),
        F.max(F.col("weight") - F.col("size")).alias("repeats"),
    )
    shingle_stats = group_stats.groupBy(F.col("shingle").alias("shared_shingle")).agg(
        _has_multiple_groups(),
        F.max_by("group", "holders").alias("largest"),
        F.sum("holders").alias("holders"),
        *(F.min(name).alias(name) for name in ("least_ratio", "least_size")),
        F.max("repeats").alias("repeats"),
    )
    size_ratio = (F.col("least_size") + F.col("repeats")) / (
        F.col("open_size") + F.col("repeats")
    )
    within_bound = ratio + F.greatest("least_ratio", size_ratio) <= max_ratio_sum
    postings_with_stats = postings.join(
        shingle_stats.filter(F.col("mixed")), F.equal_null("shingle", "shared_shingle")
    )
    return postings_with_stats.filter(within_bound).select(
        *postings.columns, "holders", "largest"
    )


class Shingles(NamedTuple):
    """Distinct shingle hashes and their weights, sorted by hash within each text and concatenated across texts."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def of_text(self, text_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and weights of one text."""
        text_slice = slice(self.offsets[text_id], self.offsets[text_id + 1])
        return self.hashes[text_slice], self.weights[text_slice]


def weighted_shingles(texts: Sequence[str], shingle_words: int) -> Shingles:
    """Hash each text into weighted shingles of `shingle_words` consecutive words.

    A shorter text becomes a single shingle of its words, or of its characters if it has no words.
    A shingle's weight is 1 + floor(log2(count)). With raw counts, one phrase repeated a thousand times
    would make any two texts that contain it near duplicates.
    """
    words = split_words(texts)
    hashes, positions = words.ngrams(shingle_words)
    hashes_by_text = []
    for text_id, (start, end) in enumerate(
        pairwise(np.searchsorted(positions, words.offsets).tolist())
    ):
        if start < end:
            hashes_by_text.append(np.sort(hashes[start:end]))
        else:
            content = words.of_text(text_id).tobytes() or texts[text_id].encode()
            hashes_by_text.append(
                np.array([xxhash.xxh64_intdigest(content)], np.uint64)
            )
    offsets = lengths_to_offsets([len(text_hashes) for text_hashes in hashes_by_text])
    hashes = np.concatenate(hashes_by_text)
    run_bounds = run_offsets(parent_indices(offsets), hashes)
    return Shingles(
        hashes[run_bounds[:-1]],
        1 + np.log2(np.diff(run_bounds)).astype(int),
        np.searchsorted(run_bounds, offsets),
    )


def probability_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Compute the probability Jaccard similarity of two weighted shingle sets (Moulton and Jiang, 2018).

    This is the sum, over shared shingles i, of 1 / (the sum over all j of max(x[j] / x[i], y[j] / y[i])),
    and equals the standard Jaccard similarity if no shingle repeats. After sorting by x / y, the maximum is
    the second term up to i and the first term after it, so it can be computed with cumulative sums.
    """
    (left_hashes, left_weights), (right_hashes, right_weights) = left, right
    positions = np.searchsorted(right_hashes, left_hashes)
    is_shared = right_hashes.take(positions, mode="clip") == left_hashes
    x = left_weights[is_shared]
    y = right_weights[positions[is_shared]]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    return float(
        np.sum(
            1
            / (
                (left_weights.sum() - x.cumsum()) / x
                + (right_weights.sum() - y.sum() + y.cumsum()) / y
            )
        )
    )


def minhash_signatures(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Compute a ProbMinHash signature per text. Two texts agree on a register with probability equal to their similarity.

    Each shingle seeds a Poisson process whose rate is its weight. Each arrival goes to a random register,
    which keeps the shingle with the earliest arrival. A shingle is dropped once its arrival time reaches the
    maximum over its text's registers, since it can no longer update any of them. This makes the cost
    O(shingles + registers * log(registers)) rather than O(shingles * registers).
    """
    hashes = shingles.hashes
    weights = shingles.weights
    text_ids = parent_indices(shingles.offsets)
    num_texts = len(shingles.offsets) - 1
    min_times = np.full(num_texts * num_registers, np.inf)
    signatures = np.zeros(num_texts * num_registers, np.uint64)
    last_times, num_draws = np.zeros(len(hashes)), 0
    while len(hashes):
        # Short texts have few shingles and need many arrivals per shingle, so draw them in growing batches.
        draw_indices = np.arange(
            num_draws, num_draws + max(1, num_draws // 3), dtype=np.uint64
        )
        random_bits = mix64(hashes + GOLDEN_RATIO_64 * draw_indices[:, None])
        intervals = -np.log(((random_bits >> 24).view(np.int64) + 0.5) * 2.0**-40)
        arrival_times = (
            last_times
            + (intervals.cumsum(axis=0) if len(draw_indices) > 1 else intervals)
            / weights
        )
        register_idx = text_ids * num_registers + (
            (random_bits.view(np.int64) & 0xFFFFFF) * num_registers >> 24
        )
        np.minimum.at(min_times, register_idx.ravel(), arrival_times.ravel())
        earliest_idx = np.flatnonzero(arrival_times == min_times[register_idx])
        signatures[register_idx.ravel()[earliest_idx]] = hashes[
            earliest_idx % len(hashes)
        ]
        active = np.flatnonzero(
            arrival_times[-1]
            < min_times.reshape(num_texts, num_registers).max(axis=1)[text_ids]
        )
        hashes = hashes[active]
        weights = weights[active]
        text_ids = text_ids[active]
        last_times = arrival_times[-1, active]
        num_draws += len(draw_indices)
    return signatures.reshape(num_texts, num_registers)


def lsh_band_keys(shingles: Shingles, bands: int, rows: int) -> np.ndarray:
    """Return an LSH bucket key per text and band: a signed 64-bit hash of the band index and its `rows` registers."""
    keys = np.arange(bands, dtype=np.uint64)
    for register in np.split(minhash_signatures(shingles, bands * rows), rows, axis=1):
        keys = mix64(keys * GOLDEN_RATIO_64 + register)
    return keys.view(np.int64)

"""Maximum inner product search over sharded vectors, using one vantage-point (VP) tree per shard.

A small top-level tree, the router, maps its leaves to shards. Each query searches its primary shard first. The
k-th best score there gives a search radius, and the query is then routed only to the shards within that radius.
Queries are streamed through each shard's tree, so more queries do not require more copies of the index.
Identical queries are deduplicated before searching.

The inner product is not a metric, so vectors are scaled into the unit ball and lifted onto the unit sphere
with one extra coordinate. On the sphere, a larger inner product with a unit query means a smaller distance
(Bachrach et al., 2014).

A VP tree (Yianilos, 1993) is stored as a permutation of the points. Each node is a contiguous range, split at its
midpoint into the points inside and outside a radius around its vantage point. The vantage point and radius are
stored at the split index. Vantage points are used without the lifted coordinate, to match the queries.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.llm.arrays import lengths_to_offsets, run_offsets
from almoner.llm.blocks import Blocks, arrow_schema, to_record_batch
from almoner.operators.ordering import top_n_per_group
from almoner.sources.scratch import ScratchSpace, materialize

PRUNING_FACTORS = (1.0, 1.5, 2.0, 3.0, 4.0, 6.0, 8.0, 12.0, 16.0, 24.0)

_TREES_SCHEMA = "shard int, place int, vec_id long, embedding array<double>, vantage int, radius double"
_RESULTS_SCHEMA = "query long, vec_id long, score double, compared long"

# Skew threshold: a shard with more than this multiple of the mean query count has its queries split across tasks.
# The extra tree replicas total less than a quarter of the index.
_SHARD_OVERFLOW_FACTOR = 4

# Absorbs floating-point error in distances, which the square root amplifies near zero.
_TOLERANCE = 1e-6


def nearest_embeddings(
    spark: SparkSession, data_dir: str, count: int = 20, query_stride: int = 20
) -> DataFrame:
    """Return the `count` nearest neighbours, excluding itself, of each vector with an id divisible by `query_stride`."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    index = build_index(vectors)
    queries = vectors.filter(F.col("vec_id") % query_stride == 0)
    return nearest_neighbours(index, queries, count, tune_factor(index, queries, count))


class VectorIndex(NamedTuple):
    """A sharded index. `trees` has one row per vector; the shards of `router` leaf i start at `shard_offsets[i]`."""

    trees: DataFrame
    router: "Tree"
    shard_offsets: np.ndarray
    most_per_id: int

    @property
    def shards(self) -> int:
        """The number of shards, each holding one tree."""
        return int(self.shard_offsets[-1])


def build_index(
    vectors: DataFrame,
    rows_per_shard: int = 16_384,
    leaf_size: int = 128,
    sample_size: int = 65_536,
) -> VectorIndex:
    """Index the valid (`vec_id`, `embedding`) rows into trees of up to roughly `rows_per_shard` vectors.

    The router is fitted on a hash-based sample of at most `sample_size` rows and targets at most `sample_size` / 16
    leaves. An oversized leaf, such as one holding a very frequent vector, is hash-partitioned into several shards.

    Rows are dropped if the id or vector is null, or if the vector is zero or has a null or non-finite
    component. Shorter vectors are zero-padded. Rows are deduplicated, and other columns are ignored.
    """
    vectors = _filter_valid_vectors(vectors)
    schema = arrow_schema(_TREES_SCHEMA)
    router = _fit_router(vectors, rows_per_shard, leaf_size, sample_size)

    def build_shard_tree(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        order, vantages, radii = build_tree(_to_matrix(table), leaf_size)
        shard, ids, embeddings = (
            table[name].take(order).combine_chunks()
            for name in ("shard", "vec_id", "embedding")
        )
        return pa.table(
            to_record_batch(
                [shard, np.arange(len(order)), ids, embeddings, vantages, radii], schema
            )
        )

    with ScratchSpace() as scratch:
        assigned_df = scratch.store(
            _with_batch_column(
                vectors, "leaf int", lambda batch: router.leaf_of(_to_matrix(batch))
            )
        )
        leaf_ids, sizes = (
            assigned_df.groupBy("leaf")
            .agg(F.count_distinct(_row_hash()))
            .toArrow()
            .columns
        )
        sizes = np.bincount(
            leaf_ids.to_numpy(), sizes.to_numpy(), router.leaf_numbers()[-1] + 1
        )
        offsets = lengths_to_offsets(np.ceil(sizes / rows_per_shard).astype(int))
        start, end = (F.get(F.lit(offsets), F.col("leaf") + step) for step in (0, 1))
        sharded_df = assigned_df.select(
            "vec_id",
            "embedding",
            (start + F.pmod(_row_hash(), end - start)).cast("int").alias("shard"),
        )
        shard_groups = (
            sharded_df.repartitionById(max(1, int(offsets[-1])), "shard")
            .distinct()
            .groupBy("shard")
        )
        trees_df = materialize(
            shard_groups.applyInArrow(build_shard_tree, _TREES_SCHEMA)
        )
    return VectorIndex(
        trees_df,
        router,
        offsets,
        trees_df.groupBy("vec_id").count().agg(F.max("count")).first()[0] or 0,
    )


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    count: int = 20,
    factor: float = 1.0,
    exclude_self: bool = True,
) -> DataFrame:
    """Return the top `count` indexed vectors by inner product for each valid (`vec_id`, `embedding`) query.

    The output has `query_id`, `rank` (1-based), `vec_id` and `score`, the double-precision inner product. Ties are
    broken by the smaller id, and `exclude_self` drops matches that have the query's own id. Queries are
    deduplicated, and distinct queries with the same id are merged into one ranking.

    A `factor` of 1 gives exact results. Larger values prune more shards and leaves, and may miss a neighbour that is
    less than `factor` times closer than the last result. Use `tune_factor` to choose a value for a target recall.
    """
    if count < 1 or factor < 1:
        raise ValueError("count and factor must be at least 1")
    queries = (
        _filter_valid_vectors(queries)
        .distinct()
        .withColumn("factor", F.lit(float(factor)))
    )
    results_df = _search(index, queries, count, exclude_self)
    return results_df.select(
        "query_id", F.col("position").alias("rank"), "vec_id", "score"
    )


def measure_recall(
    index: VectorIndex,
    queries: DataFrame,
    count: int = 20,
    factors: Sequence[float] = PRUNING_FACTORS,
    exclude_self: bool = True,
    sample_size: int = 200,
) -> dict[float, float]:
    """Return each pruning factor's recall against exact search, on a hash-based sample of `sample_size` queries."""
    factors = sorted({1.0, *map(float, factors)})
    sample_df = (
        _filter_valid_vectors(queries)
        .distinct()
        .orderBy(F.xxhash64("vec_id", "embedding"))
        .limit(sample_size)
    )
    results_df = _search(
        index,
        sample_df.withColumn("factor", F.explode(F.lit(factors))),
        count,
        exclude_self,
    )
    match_factors_df = results_df.groupBy("query_id", "vec_id").agg(
        F.collect_set("factor").alias("factors")
    )
    recall_exprs = [
        F.avg(F.array_contains("factors", factor).cast("int")) for factor in factors
    ]
    recalls = (
        match_factors_df.filter(F.array_contains("factors", 1.0))
        .agg(*recall_exprs)
        .first()
    )
    return {
        factor: 1.0 if recall is None else recall
        for factor, recall in zip(factors, recalls, strict=True)
    }


def tune_factor(
    index: VectorIndex, queries: DataFrame, count: int = 20, min_recall: float = 0.98
) -> float:
    """Return the largest of `PRUNING_FACTORS` whose measured recall is at least `min_recall`."""
    return max(
        factor
        for factor, recall in measure_recall(index, queries, count).items()
        if recall >= min_recall
    )


def measure_pruning(
    index: VectorIndex, queries: DataFrame, count: int = 20, factor: float = 1.0
) -> tuple[float, float]:
    """Return the mean fraction of shards probed and the mean fraction of vectors compared per query."""
    unique_queries_df, results_df = _route_and_search(
        index,
        _filter_valid_vectors(queries).withColumn("factor", F.lit(float(factor))),
        count,
    )
    num_probes, num_compared = results_df.agg(
        F.count("compared"), F.sum("compared")
    ).first()
    num_queries = unique_queries_df.count()
    return (
        (
            num_probes / num_queries / index.shards,
            num_compared / num_queries / index.trees.count(),
        )
        if num_probes
        else (0.0, 0.0)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    typed_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    return typed_df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _row_hash() -> Column:
    return F.xxhash64("vec_id", "embedding")


def _with_batch_column(
    df: DataFrame, column_ddl: str, compute: Callable[[pa.RecordBatch], object]
) -> DataFrame:
    """Append a column computed per Arrow batch. `column_ddl` gives its name and type."""
    (field,), schema = arrow_schema(column_ddl), f"{df.schema.toDDL()}, {column_ddl}"

    def append_column(batches: Blocks) -> Blocks:
        return (
            batch.append_column(field, pa.array(compute(batch), field.type))
            for batch in batches
        )

    return df.mapInArrow(append_column, schema)


def _fit_router(
    vectors: DataFrame, rows_per_shard: int, leaf_size: int, sample_size: int
) -> "Tree":
    norm = F.aggregate("embedding", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    num_rows, dimensions, scale = vectors.agg(
        F.count("*"), F.max(F.size("embedding")), F.max(norm)
    ).first()
    # Leaves are half full on average. Small tables get up to 16 leaves, provided each tree stays large enough to prune.
    num_leaves = max(
        1,
        min(
            max(
                ceil(2 * num_rows / rows_per_shard),
                min(16, num_rows // (8 * leaf_size)),
            ),
            sample_size // 16,
        ),
    )
    target_rows = min(sample_size, 128 * num_leaves)
    sample = np.ones((1, dimensions or 1))
    if num_leaves > 1:
        sample_table = (
            vectors.filter(F.pmod(_row_hash(), num_rows) < 2 * target_rows)
            .distinct()
            .orderBy(_row_hash())
            .limit(target_rows)
            .toArrow()
        )
        sample = (
            _pad_or_truncate(_to_matrix(sample_table), dimensions)
            if len(sample_table)
            else sample
        )
    order, vantages, radii = build_tree(sample, ceil(len(sample) / num_leaves), scale)
    points, scale = _lift_to_unit_sphere(sample[order], scale)
    is_split = vantages >= 0
    return Tree(
        points[vantages[is_split]],
        np.where(is_split, np.cumsum(is_split) - 1, -1),
        radii,
        scale,
    )


def _search(
    index: VectorIndex, queries: DataFrame, count: int, exclude_self: bool
) -> DataFrame:
    fetch_count = count + exclude_self * index.most_per_id
    rank_order = [F.desc("score"), "vec_id"]
    unique_queries_df, results_df = _route_and_search(index, queries, fetch_count)
    results_df = top_n_per_group(
        results_df.dropna(subset="vec_id"), ["query"], rank_order, fetch_count
    )
    query_mapping_df = queries.withColumnRenamed("vec_id", "query_id").join(
        unique_queries_df, ["embedding", "factor"]
    )
    results_df = query_mapping_df.select("query", "query_id", "factor").join(
        results_df.select("query", "vec_id", "score"), "query"
    )
    candidates_df = (
        results_df.filter(F.col("vec_id") != F.col("query_id"))
        if exclude_self
        else results_df
    )
    return top_n_per_group(candidates_df, ["query_id", "factor"], rank_order, count)


def _route_and_search(
    index: VectorIndex, queries: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated queries, keyed by `query`, and the `_search_shards` output for every shard probed."""
    router = index.router
    offsets = index.shard_offsets
    leaf_ids = index.router.leaf_numbers()

    def find_primary_shards(batch: pa.RecordBatch) -> np.ndarray:
        return offsets[router.first_leaves(router.units(_to_matrix(batch))[0])]

    def find_candidate_shards(batch: pa.RecordBatch) -> list[list[int]]:
        (unit_queries, norms), shards = router.units(_to_matrix(batch)), [
            [] for _ in range(len(batch))
        ]
        search_radii = router.reach(
            batch["floor"].to_numpy() / norms, batch["factor"].to_numpy()
        )
        for leaf, query_indices in router.leaves(unit_queries, search_radii):
            leaf_shards = range(*offsets[leaf_ids[leaf.start] :][:2])
            for query_idx in query_indices.tolist():
                shards[query_idx] += leaf_shards
        return shards

    unique_queries_df = _with_batch_column(
        queries.select("embedding", "factor").distinct(),
        "shard int",
        find_primary_shards,
    )
    unique_queries_df = materialize(
        unique_queries_df.withColumn("query", F.monotonically_increasing_id())
    )
    primary_results_df = materialize(
        _search_shards(
            index, unique_queries_df.withColumn("floor", F.lit(-np.inf)), count
        )
    )
    min_scores_df = primary_results_df.groupBy("query").agg(
        F.when(F.count("score") == count, F.min("score")).alias("floor")
    )
    bounded_df = unique_queries_df.join(min_scores_df, "query", "left").fillna(
        {"floor": -np.inf}
    )
    routed_df = materialize(
        _with_batch_column(bounded_df, "shards array<int>", find_candidate_shards)
    )
    probes_df = routed_df.withColumn(
        "shard", F.explode(F.array_remove("shards", F.col("shard")))
    ).drop("shards")
    return unique_queries_df, primary_results_df.union(
        _search_shards(index, probes_df, count)
    )


def _search_shards(index: VectorIndex, probes_df: DataFrame, count: int) -> DataFrame:
    """For each (`query`, `shard`) probe, return its top results scoring at least `floor` and a `compared` count row."""
    schema = arrow_schema(_RESULTS_SCHEMA)
    num_shards = max(1, index.shards)

    def split_by_key(batches: Blocks) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            keys = [
                np.asarray(column)
                for column in (batch["query"].is_null(), batch["shard"], batch["copy"])
            ]
            for start, end in pairwise(run_offsets(*keys).tolist()):
                yield tuple(key[start] for key in keys), batch.slice(start, end - start)

    def search_partition(batches: Blocks) -> Blocks:
        loaded_key = None
        for (is_tree, *replica_key), group in groupby(
            split_by_key(batches), key=lambda run: run[0]
        ):
            if is_tree:
                loaded_key, tree = replica_key, pa.Table.from_batches(
                    batch for _, batch in group
                )
                ids, vantages, radii = (
                    tree[name].to_numpy() for name in ("vec_id", "vantage", "radius")
                )
                searcher = TreeSearch(ids, _to_matrix(tree), vantages, radii)
            for _, batch in group if replica_key == loaded_key else ():
                query_keys, factors, min_scores = (
                    batch[name].to_numpy() for name in ("query", "factor", "floor")
                )
                comparison_counts = np.zeros(len(batch), np.int64)
                query_indices, *results = searcher.run(
                    _to_matrix(batch), factors, count, min_scores, comparison_counts
                )
                yield to_record_batch(
                    [query_keys[query_indices], *results, [None] * len(query_indices)],
                    schema,
                )
                yield to_record_batch(
                    [
                        query_keys,
                        [None] * len(batch),
                        [None] * len(batch),
                        comparison_counts,
                    ],
                    schema,
                )

    num_replicas = F.ceil(
        F.col("count")
        * num_shards
        / (_SHARD_OVERFLOW_FACTOR * probes_df.agg(F.count("*")).scalar())
    ).alias("copies")
    replica_counts_df = materialize(
        probes_df.groupBy("shard").count().select("shard", num_replicas)
    )
    trees_df = index.trees.join(replica_counts_df, "shard").withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )
    probes_df = probes_df.join(replica_counts_df, "shard").withColumn(
        "copy", F.pmod(F.xxhash64("query"), "copies")
    )
    partition_id = F.when(F.col("copy") == 0, F.col("shard")).otherwise(
        F.hash("shard", "copy")
    )
    combined_df = trees_df.unionByName(
        probes_df, allowMissingColumns=True
    ).repartitionById(num_shards, partition_id)
    return combined_df.sortWithinPartitions(
        "shard", "copy", "query", "place"
    ).mapInArrow(search_partition, _RESULTS_SCHEMA)


def _to_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    lengths = pc.list_value_length(batch["embedding"]).to_numpy()
    matrix = np.zeros((len(batch), lengths.max()))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = pc.list_flatten(
        batch["embedding"]
    ).to_numpy()
    return matrix


def _pad_or_truncate(matrix: np.ndarray, dimensions: int) -> np.ndarray:
    return np.pad(
        matrix[:, :dimensions], ((0, 0), (0, max(0, dimensions - matrix.shape[1])))
    )


def build_tree(
    vectors: np.ndarray, leaf_size: int, scale: float | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a VP tree. Return the vector permutation and, per position, a vantage point index (or -1) and radius."""
    points, _ = _lift_to_unit_sphere(vectors, scale)
    order = np.arange(len(points))
    vantages = np.full(len(points), -1)
    radii = np.zeros(len(points))
    stack = [(0, len(points))]
    while stack:
        start, end = stack.pop()
        if end - start > leaf_size:
            mid = (start + end) // 2
            node_points = points[order[start:end]]
            # Use an outermost point as the vantage point, since it gives the widest spread of distances.
            vantage_idx = (node_points @ node_points.mean(axis=0)).argmin()
            distances = _cosine_to_euclidean(
                node_points @ _project_to_equator(node_points[vantage_idx])
            )
            distance_order = np.argsort(distances, kind="stable")
            vantages[mid], radii[mid] = (
                order[start + vantage_idx],
                distances[distance_order[mid - start]],
            )
            order[start:end] = order[start:end][distance_order]
            stack += [(start, mid), (mid, end)]
    return order, np.where(vantages >= 0, np.argsort(order)[vantages], -1), radii


class Tree(NamedTuple):
    """A VP tree: the splits from `build_tree`, the lifted `points` that `vantages` indexes, and the lifting `scale`."""

    points: np.ndarray
    vantages: np.ndarray
    radii: np.ndarray
    scale: float

    def units(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalized queries and their norms. Dimensions beyond those of the indexed vectors are dropped."""
        norms = _norms(queries)
        dimensions = self.points.shape[1]
        return (
            _pad_or_truncate(queries[:, : dimensions - 1] / norms[:, None], dimensions),
            norms,
        )

    def reach(self, thresholds: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """Return the search radius of each unit query, given the inner product of its worst result in `thresholds`."""
        return _cosine_to_euclidean(thresholds / self.scale) / factors + _TOLERANCE

    def leaves(
        self, unit_queries: np.ndarray, search_radii: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each leaf with the queries that may match there. Callers may shrink `search_radii` while iterating."""
        stack = [
            (
                0,
                len(self.vantages),
                np.arange(len(unit_queries)),
                np.zeros(len(unit_queries)),
            )
        ]
        while stack:
            start, end, query_indices, lower_bounds = stack.pop()
            in_range = lower_bounds <= search_radii[query_indices]
            query_indices = query_indices[in_range]
            lower_bounds = lower_bounds[in_range]
            mid = (start + end) // 2
            if not len(query_indices):
                continue
            if mid == start or self.vantages[mid] < 0:
                yield slice(start, end), query_indices
            else:
                vantage = _project_to_equator(self.points[self.vantages[mid]])
                margins = (
                    _cosine_to_euclidean(unit_queries[query_indices] @ vantage)
                    - self.radii[mid]
                )
                stack.append(
                    (mid, end, query_indices, np.maximum(lower_bounds, -margins))
                )
                stack.append(
                    (start, mid, query_indices, np.maximum(lower_bounds, margins))
                )

    def leaf_numbers(self) -> np.ndarray:
        """Return the leaf id of each position in the tree."""
        return np.cumsum(self.vantages >= 0)

    def first_leaves(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the id of the leaf each point reaches by descending without backtracking."""
        starts = np.full(len(unit_vectors), len(self.vantages))
        for leaf, indices in self.leaves(unit_vectors, np.zeros(len(unit_vectors))):
            starts[indices] = np.minimum(starts[indices], leaf.start)
        return self.leaf_numbers()[starts]

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the id of the leaf each vector is assigned to. Vector norms must not exceed `scale`."""
        return self.first_leaves(
            _lift_to_unit_sphere(
                _pad_or_truncate(vectors, self.points.shape[1] - 1), self.scale
            )[0]
        )


class TreeSearch:
    """Top-k search over one VP tree, given its vectors and their ids in tree order.

    A subtree is pruned if `factor` times its triangle-inequality lower bound exceeds the distance
    of the current k-th best result. With a factor of 1 the search is exact.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        vantages: np.ndarray,
        radii: np.ndarray,
    ):
        points, scale = _lift_to_unit_sphere(vectors)
        self._ids = ids
        self._vectors = vectors
        self._tree = Tree(points, vantages, radii, scale)

    def run(
        self,
        queries: np.ndarray,
        factors: np.ndarray,
        count: int,
        min_scores: np.ndarray | float = -np.inf,
        comparison_counts: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, vector id and inner product of the top `count` results per query.

        Results below `min_scores` may be pruned. Per-query comparisons are added to `comparison_counts` in place.
        """
        tree, (unit_queries, norms) = self._tree, self._tree.units(queries)
        queries, thresholds = (
            _pad_or_truncate(queries, self._vectors.shape[1]),
            min_scores / norms,
        )
        scores = np.full((len(queries), count), -np.inf)
        ids = np.zeros((len(queries), count), np.int64)

        def scan_leaf(leaf: slice, query_indices: np.ndarray) -> None:
            cosines = unit_queries[query_indices] @ tree.points[leaf].T
            min_cosines = thresholds[query_indices] / tree.scale
            if comparison_counts is not None:
                comparison_counts[query_indices] += cosines.shape[1]
            if cosines.shape[1] > count and len(
                unbounded_rows := np.flatnonzero(np.isneginf(min_cosines))
            ):
                min_cosines[unbounded_rows] = np.partition(
                    cosines[unbounded_rows], -count, axis=1
                )[:, -count]
            rows, columns = np.nonzero(cosines > min_cosines[:, None] - _TOLERANCE**2)
            if len(rows):
                products = _inner_products(
                    queries, query_indices[rows], self._vectors, leaf.start + columns
                )
                updated_rows = _merge_top_k(
                    scores, ids, query_indices[rows], products, self._ids[leaf][columns]
                )
                thresholds[updated_rows] = np.maximum(
                    thresholds[updated_rows],
                    scores[updated_rows, -1] / norms[updated_rows],
                )

        # Scan each query's primary leaf first, to get a tight pruning bound for the full traversal.
        primary_leaves = tree.first_leaves(unit_queries)
        leaf_ids = tree.leaf_numbers()
        for leaf_id in np.unique(primary_leaves):
            scan_leaf(
                slice(*np.searchsorted(leaf_ids, [leaf_id, leaf_id + 1])),
                np.flatnonzero(primary_leaves == leaf_id),
            )
        search_radii = tree.reach(thresholds, factors)
        for leaf, query_indices in tree.leaves(unit_queries, search_radii):
            scan_leaf(
                leaf,
                query_indices[primary_leaves[query_indices] != leaf_ids[leaf.start]],
            )
            search_radii[query_indices] = tree.reach(
                thresholds[query_indices], factors[query_indices]
            )
        result_indices = np.nonzero(scores > -np.inf)
        return result_indices[0], ids[result_indices], scores[result_indices]


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norms of non-zero vectors, rescaling first to avoid overflow and underflow."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def _lift_to_unit_sphere(
    vectors: np.ndarray, scale: float | None = None
) -> tuple[np.ndarray, float]:
    norms = _norms(vectors)
    scale = scale or norms.max()
    return (
        np.column_stack(
            [vectors / scale, np.sqrt(1 - np.minimum(norms / scale, 1) ** 2)]
        ),
        scale,
    )


def _project_to_equator(point: np.ndarray) -> np.ndarray:
    """Zero the lifted coordinate and renormalize.

    Queries are not lifted, so they would be farther from a lifted vantage point than their neighbours are.
    """
    projected = np.append(point[:-1], 0)
    return projected / _norms(projected[None]) if projected.any() else point


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute row-wise inner products in a fixed summation order, so equal vectors tie wherever they are stored."""
    chunk_size = max(1, (1 << 16) // left.shape[1])
    products = np.empty(len(left_rows))
    for chunk in (
        slice(start, start + chunk_size)
        for start in range(0, len(left_rows), chunk_size)
    ):
        products[chunk] = (left[left_rows[chunk]] * right[right_rows[chunk]]).cumsum(
            axis=1
        )[:, -1]
    return products


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    new_scores: np.ndarray,
    new_ids: np.ndarray,
) -> np.ndarray:
    """Merge new results into the top-k `scores` and `ids` in place and return the affected rows. `rows` must be sorted."""
    updated_rows, starts, inverse = np.unique(
        rows, return_index=True, return_inverse=True
    )
    count = scores.shape[1]
    columns = count + np.arange(len(rows)) - starts[inverse]
    pad_width = (0, 0), (0, columns.max() + 1 - count)
    all_scores = np.pad(scores[updated_rows], pad_width, constant_values=-np.inf)
    all_ids = np.pad(ids[updated_rows], pad_width)
    all_scores[inverse, columns], all_ids[inverse, columns] = new_scores, new_ids
    top_k = np.lexsort((all_ids, -all_scores))[:, :count]
    scores[updated_rows], ids[updated_rows] = np.take_along_axis(
        all_scores, top_k, 1
    ), np.take_along_axis(all_ids, top_k, 1)
    return updated_rows

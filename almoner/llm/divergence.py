"""Term distribution divergence between the sources of each language, with late materialization of strings.

The texts are scanned once, and each task stores its partial term counts. From then on, counts and shares are
keyed by a 64-bit digest. Hash collisions are detected by comparing the minimum and maximum string of each
frequent digest, and each colliding term is assigned its own digest. The result is therefore exact at any
digest width. The strings are joined back only to the few rows that can still appear in the output.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.llm.arrays import lengths_to_offsets, parent_indices
from almoner.llm.blocks import Blocks, map_blocks, read_package_text, to_utf8_bytes
from almoner.llm.bloom import BloomFilter
from almoner.operators.ordering import top_n_per_group
from almoner.sources.scratch import ScratchSpace

# DuckDB SQL reference implementation, used to validate `source_divergences`.
SOURCE_DIVERGENCES_SQL = read_package_text("sql", "source_divergences.sql")

FIXED_POINT_SCALE = 1_000_000_000

_TERM_COUNTS_SCHEMA = "lang string, term binary, docs long, count long, sources array<string>, counts array<long>"
_DISTANCES_SCHEMA = "lang string, source string, item string, value long"
_GROUP_KEYS = ["lang", "source"]

# Number of per-block count rows a task buffers before aggregating and emitting them.
_MAX_TERM_COUNT_ROWS = 300_000

# Byte translation table: lowercases A-Z and maps ASCII non-letters, which delimit terms, to 0.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 else byte | 32 if chr(byte).isalpha() else 0
    for byte in range(256)
)


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """Return, per language and source, the distance to every other source and the 50 most overrepresented terms."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return audit_sources(docs)


def audit_sources(
    docs: DataFrame,
    min_documents: int = 30,
    smoothing: int = 5,
    top_terms: int = 50,
    digest_bits: int = 63,
    tile: tuple[int, int] = (128, 1024),
) -> DataFrame:
    """Compare the term distributions of the sources within each `lang`, using exact integer arithmetic.

    A term is a run of ASCII letters and non-ASCII characters, with only A-Z lowercased. A language's vocabulary
    is the V terms that occur in at least `min_documents` of its rows. For each source, and for the language as a
    whole, a term's share is
    1 + floor(`FIXED_POINT_SCALE` * (count + `smoothing`) / (total count of vocabulary terms + `smoothing` * V)).

    Returns `lang`, `source`, `part`, `item`, `value` and `rank`. In part 'pair', the item is another source and
    the value is the L1 distance between their shares. In part 'term', the items are the `top_terms` terms whose
    share in the source most exceeds their share in the language, and the value is that excess. Rows are ranked
    by descending value, with ties broken by the item's UTF-8 bytes.

    A null text, language or source is treated as an empty string, and sources without terms are still compared.
    Texts and terms are never truncated. Duplicate rows are each counted, other columns are ignored, and empty
    input gives empty output. `digest_bits` and `tile` (the numbers of sources and terms compared at once) do not
    affect results.
    """
    if min(min_documents, smoothing, top_terms, *tile) < 1 or not 0 < digest_bits < 64:
        raise ValueError("All counts must be positive, and digest_bits below 64")
    docs = docs.select(
        *(
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in (*_GROUP_KEYS, "text")
        )
    )
    digest = F.shiftrightunsigned(F.xxhash64("lang", "term"), 64 - digest_bits)
    with ScratchSpace() as scratch:
        term_counts = scratch.store(
            map_blocks(
                docs, _aggregate_term_counts, _TERM_COUNTS_SCHEMA, 2 << 20
            ).withColumn("digest", digest)
        )
        vocabulary, vocab_counts = _build_vocabulary(
            term_counts, min_documents, scratch
        )
        by_source = vocab_counts.select(
            "lang",
            "digest",
            F.inline(F.arrays_zip("sources", "counts")).alias("source", "count"),
        )
        counts = scratch.keep(
            scratch.store(
                by_source.groupBy(*_GROUP_KEYS, "digest").agg(
                    F.sum("count").alias("count")
                )
            )
        )
        source_totals = scratch.keep(
            scratch.store(_compute_source_totals(docs, counts, vocabulary))
        )

    def smoothed_share(count: Column, total_col: str) -> Column:
        scaled = (count + smoothing).cast("decimal(20)") * FIXED_POINT_SCALE
        return 1 + F.call_function(
            "div",
            scaled,
            F.greatest(F.col(total_col) + smoothing * F.col("terms"), F.lit(1)),
        )

    shares = counts.join(source_totals, _GROUP_KEYS).withColumn(
        "share", smoothed_share(F.col("count"), "total")
    )
    baselines = source_totals.withColumn("share", smoothed_share(F.lit(0), "total"))
    with_lang_counts = shares.join(vocabulary.select("digest", "lang_count"), "digest")
    excess = (F.col("share") - smoothed_share(F.col("lang_count"), "lang_total")).alias(
        "value"
    )
    terms = _top_overrepresented_terms(
        with_lang_counts.select(*_GROUP_KEYS, "digest", excess), vocabulary, top_terms
    )
    pairs = _compute_source_distances(shares, baselines, *tile)
    return _rank_per_source(pairs, "pair", 2**31 - 1).union(
        _rank_per_source(terms, "term", top_terms)
    )


def _aggregate_term_counts(blocks: Blocks) -> Iterator[list]:
    """Yield partial aggregates per language and term: document frequency, total count and per-source counts."""

    def merge_counts(tables: list[pa.Table]) -> list:
        by_source = pa.concat_tables(tables).group_by(
            ["lang", "term", "source"], use_threads=False
        )
        by_term = by_source.aggregate([("docs", "sum"), ("count", "sum")]).group_by(
            ["lang", "term"], use_threads=False
        )
        rows = by_term.aggregate(
            [
                ("docs_sum", "sum"),
                ("count_sum", "sum"),
                ("source", "list"),
                ("count_sum", "list"),
            ]
        )
        names = (
            "lang",
            "term",
            "docs_sum_sum",
            "count_sum_sum",
            "source_list",
            "count_sum_list",
        )
        return [rows[name].combine_chunks() for name in names]

    buffered = []
    for block in blocks:
        buffered.append(_count_terms(block))
        if sum(map(len, buffered)) >= _MAX_TERM_COUNT_ROWS:
            yield merge_counts(buffered)
            buffered = []
    if buffered:
        yield merge_counts(buffered)


def _count_terms(block: pa.RecordBatch) -> pa.Table:
    texts = to_utf8_bytes(block["text"])
    folded = np.frombuffer(
        (b" ".join(texts) + b" ").translate(_CASE_FOLD_TABLE), np.uint8
    )
    in_term = folded != 0
    starts, ends = np.flatnonzero(np.diff(in_term, prepend=False)).reshape(-1, 2).T
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts).astype(np.int32)),
        pa.py_buffer(folded[in_term]),
    ]
    terms = pa.Array.from_buffers(pa.binary(), len(starts), buffers).dictionary_encode()
    doc_indices = parent_indices(
        np.searchsorted(starts, lengths_to_offsets([len(text) + 1 for text in texts]))
    )

    langs, sources = (
        block[name].dictionary_encode().indices.to_numpy().astype(np.int64)
        for name in _GROUP_KEYS
    )
    _, first_rows, group_ids = np.unique(
        langs << 32 | sources, return_index=True, return_inverse=True
    )
    doc_term_keys, counts = np.unique(
        doc_indices << 32 | terms.indices.to_numpy(), return_counts=True
    )
    codes, group_term_keys = pd.factorize(
        group_ids[doc_term_keys >> 32] << 32 | doc_term_keys & 0xFFFFFFFF
    )
    key_columns = (
        block.select(_GROUP_KEYS).take(first_rows[group_term_keys >> 32]).columns
    )
    totals = [np.bincount(codes), np.bincount(codes, counts).astype(np.int64)]
    term_values = terms.dictionary.take(group_term_keys & 0xFFFFFFFF)
    return pa.table(
        [*key_columns, term_values, *totals], [*_GROUP_KEYS, "term", "docs", "count"]
    )


def _build_vocabulary(
    term_counts: DataFrame, min_documents: int, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return the vocabulary (`digest`, `lang`, `term`, `lang_count`) and its term counts, with unique digests.

    A hash collision can only inflate a digest's document frequency, so no frequent term is missed.
    """
    totals = F.sum("docs").alias("docs"), F.sum("count").alias("lang_count")
    is_frequent = F.col("docs") >= min_documents
    frequent = scratch.store(
        term_counts.groupBy("digest").agg(*totals).where(is_frequent).select("digest")
    )
    # Most terms are rare. Drop them map-side with a Bloom filter to avoid shuffling their strings.
    bloom = BloomFilter(frequent.select(F.xxhash64("digest")))
    prefiltered = term_counts.where(
        bloom.passes(term_counts.sparkSession, F.xxhash64("digest"))
    )
    vocab_counts = prefiltered.join(frequent, "digest", "left_semi")

    has_collision = (
        (F.min("lang") != F.max("lang")) | (F.min("term") != F.max("term"))
    ).alias("collides")
    by_digest = prefiltered.groupBy("digest").agg(
        F.min("lang").alias("lang"), F.min("term").alias("term"), *totals, has_collision
    )
    by_digest = scratch.keep(scratch.store(by_digest.where(is_frequent)))
    vocabulary = by_digest.where(~F.col("collides")).drop("collides")
    if not by_digest.where(F.col("collides")).count():
        return vocabulary, vocab_counts

    # Digests are non-negative, so negative values are free to use as surrogate keys for colliding terms.
    collisions = scratch.store(by_digest.where(F.col("collides")).select("digest"))
    colliding_counts = term_counts.join(collisions, "digest").drop("digest")
    resolved = colliding_counts.groupBy("lang", "term").agg(*totals).where(is_frequent)
    resolved = scratch.keep(
        scratch.store(
            resolved.withColumn("digest", -1 - F.monotonically_increasing_id())
        )
    )
    rekeyed_counts = colliding_counts.join(
        resolved.select("lang", "term", "digest"), ["lang", "term"]
    )
    return vocabulary.unionByName(resolved), vocab_counts.join(
        collisions, "digest", "left_anti"
    ).unionByName(rekeyed_counts)


def _compute_source_totals(
    docs: DataFrame, counts: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return each source's `total` count of vocabulary terms, and its language's `sources`, `terms` and `lang_total`."""
    source_counts = docs.select(*_GROUP_KEYS, F.lit(0).alias("count")).unionByName(
        counts.drop("digest")
    )
    source_totals = source_counts.groupBy(*_GROUP_KEYS).agg(
        F.sum("count").alias("total")
    )
    sources_and_terms = source_totals.unionByName(
        vocabulary.select("lang", "digest"), allowMissingColumns=True
    )
    lang_totals = sources_and_terms.groupBy(F.col("lang").alias("whole_lang")).agg(
        F.count("source").alias("sources"),
        F.count("digest").alias("terms"),
        F.sum("total").alias("lang_total"),
    )
    return source_totals.join(lang_totals, F.equal_null("lang", "whole_lang")).drop(
        "whole_lang"
    )


def _top_overrepresented_terms(
    excesses: DataFrame, vocabulary: DataFrame, n: int
) -> DataFrame:
    """Return each source's top `n` terms, including ties, since the term strings are needed to break them."""
    excesses = excesses.where(F.col("value") > 0)
    top_values = top_n_per_group(
        excesses.drop("digest"), _GROUP_KEYS, [F.desc("value")], n
    )
    thresholds = top_values.groupBy(*_GROUP_KEYS).agg(F.min("value").alias("cut"))
    candidates = excesses.join(thresholds, _GROUP_KEYS).where(
        F.col("value") >= F.col("cut")
    )
    return candidates.join(
        vocabulary.select("digest", F.col("term").cast("string").alias("item")),
        "digest",
    )


def _compute_source_distances(
    shares: DataFrame, baselines: DataFrame, tile_sources: int, tile_terms: int
) -> DataFrame:
    """Compute pairwise L1 distances between a language's sources. `baselines` holds their shares for absent terms.

    Sources are hash-partitioned into tiles and terms into slices, and each task compares two tiles on one slice.
    This prevents skew from large sources and from terms that all sources use.
    """
    num_tiles = F.ceil(F.col("sources") / tile_sources)
    num_slices = F.floor(F.col("terms") / tile_terms) + 1
    entries = shares.withColumn("slice", F.pmod("digest", num_slices)).drop("count")
    baselines = baselines.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), num_slices - 1))
    )
    tiled = (
        entries.unionByName(baselines, allowMissingColumns=True)
        .withColumn("tile", F.pmod(F.xxhash64("source"), num_tiles))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .withColumns(
            {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
        )
        .select(
            *_GROUP_KEYS, "slice", "low", "high", "tile", "terms", "digest", "share"
        )
    )
    partial_distances = tiled.groupBy("lang", "slice", "low", "high").applyInArrow(
        _compare_tiles, _DISTANCES_SCHEMA
    )
    return partial_distances.groupBy(*_GROUP_KEYS, "item").agg(
        F.sum("value").alias("value")
    )


def _compare_tiles(rows: pa.Table) -> pa.Table:
    """Compute partial distances between the sources of two tiles on one slice of terms.

    Slice 0 counts every term as absent from both sources; each slice then corrects for the terms it contains.
    """
    baselines = rows.filter(pc.field("digest").is_null())
    entries = rows.filter(pc.field("digest").is_valid())
    (key,) = baselines.slice(0, 1).to_pylist()
    baseline = baselines["share"].to_numpy()
    tile_ids = baselines["tile"].to_numpy()
    term_indices, digests = pd.factorize(entries["digest"].to_numpy())
    shares = np.repeat(baseline[:, None], len(digests), axis=1)
    shares[
        pc.index_in(entries["source"], value_set=baselines["source"]).to_numpy(),
        term_indices,
    ] = entries["share"].to_numpy()

    is_pair = (
        tile_ids[:, None] != tile_ids
        if key["low"] != key["high"]
        else ~np.eye(len(tile_ids), dtype=bool)
    )
    upper_distances = np.zeros(is_pair.shape, np.int64)
    for source, pair_mask in enumerate(np.triu(is_pair)):
        upper_distances[source, pair_mask] = np.abs(
            shares[pair_mask] - shares[source]
        ).sum(axis=1)
    absent_term_delta = (0 if key["slice"] else key["terms"]) - len(digests)
    distances = (
        upper_distances
        + upper_distances.T
        + absent_term_delta * np.abs(baseline[:, None] - baseline)
    )
    left, right = np.nonzero(is_pair)
    pairs = (
        baselines.select(_GROUP_KEYS)
        .take(left)
        .append_column("item", baselines["source"].take(right))
    )
    return pairs.append_column("value", pa.array(distances[left, right]))


def _rank_per_source(rows: DataFrame, part: str, limit: int) -> DataFrame:
    ranked = top_n_per_group(
        rows.select(*_GROUP_KEYS, "item", "value"),
        _GROUP_KEYS,
        [F.desc("value"), "item"],
        limit,
    )
    return ranked.select(
        *_GROUP_KEYS,
        F.lit(part).alias("part"),
        "item",
        "value",
        F.col("position").alias("rank"),
    )

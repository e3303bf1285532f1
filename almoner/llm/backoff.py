"""Stupid-backoff language-model scoring (Brants et al., 2007), implemented as a join partitioned by n-gram hash.

    blocks    dictionary-encoded documents, with over a million words per row
    counts    the model: a table of `n`, `hash` and `count` that can be persisted, queried and reused
    lookups   the counts joined to the n-grams exploded from the blocks, per hash partition
    scores    the lookup results mapped back to word positions and summed per document, per block

N-grams are deduplicated within each block before the shuffle, so even a phrase that makes up a third of the
corpus causes no partition skew. Exploded n-grams are packed into binary payloads, a third of the size of plain
rows, and shuffled in stages with bounded fan-out; see `routing`. Each n-gram order is joined sequentially.
N-grams are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from functools import partial, reduce
from math import ceil, log10
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.llm.arrays import lengths_to_offsets, parent_indices, run_offsets
from almoner.llm.blocks import (
    Blocks,
    arrow_schema,
    to_record_batch,
    map_blocks,
    read_package_text,
    to_strings,
)
from almoner.llm.routing import PAYLOAD_SCHEMA, Route, unpack_payloads, pack, unpack
from almoner.llm.words import ngram_hashes, split_words
from almoner.sources.scratch import ScratchSpace

_BLOCKS_SCHEMA = "number long, doc_ids array<long>, n_words long, lengths binary, vocabulary binary, codes binary"
_SCORES_SCHEMA = (
    "doc_id long, n_words long, n_backoffs long, n_unknown long, log10_score double"
)

# DuckDB SQL reference implementation, used to validate `language_model_scores`.
LANGUAGE_MODEL_SCORES_SQL = read_package_text("sql", "language_model_scores.sql")


class PartitionSizes(NamedTuple):
    """Per-task limits: about `block_words` words or n-grams plus one document, and `fan_out` target partitions."""

    block_words: int = 1_400_000
    fan_out: int = 256


DEFAULT_SIZES = PartitionSizes()


class _EncodedCorpus(NamedTuple):
    """The `stored` blocks, the same blocks with a `node` ID, and the routes to and from the hash partitions."""

    stored: DataFrame
    blocks: DataFrame
    words: int
    by_hash: Route
    by_block: Route


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a leave-one-out word trigram model. Low-quality text scores at both extremes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return compute_backoff_scores(docs)


def count_ngrams(
    docs: DataFrame,
    order: int = 3,
    min_count: int = 1,
    sizes: PartitionSizes = DEFAULT_SIZES,
) -> DataFrame:
    """Return `n`, `hash` and `count` for each n-gram of up to `order` words that occurs at least `min_count` times.

    The row with n = 0 holds the total word count. Use `phrase_hash` to get the lookup key for a phrase. With a
    `min_count` of 1, the tables of two corpora can be merged by summing their counts. Input rows are handled as
    in `compute_backoff_scores`.
    """
    with ScratchSpace() as scratch:
        corpus = _encode_corpus(docs, sizes, scratch)
        tables = [
            scratch.keep(scratch.store(_aggregate_ngram_counts(corpus, n, min_count)))
            for n in range(1, order + 1)
        ]
    word_total = docs.sparkSession.range(0, 1, 1, 1).select(
        F.lit(0), "id", F.lit(corpus.words).cast("long")
    )
    return reduce(DataFrame.union, tables, word_total.toDF("n", "hash", "count"))


def phrase_hash(phrase: str) -> int:
    """Return the `hash` key of a phrase in an n-gram count table."""
    words = split_words([phrase])
    return (
        int(words.ngrams(len(words.hashes))[0].view(np.int64)[0])
        if len(words.hashes)
        else 0
    )


def compute_backoff_scores(
    docs: DataFrame,
    counts: DataFrame | None = None,
    order: int = 3,
    alpha: float = 0.4,
    leave_out: bool = False,
    sizes: PartitionSizes = DEFAULT_SIZES,
) -> DataFrame:
    """Score each document against a `count_ngrams` table or, by default, the counts of all other rows of `docs`.

    A word scores count(context, word) / count(context) for the longest context it was observed with, up to
    `order` - 1 preceding words of the same document, multiplied by `alpha` for each backoff step. With no
    context it scores (count + 1) / (total words + 1). If `counts` includes the documents being scored, set
    `leave_out` to subtract each document's own n-grams. Copies of the document and duplicate rows still count.

    Returns `doc_id`, `n_words`, `n_backoffs`, `n_unknown` (out-of-vocabulary words), `log10_score` (summed over
    all words) and `perplexity`. A text that is null or has no words gets a score of 0 and a null perplexity.
    Texts are never truncated, a null `doc_id` is preserved, and other columns are ignored.
    """
    if order < 1 or not 0 < alpha <= 1:
        raise ValueError("order must be positive, and alpha above 0 and at most 1")
    lookups = []
    with ScratchSpace() as scratch:
        corpus = _encode_corpus(docs, sizes, scratch)
        scratch.keep(corpus.stored)
        counted_words, table_rows = (
            (corpus.words, 0) if counts is None else _count_words_and_rows(counts)
        )
        route = Route.of_hashes(
            max(corpus.by_hash.partitions, ceil(table_rows / sizes.block_words)),
            sizes.fan_out,
        )
        for n in range(1, order + 1):
            # Prune singleton n-grams, since they cannot contribute to another document's score.
            table = (
                scratch.store(_aggregate_ngram_counts(corpus, n, 2))
                if counts is None
                else counts.where(F.col("n") == n)
            )
            lookups.append(
                scratch.keep(scratch.store(_join_ngram_counts(corpus, n, table, route)))
            )
            scratch.free(table)

    schema = arrow_schema(_SCORES_SCHEMA)
    leave_out = leave_out or counts is None
    scorer = partial(
        _score_block,
        order=order,
        alpha=alpha,
        counted_words=counted_words,
        leave_out=leave_out,
    )

    def score_group(block: pa.Table, block_lookups: pa.Table) -> pa.Table:
        return pa.table(
            to_record_batch(scorer(block.to_pylist()[0], block_lookups), schema)
        )

    block_route = corpus.by_block
    lookups = (
        block_route.relayed(payloads).withColumn("n", F.lit(n))
        for n, payloads in enumerate(lookups, 1)
    )
    cogrouped = block_route.grouped(corpus.blocks).cogroup(
        block_route.grouped(reduce(DataFrame.union, lookups))
    )
    perplexity = F.pow(10.0, F.try_divide(-F.col("log10_score"), F.col("n_words")))
    return cogrouped.applyInArrow(score_group, _SCORES_SCHEMA).withColumn(
        "perplexity", perplexity
    )


def _encode_corpus(
    docs: DataFrame, sizes: PartitionSizes, scratch: ScratchSpace
) -> _EncodedCorpus:
    if sizes.block_words < 1 or sizes.fan_out < 2:
        raise ValueError("block_words must be positive, and fan_out at least 2")

    def encode_block(parts: list[tuple[list, np.ndarray, np.ndarray]]) -> list:
        doc_ids, lengths, hashes = zip(*parts, strict=True)
        codes, vocabulary = pd.factorize(np.concatenate(hashes))
        packed = [
            [pack(values)] for values in (np.concatenate(lengths), vocabulary, codes)
        ]
        return [
            [[doc_id for part in doc_ids for doc_id in part]],
            [len(codes)],
            *packed,
        ]

    def iter_encoded_blocks(blocks: Blocks) -> Iterator[list]:
        parts, size = [], 0
        for block in blocks:
            words = split_words(to_strings(block["text"]))
            parts.append(
                (block["doc_id"].to_pylist(), np.diff(words.offsets), words.hashes)
            )
            if (size := size + len(words.hashes) + len(block)) >= sizes.block_words:
                yield encode_block(parts)
                parts, size = [], 0
        if parts:
            yield encode_block(parts)

    def encode_partition(blocks: Blocks) -> Iterator[list]:
        return (
            [[block_index], *columns]
            for block_index, columns in enumerate(iter_encoded_blocks(blocks))
        )

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    blocks = scratch.store(
        map_blocks(docs, encode_partition, _BLOCKS_SCHEMA).withColumn(
            "task", F.spark_partition_id()
        )
    )
    num_words, num_tasks, blocks_per_task = blocks.agg(
        F.sum("n_words"), F.max("task") + 1, F.max("number") + 1
    ).first()
    num_words = num_words or 0
    num_tasks = num_tasks or 1
    blocks_per_task = blocks_per_task or 1
    return _EncodedCorpus(
        blocks,
        blocks.withColumn(
            "node", (F.col("number") * num_tasks + F.col("task")).cast("int")
        ),
        num_words,
        Route.of_hashes(
            max(num_tasks, ceil(num_words / sizes.block_words)), sizes.fan_out
        ),
        Route(num_tasks * blocks_per_task, 1, sizes.fan_out),
    )


def _count_words_and_rows(counts: DataFrame) -> tuple[int, int]:
    """Return the total word count and the row count of an n-gram count table."""
    num_words, num_rows = counts.agg(
        F.sum(F.when(F.col("n") == 0, F.col("count"))), F.count("*")
    ).first()
    return num_words or 0, num_rows


def _decode(block: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and document index of each word in a block."""
    vocabulary, codes, lengths = (
        unpack(block[name]) for name in ("vocabulary", "codes", "lengths")
    )
    return vocabulary.view(np.uint64)[codes], parent_indices(
        lengths_to_offsets(lengths)
    ).astype(np.int32)


def _explode_ngrams(
    blocks: DataFrame, n: int, route: Route, addressed: bool
) -> DataFrame:
    """Emit each block's distinct n-grams with their counts or, if `addressed`, their (block ID, rank) addresses."""
    schema = arrow_schema(PAYLOAD_SCHEMA)

    def explode(batches: Blocks) -> Blocks:
        for block in (
            batch.slice(row, 1).to_pylist()[0]
            for batch in batches
            for row in range(len(batch))
        ):
            keys, counts = np.unique(
                ngram_hashes(*_decode(block), n)[0], return_counts=True
            )
            values = (
                np.arange(len(keys)) + (block["node"] << 32) if addressed else counts
            )
            yield to_record_batch(
                zip(*route.parcels(block["node"], keys, values), strict=True), schema
            )

    return blocks.drop("doc_ids").mapInArrow(explode, PAYLOAD_SCHEMA)


def _aggregate_ngram_counts(
    corpus: _EncodedCorpus, n: int, min_count: int
) -> DataFrame:
    def sum_counts(payloads: pa.Table) -> pa.Table:
        keys, counts = unpack_payloads(payloads, add_up=True)
        return pa.table({"hash": keys.view(np.int64), "count": counts}).filter(
            counts >= min_count
        )

    route = corpus.by_hash
    payloads = route.relayed(
        _explode_ngrams(corpus.blocks, n, route, addressed=False), add_up=True
    )
    return (
        route.grouped(payloads)
        .applyInArrow(sum_counts, "hash long, count long")
        .select(F.lit(n).alias("n"), "*")
    )


def _join_ngram_counts(
    corpus: _EncodedCorpus, n: int, counts: DataFrame, route: Route
) -> DataFrame:
    """Inner-join the exploded n-grams to `counts`, returning payloads addressed to their source blocks."""
    schema = arrow_schema(PAYLOAD_SCHEMA)
    block_route = corpus.by_block

    def join_partition(payloads: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(rows):
            return schema.empty_table()
        (keys, addresses), table_keys = unpack_payloads(payloads), rows[
            "hash"
        ].to_numpy().view(np.uint64)
        sort_order = np.argsort(table_keys)
        row_indices = sort_order.take(
            np.searchsorted(table_keys[sort_order], keys), mode="clip"
        )
        matched = np.flatnonzero(table_keys[row_indices] == keys)
        matched = matched[np.argsort(addresses[matched])]
        results = (
            addresses[matched].view(np.uint64),
            rows["count"].to_numpy()[row_indices[matched]],
        )
        return pa.table(
            to_record_batch(
                zip(
                    *block_route.parcels(rows["node"][0].as_py(), *results), strict=True
                ),
                schema,
            )
        )

    requests = route.relayed(_explode_ngrams(corpus.blocks, n, route, addressed=True))
    counts = counts.select(
        route.partition_of(F.col("hash")).alias("node"), "hash", "count"
    )
    return (
        route.grouped(requests)
        .cogroup(route.grouped(counts))
        .applyInArrow(join_partition, PAYLOAD_SCHEMA)
    )


def _score_block(
    block: dict,
    answers: pa.Table,
    order: int,
    alpha: float,
    counted_words: int,
    leave_out: bool,
) -> list:
    hashes, doc_indices = _decode(block)
    lengths = unpack(block["lengths"])

    def lookup_counts(n: int) -> np.ndarray:
        return _lookup_ngram_counts(
            hashes, doc_indices, n, answers.filter(pc.field("n") == n), leave_out
        )

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, values, len(lengths)).astype(float)

    counts = lookup_counts(1)
    unknown = sum_by_document(counts == 0)
    backoffs = np.zeros(len(lengths))
    frequency = (counts + 1) / (counted_words + 1 - lengths * leave_out)[doc_indices]
    for n in range(2, order + 1):
        context_counts = counts[:-1]
        counts = lookup_counts(n)
        np.divide(counts[1:], context_counts, out=frequency[1:], where=counts[1:] > 0)
        backoffs += sum_by_document(counts == 0)
    return [
        block["doc_ids"],
        lengths,
        backoffs,
        unknown,
        sum_by_document(np.log10(frequency)) + backoffs * log10(alpha),
    ]


def _lookup_ngram_counts(
    hashes: np.ndarray,
    doc_indices: np.ndarray,
    n: int,
    answers: pa.Table,
    leave_out: bool,
) -> np.ndarray:
    """Return the count of the n-gram ending at each word, or -1 for the first n - 1 words of a document."""
    keys, start_positions = ngram_hashes(hashes, doc_indices, n)
    end_positions = start_positions[np.argsort(keys, kind="stable")] + (n - 1)
    keys.sort()
    run_lengths, (addresses, matched_counts) = np.diff(
        run_offsets(keys)
    ), unpack_payloads(answers)
    counts = np.zeros(len(run_lengths), np.int64)
    counts[addresses & 0xFFFFFFFF] = matched_counts
    counts = np.repeat(counts, run_lengths)
    if leave_out:
        in_doc_counts = np.diff(run_offsets(keys, doc_indices[end_positions]))
        counts -= np.repeat(in_doc_counts, in_doc_counts)
    result = np.full(len(hashes), -1)
    result[end_positions] = counts.clip(min=0)
    return result

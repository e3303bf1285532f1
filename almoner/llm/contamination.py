"""Benchmark contamination detection by approximate matching on word-level edit distance.

An item that allows k edits is split into k + 1 pieces, so by the pigeonhole principle every occurrence
contains at least one piece unchanged. Exact matches of the pieces identify the candidate windows, and Myers'
bit-parallel algorithm (1999) computes the edit distance within them.

Any split gives exact results, so each item is split into its rarest pieces. This avoids using a phrase shared
by many items as a piece on its own. The pieces stay in a DataFrame, and the corpus is scanned once against a
Bloom filter built from them. Only documents that pass the filter are joined to the pieces, and only their
texts are shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    parent_indices,
    positions_in_list,
    run_offsets,
)
from almoner.llm.blocks import Blocks, map_blocks, to_strings
from almoner.llm.bloom import FILTER_BYTES, BloomFilter
from almoner.llm.words import split_words
from almoner.sources.scratch import ScratchSpace

ERROR_RATE = 0.2

# Longer pieces are looked up by their rarest n-gram of this length, which any exact match also contains.
_MAX_PIECE_WORDS = 8
_PIECE_SELECTION_BATCH_SIZE = 32

_CANDIDATE_DOCS_SCHEMA = (
    "doc_id long, text string, hits array<struct<piece: long, places: array<long>>>"
)
_MATCHES_SCHEMA = "digest string, doc_id long, item_id long, item_words int, distance int, start long, end long"


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find benchmark items that occur in documents with up to 20% of their words edited."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return find_contamination(docs, benchmark)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    filter_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """Return one row for each document and each `benchmark` item (`item_id`, `text`) that occurs in it.

    An item of n words matches if it takes at most n * `error_rate` word insertions, deletions or substitutions,
    ignoring case, punctuation and whitespace. There are no false negatives. Returns `doc_id`, `item_id`,
    `item_words`, the minimum `distance`, and the `start` and `end` code point offsets of the best-matching
    passage. Ties are broken by earliest end, then by shortest length.

    Texts and items are never truncated; those that are null or have no words match nothing. Duplicate documents
    are each reported, duplicate items are reported once, and null IDs are preserved. Other columns are ignored.
    `filter_bytes` caps the Bloom filter sent to tasks, regardless of benchmark size, and does not affect results.
    """
    return _find_matches(docs, benchmark, error_rate, filter_bytes).drop("digest")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    filter_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """Return the rows of `docs` for which `find_contamination` finds no match, preserving all columns."""
    contaminated = (
        _find_matches(docs, benchmark, error_rate, filter_bytes)
        .select("digest")
        .distinct()
    )
    return docs.alias("doc").join(
        contaminated.alias("leak"),
        _digest("doc.text") == F.col("leak.digest"),
        "left_anti",
    )


def count_candidate_pairs(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE
) -> int:
    """Count the (document, item) pairs that share a piece and therefore need verification."""
    with ScratchSpace() as scratch:
        return _candidates(docs, benchmark, error_rate, FILTER_BYTES, scratch)[
            1
        ].count()


def select_rarest_pieces(
    frequencies: np.ndarray, num_pieces: int
) -> list[tuple[int, int]]:
    """Return the (start, end) of `num_pieces` non-overlapping pieces with the minimum total frequency.

    `frequencies[length - 1, start]` is the frequency of an n-gram. Entries that extend past the end are ignored.
    """
    lengths = np.arange(1, len(frequencies) + 1)[:, None]
    starts = np.arange(frequencies.shape[1] + 1) - lengths
    costs = np.where(starts >= 0, frequencies[lengths - 1, starts.clip(min=0)], np.inf)
    min_costs = np.zeros(starts.shape[1])
    cost_tables = []
    for _ in range(num_pieces):
        cost_tables.append(min_costs[starts.clip(min=0)] + costs)
        min_costs = np.minimum.accumulate(cost_tables[-1].min(axis=0))
    pieces, limit = [], frequencies.shape[1]
    for cost_table in reversed(cost_tables):
        row, end = divmod(int(cost_table[:, : limit + 1].argmin()), limit + 1)
        limit = end - row - 1
        pieces.append((limit, end))
    return pieces[::-1]


def find_best_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance between `pattern` and any substring of `text`, and its earliest end offset.

    Each column of the distance matrix is stored as two bit vectors: its positive and negative vertical deltas.
    """
    symbol_masks: dict[int, int] = defaultdict(int)
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = distance, end
    return best


def _digest(col_name: str) -> Column:
    return F.sha2(F.col(col_name).cast("string"), 256)


def _max_edit_distance(num_words: int, error_rate: float) -> int:
    return min(int(num_words * error_rate + 1e-9), num_words - 1)


def _iter_ngram_hashes(word_hashes: np.ndarray) -> Iterator[np.ndarray]:
    """For each possible piece length, yield the hashes of the n-grams starting at each word."""
    hashes = word_hashes
    for length in range(1, _MAX_PIECE_WORDS + 1):
        yield hashes
        hashes = hashes[:-1] * GOLDEN_RATIO_64 + word_hashes[length:]


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, error_rate: float, filter_bytes: int
) -> DataFrame:
    with ScratchSpace() as scratch:
        candidate_docs, candidate_pairs = _candidates(
            docs, benchmark, error_rate, filter_bytes, scratch
        )
        # Sort each text ahead of its candidate pairs, so it is shuffled only once however many pairs it has.
        texts = candidate_docs.select(
            "row", "doc_id", "text", _digest("text").alias("digest")
        )
        combined = texts.unionByName(
            candidate_pairs, allowMissingColumns=True
        ).repartition("row")
        sorted_df = combined.sortWithinPartitions("row", "item")
        verify = partial(_verify_candidates, error_rate)
        return scratch.keep(
            scratch.store(
                map_blocks(
                    sorted_df, verify, _MATCHES_SCHEMA, measured=["text", "words"]
                )
            )
        )


def _candidates(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float,
    filter_bytes: int,
    scratch: ScratchSpace,
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate documents, keyed by `row`, and the (row, item) pairs with possible start `origins`."""
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    items = scratch.store(_prepare_benchmark_items(benchmark))
    pieces = scratch.store(_pieces(items, error_rate))
    # Keep the filter very sparse: each text probes it thousands of times, and one false positive makes it a candidate.
    bloom = BloomFilter(
        pieces.select("piece"), words_per_key=16, max_bytes=filter_bytes
    )
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    candidate_docs = map_blocks(
        docs, partial(_scan_for_candidates, bloom), _CANDIDATE_DOCS_SCHEMA
    )
    candidate_docs = scratch.store(
        candidate_docs.withColumn("row", F.monotonically_increasing_id())
    )

    hits = candidate_docs.select("row", F.inline("hits")).join(pieces, "piece")
    item_starts = F.flatten(
        F.collect_list(
            F.transform("places", lambda position: position - F.col("offset"))
        )
    )
    pairs = hits.groupBy("row", "item").agg(
        F.sort_array(F.array_distinct(item_starts)).alias("origins")
    )
    return candidate_docs, pairs.join(items, "item")


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Deduplicate and tokenize items, dropping empty ones. Returns `item_id`, hashed `words` and surrogate key `item`."""

    def tokenize(blocks: Blocks) -> Iterator[list]:
        for block in blocks:
            words = split_words(to_strings(block["text"]))
            yield [
                block["item_id"],
                [words.of_text(index).tobytes() for index in range(len(block))],
            ]

    distinct_items = benchmark.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    ).distinct()
    items = map_blocks(distinct_items, tokenize, "item_id long, words binary").filter(
        F.length("words") > 0
    )
    return items.withColumn("item", F.monotonically_increasing_id())


def _pieces(items: DataFrame, error_rate: float) -> DataFrame:
    """Return each piece's hash (`piece`), `item` and word `offset`. Frequencies come from the benchmark itself."""
    total_words = (items.agg(F.sum(F.length("words"))).first()[0] or 0) // 8

    def explode_ngrams(blocks: Blocks) -> Iterator[list]:
        for block in blocks:
            ngrams = [
                np.concatenate(list(_iter_ngram_hashes(_hashes(words))))
                for words in block["words"].to_pylist()
            ]
            offsets = lengths_to_offsets([len(part) for part in ngrams])
            yield [
                block["item"].take(parent_indices(offsets)),
                positions_in_list(offsets),
                np.concatenate(ngrams).view(np.int64),
            ]

    def select_pieces(blocks: Blocks) -> Iterator[zip]:
        for block in blocks:
            yield zip(
                *(
                    piece
                    for item in block.to_pylist()
                    for piece in _split_item(item, total_words, error_rate)
                ),
                strict=True,
            )

    ngrams = map_blocks(
        items, explode_ngrams, "item long, slot long, run long", measured=["words"]
    )
    repeated = (
        ngrams.groupBy(F.col("run").alias("repeated"))
        .count()
        .filter(F.col("count") > 1)
    )
    repeated_by_item = ngrams.join(repeated, F.equal_null("run", "repeated")).groupBy(
        "item"
    )
    repeated_by_item = repeated_by_item.agg(
        F.flatten(F.collect_list(F.array("slot", "count"))).alias("common")
    )
    items = items.join(repeated_by_item, "item", "left")
    return map_blocks(
        items, select_pieces, "piece long, item long, offset long", measured=["words"]
    )


def _hashes(buffer: bytes) -> np.ndarray:
    return np.frombuffer(buffer, np.uint64)


def _split_item(
    item: dict, total_words: int, error_rate: float
) -> Iterator[tuple[int, int, int]]:
    """Yield (hash, item, offset) for the rarest pieces of an item.

    An n-gram's frequency is the larger of the observed frequency of its other occurrences and an estimate
    from each of its two (n - 1)-grams and the remaining word.
    """
    ngrams = list(_iter_ngram_hashes(_hashes(item["words"])))
    offsets = lengths_to_offsets([len(part) for part in ngrams])
    num_words = len(ngrams[0])
    slots, occurrences = np.array(item["common"] or [], int).reshape(-1, 2).T
    observed = np.bincount(slots, occurrences - 1, offsets[-1]) / total_words
    frequencies = np.zeros((_MAX_PIECE_WORDS, num_words))
    frequencies[0] = unigram_freqs = prev_freqs = observed[:num_words] + 1 / total_words
    for row in range(1, min(num_words, _MAX_PIECE_WORDS)):
        estimated = np.maximum(
            prev_freqs[:-1] * unigram_freqs[row:], unigram_freqs[:-row] * prev_freqs[1:]
        )
        frequencies[row, :-row] = prev_freqs = np.maximum(
            observed[offsets[row] : offsets[row + 1]], estimated
        )

    num_pieces = _max_edit_distance(num_words, error_rate) + 1
    for batch_start in range(0, num_pieces, _PIECE_SELECTION_BATCH_SIZE):
        batch_size = min(_PIECE_SELECTION_BATCH_SIZE, num_pieces - batch_start)
        span_start = num_words * batch_start // num_pieces
        span_end = num_words * (batch_start + batch_size) // num_pieces
        for start, end in select_rarest_pieces(
            frequencies[:, span_start:span_end], batch_size
        ):
            yield int(ngrams[end - start - 1].view(np.int64)[span_start + start]), item[
                "item"
            ], span_start + start


def _scan_for_candidates(known: BloomFilter, blocks: Blocks) -> Iterator[list]:
    """Yield the documents containing n-grams that pass the Bloom filter, with the positions of those n-grams."""
    for block in blocks:
        words = split_words(to_strings(block["text"]))
        matches = []
        for length, hashes in enumerate(_iter_ngram_hashes(words.hashes), 1):
            positions = known.passing(hashes)
            positions = positions[
                words.owners[positions] == words.owners[positions + length - 1]
            ]
            matches.append(
                [words.owners[positions], hashes[positions].view(np.int64), positions]
            )
        matches = np.concatenate(matches, axis=1)
        doc_indices, pieces, positions = matches[:, np.lexsort(matches[::-1])]
        piece_offsets = run_offsets(doc_indices, pieces)
        positions = pa.ListArray.from_arrays(
            piece_offsets.astype(np.int32), positions - words.offsets[doc_indices]
        )
        doc_indices = doc_indices[piece_offsets[:-1]]
        hits = pa.record_batch(
            {"piece": pieces[piece_offsets[:-1]], "places": positions}
        )
        doc_offsets = run_offsets(doc_indices)
        hits = pa.ListArray.from_arrays(
            doc_offsets.astype(np.int32), hits.to_struct_array()
        )
        yield [*block.take(doc_indices[doc_offsets[:-1]]).columns, hits]


def _verify_candidates(error_rate: float, blocks: Blocks) -> Iterator[zip]:
    for block in blocks:
        words = split_words(to_strings(block["text"]))
        matches = []
        for index, row in enumerate(block.drop_columns("text").to_pylist()):
            if row["item"] is None:
                doc = row
                doc_slice = slice(words.offsets[index], words.offsets[index + 1])
                text = words.hashes[doc_slice]
                starts = words.starts[doc_slice]
                ends = words.ends[doc_slice]
                continue
            pattern = _hashes(row["words"]).tolist()
            if match := _find_best_passage(
                pattern,
                text,
                row["origins"],
                _max_edit_distance(len(pattern), error_rate),
            ):
                distance, start, end = match
                passage = distance, starts[start], ends[end - 1]
                matches.append(
                    (
                        doc["digest"],
                        doc["doc_id"],
                        row["item_id"],
                        len(pattern),
                        *passage,
                    )
                )
        yield zip(*matches, strict=True)


def _find_best_passage(
    pattern: list[int], text: np.ndarray, item_starts: list[int], max_edits: int
) -> tuple[int, int, int] | None:
    """Return (distance, start, end) of the best passage near the sorted `item_starts`, or None if over `max_edits`."""
    windows, symbols, matches = [], set(pattern), []
    for item_start in item_starts:
        if not windows or item_start - max_edits > windows[-1][1]:
            windows.append([max(0, item_start - max_edits), 0])
        windows[-1][1] = item_start + len(pattern) + max_edits
    for start, end in windows:
        window = text[start:end].tolist()
        if sum(map(symbols.__contains__, window)) >= len(pattern) - max_edits:
            distance, length = find_best_match(pattern, window)
            matches.append((distance, start, start + length))
    distance, start, end = min(matches, default=(max_edits + 1, 0, 0))
    if distance > max_edits:
        return None
    return (
        distance,
        end - find_best_match(pattern[::-1], text[start:end][::-1].tolist())[1],
        end,
    )

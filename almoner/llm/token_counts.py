"""Count byte-pair encoding (BPE) tokens using a heap and a linked list, without materialising token ids."""

import json
import re
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.llm.arrays import lengths_to_offsets
from almoner.llm.blocks import Blocks, map_blocks, to_strings, to_utf8_bytes
from almoner.llm.tokens import (
    BYTE_BPE,
    TOKEN_BLOCK_BYTES,
    load_tokenizer,
    broadcast_with_worker_cache,
    split_chunks,
    supports_word_chunking,
    vocabulary_path,
)
from almoner.llm.words import WordCache

# Tokenizer options that affect tokenization but that the counter does not implement.
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def token_counts(
    spark: SparkSession, folder: str, limit: int = 1024, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a context window of `limit` tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = count_tokens(docs, vocabulary_path(BYTE_BPE, tokenizers))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each document, in one pass without a shuffle.

    Counts match the `tokenizers` library for the byte-level BPE file at `tokenizer_path`: no special tokens
    are added, and a special token in the text counts as one. Null or empty text has zero bytes and tokens.
    A word of n bytes takes O(n log n) time, so very long texts without whitespace are handled efficiently.
    Duplicate rows are preserved, and other columns are ignored.
    """
    _check_supported(json.loads(Path(tokenizer_path).read_bytes()))
    get_counter = broadcast_with_worker_cache(
        docs.sparkSession, tokenizer_path, _TokenCounter
    )

    def count_block_tokens(blocks: Blocks) -> Iterator[list]:
        for block in blocks:
            texts = to_utf8_bytes(block["text"])
            yield [
                block["doc_id"],
                [len(text) for text in texts],
                get_counter().count(texts),
            ]

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_blocks(
        docs,
        count_block_tokens,
        "doc_id long, n_bytes long, n_tokens long",
        TOKEN_BLOCK_BYTES,
    )


def count_merges(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Count BPE merges, repeatedly merging the lowest-ranked adjacent pair and breaking ties leftmost first.

    A merged symbol is stored at the index of its left part. The heap uses lazy deletion: entries remain when
    a neighbour changes, and are skipped as stale if the pair now at their index has a different rank.
    """
    get_rank = ranks.get
    heap = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, pairwise(symbols)))
        if rank is not None
    ]
    heapify(heap)
    symbols = [
        *symbols,
        "",
    ]  # Sentinel for both ends of the list, since index -1 wraps around to it.
    prev_idx = list(range(-1, len(symbols)))
    next_idx = list(range(1, len(symbols)))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_idx[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        n_merges += 1
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        successor = next_idx[left] = next_idx[right]
        prev_idx[successor] = left
        if (rank := get_rank((symbols[prev_idx[left]], merged))) is not None:
            heappush(heap, (rank, prev_idx[left]))
        if (rank := get_rank((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


def _check_supported(config: dict) -> None:
    if config["model"].get("type") != "BPE" or "ByteLevel" not in json.dumps(
        config["pre_tokenizer"]
    ):
        raise ValueError("Tokens can only be counted for a byte-level BPE tokenizer")
    unsupported = [
        option for option in _UNSUPPORTED_MODEL_OPTIONS if config["model"].get(option)
    ]
    unsupported += [
        option
        for option in _UNSUPPORTED_TOKEN_OPTIONS
        if any(token[option] for token in config["added_tokens"])
    ]
    if unsupported:
        raise ValueError(
            f"Tokens cannot be counted for a tokenizer that uses {', '.join(unsupported)}"
        )


class _TokenCounter:
    """BPE token counter. Delegates pre-tokenization to `tokenizers` so that Unicode character classes match."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        tokenizer = load_tokenizer(definition)
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self._word_end = config["model"].get("end_of_word_suffix") or ""
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._words = tokenizer.pre_tokenizer.pre_tokenize_str
        self._at_words = supports_word_chunking(tokenizer)
        self._memo = WordCache(pa.large_binary(), pa.int64())

    def count(self, texts: list[bytes]) -> np.ndarray:
        chunks, offsets = split_chunks(texts, self._at_words)
        unique_chunks = chunks.dictionary
        counts = self._memo.values(
            unique_chunks,
            lambda misses: list(
                map(self._count_chunk, to_strings(unique_chunks.take(misses)))
            ),
        )
        return np.diff(
            lengths_to_offsets(counts.take(chunks.indices).to_numpy())[offsets]
        )

    def _count_chunk(self, chunk: str) -> int:
        segments = self._specials.split(chunk)
        n_tokens = len(segments) - 1
        for segment in segments:
            for word, _ in self._words(self._normalize(segment)):
                symbols = list(word)
                symbols[-1] += self._word_end
                n_tokens += len(symbols) - count_merges(symbols, self._ranks)
        return n_tokens

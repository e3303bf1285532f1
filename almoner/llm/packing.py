"""Harmonic bin packing of tokenized documents into training sequences (Lee and Lee, 1985).

A piece with length in (capacity / (k + 1), capacity / k] belongs to size class k, and a sequence of that
class holds exactly k pieces. Pieces are never compared with each other, so each partition is packed
independently, with one open sequence per size class.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.llm.blocks import Blocks, map_blocks
from almoner.llm.tokens import (
    TOKEN_BLOCK_BYTES,
    WORD_BPE,
    Encoder,
    broadcast_with_worker_cache,
    vocabulary_path,
)

_PIECES_SCHEMA = (
    "doc_id long, start long, doc_tokens long, token_ids binary, "
    "length long, sequence_id long, offset long, size_class int"
)
_ID_BYTES = 4


def packed_piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = pack_documents(docs, vocabulary_path(WORD_BPE, tokenizer_dir), end_id=1)
    return with_checksums(pieces).drop("token_ids")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    max_padding: float = 0.02,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and pack the tokens into sequences without a shuffle.

    Returns one row per piece: `doc_id`, `start` (within the document), `doc_tokens`, `token_ids` (little-endian
    uint32), `length`, `sequence_id`, `offset` (within the sequence) and `size_class`.
    Sequence ids are unique but not consecutive, and depend on the partitioning of `docs`.

    Documents are split so that padding takes at most a `max_padding` fraction of any sequence with a size class;
    at 0.5, only documents longer than `capacity` are split. Pieces left in a partition's open sequences are
    concatenated into sequences with a null size class, so only the partition's last sequence can exceed the limit.

    Null or empty text produces a piece containing only `end_id`. Rows are not deduplicated, a null
    `doc_id` is preserved, and other columns are ignored.
    """
    if capacity < 1 or not 0 <= max_padding <= 1:
        raise ValueError("capacity must be positive, and max_padding between 0 and 1")
    get_encoder = broadcast_with_worker_cache(
        docs.sparkSession, tokenizer_path, partial(Encoder, end_id=end_id)
    )

    def pack_partition(batches: Blocks) -> Iterator[zip]:
        encoder = get_encoder()
        packer = HarmonicPacker(capacity, max_padding)
        sequence_ids = None
        for batch in batches:
            sequence_ids = sequence_ids or count(batch["task"][0].as_py() << 32)
            encoded_docs = zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"]), strict=True
            )
            documents = (
                Piece(doc_id, 0, len(ids), ids.astype("<u4").tobytes())
                for doc_id, ids in encoded_docs
            )
            yield _sequences_to_columns(
                (
                    sequence
                    for document in documents
                    for sequence in packer.add(document)
                ),
                sequence_ids,
            )
        yield _sequences_to_columns(packer.close(), sequence_ids)

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_blocks(
        docs.withColumn("task", F.spark_partition_id()),
        pack_partition,
        _PIECES_SCHEMA,
        TOKEN_BLOCK_BYTES,
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add `ids_crc32`, the unsigned CRC-32 of each piece's `token_ids`, so readers can verify their integrity."""
    doc_columns = [
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
    ]
    return pieces.select(
        *doc_columns, "sequence_id", "offset", "size_class", "token_ids"
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate stored pieces into training rows of `sequence_id`, padded `token_ids` and piece `lengths`."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids,
        capacity * _ID_BYTES,
        F.lit(pad_id.to_bytes(_ID_BYTES, "little")),
    )
    sequences_df = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences_df.select(
        "sequence_id",
        padded_ids.alias("token_ids"),
        F.col("pieces.length").alias("lengths"),
    )


class Piece(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: int | None
    start: int
    doc_tokens: int
    token_ids: bytes

    @property
    def length(self) -> int:
        """The number of tokens."""
        return len(self.token_ids) // _ID_BYTES

    def part(self, offset: int, length: int) -> "Piece":
        """Return a slice of up to `length` tokens, starting at `offset`."""
        ids = self.token_ids[offset * _ID_BYTES : (offset + length) * _ID_BYTES]
        return Piece(self.doc_id, self.start + offset, self.doc_tokens, ids)


Sequences = Iterator[tuple[int | None, list[Piece]]]


class HarmonicPacker:
    """Buffers one partition's open sequences. Its methods yield (size class, pieces) for each completed sequence."""

    def __init__(self, capacity: int, max_padding: float):
        self._capacity = capacity
        self._open: dict[int, list[Piece]] = defaultdict(list)
        # Pieces of equal length leave capacity % length padding; a mix needs no more than its worst-case length does.
        valid_lengths = (
            length if capacity % length <= max_padding * capacity else 0
            for length in range(1, capacity + 1)
        )
        self._longest_snug = list(accumulate(valid_lengths, max, initial=0))

    def add(self, document: Piece) -> Sequences:
        """Split a document into the longest pieces within the padding limit, and add each to its size class."""
        offset = 0
        while offset < document.length:
            length = self._longest_snug[min(document.length - offset, self._capacity)]
            size_class = self._capacity // length
            self._open[size_class].append(document.part(offset, length))
            if len(self._open[size_class]) == size_class:
                yield size_class, self._open.pop(size_class)
            offset += length

    def close(self) -> Sequences:
        """Flush the open sequences by concatenating their pieces and splitting at sequence boundaries."""
        pending = [
            piece
            for size_class in sorted(self._open)
            for piece in self._open.pop(size_class)
        ]
        while pending:
            pieces, remaining_capacity = [], self._capacity
            while pending and remaining_capacity:
                piece = pending.pop()
                if piece.length > remaining_capacity:
                    pending.append(piece.part(remaining_capacity, piece.length))
                pieces.append(piece.part(0, remaining_capacity))
                remaining_capacity -= pieces[-1].length
            yield None, pieces


def _sequences_to_columns(sequences: Sequences, sequence_ids: Iterator[int]) -> zip:
    rows = []
    for size_class, pieces in sequences:
        sequence_id, offset = next(sequence_ids), 0
        for piece in pieces:
            rows.append((*piece, piece.length, sequence_id, offset, size_class))
            offset += piece.length
    return zip(*rows, strict=True)

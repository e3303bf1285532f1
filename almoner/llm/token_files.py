"""Store a tokenized corpus as seekable Zstandard files sorted by `doc_id`, plus a manifest.

File layout:

    one frame per document  token IDs, as 2- or 4-byte little-endian unsigned integers
    a skippable frame       the token width, the number of leading null doc IDs, and the non-null doc IDs
    the seek table          per frame: compressed size, uncompressed size and the low 32 bits of its XXH64

Standard Zstandard decoders skip the last two sections, so a file decompresses to a flat array of token IDs.
"""

import struct
import uuid
from array import array
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.llm.arrays import lengths_to_offsets, run_offsets
from almoner.llm.blocks import Blocks, arrow_schema, to_record_batch, map_blocks
from almoner.llm.tokens import (
    BYTE_BPE,
    Encoder,
    broadcast_with_worker_cache,
    vocabulary_path,
)
from almoner.operators.ordering import add_running_total
from almoner.sources.deliveries import get_arrow_file_system
from almoner.sources.files import (
    exists,
    qualify_path,
    make_folder,
    unique_name,
    write_parquet,
)
from almoner.sources.scratch import ScratchSpace, create_scratch_folder

_MANIFEST_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
)
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"
_TEXT_BLOCK_BYTES = 2 << 20
_TOKENS_PER_READ = 1 << 20

# Magic numbers and checksum flag of the seekable format; the first marks our custom skippable catalog frame.
_CATALOG_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

_SKIPPABLE = "<II"
_CATALOG = "<II"
_ENTRY = "<III"
_FOOTER = "<IBI"


def token_file_digests(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write documents to token files, read them back, and return each document's offset, length and checksum.

    If `output` is not set, the files go to a scratch folder that lasts until the application ends.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    output = output or create_scratch_folder(spark, "tokens")
    write_token_files(docs, output, vocabulary_path(BYTE_BPE, tokenizers), end_id=0)
    tokenized_docs = read_token_files(spark, output)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_file: int = 1 << 26,
    docs_per_file: int = 1 << 18,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and write the results in ascending `doc_id` order.

    Returns the manifest: one row per `file` with `first_doc_id`, `last_doc_id`, `n_docs`, `n_tokens` and `start`,
    the total token count of the preceding files. Null or empty text encodes to just `end_id`. No rows are
    dropped: null doc IDs sort first, and duplicate doc IDs are ordered deterministically.

    The texts are shuffled once, to range-partition them by doc ID. Each file is written atomically, task retries
    reproduce the same name and content, and the manifest is written last. Raises `FileExistsError` if the folder
    already has a manifest. An interrupted write can be rerun in place: its orphaned files remain, but no manifest
    references them. The folder must be on a file system that PyArrow can access.
    """
    spark = docs.sparkSession
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    uri = make_folder(spark, f"{folder}/tokens")
    attempt_prefix = unique_name("part")
    get_encoder = broadcast_with_worker_cache(
        spark, tokenizer_path, partial(Encoder, end_id=end_id)
    )

    def write_partition(blocks: Blocks) -> Iterator[list]:
        file_system, path = get_arrow_file_system(uri)
        encoder = get_encoder()
        width = 2 if encoder.largest_id < 1 << 16 else 4
        encoded_docs = chain.from_iterable(
            zip(
                block["part"].to_pylist(),
                block["doc_id"].to_pylist(),
                encoder.encode(block["text"]),
                strict=True,
            )
            for block in blocks
        )
        for file_index, first_doc in enumerate(encoded_docs):
            file_name = f"{attempt_prefix}-{first_doc[0]:07d}-{file_index:07d}.zst"
            temp_path = f"{path}/.{uuid.uuid4().hex}"
            with file_system.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as stream:
                writer = FrameWriter(stream, width)
                for _, doc_id, token_ids in chain([first_doc], encoded_docs):
                    writer.add(doc_id, token_ids)
                    if (
                        writer.n_tokens >= tokens_per_file
                        or writer.n_docs >= docs_per_file
                    ):
                        break
                writer.finish()
            file_system.move(temp_path, f"{path}/{file_name}")
            doc_ids = writer.doc_ids or [None]
            yield [
                [file_name],
                [doc_ids[0]],
                [doc_ids[-1]],
                [writer.n_docs],
                [writer.n_tokens],
            ]

    # Sort on a hash instead of the full text, because Spark samples the range bounds onto the driver.
    sort_keys = ["doc_id", F.xxhash64("text")]
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sorted_docs = docs.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    files = map_blocks(
        sorted_docs.withColumn("part", F.spark_partition_id()),
        write_partition,
        _MANIFEST_SCHEMA,
        _TEXT_BLOCK_BYTES,
    )
    with ScratchSpace() as scratch:
        with_offsets = add_running_total(scratch.store(files), ["file"], "n_tokens")
        manifest = with_offsets.withColumnRenamed("weight_before", "start").drop(
            "weight_total"
        )
        write_parquet(manifest, f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a fully written folder of token files."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )


def read_token_files(
    spark: SparkSession, folder: str, requested_docs: DataFrame | None = None
) -> DataFrame:
    """Read all documents, or only those whose `doc_id` is in `requested_docs`.

    Returns `doc_id`, `start` (the document's token offset in the corpus), `n_tokens` and `token_ids`, packed as
    little-endian unsigned 32-bit integers. Only the files and frames for the requested documents are read.
    A checksum mismatch in any of those frames fails the job.
    """
    manifest = read_manifest(spark, folder)
    read_all = requested_docs is None
    uri = qualify_path(spark, f"{folder}/tokens")
    schema = arrow_schema(_DOCUMENTS_SCHEMA)

    def read_partition(batches: Blocks) -> Blocks:
        file_system, path = get_arrow_file_system(uri)
        for batch in batches:
            for start, end in pairwise(run_offsets(batch["start"].to_numpy())):
                (request,), doc_ids = (
                    batch.slice(start, 1).to_pylist(),
                    batch["doc_id"][start:end].to_pylist(),
                )
                with file_system.open_input_file(f"{path}/{request['file']}") as stream:
                    doc_batches = _read_documents(
                        FrameReader(stream),
                        None if read_all else doc_ids,
                        request["start"],
                    )
                    yield from (
                        to_record_batch(columns, schema) for columns in doc_batches
                    )

    # One request row can expand to a whole file, so use one partition per file regardless of Spark's size estimate.
    num_partitions = max(1, manifest.count())
    if read_all:
        requests = manifest.withColumnRenamed("first_doc_id", "doc_id").repartition(
            num_partitions
        )
    else:
        requests = (
            _map_doc_ids_to_files(requested_docs, manifest)
            .repartition(num_partitions, "file")
            .sortWithinPartitions("file", "doc_id")
        )
    return requests.mapInArrow(read_partition, _DOCUMENTS_SCHEMA)


def _read_documents(
    reader: "FrameReader", doc_ids: list[int] | None, file_start: int
) -> Iterator[list]:
    frames = reader.frames_of(doc_ids)
    for batch in np.split(
        frames, run_offsets(reader.token_offsets[frames] // _TOKENS_PER_READ)[1:-1]
    ):
        contiguous_runs = pairwise(run_offsets(batch - np.arange(len(batch))))
        documents = [
            token_ids
            for start, end in contiguous_runs
            for token_ids in reader.read(batch[start], batch[end - 1] + 1)
        ]
        yield [
            [reader.doc_id(frame) for frame in batch],
            file_start + reader.token_offsets[batch],
            [len(token_ids) for token_ids in documents],
            [token_ids.astype("<u4").tobytes() for token_ids in documents],
        ]


def _map_doc_ids_to_files(requested_docs: DataFrame, manifest: DataFrame) -> DataFrame:
    """Match each requested `doc_id` to the files whose ID range contains it, using a binned equi-join.

    A range no wider than 2 ** level overlaps at most three bins of that width, and each ID falls
    into one bin per level, with at most 64 levels in use.
    """
    range_width = F.col("last_doc_id").cast("decimal(20)") - F.col("first_doc_id") + 1
    files = manifest.dropna().withColumn(
        "level", F.least(F.ceil(F.log2(range_width)), F.lit(63)).cast("int")
    )
    levels = F.lit(
        [row.level for row in files.select("level").distinct().collect()]
    ).cast("array<int>")
    doc_bin, first_bin, last_bin = (
        F.call_function("shiftright", name, "level")
        for name in ("doc_id", "first_doc_id", "last_doc_id")
    )
    return (
        requested_docs.select(F.col("doc_id").cast("long").alias("doc_id"))
        .distinct()
        .withColumn("level", F.explode(levels))
        .withColumn("cell", doc_bin)
        .join(
            files.withColumn("cell", F.explode(F.sequence(first_bin, last_bin))),
            ["level", "cell"],
        )
        .filter(F.col("doc_id").between(F.col("first_doc_id"), F.col("last_doc_id")))
        .select("file", "start", "doc_id")
    )


class CorruptFileError(ValueError):
    """Raised when a file is truncated, corrupted, or not a token file."""


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_SKIPPABLE, magic, len(payload)) + payload


class FrameWriter:
    """Appends documents to a stream. Documents must be added in ascending doc ID order, nulls first."""

    def __init__(self, stream: BinaryIO, width: int, level: int = 3):
        self._stream = stream
        self._width = width
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()
        self.doc_ids = array("q")
        self.n_docs = self.n_tokens = 0

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        """Write one document as a compressed frame."""
        uncompressed = token_ids.astype(f"<u{self._width}").tobytes()
        self._write_frame(self._compressor.compress(uncompressed), uncompressed)
        if doc_id is not None:
            self.doc_ids.append(doc_id)
        self.n_docs += 1
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        """Write the document catalog and the seek table."""
        catalog = struct.pack(_CATALOG, self._width, self.n_docs - len(self.doc_ids))
        self._write_frame(
            _build_skippable_frame(
                _CATALOG_MAGIC, catalog + np.asarray(self.doc_ids, "<i8").tobytes()
            ),
            b"",
        )
        footer = struct.pack(_FOOTER, self.n_docs + 1, _CHECKSUM_FLAG, _FOOTER_MAGIC)
        self._stream.write(
            _build_skippable_frame(_SEEK_TABLE_MAGIC, bytes(self._entries) + footer)
        )

    def _write_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._stream.write(frame)
        self._entries += struct.pack(
            _ENTRY, len(frame), len(uncompressed), _checksum(uncompressed)
        )


class FrameReader:
    """Loads a file's seek table and catalog up front, then reads frames on demand."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        file_size = stream.seek(0, 2)
        footer_offset = file_size - struct.calcsize(_FOOTER)
        n_frames, flags, magic = struct.unpack(
            _FOOTER, self._bytes(footer_offset, file_size)
        )
        if (flags, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC) or not n_frames:
            raise CorruptFileError("The file does not end in a seek table")
        table_offset = footer_offset - n_frames * struct.calcsize(_ENTRY)
        compressed_sizes, uncompressed_sizes, self._checksums = (
            np.frombuffer(self._bytes(table_offset, footer_offset), "<u4")
            .reshape(-1, 3)
            .T
        )
        self._byte_offsets = lengths_to_offsets(compressed_sizes)
        if self._byte_offsets[-1] + struct.calcsize(_SKIPPABLE) != table_offset:
            raise CorruptFileError(
                "The seek table does not add up to the size of the file"
            )
        catalog = self._bytes(
            self._byte_offsets[-2] + struct.calcsize(_SKIPPABLE), self._byte_offsets[-1]
        )
        self._width, self._without_id = struct.unpack_from(_CATALOG, catalog)
        self._doc_ids = np.frombuffer(catalog, "<i8", offset=struct.calcsize(_CATALOG))
        self.token_offsets = lengths_to_offsets(uncompressed_sizes[:-1] // self._width)

    def frames_of(self, doc_ids: list[int] | None) -> np.ndarray:
        """Return the frame indices for `doc_ids`, or for all documents if it is None."""
        if doc_ids is None:
            return np.arange(self._without_id + len(self._doc_ids))
        return self._without_id + np.flatnonzero(np.isin(self._doc_ids, doc_ids))

    def doc_id(self, frame: int) -> int | None:
        """Return the doc ID for a frame index, or None if the document has no ID."""
        return (
            int(self._doc_ids[frame - self._without_id])
            if frame >= self._without_id
            else None
        )

    def read(self, start: int, end: int) -> list[np.ndarray]:
        """Return the token IDs of each frame in `[start, end)`, fetched with a single range read."""
        offsets = self._byte_offsets[start : end + 1]
        data = np.frombuffer(self._bytes(offsets[0], offsets[-1]), np.uint8)
        return [
            self._decode(*frame)
            for frame in enumerate(np.split(data, offsets[1:-1] - offsets[0]), start)
        ]

    def _decode(self, frame: int, compressed: np.ndarray) -> np.ndarray:
        try:
            uncompressed = self._decompressor.decompress(compressed)
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"Frame {frame} cannot be decompressed") from error
        if _checksum(uncompressed) != self._checksums[frame]:
            raise CorruptFileError(f"Frame {frame} fails its checksum")
        return np.frombuffer(uncompressed, f"<u{self._width}")

    def _bytes(self, start: int, end: int) -> bytes:
        if start < 0:
            raise CorruptFileError("The file is too short")
        self._stream.seek(int(start))
        return self._stream.read(int(end - start))

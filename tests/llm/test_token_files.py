"""Tests for token files: round trips, Zstandard compatibility, random access and corruption detection."""

import io
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
import xxhash
import zstandard

from almoner.llm.token_files import (
    CorruptFileError,
    FrameReader,
    FrameWriter,
    read_manifest,
    read_token_files,
    token_file_digests,
    write_token_files,
)
from almoner.llm.tokens import BYTE_BPE, vocabulary_path
from almoner.session import temporary_settings
from tests.builders import read_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    get_reference_token_ids,
    generate_words,
)

ROWS = [
    *EDGE_CASE_ROWS,
    *((1000 - 7 * seed, " ".join(generate_words(seed, seed))) for seed in range(60)),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("token files"))
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            documents(spark, ROWS),
            output_dir,
            vocabulary_path(BYTE_BPE),
            0,
            500,
            docs_per_file=6,
        )
    return output_dir


def collect_in_file_order(df):
    rows = sorted(df.collect(), key=lambda row: row.start)
    return [
        (row.doc_id, row.start, np.frombuffer(row.token_ids, "<u4").tolist())
        for row in rows
    ]


def build_small_token_file(width=2):
    stream = io.BytesIO()
    writer = FrameWriter(stream, width)
    for doc_id in (None, 4, 9):
        writer.add(doc_id, np.arange(5) + (1 << 8 * width) - 5)
    writer.finish()
    return stream.getvalue()


def test_round_trip_returns_all_rows_sorted_by_doc_id(spark, folder):
    actual = collect_in_file_order(read_token_files(spark, folder))
    expected = [
        (row[0], [*ids, 0])
        for row, ids in zip(
            ROWS, get_reference_token_ids(BYTE_BPE, (text for _, text in ROWS))
        )
    ]
    doc_ids, starts, ids = zip(*actual)
    assert sorted(zip(doc_ids, ids), key=str) == sorted(expected, key=str)
    assert list(doc_ids) == [None, None, *sorted(doc_ids[2:])]
    assert list(starts) == list(accumulate(map(len, ids[:-1]), initial=0))


def test_standard_zstd_decoder_reads_flat_token_array(spark, folder):
    files = sorted(Path(folder, "tokens").iterdir())
    decoder = zstandard.ZstdDecompressor()
    decompressed = b"".join(
        decoder.stream_reader(file.read_bytes(), read_across_frames=True).read()
        for file in files
    )
    expected = [
        token
        for *_, ids in collect_in_file_order(read_token_files(spark, folder))
        for token in ids
    ]
    manifest = read_manifest(spark, folder).collect()
    assert np.frombuffer(decompressed, "<u2").tolist() == expected
    assert [file.name for file in files] == sorted(row.file for row in manifest)
    assert max(row.n_docs for row in manifest) == 6


@pytest.mark.parametrize(
    "wanted", [[5, 5, 993, 994, 600, 601, -(2**63), 2**63 - 1, None], []], ids=len
)
def test_reads_only_requested_documents(spark, folder, wanted):
    requested_ids_df = spark.createDataFrame(
        [(doc_id,) for doc_id in wanted], "doc_id long"
    )
    all_rows = collect_in_file_order(read_token_files(spark, folder))
    expected = [row for row in all_rows if row[0] is not None and row[0] in wanted]
    assert (
        collect_in_file_order(read_token_files(spark, folder, requested_ids_df))
        == expected
    )


def test_seek_table_follows_zstd_seekable_format():
    data = build_small_token_file(width=4)
    assert data[-9:] == struct.pack("<IBI", 4, 0x80, 0x8F92EAB1)
    assert data[-65:-57] == struct.pack("<II", 0x184D2A5E, 57)
    compressed_size, decompressed_size, checksum = struct.unpack("<III", data[-57:-45])
    decompressed = zstandard.decompress(data[:compressed_size])
    assert (decompressed_size, checksum, decompressed[-4:]) == (
        20,
        xxhash.xxh64_intdigest(decompressed) % 2**32,
        b"\xff" * 4,
    )


def test_detects_corrupt_frame_and_still_reads_other_frames():
    data = bytearray(build_small_token_file())
    data[12] ^= 1  # Flip a bit to corrupt the first frame.
    reader = FrameReader(io.BytesIO(data))
    assert [ids[-1] for ids in reader.read(1, 3)] == [65535, 65535]
    with pytest.raises(CorruptFileError, match="Frame 0"):
        reader.read(0, 1)


@pytest.mark.parametrize(
    "kept", [slice(0, -1), slice(1, None), slice(0, 0), slice(-9, None)]
)
def test_rejects_truncated_file(kept):
    with pytest.raises(CorruptFileError):
        FrameReader(io.BytesIO(build_small_token_file()[kept]))


def test_does_not_overwrite_existing_output(spark, folder):
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ROWS), folder, vocabulary_path(BYTE_BPE), 0)


def test_handles_empty_input(spark, tmp_path):
    assert (
        write_token_files(
            documents(spark, []), str(tmp_path), vocabulary_path(BYTE_BPE), 0
        ).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_token_file_digests_match_reference(spark, sample_folder):
    rows = sorted(read_rows(sample_folder, "documents"), key=lambda row: row["doc_id"])
    token_arrays = [
        np.array([*ids, 0], "<u4")
        for ids in get_reference_token_ids(BYTE_BPE, (row["text"] for row in rows))
    ]
    starts = accumulate(map(len, token_arrays), initial=0)
    expected = [
        (row["doc_id"], start, len(ids), zlib.crc32(ids))
        for row, start, ids in zip(rows, starts, token_arrays)
    ]
    assert sorted(token_file_digests(spark, sample_folder).collect()) == expected


def test_interrupted_write_can_be_retried_in_same_directory(spark, tmp_path):
    (tmp_path / "tokens").mkdir()
    (tmp_path / "tokens" / "part-of-a-stopped-attempt.zst").write_bytes(
        b"made-up remains"
    )
    text = " ".join(generate_words(0, 900_000))
    write_token_files(
        documents(spark, [(1, text)]),
        str(tmp_path),
        vocabulary_path(BYTE_BPE),
        end_id=0,
    )
    (row,) = read_token_files(spark, str(tmp_path)).collect()
    assert np.frombuffer(row.token_ids, "<u4").tolist() == [
        *get_reference_token_ids(BYTE_BPE, [text])[0],
        0,
    ]

"""Helpers for applying Python functions to documents in size-bounded Arrow record batches (blocks)."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib.resources import files
from itertools import batched, chain, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from almoner.llm.arrays import lengths_to_offsets, run_offsets

BLOCK_BYTES = 1 << 20

# Fixed per-row overhead added to the text size, so that blocks of empty texts are also bounded.
_ROW_BYTES = 256

Blocks = Iterator[pa.RecordBatch]


def read_package_text(*path: str) -> str:
    """Read a text resource bundled with this package."""
    return files(__package__).joinpath(*path).read_text(encoding="utf-8")


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to bytes, mapping nulls to empty bytes."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def to_strings(texts: pa.Array) -> list[str]:
    """Convert each text to a Python string, mapping nulls to empty strings."""
    return [raw.decode(errors="replace") for raw in to_utf8_bytes(texts)]


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Iterable, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from arrays or lists. Empty `columns`, as from `zip(*[])`, produce an empty batch."""
    columns = list(columns) or [[]] * len(schema)
    return pa.record_batch(
        [
            pa.array(values, dtype)
            for values, dtype in zip(columns, schema.types, strict=True)
        ],
        schema,
    )


def rows_to_batches(rows: Iterable[Sequence], schema: pa.Schema) -> Blocks:
    """Convert an iterable of tuples to record batches with the given schema."""
    return (
        to_record_batch(zip(*chunk, strict=True), schema)
        for chunk in batched(rows, 10_000)
    )


def map_blocks(
    df: DataFrame,
    func: Callable[[Blocks], Iterable[Iterable]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
    measured: Sequence[str] = ("text",),
) -> DataFrame:
    """Map each partition to rows of `schema`. `func` takes the blocks and yields columns for `to_record_batch`.

    A block holds up to `block_bytes` in the `measured` columns, plus one row, so texts are never split.
    `func` is not called for empty partitions.
    """
    output_schema = arrow_schema(schema)

    def map_partition(batches: Blocks) -> Blocks:
        blocks = split_into_blocks(batches, block_bytes, measured)
        if (first := next(blocks, None)) is not None:
            yield from (
                to_record_batch(columns, output_schema)
                for columns in func(chain([first], blocks))
            )

    return df.mapInArrow(map_partition, schema)


def transform_blocks(
    docs: DataFrame, func: Callable[[Blocks], Blocks], block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Filter or rewrite documents within each partition, without a shuffle or a temporary column."""
    # Use positional column names, since Spark would parse a dot in a name as struct field access.
    renamed = docs.toDF(
        *(
            name if name == "text" else f"column_{index}"
            for index, name in enumerate(docs.columns)
        )
    )
    result = renamed.mapInArrow(
        lambda batches: func(split_into_blocks(batches, block_bytes, ("text",))),
        renamed.schema,
    )
    return result.toDF(*docs.columns)


def split_into_blocks(
    batches: Iterable[pa.RecordBatch],
    block_bytes: int = BLOCK_BYTES,
    measured: Sequence[str] = ("text",),
) -> Blocks:
    """Slice batches into blocks of up to `block_bytes` in the `measured` columns, plus one row."""
    for batch in batches:
        row_sizes = _ROW_BYTES + sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy() for name in measured
        )
        for start, end in pairwise(
            run_offsets(lengths_to_offsets(row_sizes)[:-1] // block_bytes)
        ):
            yield batch.slice(start, end - start)
            # Arrow's memory pool would otherwise retain freed memory for the lifetime of the worker.
            pa.default_memory_pool().release_unused()

"""Streaming ingestion of delivered workbooks. Each distinct workbook is loaded exactly once."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from almoner.operators.totals import aggregate_funding
from almoner.session import run_concurrently
from almoner.sources.deliveries import load_contents
from almoner.sources.files import write_parquet
from almoner.sources.scratch import ScratchSpace
from almoner.sources.snapshots import SnapshotTable
from almoner.sources.workbooks import (
    DEFAULT_SHEET_LAYOUT,
    SheetLayout,
    get_accepted_rows,
    content_digest,
    get_rejected_workbooks,
    scan_workbooks,
    get_validation_results,
)
from almoner.sources.workspace import Workspace
from almoner.streaming.control import start

INBOX_ROWS = "inbox_rows"
_RECEIPTS = "inbox_receipts"

# One receipt per digest and batch range. Only the range that first saw the digest populates the last three columns.
_RECEIPT_SCHEMA = (
    "digest string, file_id bigint, deliveries bigint, first_received timestamp_ntz, "
    "status string, rows_loaded bigint, funding double"
)


def load_workbook_stream(
    deliveries: DataFrame,
    workspace: Workspace,
    layout: SheetLayout = DEFAULT_SHEET_LAYOUT,
) -> list[StreamingQuery]:
    """Append the rows of each new, valid workbook to the Parquet folder `inbox_rows`; quarantine invalid ones.

    `deliveries` comes from `watch_deliveries`. New workbooks are identified by digest before they are opened,
    so file contents are never shuffled. Each micro-batch writes to folders named after its batch ID and commits
    its receipts last, so retries are idempotent.
    """
    spark = workspace.spark
    receipts_table = workspace.table(_RECEIPTS)
    receipts_table.create(StructType.fromDDL(_RECEIPT_SCHEMA))

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= receipts_table.notes().get("batch", -1):
            return
        with ScratchSpace() as scratch:
            deduped_df = scratch.store(_deduplicate_deliveries(batch_df))
            new_df = deduped_df.join(
                receipts_table.read().select("digest"), "digest", "left_anti"
            )
            files_df = load_contents(
                new_df.repartition(spark.sparkContext.defaultParallelism)
            )
            scan_df = scratch.store(scan_workbooks(files_df, layout))
            loaded_df, _ = run_concurrently(
                spark,
                lambda: write_parquet(
                    get_accepted_rows(scan_df, layout),
                    workspace.path(INBOX_ROWS, f"batch={batch_id}"),
                ),
                lambda: workspace.quarantine(
                    f"streamed_workbooks/batch={batch_id}",
                    get_rejected_workbooks(scan_df),
                ),
            )
            results_df = (
                get_validation_results(scan_df)
                .join(aggregate_funding(loaded_df, "file_id"), "file_id", "left")
                .fillna(0)
            )
            results_df = results_df.select(
                "digest", "status", F.col("grant_count").alias("rows_loaded"), "funding"
            )
            _add_receipts(
                receipts_table,
                deduped_df.drop("file_name", "uri").join(results_df, "digest", "left"),
                batch_id,
            )

    return [start(deliveries.writeStream.foreachBatch(load_batch), workspace, "inbox")]


def read_workbook_ledger(workspace: Workspace) -> DataFrame:
    """Return one row per distinct workbook with its delivery count, first delivery time and load results."""
    return _merge_receipts(workspace.table(_RECEIPTS).read()).drop("digest")


def _deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    first_file = F.min(F.struct("file_id", "file_name", "uri"))
    return deliveries.groupBy(content_digest().alias("digest")).agg(
        *(first_file[name].alias(name) for name in ("file_id", "file_name", "uri")),
        F.count("*").alias("deliveries"),
        F.min("received_at").alias("first_received"),
    )


def _merge_receipts(receipts_df: DataFrame) -> DataFrame:
    return receipts_df.groupBy("digest").agg(
        F.min("file_id").alias("file_id"),
        F.sum("deliveries").alias("deliveries"),
        F.min("first_received").alias("first_received"),
        F.max("status").alias("status"),
        F.sum("rows_loaded").alias("rows_loaded"),
        F.sum("funding").alias("funding"),
    )


def _add_receipts(
    table: SnapshotTable, new_receipts_df: DataFrame, batch_id: int
) -> None:
    """Commit a batch's receipts with LSM-style compaction.

    Partition k holds 2 ** k batches, which keeps both the partition count and write amplification low.
    """
    partitions = table.parts()
    free_level = next(level for level in count() if str(level) not in partitions)
    merged_df = _merge_receipts(
        table.read(range(free_level)).unionByName(new_receipts_df)
    )
    higher_levels = {
        level: folder for level, folder in partitions.items() if int(level) > free_level
    }
    table.commit(
        merged_df.schema,
        higher_levels | {str(free_level): table.draft(merged_df)},
        batch=batch_id,
    )

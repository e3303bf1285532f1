"""Helpers for starting streaming queries and replaying a stored table through them."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from almoner.schema import InputError
from almoner.session import WIDE_ROW_CONF, temporary_settings
from almoner.sources.deliveries import unpack_deliveries, watch_deliveries
from almoner.sources.files import Journal, exists, make_folder, move
from almoner.sources.scratch import create_scratch_folder
from almoner.sources.workspace import Workspace

# A job takes a stream, a workspace and its lookups, and returns its running queries.
Job = Callable[..., list[StreamingQuery]]

# IDs of the batches that a replay delivers before and after restarting the job.
_REPLAY_SESSIONS = ((0, 1), (2, 3))
_ARRIVAL = "arrival"


def watch_parquet(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, using an explicit schema."""
    rate_limit = (
        {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    )
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **rate_limit)
        .parquet(folder)
    )


def start(
    writer: DataStreamWriter,
    workspace: Workspace,
    name: str,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start or resume a query. It copies the session config on start, so `settings` apply to this query only."""
    with temporary_settings(workspace.spark, {**WIDE_ROW_CONF, **(settings or {})}):
        return writer.option(
            "checkpointLocation", workspace.path("checkpoints", name)
        ).start()


def start_append_stream(
    df: DataFrame, workspace: Workspace, name: str
) -> StreamingQuery:
    """Start or resume appending a stream to a Parquet folder. Spark's file sink guarantees exactly-once writes."""
    _get_schema_journal(workspace, name).append(df.schema.jsonValue())
    return start(
        df.writeStream.format("parquet").option("path", workspace.path(name)),
        workspace,
        name,
    )


def read_appended(workspace: Workspace, name: str) -> DataFrame:
    """Read the rows that `start_append_stream` has committed so far. The result may be empty."""
    schema = StructType.fromJson(_get_schema_journal(workspace, name).read())
    return workspace.spark.read.schema(schema).parquet(workspace.path(name))


def drain(queries: Iterable[StreamingQuery]) -> None:
    """Process all available data, then stop the queries, even if one of them fails."""
    queries = list(queries)
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()


def replay_table(
    df: DataFrame, job: Job, workspace: Workspace, *lookups: object
) -> None:
    """Backfill a job from a table by streaming its rows in four batches, restarting the job halfway through."""
    spark = workspace.spark
    folder = _create_replay_folder(workspace)
    _assign_arrival_batch(df).write.partitionBy(_ARRIVAL).parquet(f"{folder}/waiting")
    _replay_batches(
        spark,
        folder,
        lambda inbox: job(watch_parquet(spark, inbox, df.schema), workspace, *lookups),
    )


def replay_files(
    deliveries: DataFrame, extension: str, job: Job, workspace: Workspace
) -> None:
    """Like `replay_table`, but unpack a table of deliveries and stream them as individual files."""
    spark = workspace.spark
    folder = _create_replay_folder(workspace)
    unpack_deliveries(
        _assign_arrival_batch(deliveries), f"{folder}/waiting", extension, _ARRIVAL
    )
    _replay_batches(
        spark,
        folder,
        lambda inbox: job(watch_deliveries(spark, inbox, extension), workspace),
    )


def _get_schema_journal(workspace: Workspace, name: str) -> Journal:
    return Journal(workspace.spark, workspace.path(name, "_schema"))


def _create_replay_folder(workspace: Workspace) -> str:
    if exists(workspace.spark, workspace.path("checkpoints")):
        raise InputError(
            f"A stream has already run in {workspace.folder}; a replay there would count its rows twice"
        )
    return create_scratch_folder(workspace.spark, "replay")


def _assign_arrival_batch(df: DataFrame) -> DataFrame:
    """Assign rows to batches round-robin, so that duplicates and adjacent rows are spread across batches."""
    return df.withColumn(
        _ARRIVAL,
        F.pmod(F.monotonically_increasing_id(), sum(map(len, _REPLAY_SESSIONS))),
    )


def _replay_batches(
    spark: SparkSession, folder: str, start_job: Callable[[str], list[StreamingQuery]]
) -> None:
    inbox = f"{folder}/inbox"
    make_folder(spark, inbox)
    for batch_ids in _REPLAY_SESSIONS:
        queries = start_job(inbox)
        try:
            for batch_id in batch_ids:
                if exists(
                    spark, staged_path := f"{folder}/waiting/{_ARRIVAL}={batch_id}"
                ):
                    move(spark, staged_path, f"{inbox}/{batch_id}")
                for query in queries:
                    query.processAllAvailable()
        finally:
            for query in queries:
                query.stop()

"""Streaming jobs that consume raw grants."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from almoner.functions.numbers import finite
from almoner.functions.rows import fingerprint
from almoner.functions.text import label
from almoner.operators.adequacy import cell_funding, score_cells
from almoner.operators.cleaning import clean_grants, drop_columns
from almoner.operators.enrichment import enrich_grants, map_country_iso3
from almoner.operators.profiles import collect_categories
from almoner.operators.tagging import (
    GoalMaps,
    assign_goals,
    explode_goals,
    goal_long,
    tag_grants,
)
from almoner.operators.totals import roll_up_totals, aggregate_funding
from almoner.queries.goals import yearly_goal_funding
from almoner.schema import AMOUNT, COUNTRY, ISO3, MACRO_REGION, POOLED, SECTOR, YEAR
from almoner.sources.scratch import materialized
from almoner.sources.workspace import Workspace
from almoner.streaming.control import start, start_append_stream

LIVE_MAIN = "live_main"
LIVE_GOAL_LONG = "live_goal_long"
GOAL_FUNDING = "goal_funding"
LIVE_INDEX = "live_adequacy"
MONTHLY_INTAKE = "monthly_intake"
UNDATED = "quarantine/undated"

# State keyed by year and goal is only a few hundred rows, regardless of input volume.
_SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "2"}

# State that grows with the number of grants is kept on disk in RocksDB, and only its changelog is checkpointed.
_LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def append_enriched_grants(
    grants: DataFrame,
    workspace: Workspace,
    goal_maps: GoalMaps,
    goal_names: DataFrame,
    country_codes: DataFrame,
) -> list[StreamingQuery]:
    """Append each grant exactly once to the Parquet folders `live_main` and `live_goal_long`."""
    tables = {
        LIVE_MAIN: enrich_grants(
            drop_columns(clean_grants(tag_grants(grants, goal_maps))), country_codes
        ),
        LIVE_GOAL_LONG: goal_long(
            clean_grants(assign_goals(grants, goal_maps)), goal_names
        ),
    }
    return [start_append_stream(df, workspace, name) for name, df in tables.items()]


def track_goal_funding(
    grants: DataFrame, workspace: Workspace, goal_maps: GoalMaps
) -> list[StreamingQuery]:
    """Maintain the `goal_funding` table: funding and grant counts by year and goal."""
    totals_df = yearly_goal_funding(
        explode_goals(clean_grants(assign_goals(grants, goal_maps)))
    )
    return [
        _start_overwrite_stream(totals_df, workspace, GOAL_FUNDING, _SMALL_STATE_CONF)
    ]


def track_monthly_intake(
    grants: DataFrame, workspace: Workspace, state_partitions: int | None = None
) -> list[StreamingQuery]:
    """Maintain the `monthly_intake` table: grant counts and funding by reporting month and macro-region.

    Duplicate rows count once however late they arrive, so every row's fingerprint is kept in the state store.
    `state_partitions` defaults to the cluster's core count and is fixed on the first run. Rows with a null
    `reported_at` are quarantined.
    """
    reported_at = F.col("reported_at")
    dated_df = grants.filter(reported_at.isNotNull()).select(
        fingerprint(grants.schema).alias("fingerprint"),
        F.trunc(reported_at.cast("date"), "month").alias("month_start"),
        label(MACRO_REGION).alias(MACRO_REGION),
        finite(AMOUNT).alias(AMOUNT),
    )
    group_keys = ("month_start", MACRO_REGION)
    totals_df = aggregate_funding(
        _deduplicate_stream(dated_df, "fingerprint"), *group_keys
    )
    totals_df = totals_df.select(*group_keys, "grant_count", "funding")
    num_partitions = state_partitions or workspace.spark.sparkContext.defaultParallelism
    undated_df = grants.filter(reported_at.isNull()).withColumn(
        "reason", F.lit("no_reported_at")
    )
    settings = _LARGE_STATE_CONF | {"spark.sql.shuffle.partitions": str(num_partitions)}
    return [
        _start_overwrite_stream(totals_df, workspace, MONTHLY_INTAKE, settings),
        start_append_stream(undated_df, workspace, UNDATED),
    ]


def track_adequacy_index(
    grants: DataFrame, workspace: Workspace, country_codes: DataFrame
) -> list[StreamingQuery]:
    """Update the `live_adequacy` table incrementally, without rereading earlier grants.

    Each micro-batch is aggregated into (year, country, sector) cells and merged into the affected year partitions,
    which are then rescored. The cells table records the last merged batch ID, so a retry is not double-counted.
    """
    cells_table = workspace.table("live_cells")
    index_table = workspace.table(LIVE_INDEX)
    prepared_df = map_country_iso3(clean_grants(grants), country_codes).select(
        POOLED, YEAR, COUNTRY, ISO3, SECTOR, AMOUNT
    )
    empty_cells_df = cell_funding(
        workspace.spark.createDataFrame([], prepared_df.schema)
    )
    cells_table.create(empty_cells_df.schema)
    index_table.create(score_cells(empty_cells_df).schema)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > cells_table.notes().get("batch", -1):
            with materialized(cell_funding(batch_df)) as new_cells_df:
                years = collect_categories(new_cells_df, YEAR)
                merged_df = roll_up_totals(
                    cells_table.read(years)
                    .unionByName(new_cells_df)
                    .groupBy(YEAR, COUNTRY, ISO3, SECTOR)
                )
                cells_table.replace_parts(
                    merged_df, YEAR, years, batch=batch_id, years=years
                )
        years = cells_table.notes()["years"]
        index_table.replace_parts(score_cells(cells_table.read(years)), YEAR, years)

    return [
        start(prepared_df.writeStream.foreachBatch(merge_batch), workspace, LIVE_INDEX)
    ]


def _deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by key. Spark shuffles before deduplicating, so drop duplicates map-side first."""

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return df.mapInArrow(deduplicate_within_batches, df.schema).dropDuplicates([key])


def _start_overwrite_stream(
    totals_df: DataFrame, workspace: Workspace, name: str, settings: dict[str, str]
) -> StreamingQuery:
    """Overwrite a small table with the complete output of a streaming aggregation after each micro-batch."""
    table = workspace.table(name)
    table.create(totals_df.schema)
    writer = totals_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: table.replace(batch_df)
    )
    return start(writer, workspace, name, settings)

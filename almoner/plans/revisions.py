"""Apply a revision log to the stored grants and the stored adequacy index."""

from collections.abc import Iterable
from datetime import datetime
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions import as_column
from almoner.functions.money import exact_part, huge_part
from almoner.operators.adequacy import (
    filter_eligible_grants,
    country_if_coded,
    score_cells,
)
from almoner.operators.cleaning import clean_grants
from almoner.operators.enrichment import map_country_iso3
from almoner.operators.profiles import collect_categories
from almoner.operators.revisions import (
    DELETE,
    grant_versions,
    grants_as_of,
    invalid_revisions,
    later_revisions,
    replacement_rows,
    superseded_rows,
    untouched_rows,
    winning_revisions,
)
from almoner.schema import AMOUNT, COUNTRY, ISO3, POOLED, SECTOR, YEAR
from almoner.session import run_concurrently
from almoner.sources.scratch import ScratchSpace, materialized
from almoner.sources.workspace import Workspace

HISTORY = "grant_history"
INDEX_BY_YEAR = "adequacy_by_year"
_UNREVISED_CELLS = "unrevised_cells"


class GrantStore:
    """Raw grants table, range-partitioned by `row_id`, with atomic updates.

    A revision log is joined only to the partitions it affects, and only those are rewritten (copy-on-write),
    so reads remain a plain scan. Revised rows keep their revision timestamp and deletes are kept as
    tombstones, so an older revision that arrives late is ignored.

    Frequent small logs would rewrite the same partitions repeatedly. Their rows can instead accumulate in an
    overlay partition (merge-on-read), where they immediately override base rows with the same ids.
    """

    _NULL_IDS = -1
    _OVERLAY = -2

    def __init__(self, workspace: Workspace):
        self._table = workspace.table("grants")

    def exists(self) -> bool:
        """Return whether grants have been loaded."""
        return self._table.version() > 0

    def load(self, grants: DataFrame, rows_per_part: int = 2_000_000) -> None:
        """Overwrite the table with the given grants."""
        # Use quantiles rather than min and max so that a single outlier id cannot widen every range.
        id_count, id_bounds = grants.agg(
            F.count("row_id"), F.approx_percentile("row_id", [0.01, 0.99], 1000)
        ).first()
        num_parts = max(1, ceil(id_count / rows_per_part))
        width = (
            min((id_bounds[1] - id_bounds[0]) * 11 // (10 * num_parts) + 1, 2**62)
            if id_count
            else rows_per_part
        )
        partition_spec = {"width": width, "cycle": 64 * num_parts}
        revision_columns = {
            "revision_id": "bigint",
            "change_type": "string",
            "revised_at": "timestamp_ntz",
        }
        initial_rows = grants.withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in revision_columns.items()}
        )
        self._table.replace_parts(
            initial_rows,
            self._part(**partition_spec),
            **partition_spec,
            loaded=id_count,
        )

    def read(self) -> DataFrame:
        """Return the current grants with their `revision_id`, which is null for grants never revised."""
        return (
            self._rows()
            .filter(~F.col("change_type").eqNullSafe(DELETE))
            .drop("change_type", "revised_at")
        )

    def revise(self, revisions: DataFrame, overlay_share: float = 0.0) -> None:
        """Apply the valid revisions in a log. Idempotent: reapplying a revision changes and writes nothing.

        Revised rows stay in the overlay until their count exceeds `overlay_share` of the loaded grants.
        """
        metadata = self._table.notes()
        partition_key = self._part(metadata["width"], metadata["cycle"]).alias("part")
        with ScratchSpace() as scratch:
            latest_revisions = scratch.store(winning_revisions(revisions))
            existing_rows = self._rows(
                collect_categories(latest_revisions.select(partition_key), "part")
            )
            latest_revisions = scratch.store(
                later_revisions(latest_revisions, existing_rows)
            )
            if latest_revisions.isEmpty():
                return
            overlay = _upsert_rows(self._table.read([self._OVERLAY]), latest_revisions)
            if (overlay_count := overlay.count()) <= overlay_share * metadata.get(
                "loaded", 0
            ):
                self._table.replace_parts(
                    overlay,
                    F.lit(self._OVERLAY),
                    [self._OVERLAY],
                    **metadata | {"overlaid": overlay_count},
                )
            else:
                changed_parts = collect_categories(
                    overlay.select(partition_key), "part"
                )
                merged = _upsert_rows(
                    self._table.read(changed_parts), overlay, overlay_count
                )
                self._table.replace_parts(
                    merged,
                    partition_key,
                    [*changed_parts, self._OVERLAY],
                    **metadata | {"overlaid": 0},
                )

    def _rows(self, parts: Iterable[object] | None = None) -> DataFrame:
        """Read the given partitions (all by default) and upsert the overlay rows into the result."""
        version = self._table.version()
        if not (overlay_count := self._table.notes(version).get("overlaid")):
            return self._table.read(parts, version)
        base_parts = set(
            map(str, self._table.parts(version) if parts is None else parts)
        ) - {str(self._OVERLAY)}
        return _upsert_rows(
            self._table.read(base_parts, version),
            self._table.read([self._OVERLAY], version),
            overlay_count,
        )

    def _part(self, width: int, cycle: int) -> Column:
        """Return the partition key for `row_id`. Id ranges wrap around, so they map to at most `cycle` partitions."""
        id_range = F.call_function("div", F.col("row_id"), F.lit(width))
        return F.coalesce(F.pmod(id_range, cycle), F.lit(self._NULL_IDS))


def merge_revisions(workspace: Workspace, revisions: DataFrame) -> DataFrame:
    """Merge a revision log into the stored grants, quarantine invalid revisions, and return the updated grants."""
    store = GrantStore(workspace)
    run_concurrently(
        workspace.spark,
        lambda: workspace.quarantine("revisions", invalid_revisions(revisions)),
        lambda: store.revise(revisions),
    )
    return store.read()


def write_history(
    workspace: Workspace, raw: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Write every version of every grant, quarantine invalid revisions, and return the history table."""
    history, _ = run_concurrently(
        workspace.spark,
        lambda: workspace.store(HISTORY, grant_versions(raw, revisions)),
        lambda: workspace.quarantine("revisions", invalid_revisions(revisions)),
    )
    return history


def read_grants_as_of(workspace: Workspace, time: datetime | str) -> DataFrame:
    """Return the grants as of `time`, inclusive. The filter is pushed down to the history table scan."""
    return grants_as_of(workspace.table(HISTORY).read(), time)


def write_index_by_year(
    workspace: Workspace, raw: DataFrame, country_codes: DataFrame
) -> None:
    """Write the raw grants' index and its exact cell totals, partitioned by year for incremental refresh."""
    cells_table = workspace.table(_UNREVISED_CELLS)
    grants = map_country_iso3(clean_grants(raw), country_codes).withColumn(
        "sign", F.lit(1)
    )
    cells_table.replace_parts(_aggregate_signed_cells(grants), YEAR)
    workspace.table(INDEX_BY_YEAR).replace_parts(
        _score_signed_cells(cells_table.read(), refreshed=False), YEAR
    )


def refresh_revised_years(
    workspace: Workspace, raw: DataFrame, revisions: DataFrame, country_codes: DataFrame
) -> DataFrame:
    """Rescore the index years affected by the revisions, flag them as `refreshed`, and return the full index.

    A year is affected if a grant is removed from it, added to it or updated within it. Only those grants are
    cleaned: superseded rows are subtracted from the stored cell totals and replacement rows are added. The stored
    totals always reflect the raw grants, so `revisions` must be the full log, and the refresh is idempotent.
    """
    with materialized(winning_revisions(revisions)) as latest_revisions:
        min_id, max_id = latest_revisions.agg(F.min("row_id"), F.max("row_id")).first()
        retractions = superseded_rows(
            raw.filter(F.col("row_id").between(min_id, max_id)), latest_revisions
        ).withColumn("sign", F.lit(-1))
        deltas = retractions.unionByName(
            replacement_rows(latest_revisions).withColumn("sign", F.lit(1)),
            allowMissingColumns=True,
        )
        prepared = map_country_iso3(clean_grants(deltas), country_codes)
        with materialized(
            prepared.select(POOLED, YEAR, COUNTRY, ISO3, SECTOR, AMOUNT, "sign")
        ) as changes:
            affected_years = collect_categories(changes, YEAR)
            cells = (
                workspace.table(_UNREVISED_CELLS)
                .read(affected_years)
                .unionByName(_aggregate_signed_cells(changes))
            )
            index_table = workspace.table(INDEX_BY_YEAR)
            index_table.replace_parts(
                _score_signed_cells(cells, refreshed=True), YEAR, affected_years
            )
    return index_table.read()


def _upsert_rows(
    existing: DataFrame, updates: DataFrame, update_count: int | None = None
) -> DataFrame:
    """Upsert `updates` into `existing` by `row_id`. `update_count` is the row count of `updates`, if known."""
    unchanged = untouched_rows(existing, updates, update_count)
    return unchanged.unionByName(updates, allowMissingColumns=True).select(
        *map(as_column, existing.columns)
    )


def _aggregate_signed_cells(grants: DataFrame) -> DataFrame:
    """Sum signed amounts per cell as decimals, grouping huge amounts separately, so grants can be retracted exactly."""
    grouped = filter_eligible_grants(grants).groupBy(
        YEAR, country_if_coded(), ISO3, SECTOR, huge_part(AMOUNT).alias("huge")
    )
    return grouped.agg(
        F.sum(exact_part(F.col(AMOUNT) * F.col("sign"))).alias("exact"),
        F.sum("sign").alias("count"),
    )


def _score_signed_cells(signed_cells: DataFrame, refreshed: bool) -> DataFrame:
    cell_keys = (YEAR, COUNTRY, ISO3, SECTOR)
    count = F.col("count")
    net_totals = signed_cells.groupBy(*cell_keys, "huge").agg(
        F.sum("exact").alias("exact"), F.sum(count).alias("count")
    )
    funding = F.sum("exact").cast("double") + F.sum(F.col("huge") * count)
    cells = (
        net_totals.filter(count > 0)
        .groupBy(*cell_keys)
        .agg(funding.alias("funding"), F.sum(count).alias("grant_count"))
    )
    return score_cells(cells).withColumn("refreshed", F.lit(refreshed))

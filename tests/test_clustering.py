"""Tests for data skipping when filtering a clustered table. All names are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from almoner.operators.cleaning import filter_grants
from almoner.plans.stages import FILTER_CLUSTERING
from almoner.schema import DONOR, MACRO_REGION, SECTOR, YEAR
from almoner.session import temporary_settings
from almoner.sources.workspace import Workspace

ROW_COUNT = 120_000
LAYOUT = FILTER_CLUSTERING._replace(group_rows=1000)


def grants(spark):
    """Generate unsorted, skewed grants: one donor/sector/year has a third of the rows, other donors about five each."""
    row_id = F.col("id")

    def skewed_bucket(num_buckets, salt):
        return F.when(row_id % 3 == 0, 0).otherwise(
            F.pmod(F.xxhash64(row_id, F.lit(salt)), num_buckets)
        )

    return spark.range(0, ROW_COUNT, 1, 8).withColumns(
        {
            YEAR: (2020 + skewed_bucket(4, 0)).cast("int"),
            SECTOR: F.format_string("sector %d", skewed_bucket(20, 1)),
            MACRO_REGION: F.nullif(
                F.format_string("region %d", skewed_bucket(5, 2)), F.lit("region 4")
            ),
            DONOR: F.format_string("donor %d", skewed_bucket(16_000, 3)),
        }
    )


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    workspace = Workspace(spark, str(tmp_path_factory.mktemp("clustered")))
    with temporary_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200000"}
    ):
        return workspace.store("grants", grants(spark), LAYOUT)


def collect_with_scan_count(df):
    """Return the sorted ID rows of a filtered DataFrame and the number of rows its scan decoded."""
    rows = sorted(df.select("id").collect())
    df.collect()
    return (
        rows,
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .longMetric("numOutputRows")
        .value(),
    )


@pytest.mark.parametrize(
    ("filters", "share"),
    [
        ({"years": [2021]}, 0.18),
        ({"sectors": ["sector 7"]}, 0.1),
        ({"donors": ["donor 5555"]}, 0.12),
        (
            {
                "years": [2021, 2022],
                "regions": ["region 1"],
                "sectors": ["sector 3", "sector 12"],
            },
            0.1,
        ),
    ],
)
def test_filter_skips_most_row_groups_without_losing_rows(
    spark, stored, filters, share
):
    rows, scan_count = collect_with_scan_count(filter_grants(stored, **filters))
    assert rows and rows == sorted(
        filter_grants(grants(spark), **filters).select("id").collect()
    )
    assert scan_count <= share * ROW_COUNT


def test_bloom_filters_reduce_rows_scanned_for_donor_filter(spark, stored):
    with temporary_settings(spark, {"parquet.filter.bloom.enabled": "false"}):
        _, scan_count_without_bloom = collect_with_scan_count(
            filter_grants(stored, donors="donor 5555")
        )
    assert (
        scan_count_without_bloom
        > 3 * collect_with_scan_count(filter_grants(stored, donors="donor 5555"))[1]
    )


def test_skewed_sector_is_written_by_multiple_tasks(stored):
    hot_key_files = (
        stored.filter(F.col("id") % 3 == 0)
        .select("_metadata.file_path")
        .distinct()
        .collect()
    )
    assert len(hot_key_files) > 1
    for (path,) in hot_key_files:
        metadata = pq.read_metadata(Path(path.removeprefix("file:")))
        assert (
            max(metadata.row_group(i).num_rows for i in range(metadata.num_row_groups))
            == LAYOUT.group_rows
        )

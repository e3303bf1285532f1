"""Test sketch-based estimates against exact results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from almoner.queries import estimates
from almoner.schema import AMOUNT, CHANNEL, DONOR, ISO3, SECTOR, YEAR
from tests.comparing import assert_tables_equal, expected


@pytest.mark.parametrize("tables", ["sample_folder", "odd_folder"])
def test_reach_is_exact_for_small_groups(request, spark, tables):
    folder = request.getfixturevalue(tables)
    grants = expected(
        folder, "coded_grants", f"{ISO3}, {YEAR}::VARCHAR AS period, {DONOR}, {CHANNEL}"
    ).to_pandas()
    grants = grants.dropna(subset=[ISO3, "period"])
    groups = pd.concat([grants, grants.assign(period="all")]).groupby([ISO3, "period"])
    expected_rows = [
        (*key, len(group), group[DONOR].nunique(), group[CHANNEL].nunique())
        for key, group in groups
    ]
    assert (
        sorted(map(tuple, estimates.approx_reach(spark, folder).collect()))
        == expected_rows
    )


def test_large_group_sketches_are_accurate_bounded_in_size_and_ignore_duplicates(spark):
    row_id = F.col("id")
    grants = spark.range(0, 200_000, 1, 3).select(
        F.lit("ARD").alias(ISO3),
        (2020 + row_id % 2).alias(YEAR),
        (row_id % 50_001).cast("string").alias(DONOR),
        F.lit(None).cast("string").alias(CHANNEL),
    )
    base_sketches, duplicated_sketches = (
        estimates.reach_sketches(df)
        for df in (grants, grants.union(grants).repartition(7))
    )
    assert base_sketches.agg(F.max(F.length("donors"))).first()[0] < 70_000
    for row in estimates.estimate_reach(base_sketches).collect():
        assert (row.donor_estimate, row.channel_estimate) == (
            pytest.approx(50_001, rel=0.04),
            0,
        )
    assert_tables_equal(
        *(
            estimates.estimate_reach(sketches).drop("grant_count")
            for sketches in (base_sketches, duplicated_sketches)
        )
    )


@pytest.mark.parametrize("tables", ["sample_folder", "odd_folder"])
def test_grant_size_quantiles_are_within_rank_error_bound(request, spark, tables):
    folder = request.getfixturevalue(tables)
    grants = expected(
        folder, "cleaned_grants", f"{YEAR}, {SECTOR}, {AMOUNT}"
    ).to_pandas()
    groups = grants.dropna().groupby([YEAR, SECTOR])
    actual = estimates.approx_grant_size_quantiles(spark, folder).collect()
    assert len(actual) == groups.ngroups
    for year, sector, count, *quantiles in actual:
        amounts = np.sort(groups.get_group((year, sector))[AMOUNT])
        assert count == len(amounts)
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert (
                np.abs(
                    np.flatnonzero(amounts == amount) + 1 - probability * count
                ).min()
                <= 0.001 * count + 1
            )


def test_finds_frequent_channels_in_high_cardinality_data(spark):
    row_id = F.col("id")
    channel = (
        F.when(row_id % 200 == 0, "just enough, spread thinly")
        .when(row_id < 1000, "just too few")
        .when(row_id > 140_000, "hot")
        .otherwise(row_id.cast("string"))
    )
    actual = estimates.find_frequent_channels(
        spark.range(0, 200_000, 1, 11).select(channel.alias(CHANNEL))
    ).collect()
    assert sorted(map(tuple, actual)) == [
        ("hot", 59_700, 200_000),
        ("just enough, spread thinly", 1000, 200_000),
    ]

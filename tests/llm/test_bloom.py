"""Tests for the Bloom filter's JVM and NumPy probes."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from almoner.llm.bloom import BloomFilter


@pytest.mark.parametrize(
    ("members", "max_bytes", "most_others"),
    [(0, 9999, 0), (1000, 9999, 300), (1000, 64, 19_000)],
)
def test_probes_agree_with_no_false_negatives_and_bounded_false_positives(
    spark, members, max_bytes, most_others
):
    keys_df = spark.range(20_000).withColumn("key", F.xxhash64("id"))
    bloom = BloomFilter(
        keys_df.filter(F.col("id") < members).select("key"), max_bytes=max_bytes
    )
    matched_ids = sorted(
        row.id for row in keys_df.filter(bloom.passes(spark, F.col("key"))).collect()
    )
    assert (
        matched_ids
        == bloom.passing(keys_df.toArrow()["key"].to_numpy().view(np.uint64)).tolist()
    )
    assert (
        matched_ids[:members] == list(range(members))
        and len(matched_ids) <= members + most_others
    )

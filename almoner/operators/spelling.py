"""Exact edit-distance matching that uses blocking keys instead of comparing all pairs.

An edit inserts, deletes or substitutes one code point.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def find_single_edit_links(df: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """Return edges (`a`, `b`) between IDs, with the same connected components as the single-edit graph.

    Each string gets a blocking key for every split into a prefix, at most one code point, and a suffix. Two
    strings share a key if and only if they are one edit apart, so each is linked only to the minimum ID for
    that key. A key has at most one string per code point, regardless of data skew.
    """
    text = F.col(text_col)
    length = F.length(text_col)
    split_index = F.col("cut")
    prefix_length = (split_index / 2).cast("int")
    deleted_length = split_index % 2
    remainder = F.overlay(text, F.lit(""), prefix_length + 1, deleted_length)
    keyed_df = df.select(
        "*", F.explode(F.sequence(F.lit(0), 2 * length)).alias("cut")
    ).select(
        F.col(id_col).alias("a"),
        prefix_length.alias("head_length"),
        F.unhex(F.md5(remainder)).alias("remainder"),
    )
    min_id = F.min("a").over(Window.partitionBy("remainder", "head_length"))
    return keyed_df.select("a", min_id.alias("b")).filter(F.col("a") != F.col("b"))


def fuzzy_join(
    df: DataFrame,
    text_col: str,
    reference_df: DataFrame,
    candidate_col: str,
    max_distance: int,
) -> DataFrame:
    """Join `df` to the rows of `reference_df` within `max_distance` edits, adding the Levenshtein `distance`.

    Each candidate is split into `max_distance + 1` segments, so any match contains at least one segment
    unchanged, shifted by at most `max_distance`. Only pairs that share such a segment are compared.
    """
    num_segments = max_distance + 1
    segment_indices = F.sequence(F.lit(0), F.lit(max_distance))
    shifts = F.sequence(F.lit(-max_distance), F.lit(max_distance))

    def extract_segment(column: str, shift: Column) -> Column:
        start, end = (
            (F.col("_length") * (F.col("_number") + offset) / num_segments).cast("int")
            for offset in (0, 1)
        )
        return F.when(
            start + shift >= 0, F.col(column).substr(start + shift + 1, end - start)
        )

    index_df = (
        reference_df.withColumn("_length", F.length(candidate_col))
        .withColumn("_number", F.explode(segment_indices))
        .withColumn("_segment", extract_segment(candidate_col, F.lit(0)))
    )
    probe_df = (
        df.withColumn(
            "_length",
            F.explode(F.transform(shifts, lambda shift: F.length(text_col) + shift)),
        )
        .withColumn("_number", F.explode(segment_indices))
        .withColumn(
            "_segment",
            F.explode(
                F.array_distinct(
                    F.transform(shifts, lambda shift: extract_segment(text_col, shift))
                )
            ),
        )
    )
    return (
        probe_df.join(index_df, ["_length", "_number", "_segment"])
        .select(
            *df.columns,
            *reference_df.columns,
            F.levenshtein(text_col, candidate_col, max_distance).alias("distance")
        )
        .filter(F.col("distance") >= 0)
        .distinct()
    )

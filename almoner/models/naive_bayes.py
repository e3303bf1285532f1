"""Multinomial naive Bayes for any number of labels. The model is a DataFrame with one sparse row per label."""

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.sources.scratch import ScratchSpace

_LABELS_PER_PASS = 256


def train_naive_bayes(
    examples: DataFrame, num_features: int, smoothing: float = 0.1
) -> DataFrame:
    """Train a model on `label` and distinct `tokens`, which are hashed into `num_features` buckets.

    A label's score is its log `prior`, plus `per_token` for each token, plus the `gains` of matching `known` features.
    """
    counts = (
        examples.select("label", F.explode(_hash_tokens(num_features)).alias("feature"))
        .groupBy("label", "feature")
        .count()
    )
    feature_gains = F.collect_list(
        F.struct("feature", F.log1p(F.col("count") / smoothing).alias("gain"))
    )
    label_stats = counts.groupBy("label").agg(
        F.sum("count").alias("tokens"),
        feature_gains["feature"].alias("known"),
        feature_gains["gain"].alias("gains"),
    )
    per_token = log(smoothing) - F.log(
        F.coalesce("tokens", F.lit(0)) + smoothing * num_features
    )
    priors = examples.groupBy("label").agg(F.log(F.count("*")).alias("prior"))
    return priors.join(label_stats, "label", "left").select(
        "label", "prior", per_token.alias("per_token"), "known", "gains"
    )


def classify(model: DataFrame, df: DataFrame, num_features: int) -> DataFrame:
    """Replace `tokens` with the most likely `label`, or null if the model is empty.

    Labels are hash-partitioned into blocks of bounded size. Each pass sends one block to the executors
    and updates each row's best label so far, so `df` is never shuffled.
    """
    num_passes = ceil(model.count() / _LABELS_PER_PASS)
    initial_columns = {
        "label": F.lit(None).cast(model.schema["label"].dataType),
        "score": F.lit(-np.inf),
    }
    scored = df.withColumns({"tokens": _hash_tokens(num_features), **initial_columns})
    checkpoint = None
    with ScratchSpace() as scratch:
        for pass_index in range(num_passes):
            if pass_index:
                scored = checkpoint = scratch.store(scored, replacing=checkpoint)
            model_block = (
                model.filter(F.pmod(F.xxhash64("label"), num_passes) == pass_index)
                .toArrow()
                .sort_by("label")
            )
            if len(model_block):
                scored = _update_best_label(scored, model_block, num_features)
        if checkpoint:
            scratch.keep(checkpoint)
    return scored.drop("tokens", "score")


def _hash_tokens(num_features: int) -> Column:
    return F.array_distinct(
        F.transform(
            "tokens", lambda token: F.pmod(F.xxhash64(token), num_features).cast("int")
        )
    )


def _update_best_label(
    df: DataFrame, model_block: pa.Table, num_features: int
) -> DataFrame:
    labels = model_block["label"].combine_chunks()
    priors = model_block["prior"].to_numpy()
    per_token = model_block["per_token"].to_numpy()
    gains = np.zeros((len(model_block), num_features), np.float32)
    for label_index, label_row in enumerate(
        model_block.select(["known", "gains"]).to_batches(1)
    ):
        gains[label_index, label_row["known"].flatten().to_numpy()] = label_row[
            "gains"
        ].flatten()

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, lengths = (
                batch["tokens"].flatten().to_numpy(),
                batch["tokens"].value_lengths().to_numpy(),
            )
            row_indices = np.repeat(np.arange(len(batch)), lengths)
            total_gains = np.column_stack(
                [
                    np.bincount(row_indices, label_gains[tokens], len(batch))
                    for label_gains in gains
                ]
            )
            scores = priors + lengths[:, None] * per_token + total_gains
            best_scores = scores.max(axis=1)
            previous_scores = batch["score"].to_numpy()
            candidate_labels = pa.concat_arrays([labels, batch["label"]])
            best_indices = np.where(
                best_scores > previous_scores,
                scores.argmax(axis=1),
                len(labels) + np.arange(len(batch)),
            )
            updated_columns = {
                "label": candidate_labels.take(best_indices),
                "score": np.maximum(best_scores, previous_scores),
            }
            yield pa.record_batch(
                {
                    name: updated_columns.get(name, batch[name])
                    for name in batch.column_names
                }
            )

    return df.mapInArrow(score_batches, df.schema)

"""Shared classifier utilities: hashed token features, a train/test split by year, and model training and saving."""

from collections.abc import Iterable

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions import ColumnOrName
from almoner.functions.text import words
from almoner.schema import YEAR
from almoner.sources.files import replace_folder
from almoner.sources.workspace import Workspace

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"


def split_by_year(is_labelled: Column, test_year: int) -> Column:
    """Assign labelled rows to 'test' from `test_year` on and 'train' for earlier or null years; the rest are 'unlabelled'."""
    return (
        F.when(~is_labelled, UNLABELLED)
        .when(F.col(YEAR) >= test_year, TEST)
        .otherwise(TRAIN)
        .alias("split")
    )


def text_tokens() -> Column:
    """Return the distinct words in a grant's full title and description."""
    return F.array_distinct(words("project_title", "project_description"))


def value_tokens(columns: Iterable[str] = (), **derived: Column) -> Column:
    """Build a `#name=value` token for each column. Null values also produce a token."""
    values = {name: F.col(name) for name in columns} | derived
    return F.array(
        *(
            F.concat_ws("=", F.lit(f"#{name}"), value.cast("string"))
            for name, value in values.items()
        )
    )


def prefix_tokens(prefix: Column, values: ColumnOrName) -> Column:
    """Build a `prefix:value` token for each array element."""
    return F.transform(
        values, lambda value: F.concat_ws(":", prefix, value.cast("string"))
    )


def fit_predict_probabilities(
    estimator: Estimator,
    train_df: DataFrame,
    scoring_df: DataFrame,
    workspace: Workspace,
    name: str,
    num_features: int,
) -> DataFrame:
    """Fit and save a model that predicts `label` from `tokens`, then score `scoring_df` with the saved model.

    Class probabilities are added as `chances`. Feature hashing bounds the model size regardless of the vocabulary.
    If `train_df` is empty, no model is fitted and `chances` is null.
    """
    if train_df.isEmpty():
        return scoring_df.withColumn("chances", F.lit(None).cast("array<double>")).drop(
            "tokens"
        )
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features, binary=True
    )
    model = Pipeline(stages=[hasher, estimator]).fit(train_df)
    path = workspace.path("models", name)
    replace_folder(workspace.spark, path, model.save)
    scored = PipelineModel.load(path).transform(scoring_df)
    return scored.select(
        *scoring_df.columns, vector_to_array(F.col("probability")).alias("chances")
    ).drop("tokens")


def evaluate_binary_classifier(
    predictions: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row of metrics for a boolean label: test case count, positive count, Brier score and ROC AUC."""
    cases = predictions.select(
        F.col(label_col).cast("double").alias("label"),
        F.col(probability_col).alias("rawPrediction"),
    )
    roc_auc = F.lit(BinaryClassificationEvaluator().evaluate(cases))
    return cases.agg(
        F.count("*").alias("test_cases"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.avg(F.pow(F.col("rawPrediction") - F.col("label"), 2)).alias("brier_score"),
        F.when(F.min("label") < F.max("label"), roc_auc).alias("area_under_roc"),
    )

"""Classifiers that predict missing grant labels and the risk that commitments are not fully disbursed."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.goals import format_goals
from almoner.functions.numbers import safe_divide, whole_part
from almoner.models import TEST_YEAR
from almoner.models.classifier import (
    TEST,
    TRAIN,
    fit_predict_probabilities,
    prefix_tokens,
    evaluate_binary_classifier,
    split_by_year,
    text_tokens,
    value_tokens,
)
from almoner.models.naive_bayes import classify, train_naive_bayes
from almoner.operators.cleaning import clean_grants, coerce_numeric, drop_null_rows
from almoner.operators.ordering import log_bucket
from almoner.operators.tagging import (
    GoalMaps,
    assign_goals,
    explode_goals,
    infer_goals,
    parse_goals,
)
from almoner.schema import (
    AMOUNT,
    CODE_LEVELS,
    COMMITMENT,
    DONOR,
    GOAL,
    GOAL_NUMBERS,
    GOALS,
    MACRO_REGION,
    MARKERS,
    SECTOR,
    SUBSECTOR,
    YEAR,
)
from almoner.sources.lookups import read_lookup
from almoner.sources.scratch import materialize
from almoner.sources.workspace import Workspace


def predict_goals(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    test_year: int = TEST_YEAR,
) -> DataFrame:
    """Train on grants with declared goals and predict goals for the rest."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    goal_maps = {
        level: read_lookup(spark, folder, f"{level}_goals") for level in CODE_LEVELS
    }
    grants = clean_grants(raw)
    workspace = Workspace.for_job(spark, "predict_goals", output)
    return goal_predictions(grants, goal_maps, workspace, test_year)


def goal_predictions(
    grants: DataFrame,
    goal_maps: GoalMaps,
    workspace: Workspace,
    test_year: int = TEST_YEAR,
    num_features: int = 2**13,
) -> DataFrame:
    """Predict at least one goal for each test grant and each grant with no declared goals.

    Features are the text, the sector codes and the goals inferred from the curated mappings. Every goal with at
    least half the top probability is predicted. The report gives F1 scores for both the model and the mappings.
    """
    declared = F.col("declared_goals")
    inferred = F.col("inferred_goals")
    code_tokens = value_tokens([SECTOR, SUBSECTOR], subsector=whole_part("subsector"))
    tokens = F.concat(
        text_tokens(), code_tokens, prefix_tokens(F.lit("mapped"), inferred)
    )
    examples = materialize(
        infer_goals(parse_goals(grants), goal_maps).select(
            "row_id",
            split_by_year(F.size(declared) > 0, test_year),
            declared,
            inferred,
            tokens.alias("tokens"),
        )
    )
    train_df, scoring_df = _split_train_and_scoring(examples)
    train_df = explode_goals(train_df, "declared_goals").withColumn(
        "label", F.col(GOAL) - GOAL_NUMBERS.start
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=0.001, standardization=False, maxIter=20
    )
    scored = fit_predict_probabilities(
        estimator, train_df, scoring_df, workspace, "goals", num_features
    )

    def select_likely_goal(probability: Column, label: Column) -> Column:
        return F.when(
            probability * 2 >= F.array_max("chances"), label + GOAL_NUMBERS.start
        )

    fallback_goals = F.when(F.size(inferred) > 0, inferred).otherwise(
        F.lit([GOAL_NUMBERS.start])
    )
    predicted = F.coalesce(
        F.array_compact(F.transform("chances", select_likely_goal)), fallback_goals
    )
    predictions = workspace.store(
        "predicted_goals",
        scored.withColumn("predicted_goals", predicted).drop("chances"),
    )

    def f1_score(goals_col: str) -> Column:
        return safe_divide(
            2 * F.sum(F.size(F.array_intersect(declared, goals_col))),
            F.sum(F.size(declared) + F.size(goals_col)),
        )

    metrics = (
        f1_score("predicted_goals").alias("model_f1"),
        f1_score("inferred_goals").alias("map_f1"),
    )
    workspace.report(
        "goal_model",
        _filter_test_rows(predictions).agg(F.count("*").alias("test_rows"), *metrics),
    )
    return predictions.select(
        "row_id",
        "split",
        F.when(F.size(declared) > 0, format_goals(declared)).alias("declared_goals"),
        format_goals("predicted_goals").alias("predicted_goals"),
    )


def predict_sector(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    test_year: int = TEST_YEAR,
) -> DataFrame:
    """Predict missing grant sectors from the title and description."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    grants = clean_grants(raw)
    workspace = Workspace.for_job(spark, "predict_sector", output)
    return predict_sectors(grants, workspace, test_year)


def predict_sectors(
    grants: DataFrame,
    workspace: Workspace,
    test_year: int = TEST_YEAR,
    num_features: int = 2**14,
) -> DataFrame:
    """Predict the sector of test grants and grants with a null sector, using naive Bayes on text features only."""
    split = split_by_year(F.col(SECTOR).isNotNull(), test_year)
    train_df, scoring_df = _split_train_and_scoring(
        materialize(
            grants.select("row_id", split, SECTOR, text_tokens().alias("tokens"))
        )
    )
    model = workspace.store(
        "sector_model",
        train_naive_bayes(train_df.withColumnRenamed(SECTOR, "label"), num_features),
    )
    classified = classify(model, scoring_df, num_features).withColumnRenamed(
        "label", "predicted_sector"
    )
    predictions = workspace.store("predicted_sectors", classified)
    errors = F.count_if(~F.equal_null(SECTOR, "predicted_sector"))
    metrics = (
        F.count("*").alias("test_rows"),
        errors.alias("errors"),
        safe_divide(errors, F.count("*")).alias("error_rate"),
    )
    workspace.report("sector_model", _filter_test_rows(predictions).agg(*metrics))
    return predictions


def predict_markers(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    test_year: int = TEST_YEAR,
) -> DataFrame:
    """Estimate the probability that unscreened grants target each of the seven marker themes."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    goal_maps = {
        level: read_lookup(spark, folder, f"{level}_goals") for level in CODE_LEVELS
    }
    grants = assign_goals(clean_grants(raw), goal_maps)
    workspace = Workspace.for_job(spark, "predict_markers", output)
    return marker_predictions(grants, workspace, test_year)


def marker_predictions(
    grants: DataFrame,
    workspace: Workspace,
    test_year: int = TEST_YEAR,
    num_features: int = 2**15,
) -> DataFrame:
    """Predict the probability that the theme is targeted, for each test or unscreened grant-marker pair.

    A single model covers all seven markers, with per-marker weights for the grant's goals, sector and donor.
    """
    value = F.col("value")
    is_targeted = F.when(value.isin(0, 1, 2), value > 0)
    tokens = F.concat(
        value_tokens([SECTOR, SUBSECTOR, DONOR], any=F.lit("")),
        prefix_tokens(F.lit("goal"), GOALS),
    )
    featurized = materialize(
        coerce_numeric(grants, MARKERS).select(
            "row_id", YEAR, *MARKERS, tokens.alias("tokens")
        )
    )
    examples = featurized.unpivot(
        ["row_id", YEAR, "tokens"], list(MARKERS), "marker", "value"
    ).select(
        "row_id",
        "marker",
        split_by_year(is_targeted.isNotNull(), test_year),
        is_targeted.alias("targeted"),
        prefix_tokens(F.col("marker"), "tokens").alias("tokens"),
    )
    return _predict_outcome(
        examples, "targeted", "probability", workspace, "markers", num_features
    )


def under_delivery_risk(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    test_year: int = TEST_YEAR,
) -> DataFrame:
    """Predict which grants will disburse less than the committed amount."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    grants = clean_grants(raw)
    workspace = Workspace.for_job(spark, "under_delivery_risk", output)
    return predict_delivery_risks(grants, workspace, test_year)


def predict_delivery_risks(
    grants: DataFrame,
    workspace: Workspace,
    test_year: int = TEST_YEAR,
    num_features: int = 2**15,
) -> DataFrame:
    """Predict the probability that disbursement falls short of commitment, for each test grant with both amounts."""
    party_cols = (DONOR, "donor_country", MACRO_REGION, "channel_code")
    term_cols = (SECTOR, "instrument", "support_kind", "duration_years")
    examples = drop_null_rows(grants, [YEAR, COMMITMENT, AMOUNT]).select(
        "row_id",
        DONOR,
        split_by_year(F.lit(True), test_year),
        (F.col(COMMITMENT) > F.col(AMOUNT)).alias("under_delivered"),
        value_tokens(party_cols + term_cols, size=log_bucket(COMMITMENT, 1)).alias(
            "tokens"
        ),
    )
    predictions = _predict_outcome(
        materialize(examples),
        "under_delivered",
        "risk",
        workspace,
        "delivery",
        num_features,
    )
    return predictions.drop("split")


def _predict_outcome(
    examples: DataFrame,
    label_col: str,
    probability_col: str,
    workspace: Workspace,
    name: str,
    num_features: int,
) -> DataFrame:
    """Add the logistic regression probability of a boolean label, defaulting to 0.5 if there is no training data."""
    train_df, scoring_df = _split_train_and_scoring(examples)
    estimator = LogisticRegression(
        family="binomial", regParam=0.0005, standardization=False, maxIter=20
    )
    labelled_df = train_df.withColumn("label", F.col(label_col).cast("double"))
    scored = fit_predict_probabilities(
        estimator, labelled_df, scoring_df, workspace, name, num_features
    )
    scored = scored.withColumn(
        probability_col, F.coalesce(F.get("chances", 1), F.lit(0.5))
    ).drop("chances")
    predictions = workspace.store(f"predicted_{name}", scored)
    workspace.report(
        f"{name}_model",
        evaluate_binary_classifier(
            _filter_test_rows(predictions), label_col, probability_col
        ),
    )
    return predictions


def _split_train_and_scoring(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    return examples.filter(F.col("split") == TRAIN), examples.filter(
        F.col("split") != TRAIN
    )


def _filter_test_rows(predictions: DataFrame) -> DataFrame:
    return predictions.filter(F.col("split") == TEST)

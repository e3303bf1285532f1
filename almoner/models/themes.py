"""Text clustering of grants with no assigned goal, to guide additions to the code-to-goal mappings."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almoner.functions.numbers import safe_divide, whole_part
from almoner.functions.text import words
from almoner.models.clustering import cluster
from almoner.operators.cleaning import clean_grants
from almoner.operators.ordering import top_n_per_group
from almoner.operators.tagging import assign_goals, explode_goals
from almoner.operators.totals import roll_up_totals, aggregate_funding, top_name_by
from almoner.schema import AMOUNT, CODE_LEVELS, GOAL, GOAL_NUMBERS, GOALS
from almoner.session import run_concurrently
from almoner.sources.lookups import read_lookup
from almoner.sources.scratch import ScratchSpace, materialize

NUM_ITERATIONS = 20

# A word is a keyword if the Kullback-Leibler divergence of its grants' goal distribution from the
# overall distribution is at least this many nats, after correcting for small-sample bias.
MIN_DIVERGENCE = 0.05


def untagged_grant_themes(
    spark: SparkSession, folder: str, count: int = 12
) -> DataFrame:
    """Return the recurring themes among grants with no assigned goal, each with a suggested goal."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    goal_maps = {
        level: read_lookup(spark, folder, f"{level}_goals") for level in CODE_LEVELS
    }
    grants = assign_goals(clean_grants(raw), goal_maps)
    return cluster_untagged_grants(grants, count)


def cluster_untagged_grants(
    grants: DataFrame, themes: int = 12, words_shown: int = 8, num_features: int = 2**16
) -> DataFrame:
    """Cluster the descriptions of untagged grants with cosine-distance k-means and return one row per theme.

    The vocabulary is limited to keywords that predict goals among the tagged grants, which removes stop words
    and boilerplate in any language. All keywords are hashed into `num_features` buckets, and no step samples
    the documents. `top_words` are the theme's keywords with the highest document frequency, `suggested_goal`
    is the goal most associated with them, and `top_subsector` is the theme's most over-represented code.
    Grants with no keywords have a null theme.
    """
    tokens = F.array_distinct(words("project_description"))
    with ScratchSpace() as scratch:
        docs = scratch.store(
            grants.select(
                GOALS,
                AMOUNT,
                whole_part("subsector").alias("code"),
                tokens.alias("words"),
            )
        )
        untagged_with_ids = docs.filter(F.size(GOALS) == 0).withColumn(
            "text", F.monotonically_increasing_id()
        )
        keywords, untagged = run_concurrently(
            grants.sparkSession,
            lambda: materialize(_find_goal_keywords(docs)),
            lambda: scratch.store(untagged_with_ids),
        )
        occurrences = untagged.select("text", F.explode("words").alias("word"))
        vocabulary = keywords.select(F.col("word").alias("telling_word")).distinct()
        occurrences = occurrences.join(
            vocabulary, F.equal_null("word", "telling_word"), "left_semi"
        )
        keyword_docs = scratch.store(
            occurrences.groupBy("text").agg(F.collect_list("word").alias("words"))
        )
        clustered = materialize(
            untagged.drop("words").join(
                _cluster_descriptions(keyword_docs, themes, num_features),
                "text",
                "left",
            )
        )

    occurrences = clustered.select("theme", F.explode("words").alias("word"))
    word_counts = occurrences.groupBy("theme", "word").agg(F.count("*").alias("weight"))
    theme_words = top_n_per_group(
        word_counts, ["theme"], [F.desc("weight"), "word"], words_shown
    )
    report = _summarize_themes(clustered).join(
        _describe_themes(theme_words, keywords), "theme", "left"
    )
    return report.select(
        "theme",
        "top_words",
        "suggested_goal",
        "top_subsector",
        "grant_count",
        "funding",
    )


def _cluster_descriptions(
    docs: DataFrame, num_themes: int, num_features: int
) -> DataFrame:
    if docs.isEmpty():
        return docs.withColumn("theme", F.lit(None).cast("int"))
    vectors = HashingTF(
        numFeatures=num_features, inputCol="words", outputCol="features"
    ).transform(docs)
    # Spark may auto-select the block solver, which can fail if there are fewer distinct documents than clusters.
    return cluster(
        vectors,
        num_themes,
        "theme",
        distanceMeasure="cosine",
        solver="row",
        maxIter=NUM_ITERATIONS,
    ).drop("features")


def _summarize_themes(clustered: DataFrame) -> DataFrame:
    """Return each theme's grant count, funding and top code by log lift, count-weighted to suppress one-off codes."""
    cells = aggregate_funding(clustered, "theme", "code")
    grant_count = F.col("grant_count")
    total_count = clustered.groupBy().count().scalar()
    for key in ("theme", "code"):
        key_counts = clustered.groupBy(F.col(key).alias("counted")).agg(
            F.count("*").alias(f"{key}_count")
        )
        cells = cells.join(key_counts, F.equal_null(key, "counted")).drop("counted")
    lift = safe_divide(grant_count, "theme_count") / safe_divide(
        "code_count", total_count
    )
    scored = cells.withColumn("evidence", grant_count * F.log(lift))
    return roll_up_totals(
        scored.groupBy("theme"), top_subsector=top_name_by("code", "evidence")
    )


def _find_goal_keywords(docs: DataFrame) -> DataFrame:
    """Return a row per keyword `word` and `sdg_goal`, with `excess` = P(goal | word) - P(goal)."""
    doc_goals = explode_goals(docs)
    priors = doc_goals.groupBy(GOAL).agg(
        safe_divide(F.count("*"), doc_goals.groupBy().count().scalar()).alias("usual")
    )
    word_goal_counts = (
        doc_goals.select(GOAL, F.explode("words").alias("word"))
        .groupBy("word", GOAL)
        .count()
    )
    word_window = Window.partitionBy("word")
    word_total = F.sum("count").over(word_window)
    share = F.col("share")
    divergence = F.sum(share * F.log(share / F.col("usual"))).over(word_window)
    return (
        word_goal_counts.join(priors, GOAL)
        .withColumn("share", F.col("count") / word_total)
        .withColumn(
            "is_telling", divergence - len(GOAL_NUMBERS) / word_total >= MIN_DIVERGENCE
        )
        .filter(F.col("is_telling"))
        .select("word", GOAL, (share - F.col("usual")).alias("excess"))
    )


def _describe_themes(theme_words: DataFrame, keywords: DataFrame) -> DataFrame:
    ranked_words = F.sort_array(F.collect_list(F.struct("weight", "word")), asc=False)[
        "word"
    ]
    top_words = theme_words.groupBy("theme").agg(
        F.array_join(ranked_words, ", ").alias("top_words")
    )
    goal_score = F.sum(F.col("weight") * F.col("excess")).alias("evidence")
    theme_goals = (
        keywords.join(theme_words, "word").groupBy("theme", GOAL).agg(goal_score)
    )
    return top_words.join(
        theme_goals.groupBy("theme").agg(
            F.max_by(GOAL, "evidence").alias("suggested_goal")
        ),
        "theme",
    )

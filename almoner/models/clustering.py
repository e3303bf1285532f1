"""K-means clustering with multiple random initializations."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame

from almoner.session import run_concurrently


def cluster(
    points: DataFrame,
    num_clusters: int,
    output_col: str,
    num_runs: int = 3,
    **options: object
) -> DataFrame:
    """Fit k-means on the `features` of all rows and add the cluster ID from the lowest-cost run as `output_col`."""
    options = {"k": num_clusters, "predictionCol": output_col, "maxIter": 50} | options
    fit_tasks = (
        partial(KMeans(seed=seed, **options).fit, points) for seed in range(num_runs)
    )
    return min(
        run_concurrently(points.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    ).transform(points)

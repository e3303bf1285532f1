"""Dashboard queries and data quality jobs.

A job takes a Spark session and a folder of input tables, and returns a DataFrame. Jobs that write take an
`output` folder, which defaults to a new folder under `spark.checkpoint.dir`. Dashboard views accept the
filters `years`, `regions`, `sectors` and `donors`. When the pipeline stages or the published dashboard need the
same metrics, the job is followed by a shared transformation that takes prepared grants.

Funding is always the exact sum of amounts paid, including negative amounts. Duplicate rows are all counted.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

JOB_MODULES = (
    "queries.stages",
    "queries.files",
    "queries.preparation",
    "queries.quality",
    "queries.audits",
    "queries.goal_maps",
    "queries.overview",
    "queries.goals",
    "queries.donors",
    "queries.network",
    "queries.adequacy",
    "queries.estimates",
    "queries.streams",
    "models.labels",
    "models.portfolios",
    "models.forecast",
    "models.themes",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public function whose first parameters are `spark` and `folder`."""
    jobs = {}
    for module in JOB_MODULES:
        for name, member in vars(importlib.import_module(f"almoner.{module}")).items():
            if (
                name.startswith("_")
                or not inspect.isfunction(member)
                or member.__module__ != f"almoner.{module}"
            ):
                continue
            if list(inspect.signature(member).parameters)[:2] == ["spark", "folder"]:
                jobs[name] = member
    return jobs

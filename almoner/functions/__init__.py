"""Column expressions that use only Spark built-in functions, so they run entirely in the JVM."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a name to a Column, quoting it so dots and backticks are literal. Columns pass through unchanged."""
    if isinstance(value, str):
        return F.col("`" + value.replace("`", "``") + "`")
    return value


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize expressions built from column names, since constructing each operator requires a JVM call."""
    cached_build = lru_cache(maxsize=256)(lambda _context, *names: build(*names))

    @wraps(build)
    def wrapper(*args: object, **kwargs: object) -> Column:
        if kwargs or not all(isinstance(arg, str) for arg in args):
            return build(*args, **kwargs)
        return cached_build(SparkContext._active_spark_context, *args)

    return wrapper

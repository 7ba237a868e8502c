"""Caching for column expressions that a job applies to many files."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark.sql.utils import get_active_spark_context


def built_once[**P, R](build: Callable[P, R]) -> Callable[P, R]:
    """Memoize the column expressions returned by ``build``, per active Spark context.

    Each operator in an expression costs several JVM calls, so for a dozen small files building the
    expressions takes longer than reading the data. Columns are immutable, so plans can share them.
    """

    @lru_cache(maxsize=32)
    def cached_build(_context: object, *args: P.args, **kwargs: P.kwargs) -> R:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> R:
        return cached_build(get_active_spark_context(), *args, **kwargs)

    return wrapper

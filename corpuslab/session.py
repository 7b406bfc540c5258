"""Create a Spark session and run concurrent jobs on it."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs run the same plans many times; these settings let them reuse the generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}
CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. If ``master`` is omitted, use the one from ``spark-submit``."""
    builder = SparkSession.builder.appName("corpuslab").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently[T, R](
    spark: SparkSession,
    job: Callable[[T], R],
    items: Iterable[T],
    max_workers: int = CONCURRENT_JOBS,
) -> list[R]:
    """Run ``job`` for each item on up to ``max_workers`` threads, to use cores that a single job would leave idle.

    Results preserve the order of ``items``. The jobs inherit the caller's job group, tags and context variables.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]

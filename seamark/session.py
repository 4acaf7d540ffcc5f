"""Session defaults and concurrent submission of independent Spark jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Concurrent file writers let valid and rejected rows go to separate partitions without a sort before the write.
UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "4"}

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A few megabytes of these tables hold hundreds of thousands of rows, enough to split across several tasks.
    "spark.sql.files.openCostInBytes": "1m",
    **UNSORTED_WRITES,
    # Parquet has no min/max statistics for the default INT96 type, so timestamp filters could not skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Job results do not depend on these settings, so any other session works too."""
    builder = SparkSession.builder.appName("seamark").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def using(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so straggler tasks do not idle the cluster. Return the results in order."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def map_concurrently[T](
    spark: SparkSession, names: Iterable[str], step: Callable[[str], T]
) -> dict[str, T]:
    """Run `step` concurrently for each table and return the results keyed by table name."""
    names = list(names)
    return dict(
        zip(
            names,
            run_concurrently(spark, *(lambda name=name: step(name) for name in names)),
            strict=True,
        )
    )


def shared[T](step: Callable[..., T]) -> Callable[..., T]:
    """Memoize `step` across threads. Concurrent calls with the same arguments wait for the first call's result."""
    cached_step, locks = cache(step), {}

    def call_with_lock(*args) -> T:
        with locks.setdefault(args, Lock()):
            return cached_step(*args)

    return call_with_lock

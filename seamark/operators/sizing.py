"""DataFrame size estimates for broadcast, partitioning and skew-handling decisions."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from seamark.functions.sql_text import name

MIN_SLICE_SETTING = "spark.seamark.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 25_000
_MIN_SLICES_TO_SPLIT = 4
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 32
_MIN_REPARTITION_BYTES = 256 * 1024
_BYTES_PER_BUSY_CORE = 2 * 1024 * 1024
_BYTES_PER_HASHED_ROW = 32
_BYTES_PER_VALUE = 8


class SliceSample(NamedTuple):
    """A sample in which `step` rows represent one slice. It affects only partitioning, never query results."""

    rows: DataFrame
    step: int


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the DataFrame's size, estimated from file sizes, is within the session's broadcast threshold."""
    return _size_in_bytes(df) <= _broadcast_threshold(df.sparkSession)


def fits_broadcast_by_count(df: DataFrame) -> bool:
    """Check `fits_broadcast` and confirm the estimate with a row count.

    Spark estimates a narrow projection of a wide table as a fraction of its compressed file size. For a key stored
    alongside many categorical columns, that is about one byte per row, whereas a broadcast needs dozens.
    """
    row_bytes = _BYTES_PER_HASHED_ROW + _BYTES_PER_VALUE * len(df.columns)
    return fits_broadcast(df) and df.count() * row_bytes <= _broadcast_threshold(
        df.sparkSession
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition before expensive per-row work if the input files are too small to use most cores.

    Larger DataFrames are returned unchanged, so the shuffle never moves more than a few megabytes per core.
    """
    if df.isStreaming:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        _MIN_REPARTITION_BYTES <= _size_in_bytes(df) < num_cores * _BYTES_PER_BUSY_CORE
    )
    return df.repartition(num_cores, name(df.columns[0])) if is_small else df


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def min_slice_rows(spark: SparkSession) -> int:
    """Return the row count below which a group is not worth splitting across tasks."""
    return int(spark.conf.get(MIN_SLICE_SETTING, str(_DEFAULT_MIN_SLICE_ROWS)))


def sample_slices(df: DataFrame, min_rows: int | None = None) -> SliceSample | None:
    """Sample a DataFrame to detect skewed keys larger than a slice (a quarter of an average shuffle partition).

    The sample size scales with the number of shuffle partitions, not the data volume. Returns None if the input is
    too small for any key to be worth splitting. `min_rows` can lower the configured minimum slice size.
    """
    spark = df.sparkSession
    min_rows = min(min_slice_rows(spark), min_rows or math.inf)
    total_rows = df.count()
    if total_rows <= _MIN_SLICES_TO_SPLIT * min_rows:
        return None
    slice_rows = max(
        min_rows, total_rows // (_SLICES_PER_PARTITION * shuffle_partitions(spark))
    )
    step = min(_SAMPLES_PER_SLICE, slice_rows)
    return SliceSample(df.sample(fraction=step / slice_rows, seed=0), step)


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _size_in_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))

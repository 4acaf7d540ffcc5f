"""Helpers for inspecting the physical plans of the DataFrames a job writes or counts."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def watching_writes() -> Iterator[list[DataFrame]]:
    """Capture the DataFrames written as Parquet inside the block."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield written_dfs


@contextmanager
def watching_counts(spark: SparkSession) -> Iterator[list[DataFrame]]:
    """Capture the DataFrames on which `count()` is called inside the block."""
    df_class = type(spark.range(0))
    counted_dfs, original_count = [], df_class.count

    def record_and_count(df):
        counted_dfs.append(df)
        return original_count(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "count", record_and_count)
        yield counted_dfs

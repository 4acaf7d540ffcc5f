"""Deduplication by key. Uses aggregations so that hot keys are reduced map-side before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamark.functions.sql_text import name, names
from seamark.operators.joins import lookup


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key by `order_by`, with `extra_aggs` appended. Null keys form one group."""
    return _select_per_key(df, keys, order_by, F.min_by, extra_aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the last row per key by `order_by`, with `extra_aggs` appended. Null keys form one group."""
    return _select_per_key(df, keys, order_by, F.max_by, extra_aggs)


def flag_duplicates(
    df: DataFrame, key: str, position_col: str, output_col: str, among: DataFrame
) -> DataFrame:
    """Flag rows whose key occurs at an earlier position in `among`.

    When duplicates are rare, only the key and position columns are shuffled, which is efficient for wide tables.
    """
    key_stats = among.groupBy(key).agg(
        F.min(position_col).alias("_first"), F.count("*").alias("_rows")
    )
    joined = lookup(
        df,
        key_stats.filter("_rows > 1").drop("_rows"),
        [key],
        like=among,
        expect_few=True,
    )
    return joined.withColumn(
        output_col, F.expr(f"({name(position_col)} > _first) is true")
    ).drop("_first")


def _select_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable,
    extra_aggs: Sequence,
) -> DataFrame:
    columns = df.columns
    value_struct = F.expr(
        f"struct({names(column for column in columns if column not in keys)})"
    )
    aggregated = df.groupBy(*keys).agg(
        agg_func(value_struct, F.struct(*order_by)).alias("_row"), *extra_aggs
    )
    select_exprs = [
        name(column) if column in keys else f"_row.{name(column)}" for column in columns
    ]
    return aggregated.selectExpr(
        *select_exprs, *map(name, aggregated.columns[len(keys) + 1 :])
    )

"""Many-to-one joins that handle skewed join keys, including null."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamark.functions.sql_text import name
from seamark.operators.sizing import (
    fits_broadcast_by_count,
    fits_broadcast,
    sample_slices,
)
from seamark.sources.tables import materialize

# Up to this many keys, the bitmap filter's false positive rate is at most 1/16.
BITMAP_FILTER_CAPACITY = 2**20

_SALTS_PER_SLICE = 8
_BITMAP_WORDS = 2**18
_MAX_IN_LIST_KEYS = 1000


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    like: DataFrame | None = None,
    expect_few: bool = False,
    count_first: bool = False,
) -> DataFrame:
    """Join `df` to a lookup table with one row per key; `how` is left, inner, left_semi or left_anti.

    `lookup_df` is broadcast if it fits within the broadcast threshold. Otherwise both sides are shuffled and hot keys
    are salted: their rows are spread across tasks and the matching lookup row is replicated for each salt.

    `like` has the same key distribution as `df` and is sampled instead to detect hot keys; pass it when `df` is
    expensive to compute. `expect_few` materializes `lookup_df` first to get its actual size, which avoids shuffling
    `df` if it is small. `count_first` verifies a small size estimate with a row count and disables broadcasting unless
    the count confirms it; use it when `lookup_df` is a narrow projection of a wide table.
    """
    keys = list(keys)
    if expect_few and not fits_broadcast(lookup_df):
        lookup_df = materialize(lookup_df, "lookup")
    if fits_broadcast_by_count(lookup_df) if count_first else fits_broadcast(lookup_df):
        joined = df.join(F.broadcast(lookup_df), keys, how)
    else:
        left, right, salt_cols = _salt_hot_keys(
            df, lookup_df, keys, _find_hot_keys(df if like is None else like, keys)
        )
        joined = left.join(
            disable_broadcast(right) if count_first else right, [*keys, *salt_cols], how
        ).drop(*salt_cols)
    columns = df.columns
    return joined.selectExpr(
        *(name(column) for column in dict.fromkeys([*columns, *joined.columns]))
    )


def sparse_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, *, like: DataFrame
) -> DataFrame:
    """Run a left `lookup` where few rows match. The join key must have the same integer type on both sides.

    If `lookup_df` is too large to broadcast, a fixed-size bitmap of its hashed keys is broadcast instead. `df` is then
    scanned twice: rows that match the bitmap are shuffled for the join, and the rest bypass it.
    """
    lookup_df = materialize(lookup_df, "lookup")
    if fits_broadcast_by_count(lookup_df):
        return lookup(df, lookup_df, [key])
    bit_index = f"pmod(xxhash64({name(key)}), {64 * _BITMAP_WORDS})"
    word_index = f"{bit_index} div 64"
    bit_mask = f"shiftleft(1L, int({bit_index} % 64))"
    bitmap = F.broadcast(
        lookup_df.groupBy(F.expr(f"{word_index} as _word")).agg(
            F.expr(f"bit_or({bit_mask}) as _bits")
        )
    )
    in_bitmap = F.expr(f"{word_index} = _word and _bits & {bit_mask} != 0")
    joined = lookup(
        df.join(bitmap, in_bitmap, "left_semi"),
        lookup_df,
        [key],
        like=like,
        count_first=True,
    )
    return joined.unionByName(
        df.join(bitmap, in_bitmap, "left_anti"), allowMissingColumns=True
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Force the next join with `df` to use sort-merge, even if compressed file sizes suggest a broadcast."""
    return df.hint("merge")


def with_parent(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return child rows whose key matches a parent. The result is empty if `parents` is empty."""
    return lookup(children, parents.select(key), [key], "left_semi", count_first=True)


def without_parent(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return orphaned child rows, whose key is null or matches no parent."""
    return lookup(children, parents.select(key), [key], "left_anti", count_first=True)


def has_hot_keys(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key, including null, has too many rows for a single task."""
    return bool(_find_hot_keys(df, keys))


def bitmap_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is in `keys_df`, plus false positives, without shuffling `df`. Use before a selective join.

    The keys are hashed into a 2 MiB bitmap, which is broadcast. The false positive rate grows with the number of keys;
    at tens of millions of keys the bitmap saturates and every row passes.
    """
    key_hash = f"xxhash64({name(key)})"
    word_index = f"pmod(shiftright({key_hash}, 6), {_BITMAP_WORDS})"
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap = keys_df.groupBy(F.expr(f"{word_index} as _sieve_word")).agg(
        F.expr(f"bit_or({bit_mask}) as _sieve_bits")
    )
    return df.join(
        F.broadcast(bitmap),
        F.expr(f"{word_index} = _sieve_word and _sieve_bits & {bit_mask} != 0"),
        "left_semi",
    )


def build_key_predicate(keys_df: DataFrame, key: str) -> Column:
    """Build a pushdown predicate that matches every integer key in `keys_df`, so scans can skip files and pages.

    Uses an IN list for small key sets and a min/max range otherwise.
    """
    keys = keys_df.select(key).dropna()
    key_values = [value for (value,) in keys.distinct().take(_MAX_IN_LIST_KEYS + 1)]
    if len(key_values) <= _MAX_IN_LIST_KEYS:
        return F.expr(
            f"{name(key)} in ({', '.join(f'{value}L' for value in key_values)})"
            if key_values
            else "false"
        )
    return F.col(key).between(*keys.agg(F.min(key), F.max(key)).first())


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[dict]:
    """Return the hash and salt count of each key that fills a slice (at most about four keys per shuffle partition)."""
    sample = sample_slices(df.select(*keys))
    if sample is None:
        return []
    key_counts = (
        sample.rows.groupBy(F.xxhash64(*keys).alias("_key_hash"))
        .count()
        .filter(f"count >= {sample.step}")
    )
    salt_counts = key_counts.selectExpr(
        "_key_hash", f"int(count * {_SALTS_PER_SLICE} / {sample.step}) as _salts"
    )
    return [row.asDict() for row in salt_counts.collect()]


def _salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], hot_keys: list[dict]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides with their hot keys salted, and the salt columns to add to the join keys."""
    if not hot_keys:
        return df, lookup_df, []
    hot_key_array = F.from_json(
        F.lit(json.dumps(hot_keys)), "array<struct<_key_hash: bigint, _salts: int>>"
    )
    salt_counts = df.sparkSession.range(0, 1, 1, 1).select(F.inline(hot_key_array))

    def add_salt(side_df: DataFrame, salt_expr: str) -> DataFrame:
        side_df = side_df.join(
            F.broadcast(salt_counts), F.xxhash64(*keys) == F.col("_key_hash"), "left"
        )
        return side_df.selectExpr("*", f"{salt_expr} as _salt").drop(
            "_key_hash", "_salts"
        )

    # Ids distinguish rows within a key, and the partition id spreads exact duplicates. Both are stable on task retry.
    id_cols = [name(column) for column, dtype in df.dtypes if dtype == "bigint"]
    row_salt = f"pmod(hash({', '.join(['spark_partition_id()', *id_cols])}), coalesce(_salts, 1))"
    all_salts = "explode(sequence(0, coalesce(_salts, 1) - 1))"
    return add_salt(df, row_salt), add_salt(lookup_df, all_salts), ["_salt"]

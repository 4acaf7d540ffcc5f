"""Skew-tolerant running totals, lag/lead values and row numbers per key.

A window function sends all rows for a key to the same task. To avoid this, hot keys are range-partitioned into slices
by sort order. Each slice is a separate window partition, and is then joined to aggregates of the preceding and
following slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from seamark.functions.sql_text import name, names
from seamark.operators.sizing import sample_slices
from seamark.sources.tables import materialize

_BOUNDARY_FORMAT_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class KeyOrder:
    """A window partitioned by `keys` (global if empty) and sorted ascending by `order_by`, which must be unique per key.

    Slice boundaries are sampled from `like`, any cheap-to-compute DataFrame with these columns. They are literals in
    the query plan, so slicing is deterministic across task retries. Results are exact for any choice of boundaries.
    """

    def __init__(
        self,
        like: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        min_slice_size: int | None = None,
    ):
        self._keys = list(keys)
        self._order = list(order_by)
        self._key_hash = f"xxhash64({names(keys)})" if keys else "0L"
        self._position = F.struct(*keys, *order_by)
        positions = like.select(*keys, *order_by)
        self._cut_type = ArrayType(positions.schema.toNullable())
        self._cuts = self._choose_cuts(positions, min_slice_size)

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add `_slice` if it is missing. Successive scans that retain this column share one shuffle and one sort."""
        return df if "_slice" in df.columns else self._bisected(df)

    def prepared(self, df: DataFrame) -> DataFrame:
        """Add `_slice` and materialize the result if any key is split, because `scan` then reads its input twice."""
        return materialize(self.sliced(df), "sliced") if self._cuts else self.sliced(df)

    def scan(
        self,
        df: DataFrame,
        *,
        totals: Mapping[str, str] | None = None,
        before: Mapping[str, str] | None = None,
        after: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add window columns computed per key. Each mapping is from output column name to SQL expression.

        `totals` are running sums that include the current row; their inputs must not be null. `before` and `after`
        give the previous and next non-null value.
        """
        mappings = totals or {}, before or {}, after or {}
        columns = [name(column) for column in df.columns]
        input_exprs = [
            f"{expr} as {name(alias)}"
            for mapping in mappings
            for alias, expr in mapping.items()
        ]
        totals, before, after = (
            [name(alias) for alias in mapping] for mapping in mappings
        )
        df = self.sliced(df).selectExpr("*", *input_exprs)

        window = f"partition by {names([*self._keys, '_slice'])} order by {names(self._order)}"
        slice_exprs = _window_exprs(window, "current row", totals, before, after)
        if not self._cuts:
            return df.selectExpr(*columns, *slice_exprs)

        join_key = f"struct({names([*self._keys, '_slice'])}) as _place"
        cross_slice = self._around_slices(df, totals, before, after)
        cross_slice = cross_slice.selectExpr(
            join_key, f"struct({', '.join([*totals, *before, *after])}) as _around"
        )
        joined = df.selectExpr(*columns, join_key, *slice_exprs).join(
            F.broadcast(cross_slice), "_place", "left"
        )
        return joined.selectExpr(
            *columns,
            *(f"{alias} + coalesce(_around.{alias}, 0) as {alias}" for alias in totals),
            *(
                f"coalesce({alias}, _around.{alias}) as {alias}"
                for alias in [*before, *after]
            ),
        )

    def _choose_cuts(self, positions: DataFrame, min_slice_size: int | None) -> list:
        """Return sorted slice boundaries for hot keys: at most about four per shuffle partition, for any input."""
        sample = sample_slices(positions, min_slice_size)
        if sample is None:
            return []
        ranked = sample.rows.selectExpr(
            "*", f"{self._key_hash} as _key_hash"
        ).selectExpr(
            "*",
            f"row_number() over (partition by _key_hash order by {names(self._order)}) as _rank",
        )
        boundaries = ranked.filter(f"_rank % {sample.step} = 0")
        boundaries = boundaries.repartition(1).sortWithinPartitions(self._position)
        return boundaries.select(
            "_key_hash", F.to_json(self._position, _BOUNDARY_FORMAT_OPTIONS)
        ).collect()

    def _is_split(self) -> Column:
        hashes = ", ".join(sorted({f"{key_hash}L" for key_hash, _ in self._cuts}))
        return F.expr(f"{self._key_hash} in ({hashes})")

    def _bisected(self, df: DataFrame) -> DataFrame:
        """Add `_slice`, the number of boundaries at or before each row, or 0 if its key is not split.

        The binary search is unrolled into one projection per step, each holding only the boundaries it can compare
        against. Spark generates code for these projections, whereas it would interpret a loop row by row.
        """
        df = df.withColumn("_slice", F.lit(0))
        slice_index = F.col("_slice")
        if not self._cuts:
            return df
        for power in reversed(range(len(self._cuts).bit_length())):
            boundaries_json = ",".join(
                boundary for _, boundary in self._cuts[2**power - 1 :: 2 ** (power + 1)]
            )
            midpoint = F.get(
                F.from_json(
                    F.lit(f"[{boundaries_json}]"),
                    self._cut_type,
                    _BOUNDARY_FORMAT_OPTIONS,
                ),
                slice_index,
            )
            df = df.withColumn(
                "_slice",
                2 * slice_index + F.when(midpoint <= self._position, 1).otherwise(0),
            )
        return df.withColumn(
            "_slice", F.when(self._is_split(), slice_index).otherwise(0)
        )

    def _around_slices(
        self, df: DataFrame, totals: list[str], before: list[str], after: list[str]
    ) -> DataFrame:
        """Compute cross-slice sum offsets and lag/lead values for split keys. Returns at most two rows per boundary."""
        sort_key = f"struct({names(self._order)})"
        agg_exprs = [
            *(f"sum({alias}) as {alias}" for alias in totals),
            *(
                f"max_by({alias}, if({alias} is null, null, {sort_key})) as {alias}"
                for alias in before
            ),
            *(
                f"min_by({alias}, if({alias} is null, null, {sort_key})) as {alias}"
                for alias in after
            ),
        ]
        slices = (
            df.filter(self._is_split())
            .groupBy(*self._keys, "_slice")
            .agg(*map(F.expr, agg_exprs))
        )
        window = f"partition by {names(self._keys) or '0'} order by _slice"
        cross_slice_exprs = _window_exprs(window, "1 preceding", totals, before, after)
        return slices.selectExpr(*map(name, self._keys), "_slice", *cross_slice_exprs)


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    *,
    after: int = 0,
    like: DataFrame | None = None,
) -> DataFrame:
    """Assign consecutive row numbers in the given order, starting at `after` + 1."""
    numbered = KeyOrder(df if like is None else like, [], order_by).scan(
        df, totals={output_col: "1L"}
    )
    return numbered.withColumn(output_col, F.col(output_col) + after)


def ids_from_position(
    df: DataFrame,
    position_col: str,
    output_col: str,
    *,
    like: DataFrame,
    after: int = 0,
) -> DataFrame:
    """Derive increasing ids above `after` from a unique position column, without a shuffle. The ids may have gaps.

    `like` must contain all positions. Falls back to consecutive row numbers only if the position range would consume
    too much of the id space.
    """
    min_position, max_position = like.agg(
        F.min(position_col), F.max(position_col)
    ).first()
    if min_position is not None and after + max_position - min_position >= 2**53:
        return number_rows(df, [position_col], output_col, after=after, like=like)
    return df.withColumn(
        output_col,
        F.expr(f"{name(position_col)} - ({min_position or 0}L) + ({after + 1}L)"),
    )


def top_rows(
    df: DataFrame, order_by: Sequence[Column], n: int, output_col: str
) -> DataFrame:
    """Return the top `n` rows in the given order, ranked from 1. Each task emits only its local top `n`."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def get_max_id(df: DataFrame, id_col: str) -> int:
    """Return the maximum value of `id_col`, or 0 if `df` is empty."""
    return df.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]


def _window_exprs(
    window: str, frame_end: str, totals: list[str], before: list[str], after: list[str]
) -> list[str]:
    return [
        *(
            f"sum({alias}) over ({window} rows between unbounded preceding and {frame_end}) as {alias}"
            for alias in totals
        ),
        *(f"lag({alias}) ignore nulls over ({window}) as {alias}" for alias in before),
        *(f"lead({alias}) ignore nulls over ({window}) as {alias}" for alias in after),
    ]

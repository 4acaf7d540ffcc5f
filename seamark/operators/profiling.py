"""Profiling for text columns: missing values, parseable types, cardinality, dates and length violations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamark.functions.parsing import parse_as
from seamark.functions.sql_text import literal, name
from seamark.functions.text import clean_text, count_cleaned_values
from seamark.operators.shape import (
    unpivot_columns,
    text_columns,
    union_all,
    filter_without_recompute,
)
from seamark.sources.tables import text_table

DATE_KEYWORDS = ("date", "heure")

_CANDIDATE_TYPES = {
    "n_number": "double",
    "n_int": "int",
    "n_boolean": "boolean",
    "n_timestamp": "timestamp",
}

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each text column: missing value counts by kind, parseable value counts by type, and maximum length.

    Each distinct value is parsed once per batch rather than once per row, and only the aggregates are shuffled.
    """
    columns = text_columns(df)
    value_counts = count_cleaned_values(df.selectExpr(*map(name, columns)))
    conditions = {
        "n_null": "is_empty is null",
        "n_empty": "is_empty",
        "n_marker": "not is_empty and cleaned is null",
        "n_present": "cleaned is not null",
        **{
            metric: f"({parse_as('cleaned', dtype)}) is not null"
            for metric, dtype in _CANDIDATE_TYPES.items()
        },
    }
    count_exprs = [
        F.expr(f"sum(if({condition}, n_rows, 0)) as {metric}")
        for metric, condition in conditions.items()
    ]
    value_counts = union_all(
        [value_counts, _placeholder_rows(df, columns).withColumn("n_rows", F.lit(0))]
    )
    return value_counts.groupBy("column_name").agg(
        *count_exprs, F.expr("max(length(cleaned)) as max_chars")
    )


def estimate_cardinalities(df: DataFrame) -> DataFrame:
    """Return the exact `n_values` and estimated `approx_distinct` per column, excluding null and empty values."""
    strings_df = df.selectExpr(
        *(f"string({column}) as {column}" for column in map(name, df.columns))
    )
    values = union_all(
        [
            unpivot_columns(strings_df, df.columns).filter("value != ''"),
            _placeholder_rows(df, df.columns),
        ]
    )
    return values.groupBy("column_name").agg(
        F.count("value").alias("n_values"),
        F.hll_sketch_estimate(F.hll_sketch_agg("value", _SKETCH_BITS)).alias(
            "approx_distinct"
        ),
    )


def date_columns(df: DataFrame) -> list[str]:
    """Return the text columns whose names contain a date or time keyword."""
    return [
        column
        for column in text_columns(df)
        if any(keyword in column for keyword in DATE_KEYWORDS)
    ]


def parse_dates(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot and parse the date columns, returning `id_cols`, `column_name`, `parsed_at` and `parse_status`."""
    unpivoted = unpivot_columns(df, date_columns(df), id_cols).withColumn(
        "value", clean_text("value")
    )
    parsed = unpivoted.selectExpr("*", f"{parse_as('value', 'timestamp')} as parsed_at")
    status_expr = "case when value is null then 'missing' when parsed_at is null then 'unreadable' else 'ok' end"
    return parsed.selectExpr("* except (value)", f"{status_expr} as parse_status")


def find_length_violations(
    df: DataFrame, max_lengths: Mapping[str, int], id_cols: Sequence[str]
) -> DataFrame:
    """Return `id_cols`, `column_name`, `n_chars` and `max_chars` for each value that is too long after cleaning.

    Character folding expands an n-byte character to at most 2n - 1 characters, so a byte-length prefilter rules out
    nearly all values without cleaning them.
    """
    max_lengths = {
        column: max_lengths[column] for column in df.columns if column in max_lengths
    }

    def may_exceed(value: str, limit: object) -> str:
        return f"(2 * octet_length({value}) > {limit} and 2 * octet_length({value}) - length({value}) > {limit})"

    candidates = df.filter(
        " or ".join(
            may_exceed(name(column), limit) for column, limit in max_lengths.items()
        )
    )
    stacked = ", ".join(
        f"{literal(column)}, {name(column)}, {limit}"
        for column, limit in max_lengths.items()
    )
    stacked = candidates.selectExpr(
        *id_cols,
        f"stack({len(max_lengths)}, {stacked}) as (column_name, value, max_chars)",
    )
    lengths = stacked.filter(may_exceed("value", "max_chars")).withColumn(
        "n_chars", F.length(clean_text("value"))
    )
    return filter_without_recompute(lengths, "n_chars > max_chars").select(
        *id_cols, "column_name", "n_chars", "max_chars"
    )


def _placeholder_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build one placeholder row per column so that every column is profiled even when the input is empty."""
    return text_table(df.sparkSession, ["column_name"], list(zip(columns)))

"""DataFrame helpers for column renaming, null handling, unions and row counts."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamark.functions.sql_text import literal, name
from seamark.functions.text import unless_marker
from seamark.sources.tables import text_table


def rename_if_absent(rows: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns, skipping any whose new name already exists."""
    columns = list(rows.columns)
    for old, new in renames.items():
        if old in columns and new not in columns:
            columns[columns.index(old)] = new
    return rows if columns == rows.columns else rows.toDF(*columns)


def strip_from_names(rows: DataFrame, substring: str) -> DataFrame:
    """Remove a substring from all column names, except where that would cause a name collision."""
    return rename_if_absent(
        rows, {column: column.replace(substring, "") for column in rows.columns}
    )


def disambiguate_column_names(rows: DataFrame, reserved: Iterable[str]) -> DataFrame:
    """Append the column index to names that differ only in case from a reserved or earlier name.

    Spark resolves column names case-insensitively, so these would otherwise be ambiguous.
    """
    seen = {column.lower(): column for column in reserved}
    columns = []
    for index, column in enumerate(rows.columns):
        columns.append(
            column
            if seen.setdefault(column.lower(), column) == column
            else f"{column}_{index}"
        )
    return rows.toDF(*columns)


def nan_to_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return _transform_columns_by_type(
        rows, ("double", "float"), lambda column: f"nanvl({column}, null)"
    )


def empty_to_null(rows: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    return _transform_columns_by_type(
        rows, ("string",), lambda column: f"if({column} = '', null, {column})"
    )


def markers_to_null(rows: DataFrame) -> DataFrame:
    """Replace exact missing-value markers with null in every string column, leaving other values unchanged."""
    return _transform_columns_by_type(rows, ("string",), unless_marker)


def prevent_filter_pushdown(rows: DataFrame, column: str) -> DataFrame:
    """Prevent filters on an expensive column from being pushed below the projection that computes it.

    Spark pushes a filter through projections by inlining their expressions, once per reference. It cannot push a
    filter through the generator that produces the filtered column.
    """
    return rows.withColumn(column, F.expr(f"explode(array({name(column)}))"))


def filter_without_recompute(rows: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive columns without recomputing them, using a generator that emits zero or one row."""
    return rows.selectExpr(
        "*", f"explode(if({condition}, array(true), null)) as _kept"
    ).drop("_kept")


def unpivot_columns(
    rows: DataFrame, columns: Iterable[str], id_cols: Iterable[str] = ()
) -> DataFrame:
    """Unpivot columns of the same type to long format: `id_cols`, `column_name` and `value`."""
    return rows.unpivot(
        [name(column) for column in id_cols],
        [name(column) for column in columns],
        "column_name",
        "value",
    )


def text_columns(rows: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [column for column, dtype in rows.dtypes if dtype == "string"]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the tables, prepending a `label_col` column with each row's source table name."""
    return union_all(
        rows.selectExpr(f"{literal(table)} as {name(label_col)}", "*")
        for table, rows in tables.items()
    )


def count_rows_wide(**tables: DataFrame) -> DataFrame:
    """Return a single row with each table's row count in a column named after that table."""
    rows = union_labelled(
        {column: table.select() for column, table in tables.items()}, "part"
    )
    return rows.selectExpr(
        *(f"count_if(part = {literal(column)}) as {name(column)}" for column in tables)
    )


def row_counts(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `table_name` and `n_rows` for each table, including empty tables."""
    ones = [
        rows.selectExpr(f"{literal(table)} as table_name", "1 as n")
        for table, rows in tables.items()
    ]
    zeros = text_table(spark, ["table_name"], list(zip(tables))).withColumn(
        "n", F.lit(0)
    )
    return (
        union_all([zeros, *ones]).groupBy("table_name").agg(F.sum("n").alias("n_rows"))
    )


def _transform_columns_by_type(
    rows: DataFrame, dtypes: tuple[str, ...], transform: Callable[[str], str]
) -> DataFrame:
    columns = [(name(column), dtype) for column, dtype in rows.dtypes]
    return rows.selectExpr(
        *(
            f"{transform(column)} as {column}" if dtype in dtypes else column
            for column, dtype in columns
        )
    )

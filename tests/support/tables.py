"""Helpers for accessing a directory of Parquet tables from Spark, DuckDB and plain Python, and for comparing rows."""

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class Tables:
    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.folder = str(folder)

    def run(self, query, **params) -> DataFrame:
        return query(self.spark, self.folder, **params)

    def arrow(self, table_name: str) -> pa.Table:
        return pq.read_table(f"{self.folder}/{table_name}.parquet")

    def rows(self, table_name: str) -> list[dict]:
        return self.arrow(table_name).to_pylist()

    def sql(self, statement: str) -> pa.Table:
        return self._duckdb.sql(statement).to_arrow_table()

    def assert_matches(self, query, sql: str) -> None:
        with ThreadPoolExecutor(1) as pool:
            expected_future = pool.submit(self.sql, sql)
            try:
                assert_same_table(self.run(query).toArrow(), expected_future.result())
            except Exception as error:
                error.add_note(f"on the tables in {self.folder}")
                raise

    @cached_property
    def _duckdb(self):
        connection = duckdb.connect()
        connection.execute("set timezone = 'UTC'")
        for path in Path(self.folder).glob("*.parquet"):
            connection.execute(f"create view {path.stem} as from '{path}'")
        return connection


def create_df(spark: SparkSession, schema: str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    spark_schema = StructType.fromDDL(schema)
    rows = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema)), spark_schema
    )


def write_table(
    folder: Path, table_name: str, schema: str, rows: Iterable[Mapping]
) -> None:
    """Write dict rows as a Parquet table in `folder`."""
    folder.mkdir(exist_ok=True)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    pq.write_table(
        pa.Table.from_pylist(list(rows), arrow_schema), folder / f"{table_name}.parquet"
    )


def to_dicts(table: DataFrame | pa.Table | Iterable[Mapping]) -> list[dict]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return table.to_pylist() if isinstance(table, pa.Table) else list(table)


def to_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls first."""
    return sorted(
        (tuple(row.values()) for row in to_dicts(df)),
        key=lambda row: [(v is not None, v) for v in row],
    )


def count_scanned_rows(collected_df: DataFrame) -> int:
    """Return the total number of rows output by the file scans of an already collected DataFrame."""

    def sum_scan_rows(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return node.metrics().apply("numOutputRows").value()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return sum_scan_rows(
                node.executedPlan()
                if node_type == "AdaptiveSparkPlanExec"
                else node.plan()
            )
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    return sum_scan_rows(collected_df._jdf.queryExecution().executedPlan())


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs have the same rows, counting duplicates and ignoring row and column order."""
    actual_counts, expected_counts = (
        Counter(_normalise_value(row) for row in to_dicts(table))
        for table in (actual, expected)
    )
    unexpected = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    if unexpected and missing:
        closest = max(missing, key=lambda row: len(row & unexpected[0]))
        detail = f"found {dict(unexpected[0] - closest)} for {dict(closest - unexpected[0])} in {dict(closest)}"
    else:
        detail = [dict(row) for row in (unexpected + missing)[:3]]
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} unexpected and {len(missing)} missing of {expected_counts.total()} rows: {detail}"
        )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same schema (column names, types and order) and the same rows in any order."""
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_same_rows(actual, expected)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _normalise_value(value):
    if isinstance(value, Mapping):
        return frozenset((key, _normalise_value(item)) for key, item in value.items())
    if isinstance(value, list):
        return tuple(map(_normalise_value, value))
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 8)
    return value

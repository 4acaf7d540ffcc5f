"""Parquet tables stored as `<folder>/<name>.parquet`, so that one job's output folder can be the next job's input."""

import hashlib
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import starmap

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seamark.functions import sql_text
from seamark.session import map_concurrently
from seamark.sources import folders


def table_path(folder: str, name: str) -> str:
    """Return the path of a table within a folder."""
    return folders.join(folder, f"{name}.parquet")


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the table exists in the folder."""
    return folders.exists(spark, table_path(folder, name))


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether the path has the `_SUCCESS` marker of a committed Spark write."""
    return folders.exists(spark, folders.join(path, "_SUCCESS"))


def read_table(
    spark: SparkSession, folder: str, name: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a table. Passing `schema` avoids a schema inference job."""
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(
        table_path(folder, name)
    )


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a table and read it back, so that downstream steps scan the files instead of recomputing `df`."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(table_path(folder, name), partitionBy=list(partition_by) or None)
    return read_table(df.sparkSession, folder, name, df.schema)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Overwrite several independent tables concurrently."""
    spark = next(iter(tables.values())).sparkSession
    return map_concurrently(
        spark, tables, lambda name: write_table(tables[name], folder, name)
    )


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Compute `df` once into the shared folder, truncating its lineage and giving Spark accurate size statistics."""
    return write_table(df, folders.new_scratch_folder(df.sparkSession), name)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame], name: str
) -> DataFrame:
    """Materialize the result of `build`, then delete the intermediate tables it created."""
    folder = folders.new_scratch_folder(spark)
    with folders.scratch_scope(spark):
        return write_table(build(), folder, name)


def content_digest(tables: Mapping[str, DataFrame]) -> str:
    """Return a hash of the tables' contents that is independent of row and column order."""

    def hash_rows(table: str, df: DataFrame) -> DataFrame:
        hash_inputs = ", ".join(
            f"{column}, isnull({column})"
            for column in map(sql_text.name, sorted(df.columns))
        )
        table_signature = sql_text.literal(" ".join([table, *sorted(df.columns)]))
        return df.selectExpr(
            f"cast(xxhash64({table_signature}, {hash_inputs}) as decimal(28, 0)) as row_hash"
        )

    hashes_df = reduce(DataFrame.union, starmap(hash_rows, tables.items()))
    row_count, hash_sum = hashes_df.selectExpr("count(*)", "sum(row_hash)").first()
    return hashlib.sha256(f"{row_count} {hash_sum}".encode()).hexdigest()[:16]


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(
            [F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
        )
        .limit(0)
    )


def text_table(
    spark: SparkSession, columns: Sequence[str], rows: Sequence[Sequence[str | None]]
) -> DataFrame:
    """Create a small DataFrame of string columns from driver-side rows, embedded in the plan as a local relation."""
    arrays = {
        column: pa.array([row[i] for row in rows], pa.string())
        for i, column in enumerate(columns)
    }
    return spark.createDataFrame(pa.table(arrays))

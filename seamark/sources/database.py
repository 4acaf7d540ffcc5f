"""Read and write relational database tables over JDBC."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import cache
from tempfile import TemporaryDirectory

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamark.operators.shape import nan_to_null
from seamark.sources import folders
from seamark.sources.tables import materialize

logger = logging.getLogger(__name__)

URL_SETTING = "spark.seamark.jdbc.url"
BATCH_ROWS = 5000

_MAX_ATTEMPTS = 3


class DatabaseError(RuntimeError):
    """Raised when the database is unreachable or does not contain the rows written to it."""


@dataclass(frozen=True)
class Database:
    """A JDBC client that checks connectivity on creation. `connections` limits concurrent write tasks per table."""

    spark: SparkSession
    url: str = field(repr=False)
    connections: int = 16

    def __post_init__(self):
        if not self.url:
            raise DatabaseError(
                f"no database is named: set {URL_SETTING} to a JDBC URL"
            )
        try:
            self.query("values 1" if self._is_derby else "select 1 as answer")
        except (Py4JJavaError, PySparkException) as error:
            raise DatabaseError("cannot connect to the database") from error

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        return self.spark.read.format("jdbc").options(url=self.url, query=sql).load()

    def read(self, table: str, key: str) -> DataFrame:
        """Read a full table in parallel, range-partitioned on `key`."""
        lower_bound, upper_bound = self.query(
            f'select min("{key}") as low, max("{key}") as high from {table}'
        ).first()
        partition_options = {
            "partitionColumn": key,
            "lowerBound": lower_bound or 0,
            "upperBound": upper_bound or 0,
        }
        return (
            self.spark.read.format("jdbc")
            .options(**self._options(table), **partition_options)
            .load()
        )

    def has_table(self, table: str) -> bool:
        """Return whether the table exists."""
        with self._connection(table) as (connection, options):
            return self._jdbc.JdbcUtils.tableExists(connection, options)

    def drop_table(self, table: str) -> None:
        """Drop the table if it exists."""
        if self.has_table(table):
            self._execute(table, f"drop table {table}")

    def create_table(
        self,
        table: str,
        template_df: DataFrame,
        key: str,
        foreign_key: tuple[str, str] | None = None,
    ) -> None:
        """Create an empty table with a primary key. `foreign_key` is a (table, column) pair with cascading deletes."""
        schema = template_df.withColumn(key, F.coalesce(key, F.lit(0)))._jdf.schema()
        dialect = self._dialect
        no_overrides = self.spark._jvm.scala.Option.empty()
        clauses = [
            self._jdbc.JdbcUtils.schemaString(dialect, schema, True, no_overrides),
            f'primary key ("{key}")',
        ]
        if foreign_key:
            clauses.append(
                'foreign key ("{1}") references {0} ("{1}") on delete cascade'.format(
                    *foreign_key
                )
            )
        self._execute(table, f"create table {table} ({', '.join(clauses)})")

    def add_missing(self, table: str, df: DataFrame, key: str) -> None:
        """Batch-insert rows whose primary key is not yet in the table, writing NaN as null.

        Tasks commit independently, so a task retried after its commit hits a primary key violation. The missing rows
        are then recomputed and the insert is retried.
        """
        sanitized_df = self._storable(df, table)
        for attempts_left in reversed(range(_MAX_ATTEMPTS)):
            missing_df = materialize(
                sanitized_df.join(self.read(table, key), key, "left_anti"), "missing"
            )
            try:
                return self._insert(table, missing_df)
            except (Py4JJavaError, PySparkException) as error:
                if not attempts_left:
                    raise DatabaseError(
                        f"{table} does not take the rows that were sent"
                    ) from error

    def _insert(self, table: str, df: DataFrame) -> None:
        df.write.format("jdbc").mode("append").options(
            **self._options(table), batchsize=BATCH_ROWS
        ).save()

    def _options(self, table: str) -> dict:
        return {"url": self.url, "dbtable": table, "numPartitions": self.connections}

    def _execute(self, table: str, sql: str) -> None:
        with self._connection(table) as (connection, _), closing(
            connection.createStatement()
        ) as statement:
            statement.execute(sql)

    @contextmanager
    def _connection(self, table: str) -> Iterator[tuple]:
        """Open a connection through Spark's connection factory so that it resolves the same JDBC driver."""
        settings = self.spark._jvm.PythonUtils.toScalaMap(
            {"url": self.url, "dbtable": table}
        )
        options = self._jdbc.JdbcOptionsInWrite(settings)
        with closing(
            self._dialect.createConnectionFactory(options).apply(-1)
        ) as connection:
            yield connection, options

    @property
    def _jdbc(self):
        return self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc

    @property
    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _storable(self, df: DataFrame, table: str) -> DataFrame:
        """Replace NaN with null. On Derby, which cannot store infinities, also replace those and log a warning."""
        if not self._is_derby:
            return nan_to_null(df)
        double_cols = [column for column, dtype in df.dtypes if dtype == "double"]
        infinite_counts = df.agg(
            F.lit(0),
            *(F.count_if(F.abs(column) == float("inf")) for column in double_cols),
        ).first()[1:]
        for column, count in zip(double_cols, infinite_counts, strict=True):
            if count:
                logger.warning(
                    "%s.%s: %d infinite values are sent as null", table, column, count
                )
        return df.withColumns(
            {
                column: F.when(F.abs(column) < float("inf"), F.col(column))
                for column in double_cols
            }
        )


def embedded_database_url(spark: SparkSession, purpose: str) -> str | None:
    """Return an embedded Derby URL for local experiments, or None on a cluster, where executors could not reach it."""
    if not folders.is_local(spark):
        return None
    system = spark._jvm.java.lang.System
    if system.getProperty("derby.stream.error.file") is None:
        system.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
    return f"jdbc:derby:{_embedded_database_dir().name}/{uuid.uuid5(uuid.NAMESPACE_URL, purpose)};create=true"


@cache
def _embedded_database_dir() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="seamark-trial-", ignore_cleanup_errors=True)

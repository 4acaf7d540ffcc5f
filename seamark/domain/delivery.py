"""Readers for a delivery: a directory containing the four sources, each as a Parquet table or as CSV.

Both formats are read as raw rows: `line_no` and `operation_id` as bigint, and all other columns as strings.
"""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamark.domain.columns import (
    FILE_RENAMES,
    HEADER_TAG,
    OPERATION_KEY,
    LINE_NO,
    COLUMN_ALIASES,
    SOURCE_COLUMNS,
    SOURCES,
)
from seamark.functions.parsing import parse_as
from seamark.operators.shape import (
    rename_if_absent,
    disambiguate_column_names,
    strip_from_names,
    union_labelled,
)
from seamark.session import map_concurrently
from seamark.sources import folders
from seamark.sources.csv_files import MalformedCsvError, read_csv_as_text
from seamark.sources.tables import (
    empty_table,
    has_table,
    read_table,
    text_table,
    write_table,
)

logger = logging.getLogger(__name__)

# Candidate names for a source's CSV file or directory, in lookup order.
CSV_NAME_PATTERNS = (
    "{}.csv",
    "{}_validated.csv",
    "{}_normalized.csv",
    "source_name={}",
)

# The table where a stage records problems with its input.
INPUT_PROBLEMS_TABLE = "input_problems"

# Spark error conditions caused by corrupt input files.
_INPUT_ERRORS = (
    "FAILED_READ_FILE",
    "CANNOT_READ_FILE_FOOTER",
    "UNABLE_TO_INFER_SCHEMA",
)


class UnreadableSourceError(ValueError):
    """The upstream stage that wrote a delivery could not read one of its sources."""


class MissingSourceError(FileNotFoundError):
    """A delivery has no table or file for a source."""


def raw_table_name(source: str) -> str:
    """Return the name of the Parquet table that holds a source's raw rows."""
    return f"raw_{source}"


def get_raw_schema(source: str) -> str:
    """Return the DDL schema of a source's raw rows."""
    columns = (LINE_NO, *SOURCE_COLUMNS[source])
    return ", ".join(
        f"{column} {'bigint' if column in (LINE_NO, OPERATION_KEY) else 'string'}"
        for column in columns
    )


def read_source(
    spark: SparkSession,
    folder: str,
    source: str,
    csv_names: Sequence[str] = CSV_NAME_PATTERNS,
) -> DataFrame:
    """Read one source's raw rows. CSV columns are matched by name, including legacy and long-form aliases.

    If a file has non-numeric ids, their raw values are kept in an extra `unreadable_id` column.
    """
    if has_table(spark, folder, INPUT_PROBLEMS_TABLE):
        problems_df = read_table(spark, folder, INPUT_PROBLEMS_TABLE).filter(
            F.col("source_name") == source
        )
        if not problems_df.filter("problem = 'unreadable'").isEmpty():
            raise UnreadableSourceError(
                f"{folder} was made from a delivery whose {source} could not be read"
            )
    if has_table(spark, folder, raw_table_name(source)):
        return read_table(spark, folder, raw_table_name(source))
    for path in (folders.join(folder, pattern.format(source)) for pattern in csv_names):
        if folders.exists(spark, path):
            raw_df = strip_from_names(
                read_csv_as_text(spark, path, LINE_NO), HEADER_TAG
            )
            raw_df = rename_if_absent(
                rename_if_absent(raw_df, FILE_RENAMES[source]), COLUMN_ALIASES
            )
            return _with_numeric_id(
                disambiguate_column_names(raw_df, (LINE_NO, *SOURCE_COLUMNS[source]))
            )
    raise MissingSourceError(f"{folder} holds no {source}")


def _with_numeric_id(df: DataFrame) -> DataFrame:
    """Parse `operation_id` as bigint. Unlike other integers, an id may use all 19 digits."""
    if OPERATION_KEY not in df.columns:
        return df.withColumn(OPERATION_KEY, F.expr("bigint(null)"))
    parsed_id = F.expr(
        f"if({OPERATION_KEY} rlike '^-?[0-9]{{19}}$', try_cast({OPERATION_KEY} as bigint), {parse_as(OPERATION_KEY, 'bigint')})"
    )
    invalid_id = F.when(
        parsed_id.isNull() & (F.col(OPERATION_KEY) != ""), F.col(OPERATION_KEY)
    )
    if not df.filter(invalid_id.isNotNull()).isEmpty():
        df = df.withColumn("unreadable_id", invalid_id)
    return df.withColumn(OPERATION_KEY, parsed_id)


def read_delivery(
    spark: SparkSession, folder: str, sources: Iterable[str] = SOURCES
) -> dict[str, DataFrame]:
    """Read each source's raw rows. The first source is required; other missing sources are logged and read as empty."""
    sources = list(sources)

    def read_or_empty(source: str) -> DataFrame:
        try:
            return read_source(spark, folder, source)
        except MissingSourceError as error:
            if source == sources[0]:
                raise
            logger.warning("%s; it is taken as empty", error)
            return empty_table(spark, get_raw_schema(source))

    return map_concurrently(spark, sources, read_or_empty)


def union_source_reports(
    spark: SparkSession, folder: str, report_fn: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """Union the results of `report_fn(df, source)` for the four sources, adding a `source_name` column."""
    source_dfs = read_delivery(spark, folder)
    return union_labelled(
        map_concurrently(
            spark, source_dfs, lambda source: report_fn(source_dfs[source], source)
        ),
        "source_name",
    )


def try_each_source[T](
    spark: SparkSession, folder: str, process_fn: Callable[[DataFrame, str], T]
) -> tuple[dict[str, T], dict[str, str]]:
    """Run `process_fn(df, source)` on all sources concurrently. A read failure in one does not stop the others.

    Returns the results by source, and the problem for each failed source: 'missing' or 'unreadable'. Any other
    error, such as a write failure, is raised.
    """

    def try_process(source: str) -> tuple[T | None, str | None]:
        try:
            return process_fn(read_source(spark, folder, source), source), None
        except MissingSourceError as error:
            logger.warning("%s", error)
            return None, "missing"
        except (
            MalformedCsvError,
            UnreadableSourceError,
            PySparkException,
            Py4JJavaError,
        ) as error:
            is_input_error = any(condition in str(error) for condition in _INPUT_ERRORS)
            if not (
                is_input_error
                or isinstance(error, MalformedCsvError | UnreadableSourceError)
            ):
                raise
            logger.exception("%s could not be processed", source)
            return None, "unreadable"

    outcomes = map_concurrently(spark, SOURCES, try_process)
    results = {
        source: result for source, (result, problem) in outcomes.items() if not problem
    }
    return results, {
        source: problem for source, (_, problem) in outcomes.items() if problem
    }


def write_input_problems(
    spark: SparkSession,
    folder: str,
    problems: Mapping[str, str],
    missing_columns: Iterable[tuple[str, str]] = (),
) -> DataFrame:
    """Write a table of the sources a stage could not read and the declared columns missing from the other sources."""
    rows = [(source, problem, None) for source, problem in problems.items()]
    rows += [(source, "missing_column", column) for source, column in missing_columns]
    return write_table(
        text_table(spark, ["source_name", "problem", "column_name"], rows),
        folder,
        INPUT_PROBLEMS_TABLE,
    )

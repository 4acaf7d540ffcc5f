"""Shared helpers for the landed files table, which stores the full content of each download in one row."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamark.domain.columns import FILE_RENAMES, HEADER_TAG, SOURCE_COLUMNS
from seamark.functions.sql_text import literal, literals
from seamark.operators.sizing import repartition_if_small
from seamark.sources.csv_text import parse_named_records, renamed_header
from seamark.sources.tables import read_table

LANDED_TABLE = "landed_files"
LANDED_SCHEMA = "file_id bigint, title string, landed_at timestamp, csv_text string"

# Suffixes that follow the source name in a file's title: one for originals, one for externally validated copies.
PLAIN_SUFFIX = ".csv"
VALIDATED_SUFFIX = "_validated.csv"


def read_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed files table from `data_dir`."""
    return repartition_if_small(
        read_table(spark, data_dir, LANDED_TABLE, LANDED_SCHEMA)
    )


def filter_source_files(
    files_df: DataFrame,
    sources: Iterable[str],
    suffixes: Iterable[str] = (PLAIN_SUFFIX,),
) -> DataFrame:
    """Keep files whose title exactly matches a source name plus one of the suffixes, and add `source_name`."""
    source_by_title = {
        source + suffix: source for source in sources for suffix in suffixes
    }
    when_clauses = " ".join(
        f"when {literal(title)} then {literal(source)}"
        for title, source in source_by_title.items()
    )
    return files_df.filter(f"title in ({literals(source_by_title)})").selectExpr(
        "*", f"case title {when_clauses} end as source_name"
    )


def parse_source_records(
    parsed_files_df: DataFrame, source: str, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Parse a source's files into `passthrough_columns`, `record_no` and string columns, resolving header aliases."""
    untagged_header = F.expr(
        f"transform(header, name -> replace(name, {literal(HEADER_TAG)}, ''))"
    )
    files_df = parsed_files_df.filter(F.col("source_name") == source).withColumn(
        "header", untagged_header
    )
    files_df = files_df.withColumn(
        "header", F.expr(renamed_header("header", FILE_RENAMES[source]))
    )
    header_names = [
        FILE_RENAMES[source].get(column, column) for column in SOURCE_COLUMNS[source]
    ]
    return (
        parse_named_records(files_df, passthrough_columns, header_names)
        .drop("fields")
        .toDF(*passthrough_columns, "record_no", *SOURCE_COLUMNS[source])
    )


def find_unreadable_files(parsed_files_df: DataFrame) -> DataFrame:
    """Return the id, title and landing time of each file that is not well-formed CSV."""
    return parsed_files_df.filter("not is_readable").select(
        "file_id", "title", "landed_at"
    )

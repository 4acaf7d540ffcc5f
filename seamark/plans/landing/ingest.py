"""Ingest one download per day and source, and detect schema drift in file headers."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seamark.domain.columns import FILE_RENAMES, HEADER_TAG, SOURCE_COLUMNS, SOURCES
from seamark.functions import utc
from seamark.functions.sql_text import literal, literals
from seamark.operators.dedupe import last_per_key
from seamark.operators.sizing import shuffle_partitions
from seamark.plans.landing.files import (
    PLAIN_SUFFIX,
    VALIDATED_SUFFIX,
    filter_source_files,
    read_landed,
)
from seamark.sources import folders
from seamark.sources.csv_text import parse_headers, renamed_header
from seamark.sources.tables import empty_table, write_table

MANIFEST_KEY = ["landing_day", "source_name"]


def ingest(files_df: DataFrame, raw_dir: str) -> DataFrame:
    """Copy one file per day and source to the raw zone, and write and return the manifest of all days and sources.

    Originals take precedence over validated copies, then later downloads over earlier ones. Failed downloads and
    unrecognized titles are skipped. Files are written unchanged except for an added trailing newline, and each daily
    partition under `files` can be loaded as a delivery.
    """
    files_df = files_df.withColumn("landing_day", utc.to_utc_date("landed_at"))
    candidates_df = filter_source_files(
        files_df.filter("csv_text is not null"),
        SOURCES,
        (PLAIN_SUFFIX, VALIDATED_SUFFIX),
    )
    is_original = f"title = concat(source_name, {literal(PLAIN_SUFFIX)}) as is_original"
    metadata_df = candidates_df.selectExpr(
        "* except (csv_text)", is_original, "bigint(octet_length(csv_text)) as n_bytes"
    )
    selected_df = last_per_key(
        metadata_df, MANIFEST_KEY, ["is_original", "landed_at", "file_id"]
    )

    days_df = files_df.select("landing_day").distinct()
    manifest_keys_df = days_df.withColumn(
        "source_name", F.explode(F.lit(list(SOURCES)))
    )
    n_found = (
        F.count("file_id")
        .over(Window.partitionBy("landing_day"))
        .cast("int")
        .alias("n_found")
    )
    manifest_df = manifest_keys_df.join(selected_df, MANIFEST_KEY, "left").select(
        *MANIFEST_KEY, "file_id", "title", "n_bytes", n_found
    )
    manifest_df = write_table(manifest_df, raw_dir, "manifest")

    contents_df = candidates_df.join(manifest_df, "file_id", "left_semi").select(
        *MANIFEST_KEY, "csv_text"
    )
    contents_df = contents_df.repartition(
        shuffle_partitions(files_df.sparkSession), "landing_day"
    )
    contents_df.write.mode("overwrite").partitionBy(*MANIFEST_KEY).text(
        folders.join(raw_dir, "files")
    )
    return manifest_df


def read_raw_files(raw_dir: str, manifest_df: DataFrame) -> DataFrame:
    """Add `csv_text` to the given manifest rows, reading only the partitions for their landing days."""
    spark = manifest_df.sparkSession
    schema = "csv_text string, landing_day date, source_name string"
    days = [
        day
        for (day,) in manifest_df.selectExpr("string(landing_day)").distinct().collect()
    ]
    contents_df = empty_table(spark, schema)
    if days:
        contents_df = spark.read.schema(schema).text(
            folders.join(raw_dir, "files"), wholetext=True
        )
        contents_df = contents_df.filter(f"string(landing_day) in ({literals(days)})")
    return contents_df.join(manifest_df, MANIFEST_KEY, "right")


def find_header_drift(files_df: DataFrame) -> DataFrame:
    """Return the missing and unexpected columns of each readable source file, after applying the known renames."""

    def build_source_case_sql(build_expr: Callable[[str], str]) -> str:
        when_clauses = (
            f"when {literal(source)} then {build_expr(source)}" for source in SOURCES
        )
        return f"case source_name {' '.join(when_clauses)} end"

    def build_expected_columns_sql(source: str) -> str:
        return f"array({literals(FILE_RENAMES[source].get(column, column) for column in SOURCE_COLUMNS[source])})"

    def build_problems_sql(columns_sql: str, problem: str) -> str:
        return f"transform({columns_sql}, name -> struct(name as column_name, source_name, '{problem}' as problem))"

    untagged_header = (
        f"transform(header, name -> replace(name, {literal(HEADER_TAG)}, '')) as header"
    )
    headers_df = (
        parse_headers(filter_source_files(files_df, SOURCES))
        .filter("is_readable")
        .selectExpr("file_id", "source_name", untagged_header)
    )
    headers_df = headers_df.selectExpr(
        "file_id",
        "source_name",
        f"{build_source_case_sql(lambda source: renamed_header('header', FILE_RENAMES[source]))} as found",
        f"{build_source_case_sql(build_expected_columns_sql)} as expected",
    )
    problem_exprs = build_problems_sql(
        "array_except(expected, found)", "missing"
    ), build_problems_sql("array_except(found, expected)", "unexpected")
    return headers_df.selectExpr(
        "file_id", f"inline(concat({', '.join(problem_exprs)}))"
    )


def ingest_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed files into a raw zone and return the selected file, if any, for each day and source."""
    return ingest(read_landed(spark, data_dir), folders.new_run_folder(spark, "raw"))


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and unexpected columns in the landed files."""
    return find_header_drift(read_landed(spark, data_dir))

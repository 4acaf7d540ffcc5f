"""Parse landed CSV files into record tables. Columns are matched by name, and corrupt files do not fail the run."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamark.domain.columns import (
    FILE_RENAMES,
    OPERATIONS,
    PEOPLE,
    SOURCE_COLUMNS,
    SOURCES,
)
from seamark.domain.schemas import FLAT_SCHEMAS
from seamark.functions.sql_text import literals
from seamark.functions.text import MISSING_MARKERS, unless_marker
from seamark.operators.shape import empty_to_null, markers_to_null, union_all
from seamark.operators.validation import validate_rows
from seamark.plans.landing.files import (
    PLAIN_SUFFIX,
    VALIDATED_SUFFIX,
    filter_source_files,
    read_landed,
    find_unreadable_files,
)
from seamark.session import run_concurrently
from seamark.sources.csv_text import parse_named_records, parse_headers, renamed_header
from seamark.sources.folders import new_run_folder
from seamark.sources.tables import write_table, write_tables


def stage_source(files: DataFrame, source: str, staging_dir: str) -> DataFrame:
    """Stage a source's records as strings, with empty fields as null, and write a table of unreadable files."""
    files_with_headers = parse_headers(filter_source_files(files, [source]))
    renamed = files_with_headers.withColumn(
        "header", F.expr(renamed_header("header", FILE_RENAMES[source]))
    )
    records = empty_to_null(
        parse_named_records(renamed, ["file_id"], _file_columns(source)).drop("fields")
    )
    return write_tables(
        {
            source: records,
            f"{source}_unreadable": find_unreadable_files(files_with_headers),
        },
        staging_dir,
    )[source]


def convert_to_parquet(files: DataFrame, output_dir: str) -> DataFrame:
    """Write one Parquet table per source, with missing values as null, and return per-file statistics.

    A source's known columns become table columns. Any extra columns are stored in the `other_columns` map.
    """
    files_with_headers = parse_headers(
        filter_source_files(files, SOURCES, (PLAIN_SUFFIX, VALIDATED_SUFFIX))
    )
    tables = {
        source: _parse_all_columns(
            files_with_headers.filter(f"source_name = '{source}'"), source
        )
        for source in SOURCES
    }
    n_columns_expr = "if(is_readable, array_size(header), null) as n_columns"
    tables["files"] = files_with_headers.selectExpr(
        "file_id", "source_name", "is_readable", n_columns_expr
    )
    written = write_tables(tables, output_dir)

    records = union_all(
        written[source].select("file_id", "n_values") for source in SOURCES
    )
    counts = records.groupBy("file_id").agg(
        F.count("*").alias("n_records"), F.sum("n_values").alias("n_values")
    )
    return (
        written["files"]
        .join(counts, "file_id", "left")
        .selectExpr(
            *written["files"].columns,
            "if(is_readable, coalesce(n_records, 0), null) as n_records",
            "n_columns * coalesce(n_records, 0) - coalesce(n_values, 0) as n_missing",
        )
    )


def process_people(files: DataFrame, output_dir: str) -> DataFrame:
    """Validate people records without text normalization, rejecting the whole file if a column is missing.

    Valid records are written to the `folder=processed` partition, and all others to `folder=rejects`.
    """
    columns = SOURCE_COLUMNS[PEOPLE]
    files_with_headers = parse_headers(filter_source_files(files, [PEOPLE]))
    has_all_columns = F.expr(
        f"array_size(array_except(array({literals(columns)}), header)) = 0"
    )
    records = parse_named_records(
        files_with_headers.withColumn("is_complete", has_all_columns),
        ["file_id", "is_complete"],
        columns,
    )
    validation = validate_rows(
        records.drop("fields"), replace(FLAT_SCHEMAS[PEOPLE], prepare=markers_to_null)
    )
    status_expr = "case when not is_complete then 'file_rejected' when is_valid then 'valid' else 'rejected' end as verdict"
    validated = validation.rows.selectExpr(
        "file_id", "record_no", *columns, status_expr, "reasons", "delivered"
    )
    validated = validated.withColumn(
        "folder", F.expr("if(verdict = 'valid', 'processed', 'rejects')")
    )
    written, _ = run_concurrently(
        files.sparkSession,
        lambda: write_table(validated, output_dir, PEOPLE, partition_by=["folder"]),
        lambda: write_table(
            find_unreadable_files(files_with_headers),
            output_dir,
            f"{PEOPLE}_unreadable",
        ),
    )
    return written.drop("reasons", "delivered", "folder")


def stage_landed_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed operation files into an all-string staging table."""
    return stage_source(
        read_landed(spark, data_dir), OPERATIONS, new_run_folder(spark, "staging")
    )


def convert_landed_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every source's landed files to Parquet and return column, record and missing-value counts per file."""
    return convert_to_parquet(
        read_landed(spark, data_dir), new_run_folder(spark, "converted")
    )


def process_landed_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the landed people files and return each typed record with its validation status."""
    return process_people(read_landed(spark, data_dir), new_run_folder(spark, "people"))


def _file_columns(source: str) -> list[str]:
    return [
        FILE_RENAMES[source].get(column, column) for column in SOURCE_COLUMNS[source]
    ]


def _parse_all_columns(files_with_headers: DataFrame, source: str) -> DataFrame:
    """Parse records into their known columns, `other_columns`, and `n_values` (the count of non-missing fields)."""
    known_columns = list(dict.fromkeys([*_file_columns(source), *FILE_RENAMES[source]]))
    extra_columns_expr = f"array_except(header, array({literals(known_columns)}))"
    extra_positions_expr = f"transform({extra_columns_expr}, name -> (name, array_position(header, name) as at))"
    records = parse_named_records(
        files_with_headers.withColumn("others", F.expr(extra_positions_expr)),
        ["file_id", "others"],
        known_columns,
    )
    value_expr = unless_marker("get(fields, int(other.at) - 1)")
    return markers_to_null(records).selectExpr(
        "* except (others, fields)",
        f"map_from_entries(transform(others, other -> (other.name, {value_expr}))) as other_columns",
        f"array_size(filter(fields, field -> field not in ({literals(MISSING_MARKERS)}))) as n_values",
    )

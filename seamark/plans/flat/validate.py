"""Validation stage: validate each source independently against the flat schema and write valid and rejected rows.

Under the output directory, `checked/<source>.parquet/is_valid=true` holds the valid rows with typed values. `rejects`
holds the rejected rows as cleaned text (`<source>_rejected`) and one row per failure (`<source>_reasons`).
"""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from seamark.domain.columns import (
    OPERATION_KEY,
    LINE_NO,
    OPERATIONS,
    PEOPLE,
    SOURCES,
    STATS,
    VESSELS,
)
from seamark.domain.delivery import read_source, try_each_source, write_input_problems
from seamark.domain.schemas import FLAT_SCHEMAS
from seamark.functions.text import clean_text_columns
from seamark.operators.shape import count_rows_wide, union_labelled
from seamark.operators.validation import (
    ValidationResult,
    validate_rows,
    validate_and_save,
    validate_status_only,
    explode_failures,
)
from seamark.session import UNSORTED_WRITES, map_concurrently, run_concurrently, using
from seamark.sources.csv_files import write_csv
from seamark.sources.folders import join, new_run_folder, new_scratch_folder
from seamark.sources.resumable import ResumableOutput
from seamark.sources.tables import materialize, write_table


class Rejects(NamedTuple):
    """A source's persisted rejected rows and their validation failures."""

    lines: DataFrame
    failures: DataFrame


def check_source(
    lines: DataFrame, source: str, output: ResumableOutput
) -> ValidationResult:
    """Clean, cast and validate a source's rows in one pass, and return the persisted result."""
    return validate_and_save(lines, FLAT_SCHEMAS[source], output, f"checked/{source}")


def quarantine(
    result: ValidationResult, source: str, output: ResumableOutput
) -> Rejects:
    """Write a source's rejected rows and their failures to the rejects directory."""
    rejected_df = result.rejected
    written_tables = run_concurrently(
        output.spark,
        lambda: output.table(f"rejects/{source}_rejected", lambda: rejected_df),
        lambda: output.table(
            f"rejects/{source}_reasons",
            lambda: explode_failures(rejected_df, [LINE_NO]),
        ),
    )
    return Rejects(*written_tables)


def valid_operation_ids(lines: DataFrame) -> DataFrame:
    """Return the materialized ids of valid operations, for jobs that only need the parent keys."""
    return materialize(
        validate_status_only(
            lines, FLAT_SCHEMAS[OPERATIONS], [OPERATION_KEY]
        ).valid.select(OPERATION_KEY),
        "valid_ids",
    )


def validate(spark: SparkSession, delivery_dir: str, output_dir: str) -> DataFrame:
    """Validate the four sources and return per-source counts of the rows and failures written.

    A missing or unreadable source gets null counts and does not stop the others. The `input_problems` table lists such
    sources, along with any declared columns missing from the others.
    """
    output = ResumableOutput(spark, output_dir)
    missing_columns = []

    def validate_source(lines: DataFrame, source: str) -> DataFrame:
        missing_columns.extend(
            (source, column) for column in FLAT_SCHEMAS[source].missing_from(lines)
        )
        result = check_source(lines, source, output)
        rejected_df, failures_df = quarantine(result, source, output)
        return count_rows_wide(
            n_lines=result.rows,
            n_valid=result.valid,
            n_rejected=rejected_df,
            n_failures=failures_df,
        )

    with using(spark, UNSORTED_WRITES):
        reports, failed_sources = try_each_source(spark, delivery_dir, validate_source)
    write_input_problems(spark, output_dir, failed_sources, missing_columns)

    count_columns = ("n_lines", "n_valid", "n_rejected", "n_failures")
    null_counts_df = spark.range(1).selectExpr(
        *(f"bigint(null) as {column}" for column in count_columns)
    )
    return union_labelled(
        {source: reports.get(source, null_counts_df) for source in SOURCES},
        "source_name",
    )


def validate_to_csv(
    spark: SparkSession, delivery_dir: str, output_dir: str
) -> DataFrame:
    """Validate each source, export three CSVs for manual review or external tools, and return their row counts.

    `<source>_validated.csv` can be loaded as a delivery. `<source>_rejected.csv` can be repaired and resubmitted, and
    `<source>_reasons.csv` lists what to fix. Values are kept as cleaned text so that casting and reserializing cannot
    alter them. Unreadable sources are listed in `input_problems`.
    """

    def export_source(lines: DataFrame, source: str) -> DataFrame:
        cleaned_df = clean_text_columns(lines).selectExpr("*", "struct(*) as _line")
        result = validate_status_only(
            cleaned_df,
            replace(FLAT_SCHEMAS[source], prepare=None),
            ["_line"],
            keys_from=lines,
        )
        flagged_df = result.rows.selectExpr(
            "_line.*", "reasons", "reasons = '' as _is_valid"
        )
        # Partition by validity so that each output scans only the rows it needs.
        flagged_df = write_table(
            flagged_df, new_scratch_folder(spark), "judged", partition_by=["_is_valid"]
        )
        rejected_df = flagged_df.filter("not _is_valid").drop("_is_valid")
        outputs = {
            "validated": flagged_df.filter("_is_valid").drop("reasons", "_is_valid"),
            "rejected": rejected_df,
            "reasons": explode_failures(rejected_df, [LINE_NO]),
        }
        map_concurrently(
            spark,
            outputs,
            lambda name: write_csv(
                outputs[name], join(output_dir, f"{source}_{name}.csv")
            ),
        )
        return count_rows_wide(**{f"n_{name}": df for name, df in outputs.items()})

    with using(spark, UNSORTED_WRITES):
        reports, failed_sources = try_each_source(spark, delivery_dir, export_source)
    problems_df = write_input_problems(spark, output_dir, failed_sources)
    return union_labelled(reports, "source_name") if reports else problems_df


def validate_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a delivery and return each source's total, valid and rejected row counts and its failure count."""
    return validate(spark, data_dir, new_run_folder(spark, "validated"))


def validate_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid operation rows, cast to their declared types."""
    return _validate_one(spark, data_dir, OPERATIONS).valid.selectExpr(
        LINE_NO, *FLAT_SCHEMAS[OPERATIONS].types
    )


def validate_flotteurs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all vessel rows, cast to their declared types, with an `is_valid` flag."""
    return _validate_one(spark, data_dir, VESSELS).rows.selectExpr(
        LINE_NO, *FLAT_SCHEMAS[VESSELS].types, "is_valid"
    )


def validate_resultats_humain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the human outcome rows whose counts are non-null, consistent integers."""
    return _validate_one(spark, data_dir, PEOPLE).valid.selectExpr(
        LINE_NO, *FLAT_SCHEMAS[PEOPLE].types
    )


def validate_operations_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid statistics rows with typed columns. Undeclared columns are written but not returned."""
    return _validate_one(spark, data_dir, STATS).valid.selectExpr(
        LINE_NO, *FLAT_SCHEMAS[STATS].types
    )


def rejected_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the operation rows that fail validation, as cleaned text with all their `reasons`."""
    result = validate_rows(
        read_source(spark, data_dir, OPERATIONS), FLAT_SCHEMAS[OPERATIONS]
    )
    return write_table(
        result.rejected, new_run_folder(spark, "rejects"), f"{OPERATIONS}_rejected"
    )


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every validation failure in the four sources, with its line number, column, rule and value."""
    rejects_dir = new_run_folder(spark, "rejects")

    def write_reasons(source: str) -> DataFrame:
        rejected_df = validate_status_only(
            read_source(spark, data_dir, source), FLAT_SCHEMAS[source], [LINE_NO]
        ).rejected
        return write_table(
            explode_failures(rejected_df, [LINE_NO]), rejects_dir, f"{source}_reasons"
        )

    return union_labelled(
        map_concurrently(spark, SOURCES, write_reasons), "source_name"
    )


def _validate_one(spark: SparkSession, data_dir: str, source: str) -> ValidationResult:
    output = ResumableOutput(spark, new_run_folder(spark, "validated"))
    result = check_source(read_source(spark, data_dir, source), source, output)
    quarantine(result, source, output)
    return result

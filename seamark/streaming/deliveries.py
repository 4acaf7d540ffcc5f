"""Streaming validation of delivered files and rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamark.domain.columns import (
    OPERATION_KEY,
    LINE_NO,
    OPERATIONS,
    PEOPLE,
    SOURCE_COLUMNS,
    VESSELS,
)
from seamark.domain.delivery import get_raw_schema, raw_table_name
from seamark.domain.schemas import FLAT_SCHEMAS
from seamark.domain.store import to_ddl_schema
from seamark.operators.dedupe import last_per_key
from seamark.operators.shape import union_all
from seamark.operators.validation import validate_rows
from seamark.plans.landing.files import (
    LANDED_TABLE,
    LANDED_SCHEMA,
    filter_source_files,
    find_unreadable_files,
)
from seamark.session import run_concurrently
from seamark.sources.csv_text import parse_named_records, parse_headers
from seamark.sources.tables import empty_table, materialize
from seamark.streaming.job import StreamJob, kept


class ValidatingJob(StreamJob):
    """Base job that writes typed rows to `valid`, and invalid rows to `rejected` with their reasons and raw text."""

    source: str
    row_schema: str

    def __init__(self, spark: SparkSession, input_dir: str, output_dir: str):
        super().__init__(spark, input_dir, output_dir)
        empty_result = validate_rows(
            empty_table(spark, self.row_schema), FLAT_SCHEMAS[self.source].row_by_row()
        )
        self.valid = self.appended("valid", empty_result.valid.schema)
        self.rejected = self.appended(
            "rejected", empty_result.rows.drop("is_valid").schema
        )

    def route(
        self, validated_df: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Append each validated row to `valid` or `rejected`, and return both sets of rows as written."""
        with kept(validated_df) as cached_df:
            valid_df = self.valid.add(batch_id, lambda: cached_df.filter("is_valid"))
            return valid_df, self.rejected.add(
                batch_id, lambda: cached_df.filter("not is_valid")
            )


class LandedVessels(ValidatingJob):
    """Appends the records of vessel files as they land. Malformed CSV files are listed in `unreadable`."""

    source = VESSELS
    row_schema = "file_id bigint, record_no bigint, " + to_ddl_schema(
        dict.fromkeys(SOURCE_COLUMNS[VESSELS], "string")
    )

    def stream(self) -> DataFrame:
        return filter_source_files(
            self.arrivals(LANDED_TABLE, LANDED_SCHEMA), [VESSELS]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_files = parse_headers(batch_df)
        records = parse_named_records(
            parsed_files, ["file_id"], SOURCE_COLUMNS[VESSELS]
        ).drop("fields")
        unreadable_files = find_unreadable_files(parsed_files)
        run_concurrently(
            self.spark,
            lambda: self.route(
                validate_rows(records, FLAT_SCHEMAS[VESSELS]).rows, batch_id
            ),
            lambda: self.appended("unreadable", unreadable_files.schema).add(
                batch_id, lambda: unreadable_files
            ),
        )

    def result(self) -> DataFrame:
        return self.valid.read()


class ValidatedPeople(ValidatingJob):
    """Routes each people row to the valid or the rejected table."""

    source = PEOPLE
    row_schema = get_raw_schema(PEOPLE)

    def stream(self) -> DataFrame:
        return validate_rows(
            self.arrivals(raw_table_name(PEOPLE), self.row_schema), FLAT_SCHEMAS[PEOPLE]
        ).rows

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.route(batch_df, batch_id)

    def result(self) -> DataFrame:
        all_rows = union_all([self.valid.read(), self.rejected.read()])
        return all_rows.selectExpr(
            *self.valid.schema.names, "reasons is null as is_valid", "reasons"
        )


class UniqueOperations(ValidatingJob):
    """Validates operation rows and enforces ID uniqueness across the whole stream, with no time limit.

    A row with a previously seen ID is rejected, and the earlier row with that ID is moved to `withdrawn`. Both are
    found through `seen`, which stores each ID once, with its row if valid, and is read only for the IDs in the batch.
    """

    source = OPERATIONS
    row_schema = get_raw_schema(OPERATIONS)

    def __init__(self, spark: SparkSession, input_dir: str, output_dir: str):
        super().__init__(spark, input_dir, output_dir)
        self.withdrawn = self.appended(
            "withdrawn", f"{self.valid.schema.toDDL()}, reasons string"
        )
        seen_schema = f"{self.valid.schema.toDDL()}, batch_id bigint"
        self.seen = self.merged(
            "seen",
            seen_schema,
            [OPERATION_KEY],
            lambda df: last_per_key(df, [OPERATION_KEY], ["batch_id"]),
        )

    def stream(self) -> DataFrame:
        return self.arrivals(raw_table_name(OPERATIONS), self.row_schema)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        schema = FLAT_SCHEMAS[OPERATIONS]
        if batch_id > 0:
            previously_seen = materialize(
                self.seen.read(before=batch_id, only=batch_df), "seen_before"
            )
            withdrawn_df = previously_seen.filter(f"{LINE_NO} is not null")
            self.withdrawn.add(
                batch_id,
                lambda: withdrawn_df.withColumn(
                    "reasons", F.lit(f"{OPERATION_KEY}:unique")
                ),
            )
            schema = schema.with_taken_keys(previously_seen)
        valid_df, rejected_df = self.route(
            validate_rows(batch_df, schema).rows, batch_id
        )
        seen_updates = union_all(
            [valid_df, rejected_df.select(OPERATION_KEY).dropna().distinct()]
        )
        self.seen.merge(
            batch_id, lambda: seen_updates.selectExpr("*", f"{batch_id}L as batch_id")
        )

    def result(self) -> DataFrame:
        return self.seen.read().filter(f"{LINE_NO} is not null").drop("batch_id")


def stream_landed_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, valid records from all landed vessel files."""
    return LandedVessels.run_afresh(spark, data_dir)


def stream_validate_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all available people rows, typed, with their validation status and rejection reasons."""
    return ValidatedPeople.run_afresh(spark, data_dir)


def stream_unique_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid operation rows whose ID is unique across all available input."""
    return UniqueOperations.run_afresh(spark, data_dir)

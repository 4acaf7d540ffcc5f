"""Incrementally load the store from the daily raw zone. Records from later days supersede those from earlier days.

Each run first records its input files in `runs/files`. Everything else it appends is a batch keyed by its run number,
so the next run can resume an interrupted one without losing or duplicating rows. Only new files are read and
validated; the four tables are then rebuilt from the valid records of all runs.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamark.domain.audit_log import (
    OPERATION_STRUCT,
    append_to_log,
    build_load_entries,
    read_log,
)
from seamark.domain.columns import (
    CHILD_TABLES,
    OPERATION_KEY,
    LINE_NO,
    OPERATIONS,
    SOURCES,
)
from seamark.domain.schemas import FLAT_SCHEMAS
from seamark.domain.store import (
    PRIMARY_KEYS,
    STORED_TYPES,
    to_ddl_schema,
    read_store,
    replacing_tables,
)
from seamark.operators.dedupe import last_per_key
from seamark.operators.joins import lookup, with_parent, without_parent
from seamark.operators.ordering import get_max_id, number_rows
from seamark.operators.rules import TableSchema, Unique
from seamark.operators.validation import (
    ValidationResult,
    validate_rows,
    explode_failures,
)
from seamark.plans.flat.load import summarize_store
from seamark.plans.landing.files import read_landed, parse_source_records
from seamark.plans.landing.ingest import MANIFEST_KEY, ingest, read_raw_files
from seamark.session import map_concurrently, run_concurrently
from seamark.sources import folders
from seamark.sources.batches import AppendOnlyTable
from seamark.sources.csv_text import parse_headers
from seamark.sources.resumable import ResumableOutput
from seamark.sources.tables import read_table, materialize, table_path

_FILES_SCHEMA = "landing_day date, source_name string, file_id bigint, run bigint"
_LINEAGE_TYPES = {"landing_day": "date", "file_id": "bigint", "record_no": "bigint"}


class DailyLoad:
    """Incremental loader from a raw zone to a store. Files are validated independently, so id uniqueness is per file."""

    def __init__(self, spark: SparkSession, raw_dir: str, store_dir: str):
        self._spark = spark
        self._raw_dir = str(raw_dir)
        self._store_dir = str(store_dir)
        self._files = self._batches("runs/files", _FILES_SCHEMA)
        self._finished = self._batches("runs/finished", "id bigint")
        self._records = {
            source: self._batches(
                f"runs/{source}",
                to_ddl_schema(
                    _LINEAGE_TYPES | {LINE_NO: "bigint"} | FLAT_SCHEMAS[source].types
                ),
            )
            for source in SOURCES
        }

    def catch_up(self, user: str | None = None) -> dict[str, DataFrame]:
        """Resume any interrupted run, load all unprocessed files, and return the four stored tables."""
        manifest_df = read_table(self._spark, self._raw_dir, "manifest").filter(
            "file_id is not null"
        )
        while True:
            run_id = len(self._finished.batch_ids())
            pending_df = manifest_df.join(self._files.read(), "file_id", "left_anti")
            if (
                run_id
                and str(run_id) not in self._files.batch_ids()
                and pending_df.isEmpty()
            ):
                return read_store(self._spark, self._store_dir)
            self._load(
                run_id,
                self._files.add(
                    run_id,
                    lambda: pending_df.withColumn("run", F.lit(run_id).cast("bigint")),
                ),
                user,
            )

    def origins(self) -> DataFrame:
        """Return each stored operation's lineage: `landing_day`, `file_id` and `n_days` (days with a valid record)."""
        lineage_df = self._counting(OPERATIONS, self._files.read()).select(
            OPERATION_KEY, "landing_day", "file_id"
        )
        return last_per_key(
            lineage_df, [OPERATION_KEY], ["landing_day"], F.count("*").alias("n_days")
        )

    def _load(self, run_id: int, files_df: DataFrame, user: str | None) -> None:
        spark = self._spark
        output = ResumableOutput(self._spark, self._store_dir, f"day-run-{run_id}")
        parsed_files_df = materialize(
            parse_headers(read_raw_files(self._raw_dir, files_df)), "opened"
        )
        run_concurrently(
            spark,
            lambda: self._batches("rejects/unreadable_files", _FILES_SCHEMA).add(
                run_id, lambda: parsed_files_df.filter("not is_readable")
            ),
            lambda: map_concurrently(
                spark,
                SOURCES,
                lambda source: self._check(run_id, parsed_files_df, source),
            ),
        )
        latest_by_source = map_concurrently(
            spark,
            SOURCES,
            lambda source: materialize(
                self._latest(source, self._files.read()), "latest"
            ),
        )

        def write_source(source: str, df: DataFrame) -> DataFrame:
            df = (
                df
                if PRIMARY_KEYS[source] == OPERATION_KEY
                else df.withColumnRenamed(LINE_NO, PRIMARY_KEYS[source])
            )
            return output.table(source, lambda: df.selectExpr(*STORED_TYPES[source]))

        def write_child_table(child: str) -> None:
            write_source(
                child,
                with_parent(
                    latest_by_source[child], latest_by_source[OPERATIONS], OPERATION_KEY
                ),
            )
            output.table(
                f"waiting/{child}",
                lambda: without_parent(
                    latest_by_source[child], latest_by_source[OPERATIONS], OPERATION_KEY
                ),
            )

        def build_audit_entries() -> DataFrame:
            batch_df = self._records[OPERATIONS].read_batches([run_id])
            new_df = (
                latest_by_source[OPERATIONS]
                .join(batch_df, LINE_NO, "left_semi")
                .selectExpr(LINE_NO, OPERATION_KEY, f"{OPERATION_STRUCT} as new")
            )
            old_df = self._latest(
                OPERATIONS, self._files.read(without=run_id)
            ).selectExpr(OPERATION_KEY, f"{OPERATION_STRUCT} as old")
            max_audit_id = get_max_id(read_log(spark, self._store_dir), "audit_id")
            return build_load_entries(
                new_df.join(old_df, OPERATION_KEY, "left"), batch_df, max_audit_id, user
            )

        with replacing_tables(spark, self._store_dir, output.load_id):
            run_concurrently(
                spark,
                lambda: write_source(OPERATIONS, latest_by_source[OPERATIONS]),
                lambda: append_to_log(output, build_audit_entries),
            )
            map_concurrently(spark, CHILD_TABLES, write_child_table)
        self._finished.add(run_id, lambda: spark.range(run_id, run_id + 1))

    def _check(self, run_id: int, parsed_files_df: DataFrame, source: str) -> None:
        """Validate a source's records, then append the valid ones (continuing the line numbering) and the rejects."""
        records_df = materialize(
            parse_source_records(parsed_files_df, source, ["landing_day", "file_id"]),
            "records",
        )
        result = ValidationResult(
            materialize(
                validate_rows(
                    records_df, _scope_rules_per_file(FLAT_SCHEMAS[source])
                ).rows,
                "checked",
            ),
            is_saved=True,
        )
        valid_table = self._records[source]
        rejects = {
            "rejected": result.rejected,
            "reasons": explode_failures(result.rejected, list(_LINEAGE_TYPES)),
        }

        def append_rejects(name: str) -> DataFrame:
            return self._batches(f"rejects/{source}_{name}", rejects[name].schema).add(
                run_id, lambda: rejects[name]
            )

        def number_valid_rows() -> DataFrame:
            return number_rows(
                result.valid,
                list(_LINEAGE_TYPES),
                LINE_NO,
                after=get_max_id(valid_table.read(), LINE_NO),
            )

        run_concurrently(
            self._spark,
            lambda: valid_table.add(run_id, number_valid_rows),
            lambda: map_concurrently(self._spark, rejects, append_rejects),
        )

    def _counting(self, source: str, files_df: DataFrame) -> DataFrame:
        """Return a source's valid records from the most recently loaded file for each landing day."""
        latest_files_df = last_per_key(
            files_df.filter(F.col("source_name") == source), MANIFEST_KEY, ["run"]
        ).select("file_id")
        return lookup(
            self._records[source].read(), latest_files_df, ["file_id"], "left_semi"
        )

    def _latest(self, source: str, files_df: DataFrame) -> DataFrame:
        """Return each operation's records from the latest landing day on which it has any."""
        records_df = self._counting(source, files_df)
        latest_days_df = records_df.groupBy(OPERATION_KEY).agg(
            F.max("landing_day").alias("landing_day")
        )
        return lookup(
            records_df, latest_days_df, [OPERATION_KEY, "landing_day"], "left_semi"
        )

    def _batches(self, name: str, schema) -> AppendOnlyTable:
        return AppendOnlyTable(self._spark, table_path(self._store_dir, name), schema)


def load_landed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed files into a raw zone, load a store from it, and summarize each operation with its lineage."""
    raw_dir = folders.new_run_folder(spark, "raw")
    ingest(read_landed(spark, data_dir), raw_dir)
    return summarize_days(
        DailyLoad(spark, raw_dir, folders.new_run_folder(spark, "store"))
    )


def summarize_days(loader: DailyLoad) -> DataFrame:
    """Bring the store up to date and return each operation with its lineage and child table metrics."""
    tables = loader.catch_up()
    tables[OPERATIONS] = tables[OPERATIONS].join(loader.origins(), OPERATION_KEY)
    return summarize_store(tables, ["date_operation", "nombre_personnes_impliquees"])


def _scope_rules_per_file(schema: TableSchema) -> TableSchema:
    rules = (
        (
            replace(rule, keys=("file_id", *rule.keys))
            if isinstance(rule, Unique)
            else rule
        )
        for rule in schema.rules
    )
    return replace(schema, rules=tuple(rules))

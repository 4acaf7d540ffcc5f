"""Merge repaired rejects into a store populated by an earlier load.

Accepted rows are first staged in a ledger under `repairs`, where they are assigned ids. The ledger is seeded with the
load's valid orphan child rows. Ledger rows that are not yet stored, and whose parent operation exists, are then
appended to the stored tables. The merge is append-only and idempotent: resubmitting files or restarting it never
creates duplicates.
"""

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamark.domain.audit_log import read_log
from seamark.domain.columns import (
    CHILD_TABLES,
    OPERATION_KEY,
    LINE_NO,
    OPERATIONS,
    SOURCES,
)
from seamark.domain.delivery import MissingSourceError, read_source
from seamark.domain.schemas import FLAT_SCHEMAS
from seamark.domain.store import (
    PRIMARY_KEYS,
    STORED_TYPES,
    to_ddl_schema,
    get_last_load_id,
    read_stored,
)
from seamark.operators.joins import disable_broadcast, with_parent, without_parent
from seamark.operators.ordering import get_max_id, number_rows
from seamark.operators.validation import ValidationResult, validate_rows
from seamark.plans.flat.load import write_load_audit
from seamark.plans.flat.validate import quarantine
from seamark.session import map_concurrently
from seamark.sources import folders
from seamark.sources.batches import INITIAL_BATCH_ID, AppendOnlyTable
from seamark.sources.resumable import ResumableOutput
from seamark.sources.tables import content_digest, read_table, materialize, table_path

logger = logging.getLogger(__name__)

# File name patterns for a source's repaired file, in order of precedence.
REPAIRED_NAMES = ("{}_repaired.csv", "{}_rejected.csv", "{}.csv")


def merge_repairs(
    spark: SparkSession, repaired_dir: str, store_dir: str, user: str | None = None
) -> dict[str, DataFrame]:
    """Validate each repaired file independently, append its valid rows to the store, and return each source's ledger.

    Rows whose line number and operation id were already accepted are skipped. Rows that fail again are written, with
    their reasons, to `repairs/<load>/<file digest>/rejects`. Sources without a file have no repairs to apply.
    """
    load_id = get_last_load_id(spark, store_dir)
    if load_id is None:
        raise ValueError(
            f"{store_dir} was not filled by a load, so it has no rejects to take back"
        )
    repairs_dir = folders.join(store_dir, "repairs", load_id)

    def stage_repairs(source: str) -> DataFrame:
        ledger = _RepairLedger(spark, store_dir, repairs_dir, source)
        try:
            repaired_df = read_source(spark, repaired_dir, source, REPAIRED_NAMES).drop(
                "reasons"
            )
        except MissingSourceError as error:
            logger.info("%s", error)
        else:
            digest = content_digest({source: repaired_df})
            accepted_df = ledger.accept(
                repaired_df,
                ResumableOutput(spark, folders.join(repairs_dir, digest), digest),
            )
            if source == OPERATIONS:
                output = ResumableOutput(spark, store_dir, f"{load_id}-{digest}")
                write_load_audit(accepted_df, read_log(spark, store_dir), output, user)
        return ledger.table.read()

    ledgers = map_concurrently(spark, SOURCES, stage_repairs)

    def append_pending_rows(source: str) -> None:
        pending_df = ledgers[source]
        stored_df = read_stored(spark, store_dir, source)
        primary_key = PRIMARY_KEYS[source]
        if source != OPERATIONS:
            # Materialize because the next join counts and samples these rows, which would rerun this join each time.
            pending_df = materialize(
                with_parent(pending_df, read_stored(spark, store_dir), OPERATION_KEY),
                "due",
            )
        if primary_key != OPERATION_KEY:
            # Ledger ids are higher than the load's ids, so this filter lets the scan skip the load's files.
            stored_df = stored_df.filter(
                F.col(primary_key)
                >= F.lit(pending_df.agg(F.min(primary_key)).first()[0])
            )
        pending_df = without_parent(pending_df, stored_df, primary_key)
        pending_df.selectExpr(*STORED_TYPES[source]).write.mode("append").parquet(
            table_path(store_dir, source)
        )

    append_pending_rows(OPERATIONS)
    map_concurrently(spark, CHILD_TABLES, append_pending_rows)
    return ledgers


class _RepairLedger:
    """Staging table for a source's valid rows that the load did not store, with ids, `line_no` and `is_repaired`."""

    def __init__(
        self, spark: SparkSession, store_dir: str, repairs_dir: str, source: str
    ):
        self._source = source
        self._stored = read_stored(spark, store_dir, source)
        valid_schema = to_ddl_schema(
            {LINE_NO: "bigint"} | FLAT_SCHEMAS[source].types | {"is_valid": "boolean"}
        )
        self._loaded = read_table(
            spark, store_dir, f"checked/{source}", valid_schema
        ).filter("is_valid")
        schema = to_ddl_schema(
            STORED_TYPES[source] | {LINE_NO: "bigint", "is_repaired": "boolean"}
        )
        self.table = AppendOnlyTable(spark, table_path(repairs_dir, source), schema)
        if source != OPERATIONS:
            self.table.add(
                INITIAL_BATCH_ID, lambda: self._orphans(read_stored(spark, store_dir))
            )

    def accept(self, repaired_df: DataFrame, output: ResumableOutput) -> DataFrame:
        """Append new valid rows as batch `output.load_id` and quarantine the invalid ones in `output`."""

        def build_batch() -> DataFrame:
            existing_keys_df = self._loaded.select(LINE_NO, OPERATION_KEY).union(
                self.table.read().filter("is_repaired").select(LINE_NO, OPERATION_KEY)
            )
            if PRIMARY_KEYS[self._source] == OPERATION_KEY:
                # A single semi join finds both resubmitted rows and primary keys that are already in use.
                existing_keys_df = materialize(
                    existing_keys_df.join(
                        disable_broadcast(repaired_df.select(OPERATION_KEY).distinct()),
                        OPERATION_KEY,
                        "left_semi",
                    ),
                    "known",
                )
            new_df = materialize(
                repaired_df.join(
                    disable_broadcast(existing_keys_df),
                    [LINE_NO, OPERATION_KEY],
                    "left_anti",
                ),
                "repaired",
            )
            schema = FLAT_SCHEMAS[self._source].with_taken_keys(existing_keys_df)
            result = ValidationResult(
                materialize(validate_rows(new_df, schema).rows, "checked"),
                is_saved=True,
            )
            quarantine(result, self._source, output)
            return self._entered(result.valid, True)

        return self.table.add(output.load_id, build_batch)

    def _orphans(self, operations_df: DataFrame) -> DataFrame:
        orphans_df = without_parent(self._loaded, operations_df, OPERATION_KEY)
        # Materialize before assigning ids, since `number_rows` scans its input up to four times.
        return self._entered(
            (
                orphans_df
                if PRIMARY_KEYS[self._source] == OPERATION_KEY
                else materialize(orphans_df, "orphans")
            ),
            False,
        )

    def _entered(self, df: DataFrame, is_repaired: bool) -> DataFrame:
        primary_key = PRIMARY_KEYS[self._source]
        if primary_key != OPERATION_KEY:
            max_id = max(
                self._highest_stored_id, get_max_id(self.table.read(), primary_key)
            )
            df = number_rows(df, [LINE_NO], primary_key, after=max_id)
        return df.withColumn("is_repaired", F.lit(is_repaired))

    @cached_property
    def _highest_stored_id(self) -> int:
        return get_max_id(self._stored, PRIMARY_KEYS[self._source])

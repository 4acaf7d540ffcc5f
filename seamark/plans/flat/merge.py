"""Incremental load: merge a delivery into a store instead of running a full reload.

A merge reads one store and writes each table to another folder in a single commit. An interrupted write therefore
leaves the old table intact and no new table, never a mix of the two.
"""

from pyspark.sql import DataFrame, SparkSession

from seamark.domain.audit_log import (
    OPERATION_STRUCT,
    append_to_log,
    inherit_log,
    build_load_entries,
    read_log,
)
from seamark.domain.columns import (
    CHILD_TABLES,
    OPERATION_KEY,
    LINE_NO,
    OPERATIONS,
    PEOPLE,
)
from seamark.domain.delivery import read_source
from seamark.domain.store import (
    HANDLED_REQUESTS_TABLE,
    PRIMARY_KEYS,
    STORED_TYPES,
    read_store,
    read_stored,
)
from seamark.operators.changes import upsert_rows
from seamark.operators.joins import with_parent, without_parent
from seamark.operators.ordering import get_max_id, number_rows
from seamark.operators.shape import row_counts, union_all
from seamark.plans.flat.validate import check_source, quarantine, valid_operation_ids
from seamark.session import map_concurrently, run_concurrently
from seamark.sources.folders import new_run_folder
from seamark.sources.resumable import ResumableOutput
from seamark.sources.tables import has_table, read_table


def merge_operations(
    raw_df: DataFrame,
    stored_df: DataFrame,
    audit_log: DataFrame,
    output: ResumableOutput,
    user: str | None = None,
) -> DataFrame:
    """Upsert the valid rows into the stored operations and write the result with a `merge_action` column.

    Only inserted or changed rows get audit entries, with ids continuing from the highest id in `audit_log`.
    """
    validation = check_source(raw_df, OPERATIONS, output)

    def build_audit_entries() -> DataFrame:
        incoming_df = validation.valid.selectExpr(
            LINE_NO, OPERATION_KEY, f"{OPERATION_STRUCT} as new"
        )
        changes = incoming_df.join(
            stored_df.selectExpr(OPERATION_KEY, f"{OPERATION_STRUCT} as old"),
            OPERATION_KEY,
            "left",
        ).filter("not old <=> new")
        return build_load_entries(
            changes, raw_df, get_max_id(audit_log, "audit_id"), user
        )

    merged_df, *_ = run_concurrently(
        output.spark,
        lambda: output.table(
            OPERATIONS, lambda: upsert_rows(stored_df, validation.valid, OPERATION_KEY)
        ),
        lambda: append_to_log(output, build_audit_entries),
        lambda: quarantine(validation, OPERATIONS, output),
    )
    return merged_df


def merge_children(
    raw_df: DataFrame,
    stored_df: DataFrame,
    incoming_operations: DataFrame,
    source: str,
    output: ResumableOutput,
) -> DataFrame:
    """Replace the stored child rows of `incoming_operations` with their valid incoming rows and write the table.

    New rows keep their `line_no` and get surrogate keys in that order, continuing from the highest stored key.
    """
    validation = check_source(raw_df, source, output)
    primary_key = PRIMARY_KEYS[source]

    def build_merged_table() -> DataFrame:
        new_rows = with_parent(validation.valid, incoming_operations, OPERATION_KEY)
        if primary_key != OPERATION_KEY:
            new_rows = number_rows(
                new_rows,
                [LINE_NO],
                primary_key,
                after=get_max_id(stored_df, primary_key),
                like=validation.valid,
            )
        return union_all(
            [
                without_parent(stored_df, incoming_operations, OPERATION_KEY),
                new_rows.selectExpr(*STORED_TYPES[source], LINE_NO),
            ]
        )

    return run_concurrently(
        output.spark,
        lambda: output.table(source, build_merged_table),
        lambda: quarantine(validation, source, output),
    )[0]


def merge_store(
    spark: SparkSession,
    delivery_dir: str,
    store_dir: str,
    new_store_dir: str,
    load_id: str | None = None,
) -> dict[str, DataFrame]:
    """Write a new store that inherits the audit log, upserting the incoming operations and replacing their child rows.

    A child source missing from the delivery raises an error, because treating it as empty would delete stored rows.
    """
    output = ResumableOutput(spark, new_store_dir, load_id).claim()
    store = read_store(spark, store_dir)
    audit_log = read_log(spark, store_dir)
    raw_dfs = map_concurrently(
        spark, store, lambda source: read_source(spark, delivery_dir, source)
    )
    operations, _ = run_concurrently(
        spark,
        lambda: merge_operations(
            raw_dfs[OPERATIONS], store[OPERATIONS], audit_log, output
        ),
        lambda: inherit_log(spark, store_dir, new_store_dir),
    )
    if has_table(spark, store_dir, HANDLED_REQUESTS_TABLE):
        output.table(
            HANDLED_REQUESTS_TABLE,
            lambda: read_table(spark, store_dir, HANDLED_REQUESTS_TABLE),
        )
    incoming_operations = operations.filter("merge_action != 'kept'")
    child_tables = map_concurrently(
        spark,
        CHILD_TABLES,
        lambda child: merge_children(
            raw_dfs[child], store[child], incoming_operations, child, output
        ),
    )
    return {OPERATIONS: operations} | child_tables


def merge_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivery and return all operations, each labelled as inserted, updated, unchanged or kept."""
    output = ResumableOutput(spark, new_run_folder(spark, "merged"))
    raw_df = read_source(spark, data_dir, OPERATIONS)
    return merge_operations(
        raw_df, read_stored(spark, data_dir), read_log(spark, data_dir), output
    )


def merge_delivery_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the people rows of each incoming operation with those in the delivery and return the merged table."""
    output = ResumableOutput(spark, new_run_folder(spark, "merged"))
    incoming_ids = valid_operation_ids(read_source(spark, data_dir, OPERATIONS))
    raw_df = read_source(spark, data_dir, PEOPLE)
    stored_df = read_stored(spark, data_dir, PEOPLE)
    return merge_children(raw_df, stored_df, incoming_ids, PEOPLE, output)


def merge_whole_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all four sources into a new store and return the row count of each table."""
    return row_counts(
        spark, merge_store(spark, data_dir, data_dir, new_run_folder(spark, "merged"))
    )

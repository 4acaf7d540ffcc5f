"""Apply edit requests of a single type, for standalone batches of inserts, updates or deletes."""

from pyspark.sql import DataFrame, SparkSession

from seamark.domain.columns import OPERATION_KEY, OPERATIONS
from seamark.domain.requests import EDIT_ORDER, FORM_FIELDS, read_requests
from seamark.domain.store import PRIMARY_KEYS, read_store, read_stored
from seamark.operators.changes import update_rows
from seamark.operators.dedupe import first_per_key, last_per_key
from seamark.operators.joins import without_parent
from seamark.operators.shape import union_all, union_labelled
from seamark.sources.folders import new_run_folder
from seamark.sources.tables import materialize, write_tables


def insert_operations(
    operations: DataFrame, requests: DataFrame, output_dir: str
) -> DataFrame:
    """Apply the first INSERT for each new id and write the operations. Other INSERTs go to `refused_requests`."""
    inserts = requests.filter("edit_type = 'INSERT'")
    accepted_inserts = first_per_key(inserts, [OPERATION_KEY], EDIT_ORDER).join(
        operations, OPERATION_KEY, "left_anti"
    )
    tables = {
        OPERATIONS: union_all(
            [
                operations,
                accepted_inserts.select(OPERATION_KEY, *FORM_FIELDS, "edit_id"),
            ]
        ),
        "refused_requests": inserts.distinct().join(
            accepted_inserts, "edit_id", "left_anti"
        ),
    }
    return write_tables(tables, output_dir)[OPERATIONS]


def update_operations(
    operations: DataFrame, requests: DataFrame, output_dir: str
) -> DataFrame:
    """Apply the latest UPDATE for each id and write the operations. Unmatched UPDATEs go to `refused_requests`."""
    updates = requests.filter("edit_type = 'UPDATE'")
    latest_updates = last_per_key(updates, [OPERATION_KEY], EDIT_ORDER).select(
        OPERATION_KEY, *FORM_FIELDS, "edit_id"
    )
    tables = {
        OPERATIONS: update_rows(operations, latest_updates, OPERATION_KEY),
        "refused_requests": without_parent(
            updates, operations, OPERATION_KEY
        ).distinct(),
    }
    return write_tables(tables, output_dir)[OPERATIONS]


def delete_operations(
    store: dict[str, DataFrame], requests: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Apply the DELETEs that match a stored operation, cascade them to child rows, and write all four tables."""
    requested_ids = (
        requests.filter("edit_type = 'DELETE'").select(OPERATION_KEY).distinct()
    )
    deleted_ids = materialize(
        store[OPERATIONS]
        .select(OPERATION_KEY)
        .join(requested_ids, OPERATION_KEY, "left_semi"),
        "deleted_ids",
    )
    return write_tables(
        {
            table: without_parent(df, deleted_ids, OPERATION_KEY)
            for table, df in store.items()
        },
        output_dir,
    )


def apply_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the INSERT requests and return all operations, with `edit_id` set on inserted rows."""
    operations = read_stored(spark, data_dir)
    requests = read_requests(spark, data_dir)
    return insert_operations(operations, requests, new_run_folder(spark, "store"))


def apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the UPDATE requests and return all operations, with the latest update's `edit_id` on updated rows."""
    operations = read_stored(spark, data_dir)
    requests = read_requests(spark, data_dir)
    return update_operations(operations, requests, new_run_folder(spark, "store"))


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the DELETE requests and return the table name, primary key and operation id of each remaining row."""
    store = read_store(spark, data_dir)
    requests = read_requests(spark, data_dir)
    tables = delete_operations(store, requests, new_run_folder(spark, "store"))
    remaining_keys = {
        table: df.selectExpr(f"{PRIMARY_KEYS[table]} as row_id", OPERATION_KEY)
        for table, df in tables.items()
    }
    return union_labelled(remaining_keys, "table_name")

"""The flat store: operations, their three child tables and the audit log."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from seamark.domain.columns import (
    OPERATION_KEY,
    OPERATIONS,
    PEOPLE,
    SOURCES,
    STATS,
    VESSELS,
)
from seamark.domain.schemas import FLAT_SCHEMAS
from seamark.operators.shape import union_all
from seamark.sources import folders
from seamark.sources.tables import (
    empty_table,
    has_table,
    is_committed,
    read_table,
    table_path,
)

AUDIT_LOG_TABLE = "audit_operations"

# Lists the previous versions of a store, which hold its older audit log entries.
EARLIER_STORES_TABLE = "earlier_stores"

# Tracks the IDs of all processed requests, so that a redelivered request is not applied twice.
HANDLED_REQUESTS_TABLE = "handled_requests"

# The primary key is the first column of each stored table.
PRIMARY_KEYS = {
    OPERATIONS: OPERATION_KEY,
    VESSELS: "flotteur_id",
    PEOPLE: "resultat_humain_id",
    STATS: OPERATION_KEY,
}

STORED_TYPES = {
    OPERATIONS: FLAT_SCHEMAS[OPERATIONS].types,
    VESSELS: {PRIMARY_KEYS[VESSELS]: "bigint", **FLAT_SCHEMAS[VESSELS].types},
    PEOPLE: {PRIMARY_KEYS[PEOPLE]: "bigint", **FLAT_SCHEMAS[PEOPLE].types},
    STATS: {
        name: data_type
        for name, data_type in FLAT_SCHEMAS[STATS].types.items()
        if name != "sans_flotteur_implique"
    },
    AUDIT_LOG_TABLE: {
        "audit_id": "bigint",
        OPERATION_KEY: "bigint",
        "audit_action": "string",
        "changed_at": "timestamp",
        "changed_by": "string",
        "old_row": "string",
        "new_row": "string",
    },
}
FIELD_TYPES = {
    name: data_type
    for name, data_type in STORED_TYPES[OPERATIONS].items()
    if name != OPERATION_KEY
}

# Holds two empty marker files per load, named `<sequence number>=<load id>=<begun or ended>`.
_LOADS_DIR = "_loads"


class IncompleteLoadError(RuntimeError):
    """Raised when a load has started overwriting a store's tables but has not completed."""


@contextmanager
def replacing_tables(
    spark: SparkSession, store_dir: str, load_id: str
) -> Iterator[None]:
    """Mark a load as in progress, so that reads fail until this block or a later load completes."""
    sequence_number = len(
        folders.list_folder(spark, folders.join(store_dir, _LOADS_DIR))
    )
    folders.touch(
        spark,
        folders.join(store_dir, _LOADS_DIR, f"{sequence_number:09d}={load_id}=begun"),
    )
    yield
    folders.touch(
        spark,
        folders.join(store_dir, _LOADS_DIR, f"{sequence_number:09d}={load_id}=ended"),
    )


def get_last_load_id(spark: SparkSession, store_dir: str) -> str | None:
    """Return the ID of the store's latest load, if any. Raise `IncompleteLoadError` if it has not completed."""
    markers = folders.list_folder(spark, folders.join(store_dir, _LOADS_DIR))
    _, load_id, state = markers[-1].split("=") if markers else (None, None, "ended")
    if state != "ended":
        raise IncompleteLoadError(
            f"the load {load_id} of {store_dir} has not ended; wait for it, or run it again"
        )
    return load_id


def to_ddl_schema(types: Mapping[str, str]) -> str:
    """Convert column types to a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in types.items())


def get_log_dirs(spark: SparkSession, store_dir: str) -> list[str]:
    """Return the directories that hold this store's audit log: previous versions, then the current one."""
    has_previous = has_table(spark, store_dir, EARLIER_STORES_TABLE)
    previous = (
        read_table(spark, store_dir, EARLIER_STORES_TABLE, "folder string").collect()
        if has_previous
        else []
    )
    current = (
        [folders.qualify_path(spark, store_dir)]
        if has_table(spark, store_dir, AUDIT_LOG_TABLE)
        else []
    )
    return sorted(row.folder for row in previous) + current


def read_stored(
    spark: SparkSession, store_dir: str, table: str = OPERATIONS
) -> DataFrame:
    """Read one table from a store using its declared schema.

    A partially written store or table raises `IncompleteLoadError`. The audit log is append-only, so it can always
    be read.
    """
    schema, store_dirs = to_ddl_schema(STORED_TYPES[table]), [store_dir]
    if table == AUDIT_LOG_TABLE:
        store_dirs = get_log_dirs(spark, store_dir)
    else:
        get_last_load_id(spark, store_dir)
        path = table_path(store_dir, table)
        if folders.exists(spark, folders.join(path, "_temporary")) and not is_committed(
            spark, path
        ):
            raise IncompleteLoadError(f"{path} is half written")
    dfs = [
        read_table(spark, folder, table, schema).selectExpr(*STORED_TYPES[table])
        for folder in store_dirs
    ]
    return union_all(dfs) if dfs else empty_table(spark, schema)


def read_store(spark: SparkSession, store_dir: str) -> dict[str, DataFrame]:
    """Read the operations table and its three child tables, keyed by table name."""
    return {table: read_stored(spark, store_dir, table) for table in SOURCES}

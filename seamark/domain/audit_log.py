"""The audit log: one row per change to an operation, with before and after row images as JSON.

A valid entry has an operation id and an INSERT, UPDATE or DELETE action. Entries are applied in log order (timestamp,
then id), regardless of arrival order.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamark.domain.columns import OPERATION_KEY, LINE_NO, OPERATIONS
from seamark.domain.store import (
    EARLIER_STORES_TABLE,
    FIELD_TYPES,
    AUDIT_LOG_TABLE,
    STORED_TYPES,
    to_ddl_schema,
    get_log_dirs,
    read_stored,
)
from seamark.functions.images import parse_row_image, serialize_row_image
from seamark.functions.sql_text import literals, names, without_codegen
from seamark.operators.dedupe import last_per_key
from seamark.operators.ordering import ids_from_position
from seamark.sources.batches import AppendOnlyTable
from seamark.sources.resumable import ResumableOutput
from seamark.sources.tables import table_path, text_table, write_table

ACTIONS = ("INSERT", "UPDATE", "DELETE")
LOG_ORDER = ("changed_at", "audit_id")
LOG_COLUMNS = tuple(STORED_TYPES[AUDIT_LOG_TABLE])
LOG_SCHEMA = to_ddl_schema(STORED_TYPES[AUDIT_LOG_TABLE])
IS_VALID_ENTRY = (
    f"{OPERATION_KEY} is not null and audit_action in ({literals(ACTIONS)})"
)

# Whether the operation exists after an entry. A repeated INSERT, or an UPDATE with no prior INSERT, acts as an upsert.
IS_NOT_DELETED = "audit_action != 'DELETE'"

# All columns of a stored operation as one struct, for serializing as a row image.
OPERATION_STRUCT = f"struct({names(STORED_TYPES[OPERATIONS])})"


def read_log(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read a store's audit log, or return an empty DataFrame if it has none yet."""
    return read_stored(spark, store_dir, AUDIT_LOG_TABLE)


def append_to_log(
    output: ResumableOutput, build_entries: Callable[[], DataFrame]
) -> DataFrame:
    """Append a run's entries to the output store's audit log. Idempotent when the run is resumed."""
    return _batches(output.spark, output.folder).add(output.load_id, build_entries)


def inherit_log(spark: SparkSession, store_dir: str, new_store_dir: str) -> None:
    """Link a new store version to an older store's audit log. The log is not copied, so the older store must be kept."""
    write_table(
        text_table(spark, ["folder"], list(zip(get_log_dirs(spark, store_dir)))),
        new_store_dir,
        EARLIER_STORES_TABLE,
    )


def get_latest_entries(
    log_df: DataFrame, columns: Sequence[str] = ("new_row",)
) -> DataFrame:
    """Return each operation's latest valid entry: its action, sort keys and the given columns or SQL expressions."""
    return last_per_key(
        log_df.filter(IS_VALID_ENTRY).selectExpr(
            OPERATION_KEY, "audit_action", *LOG_ORDER, *columns
        ),
        [OPERATION_KEY],
        LOG_ORDER,
    )


def parse_row_images(
    entries: DataFrame, image_expr: str, extra_exprs: Sequence[str]
) -> DataFrame:
    """Select the operation id, the typed fields parsed from the JSON in `image_expr`, and `extra_exprs`."""
    return entries.selectExpr(
        "*", f"{parse_row_image(image_expr, FIELD_TYPES)} as fields"
    ).selectExpr(OPERATION_KEY, "fields.*", *extra_exprs)


def with_row_images(changes: DataFrame) -> DataFrame:
    """Add `old_row` and `new_row`, serialized from the `old` and `new` structs. A null or missing struct gives null."""

    def build_image_expr(column: str) -> str:
        return (
            without_codegen(serialize_row_image(column, STORED_TYPES[OPERATIONS]))
            if column in changes.columns
            else "string(null)"
        )

    return changes.selectExpr(
        "*",
        f"{build_image_expr('old')} as old_row",
        f"{build_image_expr('new')} as new_row",
    )


def build_load_entries(
    changes: DataFrame, source_df: DataFrame, id_offset: int, user: str | None
) -> DataFrame:
    """Build audit entries for loaded rows with ids above `id_offset`, the current time and `user` (default: session user).

    `changes` holds each row's `line_no` in `source_df`, the `new` struct and optionally the `old` struct.
    """
    entries = with_row_images(
        ids_from_position(changes, LINE_NO, "audit_id", like=source_df, after=id_offset)
    )
    changed_by = F.lower(F.lit(user) if user else F.current_user())
    action = F.expr(
        "if(old is null, 'INSERT', 'UPDATE')"
        if "old" in changes.columns
        else "'INSERT'"
    )
    entries = entries.withColumns(
        {
            "audit_action": action,
            "changed_at": F.current_timestamp(),
            "changed_by": changed_by,
        }
    )
    return entries.select(*LOG_COLUMNS)


def _batches(spark: SparkSession, store_dir: str) -> AppendOnlyTable:
    return AppendOnlyTable(spark, table_path(store_dir, AUDIT_LOG_TABLE), LOG_SCHEMA)

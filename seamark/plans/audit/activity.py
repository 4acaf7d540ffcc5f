"""Change history and user activity reports from the audit log."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seamark.domain.audit_log import IS_VALID_ENTRY, IS_NOT_DELETED, LOG_ORDER, read_log
from seamark.domain.columns import OPERATION_KEY
from seamark.domain.requests import read_requests
from seamark.domain.store import FIELD_TYPES
from seamark.functions import utc
from seamark.functions.images import parse_row_image, row_images_equal
from seamark.functions.sql_text import literal, explode_conditional_rows
from seamark.operators.joins import with_parent
from seamark.operators.ordering import KeyOrder, top_rows
from seamark.operators.shape import prevent_filter_pushdown
from seamark.operators.sizing import repartition_if_small

FIRST_HALF_OF_2024 = (
    datetime(2024, 1, 1, tzinfo=UTC),
    datetime(2024, 7, 1, tzinfo=UTC),
)


def get_operation_history(
    log: DataFrame, operations: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the given operations' log rows in [`start`, `end`), numbered per operation as `step_no`."""
    period = log.filter(
        (F.col("changed_at") >= utc.timestamp_literal(start))
        & (F.col("changed_at") < utc.timestamp_literal(end))
    )
    history = with_parent(
        period, operations.select(OPERATION_KEY).distinct(), OPERATION_KEY
    )
    return KeyOrder(period, [OPERATION_KEY], LOG_ORDER).scan(
        history, totals={"step_no": "1L"}
    )


def audit_latest(spark: SparkSession, data_dir: str, count: int = 200) -> DataFrame:
    """Return the latest log rows. The cutoff time is computed first to avoid reading row images from older files."""
    log = read_log(spark, data_dir)
    cutoff = (
        log.select("changed_at")
        .orderBy(F.desc("changed_at"))
        .limit(count)
        .agg(F.min("changed_at"))
        .scalar()
    )
    return top_rows(
        log.filter(F.col("changed_at") >= cutoff),
        [*map(F.desc, LOG_ORDER)],
        count,
        "list_position",
    )


def audit_history_lookup(
    spark: SparkSession,
    data_dir: str,
    period: tuple[datetime, datetime] = FIRST_HALF_OF_2024,
) -> DataFrame:
    """Return the history within `period` of all operations that have a pending request."""
    return get_operation_history(
        read_log(spark, data_dir), read_requests(spark, data_dir), *period
    )


def audit_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field changed by an update, with its old and new values as strings, or numbers for double fields."""

    def build_change_exprs(field: str, dtype: str) -> list[str]:
        old, new = f"old.{field}", f"new.{field}"
        if dtype == "double":
            return [literal(field), "string(null)", "string(null)", old, new]
        to_string = utc.clock_text if dtype == "timestamp" else "string({})".format
        return [
            literal(field),
            to_string(old),
            to_string(new),
            "double(null)",
            "double(null)",
        ]

    updates = repartition_if_small(read_log(spark, data_dir)).filter(IS_VALID_ENTRY)
    updates = updates.filter("audit_action = 'UPDATE' and old_row != new_row")
    for side in ("old", "new"):
        updates = updates.selectExpr(
            "*", f"{parse_row_image(f'{side}_row', FIELD_TYPES)} as {side}"
        )
    entry_cols = [OPERATION_KEY, "changed_at", "changed_by"]
    value_cols = ["old_text", "new_text", "old_number", "new_number"]
    changes = {
        f"not old.{field} <=> new.{field}": build_change_exprs(field, dtype)
        for field, dtype in FIELD_TYPES.items()
    }
    changes_df = updates.selectExpr(
        "audit_id",
        *entry_cols,
        explode_conditional_rows(changes, ["field_name", *value_cols]),
    )
    return changes_df.select("audit_id", "field_name", *entry_cols, *value_cols)


def audit_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries by action, no-op updates and distinct operations for each month and user."""
    entries = repartition_if_small(read_log(spark, data_dir)).filter(IS_VALID_ENTRY)
    is_noop = f"audit_action = 'UPDATE' and {row_images_equal('old_row', 'new_row', FIELD_TYPES)}"
    entries = prevent_filter_pushdown(
        entries.withColumn("is_idle", F.expr(is_noop)), "is_idle"
    )
    month = F.trunc(utc.to_utc_date("changed_at"), "month").alias("month_start")
    user = F.lower("changed_by").alias("user_name")
    return entries.groupBy(month, user).agg(
        F.expr("count_if(audit_action = 'INSERT') as n_inserts"),
        F.expr("count_if(audit_action = 'UPDATE') as n_updates"),
        F.expr("count_if(audit_action = 'DELETE') as n_deletes"),
        F.count_if("is_idle").alias("n_idle_updates"),
        F.count_distinct(OPERATION_KEY).alias("n_operations"),
        F.min("changed_at").alias("first_change"),
        F.max("changed_at").alias("last_change"),
    )


def audit_daily_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of operations created and deleted, and the end-of-day total, for each day with log entries."""
    entries = (
        read_log(spark, data_dir)
        .filter(IS_VALID_ENTRY)
        .selectExpr(OPERATION_KEY, *LOG_ORDER, f"{IS_NOT_DELETED} as is_live")
    )
    entries = KeyOrder(entries, [OPERATION_KEY], LOG_ORDER).scan(
        entries, before={"was_live": "is_live"}
    )
    daily_df = entries.groupBy(utc.to_utc_date("changed_at").alias("log_day")).agg(
        F.expr("count_if(is_live and was_live is not true) as n_created"),
        F.expr("count_if(was_live and not is_live) as n_removed"),
    )
    # The unpartitioned window is safe because the aggregation leaves only one row per day.
    return daily_df.withColumn(
        "n_live",
        F.sum(F.col("n_created") - F.col("n_removed")).over(Window.orderBy("log_day")),
    )

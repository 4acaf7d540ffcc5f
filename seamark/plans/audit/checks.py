"""Audit log integrity checks: row-level validation, continuity between entries and reconciliation with the store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamark.domain.audit_log import (
    ACTIONS,
    IS_VALID_ENTRY,
    IS_NOT_DELETED,
    LOG_ORDER,
    OPERATION_STRUCT,
    get_latest_entries,
    read_log,
)
from seamark.domain.columns import OPERATION_KEY
from seamark.domain.store import FIELD_TYPES, read_stored
from seamark.functions import utc
from seamark.functions.images import is_json_object, parse_row_image, row_images_equal
from seamark.functions.sql_text import (
    concat_matching_labels,
    literal,
    literals,
    explode_conditional_rows,
    without_codegen,
)
from seamark.operators.ordering import KeyOrder
from seamark.operators.shape import nan_to_null, filter_without_recompute
from seamark.operators.sizing import repartition_if_small
from seamark.plans.audit.replay import STORE_COPIED_AT


def audit_row_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log row's violations: unknown action, null operation key, non-lowercase user or invalid row image."""

    def invalid_image_sql(image_col: str, null_on_action: str) -> str:
        return (
            f"case when audit_action = '{null_on_action}' then {image_col} is not null "
            f"when audit_action in ({literals(ACTIONS)}) then not {is_json_object(image_col)} end"
        )

    conditions = {
        "action": f"audit_action not in ({literals(ACTIONS)})",
        "operation_id": f"{OPERATION_KEY} is null",
        "user_case": "changed_by != lower(changed_by)",
        "old_row": invalid_image_sql("old_row", null_on_action="INSERT"),
        "new_row": invalid_image_sql("new_row", null_on_action="DELETE"),
    }
    violations = explode_conditional_rows(
        {condition: [literal(rule)] for rule, condition in conditions.items()},
        ["rule_name"],
    )
    return repartition_if_small(read_log(spark, data_dir)).selectExpr(
        "audit_id", violations
    )


def audit_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries inconsistent with their operation's previous entry, which indicates lost entries or reloads."""
    entries = read_log(spark, data_dir).filter(IS_VALID_ENTRY)
    previous = f"struct(audit_id, {IS_NOT_DELETED} as is_live, new_row)"
    pairs = KeyOrder(entries, [OPERATION_KEY], LOG_ORDER).scan(
        entries, before={"previous": previous}
    )
    images_match = row_images_equal("previous.new_row", "old_row", FIELD_TYPES)
    problem_expr = f"""case when audit_action = 'INSERT' then if(previous.is_live, 'reinserted', null)
                       when previous.is_live is not true then 'not_live'
                       when not {images_match} then 'image_gap' end as problem"""
    problems = pairs.selectExpr(
        "audit_id",
        OPERATION_KEY,
        "previous.audit_id as previous_audit_id",
        problem_expr,
    )
    return filter_without_recompute(problems, "problem is not null")


def audit_store_drift(
    spark: SparkSession, data_dir: str, copied_at: datetime = STORE_COPIED_AT
) -> DataFrame:
    """Reconcile the store snapshot with the log before `copied_at`, returning mismatched operations and fields."""
    logged = get_latest_entries(
        read_log(spark, data_dir).filter(
            F.col("changed_at") < utc.timestamp_literal(copied_at)
        )
    )
    stored = nan_to_null(read_stored(spark, data_dir)).selectExpr(
        OPERATION_KEY, f"{OPERATION_STRUCT} as stored"
    )
    joined = logged.join(stored, OPERATION_KEY, "full").selectExpr(
        "*", f"{parse_row_image('new_row', FIELD_TYPES)} as logged"
    )
    diff_fields = concat_matching_labels(
        {
            field: f"stored.{field} is distinct from logged.{field}"
            for field in FIELD_TYPES
        }
    )
    compared = joined.selectExpr(
        OPERATION_KEY,
        f"if({IS_NOT_DELETED}, if(stored is null, 'not_in_store', null), if(stored is null, null, 'not_in_log')) as absence",
        f"if({IS_NOT_DELETED} and stored is not null, {without_codegen(diff_fields)}, null) as field_names",
        "audit_id",
    )
    mismatches = filter_without_recompute(
        compared, "absence is not null or field_names != ''"
    )
    return mismatches.selectExpr(
        OPERATION_KEY,
        "coalesce(absence, 'differs') as problem",
        "field_names",
        "audit_id",
    )

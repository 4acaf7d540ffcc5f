"""DuckDB SQL queries that produce the expected output of the audit log jobs."""

from seamark.domain.duckdb_sql import (
    VALID_AUDIT_ENTRIES,
    parse_row_image,
    is_json_object,
    select_latest_entries,
    replay_audit_log,
)
from seamark.domain.store import FIELD_TYPES

_LOG_ORDER = "log_order as (partition by operation_id order by changed_at, audit_id)"
_SINCE_COPY = "changed_at >= timestamptz '2024-10-01 00:00:00+00'"


def _field_change_sql(field: str, data_type: str) -> str:
    text_template = {
        "double": "null::varchar",
        "timestamp": "strftime({}, '%Y-%m-%d %H:%M:%S')",
    }.get(data_type, "{}::varchar")
    number_template = "{}" if data_type == "double" else "null::double"
    old_col = f"old_image.{field}"
    new_col = f"new_image.{field}"
    return f"""
    select audit_id, '{field}' as field_name, operation_id, changed_at, changed_by, {text_template.format(old_col)} as old_text,
        {text_template.format(new_col)} as new_text, {number_template.format(old_col)} as old_number, {number_template.format(new_col)} as new_number
    from updates where {old_col} is distinct from {new_col}"""


def _field_drift_sql(field: str) -> str:
    stored_expr = (
        f"if(isnan(stored.{field}), null, stored.{field})"
        if FIELD_TYPES[field] == "double"
        else f"stored.{field}"
    )
    return f"if({stored_expr} is distinct from state.{field}, '{field}', null)"


OPERATIONS_AS_OF = f"""
select * exclude (changed_at) from {replay_audit_log("changed_at <= timestamptz '2024-06-30 00:00:00+00'")}"""

ROLL_FORWARD_STORE = f"""
select * exclude (changed_at) from {replay_audit_log(_SINCE_COPY)}
union all by name
from operations anti join {select_latest_entries(_SINCE_COPY)} using (operation_id)"""

RESTORE_DELETED_OPERATIONS = f"""
select operation_id, unnest({parse_row_image("last_image")}), audit_id, changed_at as deleted_at, changed_by as deleted_by
from (select *, coalesce(old_row, lag(new_row ignore nulls) over log_order) as last_image
      from {VALID_AUDIT_ENTRIES} window {_LOG_ORDER} qualify lead(audit_id) over log_order is null and audit_action = 'DELETE')"""

OPERATION_VERSIONS = f"""
with states as materialized (select *, {parse_row_image("new_row")} as state from {VALID_AUDIT_ENTRIES}),
turns as (
    from states window {_LOG_ORDER}
    qualify audit_action = 'DELETE' or lag(audit_action, 1, 'DELETE') over log_order = 'DELETE'
        or state is distinct from lag(state) over log_order),
periods as (select *, lead(changed_at) over log_order as valid_to from turns window {_LOG_ORDER})
select operation_id, row_number() over log_order as version_no, audit_id, changed_at as valid_from, valid_to, state.*
from periods where audit_action != 'DELETE' window {_LOG_ORDER}"""

AUDIT_COMPACTION = f"""
select * from audit_operations where changed_at >= timestamptz '2024-04-01 00:00:00+00'
union all
from {select_latest_entries("changed_at < timestamptz '2024-04-01 00:00:00+00'")} where audit_action != 'DELETE'"""

AUDIT_LATEST = """
select *, (row_number() over (order by changed_at desc, audit_id desc))::int as list_position
from audit_operations qualify list_position <= 200"""

AUDIT_HISTORY_LOOKUP = f"""
select *, row_number() over log_order as step_no
from audit_operations semi join operation_edits using (operation_id)
where changed_at >= timestamptz '2024-01-01 00:00:00+00' and changed_at < timestamptz '2024-07-01 00:00:00+00'
window {_LOG_ORDER}"""

AUDIT_FIELD_CHANGES = f"""
with updates as materialized (
    select *, {parse_row_image("old_row")} as old_image, {parse_row_image("new_row")} as new_image
    from {VALID_AUDIT_ENTRIES} where audit_action = 'UPDATE' and old_row is not null and new_row is not null)
{" union all ".join(_field_change_sql(field, data_type) for field, data_type in FIELD_TYPES.items())}"""

AUDIT_USER_ACTIVITY = f"""
select date_trunc('month', changed_at)::date as month_start, lower(changed_by) as user_name,
    count(*) filter (audit_action = 'INSERT') as n_inserts, count(*) filter (audit_action = 'UPDATE') as n_updates,
    count(*) filter (audit_action = 'DELETE') as n_deletes,
    count(*) filter (audit_action = 'UPDATE' and is_same) as n_idle_updates,
    count(distinct operation_id) as n_operations, min(changed_at) as first_change, max(changed_at) as last_change
from (select *, {parse_row_image("old_row")} is not distinct from {parse_row_image("new_row")} as is_same from {VALID_AUDIT_ENTRIES})
group by 1, 2"""

AUDIT_DAILY_STOCK = f"""
select changed_at::date as log_day, count(*) filter (step = 1) as n_created, count(*) filter (step = -1) as n_removed,
    (sum(sum(step)) over (order by log_day))::bigint as n_live
from (select changed_at,
          (audit_action != 'DELETE')::int - (lag(audit_action, 1, 'DELETE') over log_order != 'DELETE')::int as step
      from {VALID_AUDIT_ENTRIES} window {_LOG_ORDER})
group by 1"""

AUDIT_ROW_CHECKS = f"""
select audit_id, 'action' as rule_name from audit_operations where audit_action not in ('INSERT', 'UPDATE', 'DELETE')
union all select audit_id, 'operation_id' from audit_operations where operation_id is null
union all select audit_id, 'user_case' from audit_operations where changed_by != lower(changed_by)
union all select audit_id, 'old_row' from audit_operations
    where audit_action = 'INSERT' and old_row is not null
        or audit_action in ('UPDATE', 'DELETE') and not {is_json_object("old_row")}
union all select audit_id, 'new_row' from audit_operations
    where audit_action = 'DELETE' and new_row is not null
        or audit_action in ('INSERT', 'UPDATE') and not {is_json_object("new_row")}"""

AUDIT_CHAIN_BREAKS = f"""
with images as materialized (select *, {parse_row_image("old_row")} as old_image, {parse_row_image("new_row")} as new_image from {VALID_AUDIT_ENTRIES})
select audit_id, operation_id, lag(audit_id) over log_order as previous_audit_id,
    case when lag(audit_action, 1, 'DELETE') over log_order = 'DELETE'
             then if(audit_action = 'INSERT', null, 'not_live')
         when audit_action = 'INSERT' then 'reinserted'
         when old_image is distinct from lag(new_image) over log_order then 'image_gap' end as problem
from images window {_LOG_ORDER} qualify problem is not null"""

AUDIT_STORE_DRIFT = f"""
with logged as materialized (select *, {parse_row_image("new_row")} as state from {select_latest_entries(f"not {_SINCE_COPY}")}),
compared as (
    select coalesce(stored.operation_id, logged.operation_id) as operation_id, audit_id,
        stored.operation_id is not null as is_stored, coalesce(audit_action != 'DELETE', false) as is_logged,
        concat_ws(',', {", ".join(map(_field_drift_sql, sorted(FIELD_TYPES)))}) as fields
    from operations stored full join logged on stored.operation_id = logged.operation_id)
select operation_id,
    case when not is_logged then 'not_in_log' when not is_stored then 'not_in_store' else 'differs' end as problem,
    if(problem = 'differs', fields, null) as field_names, audit_id
from compared where is_stored != is_logged or is_stored and fields != ''"""

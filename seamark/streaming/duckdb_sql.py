"""DuckDB SQL for the expected result of each streaming job once all input is processed."""

from seamark.domain.duckdb_sql import (
    SOURCE_LABELS,
    clean,
    select_flat_rejection_reasons,
    select_flat_typed,
    replay_audit_log,
)
from seamark.plans.edits.duckdb_sql import EDITED_OPERATIONS
from seamark.plans.flat.duckdb_sql import VALIDATE_OPERATIONS
from seamark.plans.warehouse.duckdb_sql import STAR_DIMENSIONS

STREAM_UNIQUE_OPERATIONS = VALIDATE_OPERATIONS

STREAM_APPLY_EDITS = EDITED_OPERATIONS

STREAM_VALIDATE_PEOPLE = f"""
select * exclude (reasons), reasons is null as is_valid, reasons
from {select_flat_typed("resultats_humain")} left join {select_flat_rejection_reasons("resultats_humain")} using (line_no)"""

STREAM_LINK_PEOPLE = f"""
select line_no, operation_id, parent_line_no is not null as is_linked, parent_line_no, centre
from raw_resultats_humain
left join (select operation_id, line_no as parent_line_no, {clean("centre")} as centre from raw_operations
           qualify line_no = min(line_no) over (partition by operation_id)) using (operation_id)"""

STREAM_DIMENSION_UPSERT = f"""
select dim_name, libelle, dim_id, is_new, count(line_no) as n_lines
from ({STAR_DIMENSIONS}) left join {SOURCE_LABELS} using (dim_name, libelle)
where dim_name in ('pavillon', 'resultat_flotteur', 'type_flotteur', 'categorie_flotteur')
group by all having n_lines > 0 or not is_new"""

STREAM_AUDIT_REPLICA = f"select * from {replay_audit_log()}"

STREAM_LIVE_DASHBOARD = f"""
select {clean("centre")} as centre, count(*) as n_operations, max(date_heure_reception_alerte) as last_alert
from {replay_audit_log()} group by 1"""

STREAM_HOURLY_CHANGES = """
select date_trunc('hour', changed_at) as hour_start, audit_action, count(*) as n_rows,
    count(distinct lower(changed_by)) as n_users
from audit_operations group by 1, 2"""

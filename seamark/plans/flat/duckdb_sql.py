"""DuckDB SQL queries that produce the expected output of the flat store jobs."""

from seamark.domain.duckdb_sql import (
    OPERATION_FIELDS_SQL,
    unpivot_columns,
    select_cleaned,
    union_sources,
    select_flat_failures,
    select_flat_rejection_reasons,
    select_flat_typed,
    normalize_text,
    select_loadable,
    valid,
)

NORMALIZE_DELIVERY = f"select * from {select_cleaned('operations')}"

FOLD_DOCUMENTS = f"""
select doc_id, {normalize_text("text")} as folded_text, coalesce(folded_text != text, false) as is_changed from documents"""

VALIDATE_OPERATIONS = f"select * from {valid('operations')}"

VALIDATE_RESULTATS_HUMAIN = f"select * from {valid('resultats_humain')}"

VALIDATE_OPERATIONS_STATS = f"select * from {valid('operations_stats')}"

VALIDATE_FLOTTEURS = f"""
select *, line_no not in (select line_no from {select_flat_failures("flotteurs")}) as is_valid
from {select_flat_typed("flotteurs")}"""

VALIDATE_DELIVERY = union_sources(lambda source: f"""
    select n_lines, n_lines - n_rejected as n_valid, n_rejected, n_failures
    from (select (select count(*) from raw_{source}) as n_lines, count(distinct line_no) as n_rejected,
                 count(*) as n_failures
          from {select_flat_failures(source)})""")

REJECTED_OPERATIONS = f"select * from {select_cleaned('operations')} join {select_flat_rejection_reasons('operations')} using (line_no)"

REJECT_REASONS = union_sources(
    lambda source: f"""
    select line_no, column_name, rule_name, value as failure_value
    from {select_flat_failures(source)} join {unpivot_columns(select_cleaned(source))} using (line_no, column_name)"""
)

FLAT_LOAD = f"""
with vessels as (select operation_id, count(*) as n from {valid("flotteurs")} group by 1),
people as (select operation_id, count(*) as n, sum(nombre) as total from {valid("resultats_humain")} group by 1)
select operation_id, {OPERATION_FIELDS_SQL}, coalesce(vessels.n, 0) as n_flotteurs, coalesce(people.n, 0) as n_people_rows,
    coalesce(total, 0)::bigint as n_people, stats.line_no is not null as has_stats, nombre_personnes_impliquees
from {valid("operations")}
left join vessels using (operation_id)
left join people using (operation_id)
left join {valid("operations_stats")} stats using (operation_id)"""

FLAT_LOAD_FROM_CSV = FLAT_LOAD

FLAT_LOAD_RESTART = union_sources(lambda source: f"""
    select n_lines, n_lines - n_valid as n_rejected, n_valid - n_loaded as n_orphans, n_loaded,
        {"n_loaded" if source == "operations" else "0::bigint"} as n_audit
    from (select (select count(*) from raw_{source}) as n_lines, (select count(*) from {valid(source)}) as n_valid,
                 (select count(*) from {select_loadable(source)}) as n_loaded)""")

FLAT_LOAD_FLOTTEURS = f"""
select row_number() over (order by line_no) as flotteur_id, * exclude (line_no) from {select_loadable("flotteurs")}"""

FLAT_RELOAD_AUDIT = f"""
select operation_id, count(*) as n_rows, count(*) filter (audit_action = 'INSERT') as n_inserts,
    count(*) filter (audit_action = 'UPDATE') as n_updates, count(*) filter (audit_action = 'DELETE') as n_deletes,
    count(line_no) > 0 as reloaded, max(centre) as centre, max(evenement) as evenement
from (from audit_operations union all by name select *, 'INSERT' as audit_action from {valid("operations")})
group by operation_id"""

LINKED_SAMPLE_LOAD = f"""
with chosen as materialized (select operation_id from {valid("operations")} order by line_no limit 1000)
""" + union_sources(
    lambda source: f"""
    select line_no, operation_id from {valid(source)} semi join chosen using (operation_id)
    order by line_no limit 2000"""
)

MERGE_DELIVERY = f"""
with delivered as materialized (select operation_id, {OPERATION_FIELDS_SQL} from {valid("operations")}),
unchanged as (from delivered intersect from operations)
select *, case when operation_id in (select operation_id from unchanged) then 'unchanged'
               when operation_id in (select operation_id from operations) then 'updated'
               else 'inserted' end as merge_action
from delivered
union all
select *, 'kept' from operations anti join delivered using (operation_id)"""

MERGE_DELIVERY_PEOPLE = f"""
select *, null::bigint as line_no from resultats_humain anti join {valid("operations")} using (operation_id)
union all by name
select *, (select coalesce(max(resultat_humain_id), 0) from resultats_humain) + row_number() over (order by line_no)
    as resultat_humain_id
from {select_loadable("resultats_humain")}"""

MERGE_WHOLE_DELIVERY = "select source_name as table_name, n_rows from ({})".format(
    union_sources(lambda source: f"""
        select (select count(*) from {select_loadable(source)}) + count(*) as n_rows
        from {source} anti join {valid("operations")} using (operation_id)""")
)

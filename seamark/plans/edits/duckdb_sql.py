"""DuckDB SQL queries that produce the expected output of the edit jobs, applying requests sequentially where order matters."""

_REQUESTS = "(select distinct *, alert_date::timestamptz as date_heure_reception_alerte from operation_edits)"
_FORM = "operation_id, evenement, centre, date_heure_reception_alerte, edit_id"
_OTHER_FIELDS = "* exclude (evenement, centre, date_heure_reception_alerte)"
_OPERATION_COLUMNS = "(select *, null::bigint as edit_id from operations limit 0)"

_WALK = f"""
with recursive requests as materialized (
    select *, row_number() over (partition by operation_id order by submitted_at, edit_id) as step from {_REQUESTS}),
walk (operation_id, step, outcome, exists_after) as (
    select distinct operation_id, 0::bigint, null::varchar, operation_id in (select operation_id from operations)
    from requests
    union all
    select walk.operation_id, requests.step,
        case when edit_type not in ('INSERT', 'UPDATE', 'DELETE') then 'bad_type'
             when (edit_type = 'INSERT') != walk.exists_after then 'applied'
             else if(walk.exists_after, 'duplicate_key', 'not_found') end as result,
        if(result = 'applied', edit_type != 'DELETE', walk.exists_after)
    from walk join requests on requests.operation_id = walk.operation_id and requests.step = walk.step + 1),
outcomes as materialized (from requests join walk using (operation_id, step)),
deleted as (from outcomes where outcome = 'applied' and edit_type = 'DELETE'),
last_applied as (from outcomes where outcome = 'applied' qualify step = max(step) over (partition by operation_id)),
edited as (
    {_OPERATION_COLUMNS}
    union all by name
    from operations anti join last_applied using (operation_id)
    union all by name
    from (select {_FORM} from last_applied where exists_after)
    left join (select {_OTHER_FIELDS} from operations anti join deleted using (operation_id)) using (operation_id))"""

EDIT_OUTCOMES = f"{_WALK} select edit_id, operation_id, edit_type, outcome, exists_after from outcomes"

EDITED_OPERATIONS = f"{_WALK} select * from edited"

APPLY_EDIT_LOG = f"""{_WALK},
children as (
    from (select operation_id from flotteurs union all select operation_id from resultats_humain
          union all select operation_id from operations_stats)
    anti join deleted using (operation_id))
select * exclude (edit_id), (select count(*) from children where operation_id = edited.operation_id) as n_children
from edited"""

APPLY_INSERTS = f"""
select * from operations
union all by name
select {_FORM} from {_REQUESTS} anti join operations using (operation_id) where edit_type = 'INSERT'
qualify row_number() over (partition by operation_id order by submitted_at, edit_id) = 1"""

APPLY_UPDATES = f"""
with latest as (
    select {_FORM} from {_REQUESTS} where edit_type = 'UPDATE'
    qualify row_number() over (partition by operation_id order by submitted_at desc, edit_id desc) = 1)
select * from operations anti join latest using (operation_id)
union all by name
from (select {_OTHER_FIELDS} from operations) join latest using (operation_id)"""

CASCADE_DELETE = """
select * from (
    select 'operations' as table_name, operation_id as row_id, operation_id from operations
    union all select 'flotteurs', flotteur_id, operation_id from flotteurs
    union all select 'resultats_humain', resultat_humain_id, operation_id from resultats_humain
    union all select 'operations_stats', operation_id, operation_id from operations_stats)
anti join (from operation_edits semi join operations using (operation_id) where edit_type = 'DELETE')
    using (operation_id)"""

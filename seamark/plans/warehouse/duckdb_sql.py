"""DuckDB reference queries for the expected output of each warehouse job."""

from seamark.domain.columns import CALENDAR_ATTRIBUTES, CALENDAR_KEY
from seamark.domain.dimensions import ALL_DIMENSIONS
from seamark.domain.duckdb_sql import (
    SOURCE_LABELS,
    clean,
    select_conforming,
    union_sources,
    normalize_text,
    quote_literals,
    select_warehouse_failures,
    select_warehouse_typed,
)

_ONE_LINE_PER_ID = ("operations", "operations_stats")


def _fact_sql(source: str) -> str:
    parent_join = (
        ""
        if source == "operations"
        else f"semi join {select_conforming('operations')} using (operation_id)"
    )
    dedupe_clause = (
        "qualify line_no = min(line_no) over (partition by operation_id)"
        if source in _ONE_LINE_PER_ID
        else ""
    )
    return f"(from {select_conforming(source)} {parent_join} {dedupe_clause})"


def _numbered_fact_sql(source: str, id_column: str) -> str:
    min_line_sql = f"(select min(line_no) from raw_{source})"
    return f"select line_no, line_no - {min_line_sql} + 1 as {id_column}, * exclude (line_no) from {_fact_sql(source)}"


STAR_DIMENSIONS = f"""
with added as (
    (select dim_name, libelle from {SOURCE_LABELS} union values ('pavillon', 'Étranger'), ('pavillon', 'Français'))
    except select dim_name, libelle from dim_labels),
highest as (select dim_name, max(dim_id) as dim_id from dim_labels where dim_id > 0 group by 1)
select dim_name, libelle, dim_id, is_active, false as is_new
from dim_labels where dim_name in ({quote_literals(*ALL_DIMENSIONS)})
union all
select dim_name, libelle, coalesce(dim_id, 0) + row_number() over (partition by dim_name order by libelle), true, true
from added left join highest using (dim_name)"""

STAR_TIME_DIMENSION = f"""
select strftime(date_operation, '%Y%m%d')::bigint * 10
        + coalesce(list_position(['matinée', 'déjeuner', 'après-midi', 'nuit'], phase_journee), 0) as temps_id,
    {", ".join((*CALENDAR_KEY, *CALENDAR_ATTRIBUTES))}
from {select_warehouse_typed("operations_stats")}
anti join (from {select_warehouse_failures("operations_stats")}
           where column_name in ({quote_literals(*CALENDAR_KEY, *CALENDAR_ATTRIBUTES)})) using (line_no)
qualify line_no = min(line_no) over (partition by date_operation, phase_journee)"""

STAR_UNMAPPED_LABELS = f"""
with unmapped as (
    select dim_name, libelle, count(*) as n_lines, min(line_no) as first_line_no
    from {SOURCE_LABELS} anti join dim_labels using (dim_name, libelle) group by all),
alike as (select dim_name, {normalize_text("libelle")} as folded, min(dim_id) as similar_dim_id from dim_labels group by all)
select dim_name, libelle, n_lines, first_line_no,
    dim_name not in ('type_operation', 'vent_direction_categorie', 'systeme_source', 'pavillon', 'maree_port',
                     'maree_categorie', 'prefecture_maritime') as drops_rows,
    similar_dim_id
from (select *, {normalize_text("libelle")} as folded from unmapped) left join alike using (dim_name, folded)"""

STAR_FACT_OPERATIONS = f"""
select fact.* exclude (line_no), dim_id as centre_id
from {_fact_sql("operations")} fact join ({STAR_DIMENSIONS}) on dim_name = 'centre' and libelle = centre"""

STAR_FACT_FLOTTEURS = _numbered_fact_sql("flotteurs", "flotteur_id")

STAR_FACT_RESULTATS_HUMAIN = _numbered_fact_sql("resultats_humain", "row_id")

STAR_FACT_OPERATIONS_STATS = f"""
select * exclude (line_no, {", ".join(CALENDAR_ATTRIBUTES)}) from {_fact_sql("operations_stats")}"""

STAR_REFUSED_LINES = union_sources(
    lambda source: f"""
    with faults as (
        select line_no, string_agg(distinct column_name, ',' order by column_name) as bad_columns
        from {select_warehouse_failures(source)} group by 1)
    select line_no, operation_id,
        case when bad_columns is not null then 'schema'
             when operation_id not in (select operation_id from {select_conforming("operations")}) then 'orphan'
             else 'duplicate' end as cause,
        bad_columns
    from raw_{source} anti join {_fact_sql(source)} using (line_no) left join faults using (line_no)"""
)

STAR_LOAD = f"""
select 'dim_' || dim_name as table_name, count(libelle) as n_rows
from (select unnest([{quote_literals(*ALL_DIMENSIONS)}]) as dim_name) left join ({STAR_DIMENSIONS}) using (dim_name) group by 1
union all select 'dim_temps', count(*) from ({STAR_TIME_DIMENSION})
union all select 'fact_' || source_name, n
    from ({union_sources(lambda source: f"select count(*) as n from {_fact_sql(source)}")})"""

STAR_LOAD_RESTART = f"""
select centre, count(distinct operation_id) as n_operations, count(nombre) as n_people_rows,
    coalesce(sum(nombre), 0)::bigint as n_people
from {_fact_sql("operations")} left join {select_conforming("resultats_humain")} using (operation_id) group by centre"""

STAR_DIMENSION_ATTRIBUTES = f"""
with facts as (
    select centre, evenement, moyen_alerte, qui_alerte, type_flotteur, {clean("systeme_source")} as system_name,
        year(date_heure_reception_alerte) as alert_year
    from {_fact_sql("operations")} left join {select_conforming("flotteurs")} using (operation_id)),
uses as (
    unpivot facts on centre, evenement, moyen_alerte, qui_alerte, type_flotteur into name dim_name value libelle)
select dim_name, libelle, (min(alert_year) filter (dim_name = 'centre'))::smallint as annee_debut,
    (max(alert_year) filter (dim_name = 'centre'))::varchar as annee_fin,
    if(dim_name = 'centre', null, coalesce(bool_or(system_name = 'registre_web'), false)) as present_web,
    if(dim_name = 'centre', null, coalesce(bool_or(system_name = 'flux_mobile'), false)) as present_mobile
from ({STAR_DIMENSIONS}) left join uses using (dim_name, libelle)
where dim_name in ('centre', 'evenement', 'moyen_alerte', 'qui_alerte', 'type_flotteur')
group by dim_name, libelle"""

"""DuckDB reference queries for the expected output of each report."""

from seamark.domain.columns import CALENDAR_DOMAINS
from seamark.domain.duckdb_sql import (
    clean,
    union_sources,
    normalize_text,
    quote_literals,
)
from seamark.domain.store import FIELD_TYPES

_EXPORT_TEMPLATES = {"string": "nullif({}, '')", "double": "if(isnan({0}), null, {0})"}


def _domain_join_sql(column: str) -> str:
    labels = quote_literals(*CALENDAR_DOMAINS[column])
    return f"""
    left join (select unnest([{labels}]) as label, generate_subscripts([{labels}], 1) as place) {column}_domain
        on {normalize_text(f"{column}_domain.label")} = {normalize_text(f"stats.{column}")}"""


DASHBOARD_OVERVIEW = """
select count(*) as n_operations, max(date_heure_reception_alerte) as last_alert,
    coalesce(strftime(last_alert, '%d/%m/%Y'), 'N/A') as last_alert_text
from operations"""

CENTRE_SHARE = """
select centre, count(*) as n_operations, count(*) / sum(count(*)) over () as share from operations group by 1"""

DASHBOARD_FILTER_TOTALS = f"""
select grouping(alert_year) = 1 as all_years, grouping(centre) = 1 as all_centres, alert_year, centre,
    count(*) as n_operations, max(alert) as last_alert
from (select date_heure_reception_alerte as alert, year(alert)::int as alert_year, {clean("centre")} as centre
      from operations)
group by cube (alert_year, centre)"""

FILTER_YEAR_CENTRE = f"""
select * from operations
where year(date_heure_reception_alerte) = 2023 and {normalize_text("centre")} in ('cap brevane', 'ile sorlene')"""

OPERATION_PICKER = """
select operation_id, (row_number() over (order by operation_id desc))::int as list_position, evenement, centre,
    date_heure_reception_alerte,
    operation_id || ' | ' || coalesce(strftime(date_heure_reception_alerte, '%Y-%m-%d'), 'NaT') || ' | '
        || coalesce(centre, 'None') || ' | ' || coalesce(evenement, 'None') as picker_label
from operations qualify list_position <= 2000"""

NEXT_OPERATION_ID = "select try_cast(coalesce(max(operation_id), 0)::hugeint + 1 as bigint) as next_id from operations"

OPERATION_OVERVIEW = """
with vessels as (
    select operation_id, count(*) as n, string_agg(distinct type_flotteur, '|' order by type_flotteur) as vessel_types
    from flotteurs group by 1),
outcomes as (
    select operation_id, resultat_humain, sum(coalesce(nombre, 0)) as n, sum(dont_nombre_blesse) as injured
    from resultats_humain group by all),
people as (
    select operation_id, sum(n) as n, sum(injured) as injured,
        first(resultat_humain order by n desc, resultat_humain) filter (resultat_humain is not null) as main_outcome
    from outcomes group by 1)
select operation_id, centre, evenement, date_heure_reception_alerte, coalesce(vessels.n, 0) as n_flotteurs,
    vessel_types, coalesce(people.n, 0)::bigint as n_people, coalesce(injured, 0)::bigint as n_injured, main_outcome,
    phase_journee, distance_cote_metres
from operations
left join vessels using (operation_id)
left join people using (operation_id)
left join operations_stats using (operation_id)"""

CASUALTIES_BY_CENTRE_YEAR = f"""
with years as (
    select {clean("centre")} as centre, year(date_heure_reception_alerte)::int as alert_year, count(*) as n_operations,
        sum(coalesce(nombre_personnes_impliquees, 0))::bigint as n_people,
        sum(coalesce(nombre_personnes_secourues, 0))::bigint as n_rescued,
        sum(coalesce(nombre_personnes_deces_disp, 0))::bigint as n_lost
    from operations left join operations_stats using (operation_id) group by 1, 2)
select this.*, this.n_lost / nullif(this.n_people, 0) as lost_share,
    this.n_operations - prior.n_operations as operations_change
from years this left join years prior
    on prior.centre is not distinct from this.centre and prior.alert_year = this.alert_year - 1"""

CALENDAR_ORDER_REPORT = f"""
select mois_texte_domain.label as mois_texte, jour_semaine_domain.label as jour_semaine,
    phase_journee_domain.label as phase_journee,
    (row_number() over (order by min(mois_texte_domain.place) nulls last, min(jour_semaine_domain.place) nulls last,
                                 min(phase_journee_domain.place) nulls last))::int as list_position,
    count(*) as n_operations, sum(coalesce(nombre_personnes_impliquees, 0))::bigint as n_people
from operations_stats stats {" ".join(map(_domain_join_sql, CALENDAR_DOMAINS))}
group by 1, 2, 3"""

REPEAT_VESSELS = f"""
with calls as (
    select distinct {clean("numero_immatriculation")} as registration, operation_id,
        date_heure_reception_alerte as alert
    from flotteurs join operations using (operation_id))
select registration, count(distinct one.operation_id) as n_operations, min(one.alert) as first_alert,
    max(one.alert) as last_alert, min(abs(epoch_us(one.alert) - epoch_us(other.alert))) // 1000000 as min_gap_seconds
from calls one join calls other using (registration)
where registration != 'sans numero' and one.operation_id != other.operation_id group by 1"""

PEAK_CONCURRENT_OPERATIONS = f"""
with spans as (
    select operation_id, {clean("centre")} as centre,
        date_heure_reception_alerte as alert, date_heure_fin_operation as finish
    from operations where finish > alert),
loads as (
    select one.operation_id, one.centre, one.alert, count(*) as n_open
    from spans one
    join spans other on one.centre is not distinct from other.centre
        and other.alert <= one.alert and one.alert < other.finish
    group by all)
select centre, year(alert)::int as alert_year, count(*) as n_operations, max(n_open) as peak_load,
    first(alert order by n_open desc, alert) as peak_at
from loads group by 1, 2"""

SORTED_DURATIONS = f"""
select {clean("centre")} as centre, {clean("categorie_evenement")} as categorie_evenement,
    list_sort(list((epoch_us(date_heure_fin_operation) - epoch_us(date_heure_reception_alerte)) // 1000000)) as seconds
from operations where date_heure_fin_operation >= date_heure_reception_alerte group by 1, 2"""

EXPORT_STORE_CSV = f"""
select operation_id,
    {", ".join(f"{_EXPORT_TEMPLATES.get(dtype, '{}').format(field)} as {field}" for field, dtype in FIELD_TYPES.items())}
from operations"""

PUBLISH_TO_DATABASE = "select * rename (source_name as table_name) from ({})".format(
    union_sources(lambda table: f"""
        select count(*) as n_rows, count(distinct operation_id) as n_operations, min(operation_id) as min_operation_id,
            max(operation_id) as max_operation_id
        from {table} where operation_id in (select operation_id from operations)""")
)

PUBLISH_AUDIT_LOG = """
select changed_at::date as change_day, audit_action, count(*) as n_rows, count(distinct operation_id) as n_operations,
    max(audit_id) as max_audit_id, max(changed_at) as last_changed_at,
    sum(coalesce(strlen(old_row), 0) + coalesce(strlen(new_row), 0))::bigint as n_image_bytes
from audit_operations where audit_action in ('INSERT', 'UPDATE', 'DELETE') group by all"""

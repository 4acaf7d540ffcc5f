"""DuckDB SQL equivalents of the data quality checks."""

from seamark.domain.columns import CALENDAR_ATTRIBUTES, CHILD_TABLES, TEXT_WIDTHS
from seamark.domain.duckdb_sql import (
    SOURCE_LABELS,
    unpivot_columns,
    clean,
    select_cleaned,
    union_sources,
    select_flat_failures,
    normalize_text,
    parse_as,
    valid,
    select_warehouse_failures,
)

_WIDTHS = f"(values {', '.join(map(str, TEXT_WIDTHS.items()))}) widths (column_name, max_chars)"

COLUMN_PROFILE = union_sources(lambda source: f"""
    with counted as (select column_name, value, count(*) as n from {unpivot_columns(f"raw_{source}")} group by all),
    texts as (select column_name from (describe raw_{source}) where column_type = 'VARCHAR'),
    sums as (
        select column_name, sum(n) filter (value is null) as n_null, sum(n) filter (value = '') as n_empty,
            sum(n) filter (value != '' and cleaned is null) as n_marker,
            sum(n) filter (cleaned is not null) as n_present,
            sum(n) filter ({parse_as("cleaned", "double")} is not null) as n_number,
            sum(n) filter ({parse_as("cleaned", "int")} is not null) as n_int,
            sum(n) filter ({parse_as("cleaned", "boolean")} is not null) as n_boolean,
            sum(n) filter ({parse_as("cleaned", "timestamp")} is not null) as n_timestamp,
            max(length(cleaned))::int as max_chars
        from texts left join (select *, {clean("value")} as cleaned from counted) using (column_name) group by 1)
    select column_name, coalesce(columns('^n_'), 0)::bigint, max_chars from sums""")

DISTINCT_VALUES = union_sources(lambda source: f"""
    select column_name, count(value) as n_values, count(distinct value) as n_distinct
    from (describe raw_{source}) left join (from {unpivot_columns(f"raw_{source}")} where value != '') using (column_name)
    where column_name != 'line_no' group by 1""")

OVERLONG_VALUES = union_sources(lambda source: f"""
    select line_no, column_name, length(value)::int as n_chars, max_chars
    from {unpivot_columns(select_cleaned(source))}
    join {_WIDTHS} using (column_name)
    where length(value) > max_chars""")

PARSE_DATE_COLUMNS = union_sources(
    lambda source: f"""
    select line_no, column_name, {parse_as("value", "timestamp")} as parsed_at,
        case when value is null then 'missing' when parsed_at is null then 'unreadable' else 'ok' end as parse_status
    from {unpivot_columns(select_cleaned(source))} where regexp_matches(column_name, 'date|heure')"""
)

LABEL_SPELLINGS = f"""
select dim_name, cleaned_label, count(*) as n_spellings, sum(n)::bigint as n_lines,
    first(libelle order by n desc, libelle) as usual_spelling, max(n) as n_usual
from (select dim_name, libelle, {clean("libelle")} as cleaned_label, count(*) as n from {SOURCE_LABELS} group by all)
where cleaned_label is not null group by all having count(*) > 1"""

INTEGRITY_REPORT = union_sources(lambda source: f"""
    select n_rows, (select count(*) - 1 from (describe raw_{source}))::int as n_columns,
        case when n_rows = 0 then 'empty' when n_rows < 1000 then 'small' else 'ok' end as volume, n_orphans,
        (floor(1000 * n_orphans / nullif(n_rows, 0) + 0.5) / 10)::decimal(4, 1) as orphan_pct
    from (select count(*) as n_rows,
                 if('{source}' = 'operations', null, count(*) filter (parent.operation_id is null)) as n_orphans
          from raw_{source} line
          left join (select distinct operation_id from raw_operations) parent
              on line.operation_id = parent.operation_id)""")

ORPHAN_LINES = f"""
select *, case when operation_id is null then 'no_id'
               when operation_id in (select operation_id from raw_operations) then 'rejected_parent'
               else 'unknown_parent' end as cause
from ({union_sources("select line_no, operation_id from raw_{}".format, CHILD_TABLES)})
anti join {valid("operations")} using (operation_id)"""

DEDUPE_FIRST_LINE = """
select *, count(*) over (partition by operation_id) as n_lines from raw_operations
qualify line_no = min(line_no) over (partition by operation_id)"""

DUPLICATE_KEYS = union_sources(
    lambda source: f"""
    select operation_id, count(*) as n_lines, count(distinct row(*columns(* exclude (line_no)))) as n_variants,
        min(line_no) as first_line_no, max(line_no) as last_line_no
    from {select_cleaned(source)} where operation_id is not null group by 1 having count(*) > 1""",
    ("operations", "operations_stats"),
)

SCHEMA_VERDICTS_COMPARED = union_sources(lambda source: f"""
    select line_no not in (select line_no from {select_flat_failures(source)}) as is_valid,
        line_no not in (select line_no from {select_warehouse_failures(source)}) as is_conforming,
        count(*) as n_lines, min(line_no) as first_line_no
    from raw_{source} group by 1, 2""")

CUSTOM_RULES_LINEITEM = """
select reasons, count(*) as n_rows from (
    select concat_ws(',',
        if(not isnan(l_discount) and l_discount not between 0 and 0.08::double, 'discount_range', null),
        if(l_returnflag not in ('A', 'N', 'R'), 'flag_set', null),
        if(o_orderkey is null, 'has_order', null),
        if(l_quantity is null or isnan(l_quantity) or l_shipdate is null, 'required', null),
        if(l_shipdate < o_orderdate, 'ships_after_order', null),
        if(count(l_linenumber) over (partition by l_orderkey, l_linenumber) > 1, 'unique_line', null)) as reasons
    from lineitem left join orders on l_orderkey = o_orderkey)
group by 1"""

STORE_VIOLATIONS = "select * rename (source_name as table_name) from ({})".format(
    union_sources(lambda table: f"""
        select line_no as row_id, column_name, 'length' as rule_name, value as failure_value
        from {unpivot_columns(f"(select #1 as line_no, * from {table})")} join {_WIDTHS} using (column_name)
        where length(value) > max_chars
        union all
        select #1, 'operation_id', if(operation_id is null, 'required', 'parent'), operation_id::varchar
        from {table} anti join (from operations) using (operation_id)""")
)

STATS_RECONCILIATION = """
select * from (
    select operation_id, 'people' as measure_name, nombre_personnes_impliquees::bigint as published,
        (select coalesce(sum(nombre), 0)::bigint from resultats_humain where operation_id = s.operation_id) as counted
    from operations_stats s
    union all
    select operation_id, 'injured', nombre_personnes_blessees,
        (select coalesce(sum(dont_nombre_blesse), 0)::bigint from resultats_humain where operation_id = s.operation_id)
    from operations_stats s
    union all
    select operation_id, 'vessels',
        nombre_aeronefs_impliques::bigint + nombre_flotteurs_commerce + nombre_flotteurs_peche
            + nombre_flotteurs_plaisance + nombre_flotteurs_loisirs + nombre_flotteurs_autre,
        (select count(*) from flotteurs where operation_id = s.operation_id)
    from operations_stats s)
where published is null or published != counted"""

CALENDAR_CONSISTENCY = f"""
select * from (
    select operation_id,
        unnest(['annee', 'mois', 'jour', 'semaine', 'mois_texte', 'jour_semaine', 'est_weekend', 'date_operation'])
            as column_name,
        unnest([annee::varchar, mois::varchar, jour::varchar, semaine::varchar, {normalize_text("mois_texte")},
                {normalize_text("jour_semaine")}, est_weekend::varchar, own_day::varchar]) as found_value,
        unnest([year(own_day)::varchar, month(own_day)::varchar, day(own_day)::varchar, week(own_day)::varchar,
                ['janvier', 'fevrier', 'mars', 'avril', 'mai', 'juin', 'juillet', 'aout', 'septembre', 'octobre',
                 'novembre', 'decembre'][month(own_day)],
                ['lundi', 'mardi', 'mercredi', 'jeudi', 'vendredi', 'samedi', 'dimanche'][isodow(own_day)],
                (isodow(own_day) > 5)::varchar, date_heure_reception_alerte::date::varchar]) as expected_value
    from (select *, date_operation::date as own_day from operations_stats) left join operations using (operation_id))
where found_value != expected_value"""

CALENDAR_KEY_CONFLICTS = f"""
select date_operation::date as calendar_day, phase_journee, count(*) as n_rows,
    count(distinct row({", ".join(CALENDAR_ATTRIBUTES)})) as n_variants,
    concat_ws(',', {", ".join(f"if(count(distinct [{c}]) > 1, '{c}', null)" for c in sorted(CALENDAR_ATTRIBUTES))})
        as conflicting_columns
from operations_stats where date_operation is not null group by 1, 2 having n_variants > 1"""

"""DuckDB SQL for the ingest manifest, which lists the file selected for each day and source."""

INGEST_MANIFEST = """
with slots as (
    select landing_day, unnest(['operations', 'flotteurs', 'resultats_humain', 'operations_stats']) as source_name
    from (select distinct landed_at::date as landing_day from landed_files)),
winners as (
    select landing_day, source_name, file_id, title, strlen(csv_text) as n_bytes
    from slots left join landed_files on landed_at::date = landing_day and csv_text is not null
        and title in (source_name || '.csv', source_name || '_validated.csv')
    qualify row_number() over (partition by landing_day, source_name
                               order by length(title), landed_at desc, file_id desc) = 1)
select *, (count(file_id) over (partition by landing_day))::int as n_found from winners"""

"""DuckDB reference queries for the corpus reports that can be expressed in SQL. Views are named after the tables."""

CONTAMINATION_REPORT = r"""
with texts as (
    select is_item, id, coalesce(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), []) as words
    from (select false as is_item, doc_id as id, text from documents
          union all select true, item_id, text from benchmark)),
item_windows as (
    select id as item_id, least(len(words), 10) as width,
        unnest([array_to_string(words[place:place + 9], ' ')
                for place in range(1, greatest(len(words) - 9, 1) + 1)]) as phrase
    from texts where is_item and len(words) > 0),
doc_windows as (
    select id as doc_id, width, unnest(range(1, len(words) - width + 2)) as place,
        unnest([array_to_string(words[start:start + width - 1], ' ')
                for start in range(1, len(words) - width + 2)]) as phrase
    from texts, (select distinct width from item_windows) where not is_item),
hits as (
    select doc_id, count(distinct word) as n_hit, count(distinct item_id) as n_items,
        string_agg(distinct item_id::varchar, ',' order by item_id::varchar) as items
    from (select doc_id, item_id, unnest(range(place, place + width)) as word
          from doc_windows join item_windows using (width, phrase))
    group by doc_id)
select id as doc_id, len(words) as n_words, coalesce(n_hit, 0) as n_hit, coalesce(n_items, 0) as n_items,
    sha256(coalesce(items, '')) as items_sha256, n_hit is not null as contaminated
from texts left join hits on id = hits.doc_id where not is_item"""

REPEATED_PASSAGE_REPORT = r"""
with texts as (select doc_id, coalesce(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), []) as words from documents),
windows as (
    select doc_id, unnest(range(1, len(words) - 11)) as start,
        unnest([array_to_string(words[place:place + 12], ' ') for place in range(1, len(words) - 11)]) as phrase
    from texts),
removed as (
    select distinct doc_id, unnest(range(start, start + 13)) as place
    from (from windows qualify doc_id > min(doc_id) over (partition by phrase))),
kept as (
    select doc_id, count(*) as n_kept, string_agg(word, ' ' order by place) as text
    from (select doc_id, unnest(words) as word, unnest(range(1, len(words) + 1)) as place from texts)
    anti join removed using (doc_id, place)
    group by doc_id)
select doc_id, len(words) as n_words, len(words) - coalesce(n_kept, 0) as n_removed,
    sha256(coalesce(text, '')) as kept_sha256
from texts left join kept using (doc_id)"""

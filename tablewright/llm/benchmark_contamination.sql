with texts as (
    select false as is_item, doc_id as id, text from documents
    union all
    select true, item_id, text from benchmark
),
split as (
    select is_item, id, coalesce(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), []) as words
    from texts
),
windows as (
    select id as item_id, least(len(words), 10) as width, array_to_string(words[start:start + 9], ' ') as passage
    from (select *, unnest(generate_series(1, greatest(len(words) - 9, 1))) as start from split where is_item)
    where len(words) > 0
),
runs as (
    select id, width, unnest(list_transform(
        generate_series(1, len(words) - width + 1),
        lambda start: {'start': start, 'passage': array_to_string(words[start:start + width - 1], ' ')}
    ), recursive := true)
    from split, (select distinct width from windows)
    where not is_item
),
hits as (
    select id, count(distinct word) as n_hit, list_sort(list(distinct item_id::varchar)) as items
    from (select id, item_id, unnest(range(start, start + width)) as word from runs join windows using (width, passage))
    group by id
)
select
    id as doc_id,
    len(words) as n_words,
    coalesce(n_hit, 0) as n_hit,
    coalesce(len(items), 0) as n_items,
    sha256(coalesce(array_to_string(items, ','), '')) as items_sha256,
    hits.n_hit is not null as contaminated
from split left join hits using (id)
where not is_item

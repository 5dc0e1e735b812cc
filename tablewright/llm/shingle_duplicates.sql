with recursive split as (
    select doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') as words
    from documents
),
shingles as (
    select distinct doc_id, unnest(list_transform(
        generate_series(1, greatest(len(words) - 4, 1)), lambda start: array_to_string(words[start:start + 4], ' ')
    )) as shingle
    from split
    where len(words) > 0
),
sized as (
    select *, count(*) over (partition by doc_id) as size from shingles
),
links as (
    select a.doc_id, b.doc_id as other
    from sized a join sized b on a.shingle = b.shingle and a.doc_id <> b.doc_id
    group by a.doc_id, b.doc_id, a.size, b.size
    having 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reachable(doc_id, other) as (
    select doc_id, doc_id from documents
    union
    select reachable.doc_id, links.other from reachable join links on links.doc_id = reachable.other
)
select
    doc_id,
    (select count(*) from shingles where shingles.doc_id = reachable.doc_id) as n_shingles,
    min(other) as component_id,
    (select count(*) from links where links.doc_id = reachable.doc_id) as n_links
from reachable
group by doc_id

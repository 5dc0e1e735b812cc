with numbered as materialized (
    select row_number() over () as page, doc_id, source, text, count(*) over (partition by source) as host_pages
    from documents
),
lines as (
    select page, source, host_pages, line_no, line, trim(line, ' ' || chr(9) || chr(13)) as content
    from (
        select page, source, host_pages, unnest(parts) as line, generate_subscripts(parts, 1) as line_no
        from (select *, string_split(text, chr(10)) as parts from numbered)
    )
),
boilerplate as (
    select source, content, true as dropped
    from lines
    where content <> ''
    group by source, content, host_pages
    having count(distinct page) >= 3 and 20 * count(distinct page) > host_pages
),
rebuilt as (
    select
        page,
        coalesce(string_agg(line, chr(10) order by line_no) filter (dropped is null), '') as kept,
        count(*) as n_lines,
        count(dropped) as n_dropped
    from lines left join boilerplate using (source, content)
    group by page
)
select doc_id, source, kept as text, coalesce(n_lines, 0) as n_lines, coalesce(n_dropped, 0) as n_dropped
from numbered left join rebuilt using (page)

-- The kinds of value in each field of each feed, and the type they allow.
with lines as (
    select feed, file_name, line_no, line_text, [
        if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw)
        for raw in regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] as fields
    from csv_lines
    where regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
),
headers as (select feed, arg_min(fields, file_name) as names from lines where line_no = 1 group by feed),
cells as (
    select feed, generate_subscripts(fields, 1) as position, unnest(fields) as text
    from lines
    join headers using (feed)
    anti join (from lines where line_no = 1) using (feed, line_text)
    where line_no > 1 and len(fields) = len(names)
)
select feed, position::int as position, column_name,
    count(*) filter (text in ('', 'missing', 'inf')) as n_null,
    count(*) filter (regexp_full_match(text, '-?\d{1,18}')) as n_integer,
    count(*) filter (regexp_full_match(text, '-?\d{1,18}\.\d+')) as n_decimal,
    count(text) - n_null - n_integer - n_decimal as n_text,
    case when n_text > 0 or n_null = count(text) then 'string' when n_decimal > 0 then 'double' else 'bigint' end
        as inferred_type
from (select feed, generate_subscripts(names, 1) as position, unnest(names) as column_name from headers)
left join cells using (feed, position)
group by feed, position, column_name

-- Kind, nulls, distinct values and the most frequent text of every column.
with sales as (
    select * replace (if(isnan(price), null, price) + 0 as price, if(isnan(distance), null, distance) + 0 as distance)
    from housing_sales
),
layout as (
    select column_name, row_number() over ()::int as position, if(column_type = 'VARCHAR', 'text', 'numeric') as kind
    from (describe housing_sales)
),
counts as (
    select column_name, value, count(*) as n
    from (select columns(*)::varchar from sales) unpivot include nulls (value for column_name in (columns(*)))
    group by all
)
select column_name, position, kind, sum(n)::bigint as n_rows, sum(if(value is null, n, 0))::bigint as n_null,
    n_null / n_rows as null_share, n_null > 0 as has_null, count(value) as n_distinct,
    first(value order by n desc, value) filter (kind = 'text' and value is not null) as top_value,
    max(n) filter (kind = 'text' and value is not null) as top_count, 100 * top_count / (n_rows - n_null) as top_percent
from layout join counts using (column_name)
group by column_name, position, kind

-- Which columns are dropped for being over a quarter empty, and what fills the others.
with numbers as (
    select column_name, if(isnan(value), null, value) as x
    from (select columns('^(price|distance|year_built|rooms|bedroom|bathroom)$')::double from housing_sales)
    unpivot include nulls (value for column_name in (columns(*)))
),
texts as (
    select column_name, value, count(*) as n
    from housing_sales unpivot include nulls (
        value for column_name in (suburb, property_type, seller, postcode, region_name, sale_date, building_area)
    )
    group by all
),
fills as (
    select column_name, count(*) - count(x) as n_missing, 'mean' as method, avg(x) as number, null as text
    from numbers
    group by column_name
    union all
    select column_name, sum(if(value is null, n, 0))::bigint, 'mode', null,
        first(value order by n desc, value) filter (value is not null)
    from texts
    group by column_name
)
select column_name, n_missing, if(kept, method, 'drop') as action, if(kept, number, null) as fill_number,
    if(kept, text, null) as fill_text, if(kept, 0, null)::bigint as n_missing_after
from (select *, n_missing <= 0.25 * (select count(*) from housing_sales) as kept from fills)

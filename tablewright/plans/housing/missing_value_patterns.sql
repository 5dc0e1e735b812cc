-- Which columns are missing together, per region.
with sales as (
    select * replace (if(isnan(price), null, price) as price, if(isnan(distance), null, distance) as distance)
    from housing_sales
),
named as (select sale_id as id, region_name as region, if(columns(*) is null, alias(columns(*)), null) from sales),
marked as (
    select id, coalesce(region, 'Unknown') as region_name, [name for name in names if name is not null] as missing
    from (select id, region, list_value(*columns(* exclude (id, region))) as names from named)
)
select region_name, coalesce(array_to_string(missing, ','), '') as pattern, len(missing)::int as n_missing,
    count(*) as n, count(*) / sum(count(*)) over (partition by region_name) as share, min(id) as first_sale_id
from marked
group by region_name, missing

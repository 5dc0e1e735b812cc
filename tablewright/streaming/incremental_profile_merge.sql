-- The per-borough profile of the whole table, which merging its deliveries one by one must equal.
with cells as (
    select coalesce(borough, 'Unknown') as borough, column_name, if(isnan(value), null, value) as x
    from (select * replace (pickups::double as pickups) from ride_pickups)
    unpivot include nulls (value for column_name in (pickups, spd, vsb, temp_f, dewp, slp))
)
select borough, column_name, count(x) as n, count(*) - count(x) as n_missing, avg(x) as mean, stddev(x) as std,
    min(x) as min_value, max(x) as max_value
from cells
group by borough, column_name

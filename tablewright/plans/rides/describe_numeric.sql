-- Count, mean, deviation, extremes and quartiles of every measure.
with cells as (
    select column_name, if(isnan(value), null, value) as x
    from (select * replace (pickups::double as pickups) from ride_pickups)
    unpivot include nulls (value for column_name in (pickups, spd, vsb, temp_f, dewp, slp, pcp01, pcp06, pcp24, sd))
)
select column_name, count(x) as n, avg(x) as mean, stddev(x) as std, min(x) as min_value, quantile_cont(x, 0.25) as q1,
    median(x) as median, quantile_cont(x, 0.75) as q3, max(x) as max_value
from cells
group by column_name

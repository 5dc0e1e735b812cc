-- The box plot of pickups per borough and kind of day.
with boxes as (
    select borough, hday, count(*) as n, avg(pickups) as mean, quantile_cont(pickups, 0.25) as q1,
        quantile_cont(pickups, 0.5) as median, quantile_cont(pickups, 0.75) as q3
    from ride_pickups
    where pickups is not null
    group by all
)
select boxes.*,
    least(min(pickups) filter (pickups >= q1 - 1.5 * (q3 - q1)), min(q1)) as whisker_low,
    greatest(max(pickups) filter (pickups <= q3 + 1.5 * (q3 - q1)), max(q3)) as whisker_high,
    count(*) filter (pickups not between q1 - 1.5 * (q3 - q1) and q3 + 1.5 * (q3 - q1)) as n_outliers
from boxes join ride_pickups using (borough, hday)
group by all

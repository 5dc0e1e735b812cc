-- Each measure's quartile fences and the share of rows beyond them.
with cells as (
    select column_name, if(isnan(value), null, value) as x
    from (select * replace (pickups::double as pickups) from ride_pickups)
    unpivot include nulls (value for column_name in (pickups, spd, vsb, temp_f, dewp, slp, pcp01, pcp06, pcp24, sd))
),
fences as (
    select column_name, quantile_cont(x, 0.25) as q1, quantile_cont(x, 0.75) as q3,
        q1 - 1.5 * (q3 - q1) as lower_fence, q3 + 1.5 * (q3 - q1) as upper_fence
    from cells
    group by column_name
),
counts as (
    select column_name, count(*) filter (lower_fence - x > 1e-9) as n_below,
        count(*) filter (x - upper_fence > 1e-9) as n_above, (n_below + n_above) / count(*) as outlier_share
    from cells join fences using (column_name)
    group by column_name
)
select *, outlier_share > 0.11 as flagged
from fences join counts using (column_name)

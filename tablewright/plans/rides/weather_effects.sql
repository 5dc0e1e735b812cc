-- The slope and correlation of pickups on each weather measure per borough.
with points as (
    select coalesce(borough, 'Unknown') as borough, column_name, if(not isnan(value + pickups), value, null) as x,
        if(x is null, null, pickups) as y
    from ride_pickups
    unpivot include nulls (value for column_name in (spd, vsb, temp_f, dewp, slp, pcp01, pcp06, pcp24, sd))
)
select borough, column_name, count(x) as n, if(min(x) < max(x), regr_slope(y, x), null) as slope,
    if(min(x) < max(x) and min(y) < max(y), corr(x, y), null) as r
from points
group by borough, column_name

-- Pickups per borough and hour, with a column per weekday.
with reports as (
    select distinct report_id, coalesce(borough, 'Unknown') as borough, pickups,
        try_strptime(pickup_dt, '%d-%m-%Y %H:%M') as moment
    from ride_pickups
    where pickups is not null and strftime(moment, '%d-%m-%Y %H:%M') = pickup_dt
)
select borough, hour(moment)::int as start_hour,
    sum(pickups) filter (isodow(moment) = 1)::bigint as monday,
    sum(pickups) filter (isodow(moment) = 2)::bigint as tuesday,
    sum(pickups) filter (isodow(moment) = 3)::bigint as wednesday,
    sum(pickups) filter (isodow(moment) = 4)::bigint as thursday,
    sum(pickups) filter (isodow(moment) = 5)::bigint as friday,
    sum(pickups) filter (isodow(moment) = 6)::bigint as saturday,
    sum(pickups) filter (isodow(moment) = 7)::bigint as sunday,
    sum(pickups)::bigint as total
from reports
group by all

-- Reports with calendar parts, and with boroughs and temperatures filled.
with reports as (
    select distinct report_id, coalesce(borough, 'Unknown') as borough, pickups, hday,
        if(isnan(temp_f), null, temp_f) as measured, try_strptime(pickup_dt, '%d-%m-%Y %H:%M') as moment
    from ride_pickups
    where strftime(moment, '%d-%m-%Y %H:%M') = pickup_dt
)
select report_id, borough, pickups,
    coalesce(measured, avg(measured) over (partition by borough, year(moment), month(moment))) as temp_f, hday,
    year(moment)::int as start_year, monthname(moment) as start_month, day(moment)::int as start_day,
    hour(moment)::int as start_hour, dayname(moment) as week_day
from reports

-- Pickups in eight breakdowns by calendar, borough and holiday.
with reports as (
    select distinct report_id, coalesce(borough, 'Unknown') as borough, pickups, hday,
        try_strptime(pickup_dt, '%d-%m-%Y %H:%M') as moment
    from ride_pickups
    where pickups is not null and strftime(moment, '%d-%m-%Y %H:%M') = pickup_dt
),
levels (breakdown, borough, level, calendar_order, pickups) as (
    select 'month', 'All', monthname(moment), month(moment), pickups from reports
    union all select 'day', 'All', day(moment)::varchar, day(moment), pickups from reports
    union all
    select 'day_no_february', 'All', day(moment)::varchar, day(moment), pickups from reports where month(moment) <> 2
    union all select 'hour', 'All', hour(moment)::varchar, hour(moment), pickups from reports
    union all select 'week_day', 'All', dayname(moment), isodow(moment), pickups from reports
    union all select 'holiday', 'All', hday, null, pickups from reports
    union all select 'borough_hour', borough, hour(moment)::varchar, hour(moment), pickups from reports
    union all select 'borough_holiday', borough, hday, null, pickups from reports
)
select breakdown, borough, level, calendar_order::int as calendar_order, count(*) as reports,
    sum(pickups)::bigint as total_pickups, avg(pickups) as mean_pickups
from levels
where level is not null
group by all

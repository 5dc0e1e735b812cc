-- Hourly demand per borough once every report has arrived.
with reports as (
    select distinct report_id, coalesce(borough, 'Unknown') as borough, pickups, received_at,
        try_strptime(pickup_dt, '%d-%m-%Y %H:%M') as moment
    from ride_pickups
    where pickups is not null and strftime(moment, '%d-%m-%Y %H:%M') = pickup_dt
)
select borough, moment::date as pickup_date, hour(moment)::int as start_hour, count(*) as reports,
    sum(pickups)::bigint as total_pickups, count(*) filter (received_at > moment + interval 2 hours) as late_reports
from reports
group by all

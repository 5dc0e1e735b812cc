-- Rentals per level of seven calendar and weather breakdowns.
with hours as (
    select cnt, columns(['hr', 'mnth', 'yr', 'week_day', 'workingday', 'weathersit'])::varchar,
        yr || '-' || season as yr_season
    from bike_hours
    where cnt is not null
)
select breakdown, level, count(*) as n, sum(cnt)::bigint as total_rentals, avg(cnt) as mean_rentals,
    100 * count(*) / (select count(*) from hours) as percent_of_rows
from hours unpivot (level for breakdown in (columns(* exclude cnt)))
group by breakdown, level

-- Rentals per city and year, with a column per month.
select city_id, year, columns(* exclude (city_id, year))::bigint
from (select city_id, year(dteday)::int as year, mnth, cnt from bike_hours where cnt is not null)
pivot (
    sum(cnt) for mnth in (
        1 as january, 2 as february, 3 as march, 4 as april, 5 as may, 6 as june,
        7 as july, 8 as august, 9 as september, 10 as october, 11 as november, 12 as december
    )
)

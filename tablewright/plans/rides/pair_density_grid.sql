-- Counts on a 20 by 20 grid for each pair of four measures.
with cells as (
    select line, name, list_position(['pickups', 'spd', 'temp_f', 'dewp'], name) as position,
        least(coalesce(floor((x - min(x) over whole) * 20 / nullif(max(x) over whole - min(x) over whole, 0)), 0), 19) as bin
    from (select row_number() over () as line, pickups::double as pickups, spd, temp_f, dewp from ride_pickups)
    unpivot (x for name in (pickups, spd, temp_f, dewp))
    where not isnan(x)
    window whole as (partition by name)
)
select x.name as column_x, y.name as column_y, x.bin::int as bin_x, y.bin::int as bin_y, count(*) as n
from cells as x join cells as y on x.line = y.line and x.position < y.position
group by all

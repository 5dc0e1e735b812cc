-- Densities of lead time and price per booking status, on shared bins of width 5.
with cells as (
    select *, min(x) over (partition by column_name) as low,
        count(*) over (partition by column_name, booking_status) as size
    from (select booking_status, lead_time::double as lead_time, avg_price_per_room from hotel_bookings)
    unpivot (x for column_name in (lead_time, avg_price_per_room))
    where booking_status is not null and not isnan(x)
)
select column_name, booking_status, floor((x - low) / 5)::bigint as bin, low + 5 * floor((x - low) / 5) as bin_low,
    count(*) as n, count(*) / (5 * max(size)) as density
from cells
group by all

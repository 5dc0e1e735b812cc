-- Bookings with extreme prices capped, child counts repaired and the label encoded.
with whisker as (
    select quantile_cont(avg_price_per_room, 0.75) as q3, q3 + 1.5 * (q3 - quantile_cont(avg_price_per_room, 0.25)) as high
    from hotel_bookings
    where not isnan(avg_price_per_room)
)
select booking_id, if(price >= 500, high, price) as avg_price_per_room,
    if(no_of_children in (9, 10), 3, no_of_children) as no_of_children,
    (booking_status = 'Canceled')::int as canceled, coalesce(price >= 500, false) as price_capped
from (select *, if(isnan(avg_price_per_room), null, avg_price_per_room) as price from hotel_bookings), whisker

-- Bookings that repeat an earlier one in all but the id.
select booking_id, min(booking_id) over alike as first_booking_id, count(*) over alike as copies
from (
    select booking_id, struct_pack(*columns(* exclude booking_id)) as content
    from (
        select * replace (if(isnan(avg_price_per_room), null, avg_price_per_room) as avg_price_per_room)
        from hotel_bookings
    )
)
window alike as (partition by content)
qualify booking_id > first_booking_id

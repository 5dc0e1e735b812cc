-- How many of each segment's bookings are of each kind.
with kinds as (
    select market_segment_type, avg_price_per_room = 0 as free_stay, no_of_children > 0 as with_children,
        repeated_guest = 1 as returning_guest, required_car_parking_space = 1 as needs_parking,
        lead_time > 150 and booking_status = 'Canceled' as canceled_early_booking
    from hotel_bookings
    where market_segment_type is not null
)
select market_segment_type, kind, count(*) filter (holds) as n, 100 * n / count(*) as percent
from kinds unpivot include nulls (holds for kind in (columns(* exclude market_segment_type)))
group by market_segment_type, kind

-- Cancellations and prices per level of six predictors, after repairing prices and child counts.
with whisker as (
    select quantile_cont(avg_price_per_room, 0.75) as q3, q3 + 1.5 * (q3 - quantile_cont(avg_price_per_room, 0.25)) as high
    from hotel_bookings
    where not isnan(avg_price_per_room)
),
repaired as (
    select *, if(isnan(avg_price_per_room), null, avg_price_per_room) as given, if(given >= 500, high, given) as price,
        if(no_of_children in (9, 10), 3, no_of_children) as children
    from hotel_bookings, whisker
    where booking_status is not null
),
predictors as (
    select booking_status, price,
        columns(['market_segment_type', 'no_of_special_requests', 'repeated_guest', 'arrival_month'])::varchar,
        if(no_of_adults > 1 and children >= 0, no_of_adults + children, null)::varchar as no_of_family_members,
        if(no_of_week_nights > 0 and no_of_weekend_nights > 0, no_of_week_nights + no_of_weekend_nights, null)::varchar
            as total_days
    from repaired
)
select predictor, level, count(*) as bookings, count(*) filter (booking_status = 'Canceled') as canceled,
    canceled / bookings as cancel_share, avg(price) as mean_price
from predictors unpivot (level for predictor in (columns(* exclude (booking_status, price))))
group by predictor, level

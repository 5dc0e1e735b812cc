"""Hotel bookings and cancellations.

``hotel_bookings`` has one row per ``booking_id``, with a ``booking_status`` (Canceled or any other string),
``avg_price_per_room``, ``lead_time``, ``market_segment_type``, ``arrival_month``, the flags ``repeated_guest``
and ``required_car_parking_space``, and ``no_of_...`` counts of guests, nights, requests and previous bookings.
The models treat any additional column as a feature.
"""

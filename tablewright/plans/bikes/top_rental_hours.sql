-- The five busiest hours of each city.
select city_id, row_number() over (partition by city_id order by cnt desc, instant)::int as place,
    instant, dteday, hr, cnt
from bike_hours
where cnt is not null
qualify place <= 5

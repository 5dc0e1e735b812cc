-- Typed sales without re-entered ones.
with typed as (
    select * replace (
        if(regexp_full_match(building_area, '\d+(\.\d+)?'), try_cast(building_area as double), null) as building_area,
        if(regexp_full_match(sale_date, '\d\d-\d\d-\d{4}'), try_strptime(sale_date, '%d-%m-%Y')::date, null) as sale_date,
        if(isnan(price), null, price) as price,
        if(isnan(distance), null, distance) as distance
    )
    from housing_sales
)
select min(sale_id) as sale_id, * exclude sale_id, rooms::bigint + bedroom + bathroom as total_space
from typed
group by all

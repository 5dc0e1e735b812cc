-- Brands within each market segment.
with devices as (
    select brand_name, if(isnan(columns(* exclude brand_name)), null, columns(* exclude brand_name)) as "\0"
    from (select * exclude (os, has_4g, has_5g) from used_devices)
),
segmented as (
    select 'all' as segment, * from devices
    union all select 'large_battery', * from devices where battery > 4500
    union all select 'large_screen', * from devices where screen_size > 15.24
    union all select 'selfie_camera', * from devices where selfie_camera_mp > 8
    union all select 'main_camera', * from devices where main_camera_mp > 16
)
select segment, brand_name, count(*) as devices, 100 * count(*) / sum(count(*)) over (partition by segment) as percent,
    median(ram) as median_ram, median(weight) as median_weight, avg(normalized_used_price) as mean_used_price
from segmented
group by segment, brand_name
qualify brand_name is not null

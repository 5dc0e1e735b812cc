-- Specifications filled by the medians of brand and year, then brand, then all devices.
with cells as (
    select device_id, release_year, brand_name, name, if(isnan(value), null, value) as given
    from used_devices
    unpivot include nulls (value for name in (main_camera_mp, selfie_camera_mp, int_memory, ram, battery, weight))
),
by_year as (
    select *, coalesce(given, median(given) filter (release_year is not null and brand_name is not null)
        over (partition by name, release_year, brand_name)) as once
    from cells
),
by_brand as (
    select *, coalesce(once, median(once) filter (brand_name is not null) over (partition by name, brand_name)) as twice
    from by_year
),
overall as (select *, coalesce(twice, median(twice) over (partition by name)) as filled from by_brand)
select device_id,
    max(filled) filter (name = 'main_camera_mp') as main_camera_mp,
    max(filled) filter (name = 'selfie_camera_mp') as selfie_camera_mp,
    max(filled) filter (name = 'int_memory') as int_memory,
    max(filled) filter (name = 'ram') as ram,
    max(filled) filter (name = 'battery') as battery,
    max(filled) filter (name = 'weight') as weight,
    (count(filled) - count(given))::int as n_filled
from overall
group by device_id

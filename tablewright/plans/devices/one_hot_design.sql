-- A constant, three numbers, and indicators of every level but the lowest of four categories.
with levels as (
    select list_sort(list_distinct(list(brand_name)))[2:] as brands, list_sort(list_distinct(list(os)))[2:] as systems,
        list_sort(list_distinct(list(has_4g)))[2:] as fourth, list_sort(list_distinct(list(has_5g)))[2:] as fifth
    from used_devices
)
select device_id, flatten([
    [if(isnan(x), null, x) for x in [1, screen_size, days_used, normalized_new_price]],
    [(level is not distinct from brand_name)::double for level in brands],
    [(level is not distinct from os)::double for level in systems],
    [(level is not distinct from has_4g)::double for level in fourth],
    [(level is not distinct from has_5g)::double for level in fifth]
]) as features
from used_devices, levels

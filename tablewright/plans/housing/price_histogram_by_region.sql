-- Each region's prices on the same 40 bins.
with prices as (
    select region_name, price, if(min(price) over () = max(price) over (), 0.5, 0) as padding,
        min(price) over () - padding as low, max(price) over () + padding as high
    from housing_sales
    where region_name is not null and not isnan(price)
),
counts as (
    select region_name, least(floor((price - low) * 40 / (high - low)), 39)::bigint as bin, count(*) as n
    from prices
    group by all
)
select region_name, bin, low + bin * (high - low) / 40 as bin_low, low + (bin + 1) * (high - low) / 40 as bin_high,
    coalesce(n, 0) as n
from (select *, unnest(range(40)) as bin from (select distinct region_name, low, high from prices))
left join counts using (region_name, bin)

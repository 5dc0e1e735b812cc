-- Histograms with the larger of Sturges' and the Freedman-Diaconis number of bins.
with cells as (
    select *
    from (select columns('lead_time|avg_price_per_room|no_of_previous_.*')::double from hotel_bookings)
    unpivot (x for column_name in (columns(*)))
    where not isnan(x)
),
axes as (
    select column_name, min(x) = max(x) as flat, min(x) - if(flat, 0.5, 0) as low, max(x) + if(flat, 0.5, 0) as high,
        2 * (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) * count(*) ** (-1 / 3) as width,
        if(flat, 1, greatest(ceil(log2(count(*)) + 1), ceil((high - low) / nullif(width, 0))))::bigint as k
    from cells
    group by column_name
),
counts as (
    select column_name, least(floor((x - low) * k / (high - low)), k - 1)::bigint as bin, count(*) as n
    from cells join axes using (column_name)
    group by all
)
select column_name, bin, low + bin * (high - low) / k as bin_low, low + (bin + 1) * (high - low) / k as bin_high,
    coalesce(n, 0) as n
from (select *, unnest(range(k)) as bin from axes) left join counts using (column_name, bin)

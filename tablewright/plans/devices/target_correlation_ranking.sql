-- The numeric features by their correlation with the used price.
with numbers as (
    select if(isnan(columns(*)), null, columns(*)::double) as "\0"
    from (select * exclude (device_id, brand_name, os, has_4g, has_5g) from used_devices)
),
correlations as (
    select feature, count(x + normalized_used_price) as n, nullif(corr(x, normalized_used_price), 'nan'::double) as r
    from numbers unpivot include nulls (x for feature in (columns(* exclude normalized_used_price)))
    group by feature
)
select *, row_number() over (order by r desc nulls last, feature)::int as place, coalesce(abs(r) >= 0.7, false) as strong
from correlations

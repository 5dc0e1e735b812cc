-- The least-squares line of used on new price per brand and operating system.
select brand_name, os, count(*) as n,
    if(min(x) < max(x), regr_slope(y, x), null) as slope, avg(y) - slope * avg(x) as intercept,
    if(min(x) < max(x) and min(y) < max(y), corr(x, y), null) as r, min(x) as x_min, max(x) as x_max
from (select brand_name, os, normalized_new_price as x, normalized_used_price as y from used_devices)
where brand_name is not null and os is not null and not isnan(x + y)
group by brand_name, os

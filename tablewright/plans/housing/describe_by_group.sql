-- Sale prices described per suburb and property type.
select suburb, property_type, count(*) as n_rows, count(x) as n, avg(x) as mean, stddev(x) as std, min(x) as min_value,
    quantile_cont(x, 0.25) as q1, median(x) as median, quantile_cont(x, 0.75) as q3, max(x) as max_value
from (select *, if(isnan(price), null, price) as x from housing_sales)
where suburb is not null and property_type is not null
group by suburb, property_type

-- Price and distance by range, by column length, as standard scores and as logarithms.
select sale_id, column_name, (x - min(x) over whole) / nullif(max(x) over whole - min(x) over whole, 0) as minmax,
    x / nullif(sqrt(sum(x * x) over whole), 0) as l2, (x - avg(x) over whole) / nullif(stddev(x) over whole, 0) as zscore,
    ln(if(x > 0, x, null)) as log_value
from housing_sales unpivot (x for column_name in (price, distance))
where not isnan(x)
window whole as (partition by column_name)

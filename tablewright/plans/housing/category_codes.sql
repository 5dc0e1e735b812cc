-- Each sale's suburb and seller as positions among the sorted levels.
select sale_id,
    if(suburb is null, null, dense_rank() over (order by suburb nulls last) - 1) as suburb_code,
    if(seller is null, null, dense_rank() over (order by seller nulls last) - 1) as seller_code
from housing_sales

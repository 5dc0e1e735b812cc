-- The sales of suburbs with at least 50.
select sale_id, suburb, seller, if(isnan(price), null, price) as price,
    count(*) over (partition by suburb) as suburb_sales
from housing_sales
where suburb is not null
qualify suburb_sales >= 50

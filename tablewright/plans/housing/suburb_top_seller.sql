-- The seller with the most bedrooms in each suburb of at least 50 sales.
with sellers as (
    select suburb, sum(count(*)) over (partition by suburb)::bigint as suburb_sales, seller,
        coalesce(sum(bedroom), 0)::bigint as bedrooms, count(*) as seller_sales
    from housing_sales
    where suburb is not null
    group by suburb, seller
)
select *
from sellers
where suburb_sales >= 50 and seller is not null
qualify row_number() over (partition by suburb order by bedrooms desc, seller) = 1

-- The ten most frequent sellers, split by property type.
with sellers as (
    select seller, row_number() over (order by count(*) desc, seller)::int as place, count(*) as seller_total
    from housing_sales
    where seller is not null
    group by seller
    qualify place <= 10
)
select seller, property_type, place, seller_total, count(*) as n,
    100 * count(*) / (select count(*) from housing_sales) as percent
from housing_sales join sellers using (seller)
where property_type is not null
group by seller, property_type, place, seller_total

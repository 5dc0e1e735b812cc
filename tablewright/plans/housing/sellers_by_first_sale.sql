-- The sellers in order of first appearance.
select seller, count(*) as sales, min(sale_id) as first_sale_id, row_number() over (order by min(sale_id)) as place
from housing_sales
where seller is not null
group by seller

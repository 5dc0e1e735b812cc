-- Gapless positions by entry and by descending price.
select sale_id, price, row_number() over (order by sale_id) - 1 as entry_position,
    row_number() over (order by price desc nulls last, sale_id) - 1 as price_position
from (select sale_id, if(isnan(price), null, price) as price from housing_sales)

-- Sales of two to four rooms up to a million, other than units, by a piece of the seller's name.
select sale_id, suburb, seller, property_type, rooms, price
from housing_sales
where contains(lower(seller), 'él') and rooms between 2 and 4 and price > 0 and price <= 1000000 and not isnan(price)
    and property_type is distinct from 'u'

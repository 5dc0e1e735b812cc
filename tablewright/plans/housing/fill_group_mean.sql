-- Bedroom counts filled with the mean of the region and property type.
select sale_id, coalesce(sales.bedroom, group_mean) as bedroom, group_mean,
    sales.bedroom is null and group_mean is not null as filled
from housing_sales as sales
left join (select region_name, property_type, avg(bedroom) as group_mean from housing_sales group by all)
    using (region_name, property_type)

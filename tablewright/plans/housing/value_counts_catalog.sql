-- Every level of five categories with its count, shares and frequency rank.
select column_name, level, count(*) as n, nullif(count(level), 0) / sum(count(level)) over whole as share,
    count(*) / sum(count(*)) over whole as share_of_all,
    row_number() over (whole order by count(level) desc, level) * (level is not null)::int as frequency_rank
from housing_sales
unpivot include nulls (level for column_name in (suburb, property_type, seller, postcode, region_name))
group by column_name, level
window whole as (partition by column_name)

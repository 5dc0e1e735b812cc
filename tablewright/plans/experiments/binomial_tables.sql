-- The binomial distribution of ten further visitors at each experiment's conversion rate.
with outcomes as (
    select experiment_id, unnest(range(11))::int as k, rate
    from (select experiment_id, avg((converted = 'yes')::int) as rate from page_visits group by all)
    where rate is not null
),
chances as (
    select *, factorial(10) / factorial(k) / factorial(10 - k) * rate ** k * (1 - rate) ** (10 - k) as pmf from outcomes
)
select *, sum(pmf) over (partition by experiment_id order by k) as cdf
from chances

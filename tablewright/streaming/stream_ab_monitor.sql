-- The monitor once every visit has arrived: cumulative counts and the pooled z per experiment and day.
with days as (
    select experiment_id, visited_at::date as visit_date,
        sum(count(*) filter (test_group = 'control')) over so_far::bigint as n_control,
        sum(count(*) filter (test_group = 'treatment')) over so_far::bigint as n_treatment,
        sum(count(*) filter (test_group = 'control' and converted = 'yes')) over so_far::bigint as yes_control,
        sum(count(*) filter (test_group = 'treatment' and converted = 'yes')) over so_far::bigint as yes_treatment
    from page_visits
    where test_group in ('control', 'treatment') and converted is not null
    group by experiment_id, visit_date
    window so_far as (partition by experiment_id order by visit_date)
)
select * exclude (a, b, pooled),
    (yes_treatment / a - yes_control / b) / nullif(sqrt(pooled * (1 - pooled) * (1 / a + 1 / b)), 0) as z
from (
    select *, nullif(n_treatment, 0) as a, nullif(n_control, 0) as b, (yes_control + yes_treatment) / (a + b) as pooled
    from days
)

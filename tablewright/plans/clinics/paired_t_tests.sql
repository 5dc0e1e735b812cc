-- A paired t-test per clinic; the mass of Student's t within the statistic is an incomplete beta series.
with tests as (
    select clinic_id, count(*) as n, avg(change) as mean_difference,
        if(stddev(change) >= 1e-9, mean_difference / stddev(change) * sqrt(n), null) as t
    from (select clinic_id, weight6weeks - preweight as change from clinic_patients)
    where not isnan(change)
    group by clinic_id
),
tails as (
    select *, 0.5 + sign(t) / 2 * list_sum([
        exp(lgamma(0.5 + b + k) - lgamma(1.5 + k) - lgamma(b) + (0.5 + k) * ln(x + 1e-300) + b * ln(1 - x))
        for k in range((100 + t * t * (1 + 20 / b))::bigint)
    ]) as p
    from (select *, (n - 1) / 2 as b, t * t / (t * t + n - 1) as x from tests)
)
select clinic_id, n, mean_difference, t, if(p < 1e-12, 0, p) as p_value, p < 0.05 as reject
from tails

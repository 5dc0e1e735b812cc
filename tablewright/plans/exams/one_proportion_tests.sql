-- A z-test of each centre's pass share; the normal mass within z is an incomplete gamma series.
with tests as (
    select centre_id, count(*) as n, count(*) filter (mathematics >= 70) as passed, passed / n as share,
        (share - 0.9) / nullif(sqrt(share * (1 - share) / n), 0) as z
    from exam_scores
    where not isnan(mathematics)
    group by centre_id
),
tails as (
    select *, 0.5 + sign(z) / 2 * list_sum([
        exp((0.5 + k) * ln(z * z / 2 + 1e-300) - z * z / 2 - lgamma(1.5 + k)) for k in range((100 + z * z)::bigint)
    ]) as p
    from tests
)
select * exclude p, if(p < 1e-12, 0, p) as p_value, p < 0.05 as reject
from tails

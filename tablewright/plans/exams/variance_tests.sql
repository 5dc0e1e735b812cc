-- A chi-square test of each centre's physics variance; the tail is an incomplete gamma series.
with tests as (
    select centre_id, count(*) as n, var_samp(physics) as sample_variance, (n - 1) * sample_variance / 100 as statistic
    from exam_scores
    where not isnan(physics)
    group by centre_id
),
tails as (
    select *, 1 - list_sum([
        exp(((n - 1) / 2 + k) * ln(statistic / 2 + 1e-300) - statistic / 2 - lgamma((n + 1) / 2 + k))
        for k in range((100 + statistic)::bigint)
    ]) as p
    from tests
)
select * exclude p, if(p < 1e-12, 0, p) as p_value, p < 0.05 as reject
from tails

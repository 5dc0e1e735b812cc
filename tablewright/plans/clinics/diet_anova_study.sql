-- Jarque-Bera, Levene and one-way F tests of the weight change; the F tail is an incomplete beta series.
with changes as (
    select diet, weight6weeks - preweight as change
    from clinic_patients
    where diet is not null and not isnan(change)
),
moments as (
    select count(*) as n, avg(d ** 2) as m2, avg(d ** 3) as m3, avg(d ** 4) as m4,
        if(m2 > 1e-20, n / 6 * (m3 ** 2 / m2 ** 3 + (m4 / m2 ** 2 - 3) ** 2 / 4), null) as statistic
    from (select change - avg(change) over () as d from changes)
),
samples as (
    select 'anova' as test, diet, change as x from changes
    union all
    select 'levene', diet, abs(change - median(change) over (partition by diet)) from changes
),
ratios as (
    select test, count(x) as n, count(distinct diet) - 1 as d1, n - d1 - 1 as d2, sum((x - own) ** 2) as inside,
        if(d1 > 0 and d2 > 0 and inside > 1e-20, sum((own - overall) ** 2) / d1 / (inside / d2), null) as f
    from (values ('anova'), ('levene')) as wanted(test)
    left join (
        select *, avg(x) over (partition by test, diet) as own, avg(x) over (partition by test) as overall from samples
    ) using (test)
    group by test
),
tests as (
    select 'normality' as test, n, statistic, 2 as d1, null as d2, exp(-statistic / 2) as p from moments
    union all
    select test, n, f, d1, d2, 1 - list_sum([
        exp(lgamma(a + b + k) - lgamma(a + k + 1) - lgamma(b) + (a + k) * ln(x + 1e-300) + b * ln(1 - x))
        for k in range((100 + d1 * f * (1 + 40 / d2))::bigint)
    ])
    from (select *, d1 / 2 as a, d2 / 2 as b, d1 * f / (d1 * f + d2) as x from ratios)
)
select test, n, statistic, if(p is null, null, d1) as dof1, if(p is null, null, d2) as dof2,
    if(p < 1e-12, 0, p) as p_value, p < 0.05 as reject
from tests

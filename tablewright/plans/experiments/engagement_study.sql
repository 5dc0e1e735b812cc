-- A t-test of engagement and a chi-square test of subscription by age; the tails are series.
with engagement as (
    select count(*) as n, avg(engagement_time) as mean, (mean - 6) / nullif(stddev(engagement_time), 0) * sqrt(n) as t,
        (n - 1) / 2 as b, t * t / (t * t + n - 1) as x
    from page_visits
    where not isnan(engagement_time)
),
counts as (
    select age_group, subscription_status, count(*) as observed
    from page_visits
    where age_group is not null and subscription_status is not null
    group by all
),
shape as (
    select coalesce(sum(observed), 0) as n,
        (count(distinct age_group) - 1) * (count(distinct subscription_status) - 1) as dof
    from counts
),
cells as (
    select coalesce(observed, 0) as o, row_total * column_total / (select n from shape) as e
    from (select age_group, sum(observed) as row_total from counts group by all)
    join (select subscription_status, sum(observed) as column_total from counts group by all) on true
    natural left join counts
),
independence as (
    select *, (select sum(greatest(abs(o - e) - if(dof = 1, 0.5, 0), 0) ** 2 / e) from cells where dof > 0) as chi2
    from shape
),
tests as (
    select 'engagement_t' as test, n, mean as estimate, t as statistic, n - 1 as dof, 0.5 - sign(t) / 2 * list_sum([
        exp(lgamma(0.5 + b + k) - lgamma(1.5 + k) - lgamma(b) + (0.5 + k) * ln(x + 1e-300) + b * ln(1 - x))
        for k in range((100 + t * t * (1 + 20 / b))::bigint)
    ]) as p
    from engagement
    union all
    select 'age_chi2', n, null, chi2, dof, 1 - list_sum([
        exp((dof / 2 + k) * ln(chi2 / 2 + 1e-300) - chi2 / 2 - lgamma(dof / 2 + k + 1))
        for k in range((100 + chi2)::bigint)
    ])
    from independence
)
select test, n::bigint as n, estimate, statistic, if(p is null, null, dof) as dof, if(p < 1e-12, 0, p) as p_value,
    p < 0.05 as reject
from tests

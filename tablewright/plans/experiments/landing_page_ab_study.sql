-- Four tests per experiment. Each is brought to a chi-square or an F statistic, whose tails are series.
with visits as (select *, if(isnan(time_spent_on_the_page), null, time_spent_on_the_page) as minutes from page_visits),
pages as (
    select experiment_id, landing_page, count(minutes) as n, avg(minutes) as mean, var_samp(minutes) / n as v
    from visits
    group by experiment_id, landing_page
),
welch as (
    select experiment_id, coalesce(a.n, 0) + coalesce(b.n, 0) as n, (a.mean - b.mean) / nullif(sqrt(a.v + b.v), 0) as t,
        (a.v + b.v) ** 2 / (a.v ** 2 / (a.n - 1) + b.v ** 2 / (b.n - 1)) as dof
    from (from pages where landing_page = 'new') as a
    full join (from pages where landing_page = 'old') as b using (experiment_id)
),
conversions as (
    select experiment_id, count(*) as n, count(*) filter (test_group = 'control') as controls, avg(yes) as pooled,
        (avg(yes) filter (test_group = 'treatment') - avg(yes) filter (test_group = 'control'))
            / nullif(sqrt(pooled * (1 - pooled) * (1 / nullif(controls, 0) + 1 / nullif(n - controls, 0))), 0) as z
    from (select *, (converted = 'yes')::int as yes from visits)
    where yes is not null and test_group in ('control', 'treatment')
    group by experiment_id
),
counts as (
    select experiment_id, language_preferred, converted, count(*) as observed
    from visits
    where language_preferred is not null and converted is not null
    group by all
),
cells as (
    select experiment_id, n, dof, coalesce(observed, 0) as o, row_total * column_total / n as e
    from (
        select experiment_id, sum(observed) as n,
            (count(distinct language_preferred) - 1) * (count(distinct converted) - 1) as dof
        from counts
        group by all
    )
    natural join (select experiment_id, language_preferred, sum(observed) as row_total from counts group by all)
    natural join (select experiment_id, converted, sum(observed) as column_total from counts group by all)
    natural left join counts
),
independence as (
    select experiment_id, n, dof, sum(greatest(abs(o - e) - if(dof = 1, 0.5, 0), 0) ** 2 / e) filter (dof > 0) as chi2
    from cells
    group by experiment_id, n, dof
),
languages as (
    select experiment_id, count(*) as n, count(distinct language_preferred) - 1 as d1, n - d1 - 1 as d2,
        sum((minutes - own) ** 2) as inside,
        if(d1 > 0 and d2 > 0 and inside > 1e-20, sum((own - overall) ** 2) / d1 / (inside / d2), null) as f
    from (
        select *, avg(minutes) over (partition by experiment_id, language_preferred) as own,
            avg(minutes) over (partition by experiment_id) as overall
        from visits
        where landing_page = 'new' and minutes is not null and language_preferred is not null
    )
    group by experiment_id
),
tails as (
    select experiment_id, test, n, statistic, dof, list_sum([
        exp((a + k) * ln(x + 1e-300) - x - lgamma(a + k + 1)) for k in range((100 + 2 * x)::bigint)
    ]) as mass
    from (
        select experiment_id, 'conversion_z' as test, n, z as statistic, null as dof, 0.5 as a, z * z / 2 as x
        from conversions
        union all
        select experiment_id, 'language_chi2', n, chi2, dof, dof / 2, chi2 / 2 from independence
    )
    union all
    select experiment_id, test, n, statistic, dof, list_sum([
        exp(lgamma(a + b + k) - lgamma(a + k + 1) - lgamma(b) + (a + k) * ln(x / (x + b) + 1e-300) + b * ln(b / (x + b)))
        for k in range((100 + x * (2 + 40 / b))::bigint)
    ])
    from (
        select experiment_id, 'time_welch' as test, n, t as statistic, dof, 0.5 as a, dof / 2 as b, t * t / 2 as x
        from welch
        union all
        select experiment_id, 'language_anova', n, f, d1, d1 / 2, d2 / 2, d1 * f / 2 from languages
    )
),
wanted as (
    select distinct experiment_id, unnest(['time_welch', 'conversion_z', 'language_chi2', 'language_anova']) as test
    from visits
)
select experiment_id, test, coalesce(n, 0)::bigint as n, statistic, if(p is null, null, dof) as dof,
    if(p < 1e-12, 0, p) as p_value, p < 0.05 as reject
from wanted
natural left join (
    select *, if(test in ('time_welch', 'conversion_z'), 0.5 - sign(statistic) * mass / 2, 1 - mass) as p from tails
)

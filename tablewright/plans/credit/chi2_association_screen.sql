-- A chi-square test for every pair of categories, over all cells; the tail is an incomplete gamma series.
with levels as (
    select *
    from (select * exclude (age, credit_amount, duration) replace (risk::varchar as risk) from credit_applications)
    unpivot include nulls (level for name in (columns(* exclude application_id)))
),
counts as (
    select a.name as column_a, b.name as column_b, a.level as level_a, b.level as level_b, count(*) as observed
    from levels as a join levels as b on a.application_id = b.application_id and a.name < b.name
    group by all
),
known as (select * from counts where level_a is not null and level_b is not null),
shapes as (
    select column_a, column_b, sum(observed) as n, (count(distinct level_a) - 1) * (count(distinct level_b) - 1) as dof
    from known
    group by all
),
cells as (
    select column_a, column_b, dof, coalesce(observed, 0) as o, row_total * column_total / n as e
    from shapes
    natural join (select column_a, column_b, level_a, sum(observed) as row_total from known group by all)
    natural join (select column_a, column_b, level_b, sum(observed) as column_total from known group by all)
    natural left join known
    where dof > 0
),
tests as (
    select column_a, column_b, dof, min(e) as min_expected,
        sum(greatest(abs(o - e) - if(dof = 1, 0.5, 0), 0) ** 2 / e) as statistic
    from cells
    group by all
),
tails as (
    select *, 1 - list_sum([
        exp((dof / 2 + k) * ln(statistic / 2 + 1e-300) - statistic / 2 - lgamma(dof / 2 + k + 1))
        for k in range((100 + statistic)::bigint)
    ]) as p
    from tests
)
select column_a, column_b, coalesce(n, 0)::bigint as n, tails.dof, statistic, min_expected,
    if(p < 1e-12, 0, p) as p_value, p < 0.05 as reject
from (select distinct column_a, column_b from counts)
left join shapes using (column_a, column_b)
left join tails using (column_a, column_b)

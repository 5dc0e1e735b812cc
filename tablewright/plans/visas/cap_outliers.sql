-- The employer measures clipped to their quartile fences.
with cells as (
    select case_id, name, if(isnan(value), null, value) as x,
        quantile_cont(x, 0.25) over (partition by name) as q1, quantile_cont(x, 0.75) over (partition by name) as q3
    from (
        select case_id, abs(no_of_employees::double) as employees, yr_of_estab::double as founded, prevailing_wage as wage
        from visa_cases
    ) unpivot include nulls (value for name in (employees, founded, wage))
),
clipped as (
    select case_id, name, if(x is null, null, least(greatest(x, q1 - 1.5 * (q3 - q1)), q3 + 1.5 * (q3 - q1))) as x
    from cells
)
select case_id, max(x) filter (name = 'employees') as no_of_employees, max(x) filter (name = 'founded') as yr_of_estab,
    max(x) filter (name = 'wage') as prevailing_wage
from clipped
group by case_id

-- Counts by plan and area code, and 30 bins of day minutes, for each churn value.
with accounts as (select * from telecom_accounts where origin = 'train' and churn is not null),
minutes as (select churn, day_mins as x from accounts where not isnan(day_mins)),
axes as (
    select churn, min(x) - if(min(x) = max(x), 0.5, 0) as low, max(x) + if(min(x) = max(x), 0.5, 0) as high
    from minutes
    group by churn
),
counts as (
    select churn, least(floor((x - low) * 30 / (high - low)), 29) as level, count(*) as n
    from minutes join axes using (churn)
    group by all
)
select 'day_mins' as chart, churn, level::int as level, low + level * (high - low) / 30 as bin_low,
    low + (level + 1) * (high - low) / 30 as bin_high, coalesce(n, 0) as n
from (select *, unnest(range(30)) as level from axes) left join counts using (churn, level)
union all
select chart, churn, level, null, null, count(*)
from accounts unpivot (level for chart in (vmail_plan, intl_plan, area_code))
group by chart, churn, level

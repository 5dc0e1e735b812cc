-- Outcomes by five traits, with empty cells, margins, shares and the order of stacked bars.
with counts as (
    select predictor, level, case_status as status, count(*) as observed
    from visa_cases unpivot (
        level for predictor in (education_of_employee, continent, has_job_experience, unit_of_wage, full_time_position)
    )
    where case_status is not null
    group by all
),
cells as (
    select predictor, level, status, coalesce(sum(observed), 0)::bigint as n
    from (select distinct predictor, level from counts)
    natural join (select distinct predictor, status from counts)
    natural left join counts
    group by predictor, cube (level, status)
),
bars as (
    select predictor, level, row_number() over (partition by predictor order by n desc, level)::int as bar_position
    from cells
    natural join (
        select predictor, first(status order by n, status) as status
        from cells
        where level is null and status is not null
        group by predictor
    )
    where level is not null
)
select predictor,
    if(level is null, if(status is null, 'both', 'level'), if(status is null, 'status', 'none')) as margin,
    coalesce(level, 'All') as level, coalesce(status, 'All') as status, n,
    n / max(n) over (partition by predictor, cells.level) as row_share,
    n / max(n) over (partition by predictor) as total_share, bar_position
from cells left join bars using (predictor, level)

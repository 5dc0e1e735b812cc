-- The salary classes within each level of the census files' other text fields.
with people as (
    select [
        nullif(if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw), '')
        for raw in regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] as f
    from csv_lines
    where feed = 'census' and line_no > 1 and regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){14}')
),
counts as (
    select trait, level, salary, count(*) as observed
    from (
        select f[2] as workclass, f[4] as education, f[6] as marital_status, f[7] as occupation, f[8] as race,
            f[9] as sex, f[13] as native_continent, f[14] as salary
        from people
        where len([i for i in [1, 3, 5, 10, 11, 12] if not regexp_full_match(f[i], '-?\d{1,18}')]) = 0
    ) unpivot (level for trait in (columns(* exclude salary)))
    where salary is not null
    group by all
),
cells as (
    select trait, level, salary, coalesce(observed, 0) as n, n / sum(n) over (partition by trait, level) as row_share,
        first(n) over (partition by trait, level order by class_size, salary) as of_rarest
    from (select distinct trait, level from counts)
    natural join (select trait, salary, sum(observed) as class_size from counts group by all)
    natural left join counts
)
select * exclude of_rarest, dense_rank() over (partition by trait order by of_rarest desc, level)::int as bar_position
from cells

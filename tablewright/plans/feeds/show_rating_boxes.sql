-- The box plot of ratings per level of four traits in the shows files.
with shows as (
    select [
        if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw)
        for raw in regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] as texts, [if(text in ('', 'missing', 'inf'), null, text) for text in texts] as f
    from csv_lines
    where feed = 'shows' and line_no > 1 and regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){15}')
),
cells as (
    select trait, level, x, quantile_cont(x, 0.25) over box as q1, quantile_cont(x, 0.75) over box as q3,
        x between q1 - 1.5 * (q3 - q1) and q3 + 1.5 * (q3 - q1) as inside
    from (
        select try_cast(f[11] as double) as x, f[2] as mediaType, f[15] as genre, f[13] as studio_primary,
            f[8] as contentWarn
        from shows
        where len([i for i in [3, 4, 5, 6, 9, 10, 11, 12] if not regexp_full_match(f[i], '-?\d+(\.\d+)?')]) = 0
    ) unpivot (level for trait in (columns(* exclude x)))
    where x is not null
    window box as (partition by trait, level)
)
select trait, level, count(*) as n, avg(x) as mean, q1, median(x) as median, q3,
    least(min(x) filter (inside), q1) as whisker_low, greatest(max(x) filter (inside), q3) as whisker_high,
    count(*) filter (not inside) as n_outliers
from cells
group by trait, level, q1, q3

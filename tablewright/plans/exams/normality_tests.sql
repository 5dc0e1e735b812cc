-- Moments and the Kolmogorov-Smirnov distance per column; the normal mass within z is an incomplete gamma series.
with cells as (
    select column_name, if(isnan(value), null, value) as x
    from (select columns(* exclude (student_id, centre_id))::double from exam_scores)
    unpivot include nulls (value for column_name in (columns(*)))
),
standardised as (
    select column_name, count(x) over whole as n,
        if(min(x) over whole < max(x) over whole, (x - avg(x) over whole) / stddev(x) over whole, null) as z,
        row_number() over (partition by column_name order by x nulls last) as i
    from cells
    window whole as (partition by column_name)
),
fitted as (
    select *, 0.5 + sign(z) / 2 * if(abs(z) > 9, 1, list_sum([
        exp((0.5 + k) * ln(z * z / 2 + 1e-300) - z * z / 2 - lgamma(1.5 + k)) for k in range(120)
    ])) as cdf
    from standardised
),
shapes as (
    select column_name, n, avg(z ** 3) / avg(z ** 2) ** 1.5 as skewness,
        avg(z ** 4) / avg(z ** 2) ** 2 - 3 as excess_kurtosis,
        n / 6 * (skewness ** 2 + excess_kurtosis ** 2 / 4) as jarque_bera, exp(-jarque_bera / 2) as p,
        max(greatest(i / n - cdf, cdf - (i - 1) / n)) as ks_distance
    from fitted
    group by column_name, n
)
select column_name, n, skewness, excess_kurtosis, jarque_bera, if(p < 1e-12, 0, p) as p_value, p < 0.05 as reject,
    ks_distance
from shapes

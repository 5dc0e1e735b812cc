-- A z-interval and a one-sided z-test per subject; the normal mass within z is an incomplete gamma series.
with means as (
    select subject, count(if(isnan(score), null, score)) as n, avg(if(isnan(score), null, score)) as mean,
        if(subject in ('mathematics', 'physics'), -1, 1) as side, 10 / sqrt(nullif(n, 0)) as std_error,
        (mean - if(side < 0, 82, 85)) / std_error as z
    from exam_scores unpivot include nulls (score for subject in (computer_science, chemistry, mathematics, physics))
    group by subject
),
tails as (
    select *, 0.5 - side * sign(z) / 2 * list_sum([
        exp((0.5 + k) * ln(z * z / 2 + 1e-300) - z * z / 2 - lgamma(1.5 + k)) for k in range((100 + z * z)::bigint)
    ]) as p
    from means
)
select subject, n, mean, mean - 1.959963984540054 * std_error as ci_low, mean + 1.959963984540054 * std_error as ci_high,
    z, if(n > 0, side * 1.6448536269514722::double, null) as critical_z, if(p < 1e-12, 0, p) as p_value, p < 0.05 as reject
from tails

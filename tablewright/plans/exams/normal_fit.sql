-- Each centre's fitted normal against its scores; the normal mass within z is an incomplete gamma series.
with centres as (
    select centre_id, count(*) as n, avg(x) as mean, stddev(x) as sd, nullif(sd, 0) as spread, max(x) as top,
        avg((x < 800)::int) as share_below_800, avg((x > 1300)::int) as share_above_1300,
        quantile_cont(x, 0.9) as observed_q90
    from (select centre_id, entrance_score::double as x from exam_scores where entrance_score is not null)
    group by centre_id
),
tails as (
    select *, [
        0.5 + sign(z) / 2 * if(abs(z) > 9, 1, list_sum([
            exp((0.5 + k) * ln(z * z / 2 + 1e-300) - z * z / 2 - lgamma(1.5 + k)) for k in range(200)
        ]))
        for z in [(800 - mean) / spread, (mean - 1300) / spread]
    ] as p
    from centres
)
select centre_id, n, mean, sd, if(p[1] < 1e-12, 0, p[1]) as p_below_800, if(p[2] < 1e-12, 0, p[2]) as p_above_1300,
    mean + 1.2815515655446004 * spread as fitted_q90, mean + 1.6448536269514722 * spread as fitted_q95,
    (top - mean) / spread as top_z, share_below_800, share_above_1300, observed_q90
from tails

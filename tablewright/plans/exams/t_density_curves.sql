-- Student's and the normal density within four standard errors of each centre's mean.
with centres as (
    select centre_id, count(entrance_score) - 1 as dof, avg(entrance_score) as mean,
        stddev(entrance_score) / sqrt(dof + 1) as std_error
    from exam_scores
    group by centre_id
    having min(entrance_score) < max(entrance_score)
)
select centre_id, point::int as point, dof, point * 8 / 99 - 4 as t, mean + t * std_error as score,
    exp(lgamma((dof + 1) / 2) - lgamma(dof / 2)) / sqrt(dof * pi()) * (1 + t * t / dof) ** (-(dof + 1) / 2) as t_density,
    exp(-t * t / 2) / sqrt(2 * pi()) as normal_density
from (select *, unnest(range(100)) as point from centres)

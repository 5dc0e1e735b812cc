-- Numbers by moments and quartiles, text by its most frequent level.
select column_name, count(x) as n, count(distinct x) as n_distinct, null as top_value, null as top_count, avg(x) as mean,
    stddev(x) as std, min(x)::double as min_value, quantile_cont(x, 0.25) as q1, median(x) as median,
    quantile_cont(x, 0.75) as q3, max(x)::double as max_value
from credit_applications unpivot include nulls (x for column_name in (age, credit_amount, duration, risk))
group by column_name
union all by name
select column_name, sum(times)::bigint as n, count(level) as n_distinct,
    first(level order by times desc, level) as top_value, nullif(max(times), 0) as top_count
from (
    select column_name, level, count(level) as times
    from credit_applications unpivot include nulls (
        level for column_name in (columns(* exclude (application_id, age, credit_amount, duration, risk)))
    )
    group by all
)
group by column_name

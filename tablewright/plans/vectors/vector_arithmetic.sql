-- Each usable vector combined with the mean of all, sliced, joined and partly overwritten.
with vectors as (
    select vec_id, embedding::double[] as a
    from embeddings
    where len(embedding) = 64 and len([e for e in embedding if isfinite(e)]) = 64
),
centre as (
    select list(mean order by i) as b
    from (select i, avg(x) as mean from (select generate_subscripts(a, 1) as i, unnest(a) as x from vectors) group by i)
)
select vec_id, list_avg(a) as row_mean, [(a[i] + b[i]) * a[i] for i in range(1, 65)] as combined, a[3:7] as middle,
    [cos(x) for x in a[3:7]] as cosines, a[3:7] || b[3:7] as joined,
    [if(i between 17 and 24, 5, a[i]) for i in range(1, 65)] as assigned
from vectors, centre

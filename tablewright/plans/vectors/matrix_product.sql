-- The product of the transposed matrix of all usable vectors and that matrix.
with cells as (
    select vec_id, (generate_subscripts(embedding, 1) - 1)::int as position, unnest(embedding)::double as x
    from embeddings
    where len(embedding) = 64 and len([e for e in embedding if isfinite(e)]) = 64
)
select a.position as row_index, b.position as column_index, sum(a.x * b.x) as product
from cells as a join cells as b using (vec_id)
group by all

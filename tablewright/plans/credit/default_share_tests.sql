-- A two-sided test of equal default rates per purpose; the normal mass within z is an incomplete gamma series.
with counts as (
    select if(purpose = 'other', 'Other', purpose) as purpose,
        count(risk) filter (sex = 'female') as n_female, count(*) filter (sex = 'female' and risk = 1) as defaults_female,
        count(risk) filter (sex = 'male') as n_male, count(*) filter (sex = 'male' and risk = 1) as defaults_male
    from credit_applications
    where purpose is not null
    group by all
),
tests as (
    select *, (defaults_female + defaults_male) / (n_female + n_male) as pooled,
        defaults_female / nullif(n_female, 0) - defaults_male / nullif(n_male, 0) as difference,
        difference / nullif(sqrt(pooled * (1 - pooled) * (1 / n_female + 1 / n_male)), 0) as z
    from counts
),
tails as (
    select *, 1 - list_sum([
        exp((0.5 + k) * ln(z * z / 2 + 1e-300) - z * z / 2 - lgamma(1.5 + k)) for k in range((100 + z * z)::bigint)
    ]) as p
    from tests
)
select * exclude (pooled, p), if(p < 1e-12, 0, p) as p_value, p < 0.05 as reject
from tails

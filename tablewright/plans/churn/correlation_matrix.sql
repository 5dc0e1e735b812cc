-- Pairwise-complete Pearson correlations of the usage measures and churn.
with names as (
    select unnest(listed) as name, generate_subscripts(listed, 1) as position
    from (
        select [
            'account_length', 'vmail_message', 'day_mins', 'day_calls', 'day_charge', 'eve_mins', 'eve_calls',
            'eve_charge', 'night_mins', 'night_calls', 'night_charge', 'intl_mins', 'intl_calls', 'intl_charge',
            'custserv_calls', 'churn'
        ] as listed
    )
),
cells as (
    select account_id, name, position, if(isnan(value), null, value) as x
    from (
        select account_id, columns(* exclude (account_id, origin, state_code, phone))::double
        from telecom_accounts
        where origin = 'train'
    ) unpivot include nulls (value for name in (columns(* exclude account_id)))
    join names using (name)
),
pairs as (
    select a.name as column_a, b.name as column_b, count(a.x + b.x) as n,
        nullif(corr(a.x, b.x), 'nan'::double) as r, a.position > b.position as lower_triangle
    from cells as a join cells as b using (account_id)
    group by all
)
select *,
    coalesce(column_a <> column_b and r > (select max(r) - 1e-13 from pairs where column_a <> column_b), false) as is_max
from pairs

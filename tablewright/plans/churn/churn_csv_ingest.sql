-- Every churn line after the headers with its status and, if readable, its typed fields.
with fields as (
    select line_id, if(starts_with(file_name, 'churn/test/'), 'test', 'train') as origin,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') as well_quoted,
        [
            if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw)
            for raw in regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] as texts,
        [if(text in ('', 'missing', 'inf'), null, text) for text in texts] as known
    from csv_lines
    where feed = 'churn' and line_no > 1
),
checked as (
    select line_id, origin,
        case
            when not well_quoted or len(known) <> 21 then 'bad_shape'
            when list_bool_or([
                not regexp_full_match(known[i], if(i in (8, 10, 11, 13, 14, 16, 17, 19), '-?\d{1,9}(\.\d+)?', '-?\d{1,9}'))
                for i in range(2, 22) if i <> 3
            ]) then 'bad_value'
            else 'ok'
        end as status,
        if(status = 'ok', known, null) as f
    from fields
)
select line_id, origin, status, f[1] as state_code, f[2]::int as area_code, f[3] as phone,
    f[4]::int as account_length, f[5]::int as intl_plan, f[6]::int as vmail_plan, f[7]::int as vmail_message,
    f[8]::double as day_mins, f[9]::int as day_calls, f[10]::double as day_charge,
    f[11]::double as eve_mins, f[12]::int as eve_calls, f[13]::double as eve_charge,
    f[14]::double as night_mins, f[15]::int as night_calls, f[16]::double as night_charge,
    f[17]::double as intl_mins, f[18]::int as intl_calls, f[19]::double as intl_charge,
    f[20]::int as custserv_calls, f[21]::int as churn
from checked

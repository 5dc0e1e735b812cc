-- Shape, missing values and repeated entries of five tables, worked out cell by cell.
with cells as (
    select 'housing_sales' as table_name, *
    from (select sale_id as id, {kind: typeof(columns(*)), value: columns(*)::varchar} from housing_sales)
    unpivot (cell for column_name in (columns(* exclude id)))
    union all
    select 'hotel_bookings', *
    from (select booking_id as id, {kind: typeof(columns(*)), value: columns(*)::varchar} from hotel_bookings)
    unpivot (cell for column_name in (columns(* exclude id)))
    union all
    select 'visa_cases', *
    from (select case_id as id, {kind: typeof(columns(*)), value: columns(*)::varchar} from visa_cases)
    unpivot (cell for column_name in (columns(* exclude id)))
    union all
    select 'used_devices', *
    from (select device_id as id, {kind: typeof(columns(*)), value: columns(*)::varchar} from used_devices)
    unpivot (cell for column_name in (columns(* exclude id)))
    union all
    select 'credit_applications', *
    from (select application_id as id, {kind: typeof(columns(*)), value: columns(*)::varchar} from credit_applications)
    unpivot (cell for column_name in (columns(* exclude id)))
),
cleaned as (
    select table_name, id, column_name, cell.kind,
        if(cell.kind = 'DOUBLE', if(cell.value = '-0.0', '0.0', nullif(cell.value, 'nan')), cell.value) as value
    from cells
),
entries as (
    select table_name, bool_and(value is not null) as complete,
        list(value order by column_name) filter (not suffix(column_name, '_id')) as content
    from cleaned
    group by table_name, id
),
by_row as (
    select table_name, count(*) as n_rows, count(*) filter (complete) as complete_rows,
        count(*) - count(distinct content) as repeated_rows
    from entries
    group by all
),
by_cell as (
    select table_name, count(distinct column_name)::int as n_columns,
        (count(distinct column_name) filter (kind = 'VARCHAR'))::int as text_columns,
        count(*) - count(value) as missing_cells,
        (count(distinct column_name) filter (value is null))::int as columns_with_missing
    from cleaned
    group by all
)
select table_name, n_rows, n_columns, text_columns, missing_cells, columns_with_missing, complete_rows, repeated_rows
from by_row join by_cell using (table_name)

-- The box plot of every measure per outcome.
with cells as (
    select diabetic, column_name, if(isnan(value), null, value) as x,
        quantile_cont(x, 0.25) over box as q1, quantile_cont(x, 0.75) over box as q3,
        x between q1 - 1.5 * (q3 - q1) and q3 + 1.5 * (q3 - q1) as inside
    from (select diabetic, columns(* exclude (diabetic, diet))::double from clinic_patients where diabetic in (0, 1))
    unpivot include nulls (
        value for column_name in (pregnancies, glucose, blood_pressure, skin_thickness, insulin, bmi, pedigree, age)
    )
    window box as (partition by diabetic, column_name)
)
select diabetic, column_name, count(x) as n, avg(x) as mean, q1, median(x) as median, q3,
    least(min(x) filter (inside), q1) as whisker_low, greatest(max(x) filter (inside), q3) as whisker_high,
    count(*) filter (not inside) as n_outliers
from cells
group by diabetic, column_name, q1, q3

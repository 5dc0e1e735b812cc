-- The correlation of every pair of measures per outcome.
with cells as (
    select patient_id, diabetic, name, if(isnan(value), null, value) as x, list_position(
        ['pregnancies', 'glucose', 'blood_pressure', 'skin_thickness', 'insulin', 'bmi', 'pedigree', 'age'], name
    ) as position
    from (select patient_id, diabetic, columns(* exclude (patient_id, diabetic, diet))::double from clinic_patients)
    unpivot include nulls (value for name in (columns(* exclude (patient_id, diabetic))))
    where diabetic in (0, 1)
)
select a.diabetic, a.name as column_a, b.name as column_b, count(a.x + b.x) as n,
    if(isnan(corr(a.x, b.x)), null, corr(a.x, b.x)) as r, round(r, 2) as cell_label
from cells as a join cells as b on a.patient_id = b.patient_id and a.position < b.position
group by a.diabetic, a.name, b.name

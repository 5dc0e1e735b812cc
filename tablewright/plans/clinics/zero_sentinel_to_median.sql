-- Zeros replaced by the column's median, zeros included.
with measures as (
    select patient_id, glucose::double as glucose, blood_pressure::double as blood_pressure,
        skin_thickness::double as skin_thickness, insulin::double as insulin, if(isnan(bmi), null, bmi) as bmi
    from clinic_patients
)
select patient_id,
    if(m.glucose = 0, median(m.glucose) over (), m.glucose) as glucose,
    if(m.blood_pressure = 0, median(m.blood_pressure) over (), m.blood_pressure) as blood_pressure,
    if(m.skin_thickness = 0, median(m.skin_thickness) over (), m.skin_thickness) as skin_thickness,
    if(m.insulin = 0, median(m.insulin) over (), m.insulin) as insulin,
    if(m.bmi = 0, median(m.bmi) over (), m.bmi) as bmi,
    len([x for x in [m.glucose, m.blood_pressure, m.skin_thickness, m.insulin, m.bmi] if x = 0])::int as n_replaced
from measures as m

-- "Glucose above 125" as a test for diabetes, per clinic.
with cells as (
    select clinic_id, count(*) as n,
        count(*) filter (diabetic = 1 and glucose > 125) as tp, count(*) filter (diabetic = 0 and glucose > 125) as fp,
        count(*) filter (diabetic = 1 and glucose <= 125) as fn, count(*) filter (diabetic = 0 and glucose <= 125) as tn
    from clinic_patients
    where glucose is not null and diabetic in (0, 1)
    group by clinic_id
)
select *, (tp + tn) / n as accuracy, tp / greatest(tp + fn, 1) as recall, tp / greatest(tp + fp, 1) as "precision",
    2 * tp / greatest(2 * tp + fp + fn, 1) as f1, (f1 + 2 * tn / greatest(2 * tn + fp + fn, 1)) / 2 as macro_f1,
    ((tp + fn) * "precision" + (tn + fp) * tn / greatest(tn + fn, 1)) / n as weighted_precision
from cells

-- Each candidate's standard scores and the subject with the highest.
with scores as (
    select student_id, subject, (x - avg(x) over whole) / nullif(stddev(x) over whole, 0) as z
    from (
        select *, if(isnan(score), null, score) as x
        from exam_scores unpivot include nulls (score for subject in (computer_science, chemistry, mathematics, physics))
    )
    window whole as (partition by subject)
)
select student_id,
    max(z) filter (subject = 'computer_science') as computer_science_z,
    max(z) filter (subject = 'chemistry') as chemistry_z,
    max(z) filter (subject = 'mathematics') as mathematics_z,
    max(z) filter (subject = 'physics') as physics_z,
    arg_max(subject, z) as strongest
from scores
group by student_id

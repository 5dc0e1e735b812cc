-- Each screening measure's ROC area by rank sums, with its ROC optimum and precision-recall crossing.
with scores as (
    select *
    from (select diabetic, columns(* exclude (diabetic, diet))::double from clinic_patients where diabetic in (0, 1))
    unpivot (score for score_name in (pregnancies, glucose, blood_pressure, skin_thickness, insulin, bmi, pedigree, age))
    where not isnan(score)
),
ranked as (
    select score_name, score, diabetic,
        rank() over (partition by score_name order by score)
            + (count(*) over (partition by score_name, score) - 1) / 2 as mid_rank,
        sum(diabetic) over downwards as tp, sum(1 - diabetic) over downwards as fp,
        sum(diabetic) over (partition by score_name) as ones, sum(1 - diabetic) over (partition by score_name) as zeros
    from scores
    window downwards as (partition by score_name order by score desc)
),
summaries as (
    select score_name, (sum(mid_rank * diabetic) - ones * (ones + 1) / 2) / (ones * zeros) as auc,
        first(score order by tp * zeros - fp * ones desc, score desc) as roc_threshold,
        max(tp / ones - fp / zeros) as roc_gap,
        first(score order by tp * abs(ones - tp - fp) / (tp + fp), score desc) filter (tp > 0) as pr_threshold
    from ranked
    where ones > 0 and zeros > 0
    group by score_name, ones, zeros
)
select score_name, (select count(*) from scores where scores.score_name = wanted.score_name) as n,
    auc, roc_threshold, roc_gap, pr_threshold
from unnest(['pregnancies', 'glucose', 'blood_pressure', 'skin_thickness', 'insulin', 'bmi', 'pedigree', 'age'])
    as wanted(score_name)
left join summaries using (score_name)

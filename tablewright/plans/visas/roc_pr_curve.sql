-- The ROC and precision-recall curves of the wage as a score for certification.
with curve as (
    select prevailing_wage as threshold,
        sum(count(*) filter (case_status = 'Certified')) over downwards::bigint as tp,
        sum(count(*) filter (case_status <> 'Certified')) over downwards::bigint as fp
    from visa_cases
    where case_status is not null and not isnan(prevailing_wage)
    group by prevailing_wage
    window downwards as (order by prevailing_wage desc)
)
select *, tp / nullif(max(tp) over (), 0) as tpr, fp / nullif(max(fp) over (), 0) as fpr, tp / (tp + fp) as "precision"
from curve

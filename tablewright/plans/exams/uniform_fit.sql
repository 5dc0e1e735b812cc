-- Each centre's fitted uniform distribution against its project hours.
select centre_id, count(*) as n, min(project_hours) as low, max(project_hours) as high,
    1 / nullif(high - low, 0) as density,
    (least(greatest(3, low), high) - low) * density as p_at_most_3,
    (high - least(greatest(2, low), high)) * density as p_above_2,
    (low + high) / 2 as fitted_median,
    avg((project_hours <= 3)::int) as share_at_most_3, avg((project_hours > 2)::int) as share_above_2
from exam_scores
where not isnan(project_hours)
group by centre_id

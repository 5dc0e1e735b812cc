-- Ordered labels as ranks, with the number of unlisted labels per application.
with ranked as (
    select application_id, if(purpose = 'other', 'Other', purpose) as purpose,
        list_count([checking_account, saving_accounts, credit_history, employment_duration, phone]) as labels,
        [
            if(checking_account = 'unknown', -1, list_position(['little', 'moderate', 'rich'], checking_account)),
            if(saving_accounts = 'unknown', -1,
                list_position(['little', 'moderate', 'quite rich', 'rich'], saving_accounts)),
            list_position(['critical', 'poor', 'good', 'very good', 'perfect'], credit_history),
            list_position(['unemployed', '< 1 year', '1 - 4 years', '4 - 7 years', '> 7 years'], employment_duration),
            list_position(['no', 'yes'], phone)
        ] as ranks
    from credit_applications
)
select application_id, ranks[1] as checking_account, ranks[2] as saving_accounts, ranks[3] as credit_history,
    ranks[4] as employment_duration, ranks[5] as phone, purpose, (labels - list_count(ranks))::int as n_unmapped
from ranked

"""Landing page experiments.

``page_visits`` has one row per ``user_id``, with the ``experiment_id``, ``visited_at``, ``test_group`` (control
or treatment), ``landing_page`` (old or new), ``time_spent_on_the_page`` and ``converted`` (yes or no). User
attributes are ``language_preferred``, ``age_group``, ``subscription_status`` and weekly ``engagement_time``.
"""

"""Work visa applications and their outcomes.

``visa_cases`` has one row per ``case_id``, with a ``case_status`` (Certified or any other string), the three
``cases.NUMBERS`` columns and the ``cases.TRAITS`` columns. The models use any additional string columns as features.
"""

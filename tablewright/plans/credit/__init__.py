"""Loan applications and default risk.

``credit_applications`` has one row per ``application_id``; ``risk`` is 1 for a default. The numeric columns are
``age``, ``credit_amount`` and ``duration`` (in months). The string columns are ``sex``, ``job``, ``housing``,
``purpose``, ``other_credit``, ``score_band`` and the five ordinal columns in ``applications.RANKS``.
"""

"""Diabetes screening and a diet trial.

``clinic_patients`` has one row per ``patient_id``, with ``clinic_id``, the eight ``screening.MEASURES`` and a
0/1 ``diabetic`` label. ``diet``, ``preweight`` and ``weight6weeks`` are populated for trial participants.
"""

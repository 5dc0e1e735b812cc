"""Exam results by centre.

``exam_scores`` has one row per ``student_id``, with the ``centre_id``, a score out of 100 for each subject in
``scores.HYPOTHESES``, an ``entrance_score`` and ``project_hours``. The score for a missed exam is null.
"""

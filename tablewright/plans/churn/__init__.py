"""Telecom customer churn.

Files under ``churn/train/`` and ``churn/test/`` follow the ``exploration.LAYOUT`` schema; ``churn`` is 1
for churned customers. ``telecom_accounts`` has the same columns, preceded by ``account_id`` and ``origin``
(train or test).
"""

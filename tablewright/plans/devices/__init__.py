"""Resale prices of used phones and tablets.

``used_devices`` has one row per ``device_id``, with the features in ``market.NUMERIC_COLUMNS`` and
``market.CATEGORICAL_COLUMNS`` and the sale price in ``normalized_used_price``.
"""

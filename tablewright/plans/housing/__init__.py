"""Property sales.

``housing_sales`` has one row per ``sale_id``, in entry order, with the five ``cleaning.CATEGORICAL_COLUMNS``,
``price``, ``distance`` to the centre, ``year_built``, ``rooms``, ``bedroom`` and ``bathroom``. ``sale_date`` and
``building_area`` are raw, manually entered strings.
"""

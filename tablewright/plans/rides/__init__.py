"""Hourly pickup reports from ride fleets, with weather data.

``ride_pickups`` has one row per delivery of a ``report_id``: the ``pickups`` for one ``fleet_id`` in one
``borough``, during the hour given by the ``pickup_dt`` string. It also contains the nine
``measures.WEATHER_COLUMNS``, the holiday flag ``hday`` and the report's first arrival time, ``received_at``.
"""

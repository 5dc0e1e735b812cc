"""Hourly bike rentals.

``bike_hours`` is keyed by ``instant``; each row covers one ``city_id``, date (``dteday``) and hour (``hr``). The
calendar columns are ``season``, ``yr``, ``mnth``, ``week_day``, ``holiday`` and ``workingday``. The weather columns
are ``weathersit``, ``temp_norm``, ``atemp``, ``hum`` and ``windspeed``. The rental count ``cnt`` is the sum of
``casual`` and ``registered``.
"""

"""CSV feeds: census records and show ratings.

Both arrive as files with headers, or as the table of raw lines described in :mod:`tablewright.sources.csv_files`.
Their schemas are defined by ``census.LAYOUT`` and ``shows.LAYOUT``.
"""

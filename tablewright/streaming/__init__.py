"""Incrementally updated tables.

Each table is maintained by a function or class that processes the data that has arrived since its last call and
can be safely stopped and restarted at any point. An accompanying job backfills it from a stored table.
"""

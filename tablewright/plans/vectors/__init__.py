"""Tables of numeric vectors.

``embeddings`` has one row per ``vec_id``, with an ``embedding`` array column.
"""

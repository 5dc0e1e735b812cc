"""Table operators: dataset-agnostic DataFrame transformations.

Operators treat null as missing; apply :func:`tablewright.functions.columns.nan_to_null` first if the input may
contain NaN. ``by`` always specifies the grouping columns, and each group is processed independently.
"""

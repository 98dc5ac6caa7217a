"""Orderings expressed as comparable structs.

Spark orders structs field by field with nulls first. Putting a flag for null
before each value sorts nulls last instead, which lets ``min`` pick the least
row of a group inside a partial (map-side) aggregate rather than a window that
would send a whole group to one task.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def least_row_fields(columns) -> list[Column]:
    """Struct fields that order rows by ``columns`` ascending, nulls last.

    ``columns`` holds names or (name, Column) pairs. Flags and values lie side by
    side: a struct for each value would more than double the bytes of a row that
    is shuffled and sorted.
    """
    fields = []
    for entry in columns:
        name, value = (entry, F.col(entry)) if isinstance(entry, str) else entry
        fields += [value.isNull().alias(f"{name} is null"), value.alias(name)]
    return fields


def least_row_key(columns, extra=None) -> Column:
    """A struct ordering rows by ``columns`` ascending, nulls last.

    Read a value back with ``key[name]``. ``extra`` is an optional list of
    (name, Column) appended after the ordered columns, as a final tie-break or
    payload.
    """
    return F.struct(*least_row_fields(columns), *[value.alias(name) for name, value in extra or []])

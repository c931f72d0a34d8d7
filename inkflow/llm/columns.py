"""Names for columns that an operator adds to tables which may have any columns."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores added while ``rows`` has such a column."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name

"""Putting several one-row aggregates side by side in one row.

Reports combine global aggregates of different tables (counts of the
listing, of the features, of the predictions). Each aggregate is one row;
they are unioned with their own columns filled and the others NULL, and one
global aggregate takes each column's single non-NULL value. No join is
involved, and every input is reduced before it is combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row(*frames: DataFrame) -> DataFrame:
    """One row holding the columns of all ``frames`` (each a one-row
    aggregate, with column names not shared between frames)."""
    columns = [c for f in frames for c in f.columns]
    if len(columns) != len(set(columns)):
        raise ValueError("frames share column names")
    union = frames[0]
    for frame in frames[1:]:
        union = union.unionByName(frame, allowMissingColumns=True)
    return union.agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns])

"""Picking the current version of each key.

Listings and feature tables are append-only: a path is listed again with a
later time and new bytes, a feature row is rewritten by a later run. The
current row is the one with the greatest ordering key. ``max_by`` is an
ordinary aggregate with a partial (map-side) phase, so a key that holds a
large share of the rows is reduced before the shuffle instead of landing whole
in one task, as a window partitioned by the key would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    ``columns`` are the payload columns to keep (default: all others). Rows
    that tie on the full ordering are assumed to be copies.
    """
    keys = list(keys)
    order = list(order)
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    payload = [c for c in columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order])
    picked = (df.groupBy(*keys)
              .agg(F.max_by(F.struct(*[F.col(c) for c in payload]), ordering).alias("_row")))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in payload])

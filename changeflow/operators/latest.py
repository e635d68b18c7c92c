"""Latest row per key: the core of every replay-safe upsert.

Written as one aggregation, ``max_by(row, ordering)``, so Spark combines rows
map-side before the shuffle: a hot key sends one row per map task, not all of
its changes, to a single reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: the ``values`` of the row with the greatest ``order``.

    ``order`` columns compare left to right. Rows tying on order must be
    copies of one another.
    """
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*[F.col(o) for o in order]))
    return df.groupBy(*keys).agg(latest.alias("_latest")).select(*keys, "_latest.*")

"""Record selection: the latest version of each key.

Feeds re-send corrected records with a later arrival time and sometimes
deliver a record twice. ``latest_record`` keeps, per key, the row with the
greatest version column. It is an aggregate (``max_by`` over a struct of the
row), so Spark combines map-side before the shuffle and no key's rows are ever
collected into one group: a hot key costs one partial buffer per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_record(df: DataFrame, keys: Sequence[str], version: str, first: bool = False) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``version``, or the least with ``first``.

    Rows equal in ``keys`` and ``version`` must be copies of each other, so the
    pick is deterministic. Columns keep their order.
    """
    cols = df.columns
    rest = [c for c in cols if c not in keys]
    pick = F.min_by if first else F.max_by
    picked = df.groupBy(*keys).agg(
        pick(F.struct(*[F.col(c) for c in rest]), F.col(version)).alias("_r")
    )
    return picked.select(
        *[F.col(c) if c in keys else F.col(f"_r.{c}").alias(c) for c in cols]
    )

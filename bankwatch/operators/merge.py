"""Keyed merges into stored tables: later versions replace earlier ones.

``merge_latest`` folds a batch of records into a stored table keyed by
``keys``, keeping per key the row with the greatest ``version``. The merge is
commutative, associative and idempotent (given that equal keys and versions
mean copies), so batches may come split in any way, in any order, and a batch
applied twice after a failure changes nothing.

The stored table is partitioned by a value derived from its key (a hash bucket, or a
calendar month). A merge reads the partitions its batch touches, writes them to
new folders, and then publishes an edition of the table that takes these and
keeps all others. Its cost follows the batch rather than the table, earlier results still
read, and a stop before the last step leaves the table as it was.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankwatch.operators.records import latest_record
from bankwatch.sources.store import PART, TableStore


@dataclass(frozen=True)
class PartitionRule:
    """How a table's rows are assigned to partitions. A table keeps the rule it began with."""

    column: str
    by: str  #: "month" of a date, "value" of a whole number, or a number of hash buckets

    def __str__(self) -> str:
        return f"{self.column}:{self.by}"

    @classmethod
    def of(cls, text: str) -> "PartitionRule":
        return cls(*text.rsplit(":", 1))

    def value(self) -> Column:
        c = F.col(self.column)
        if self.by == "month":
            return F.coalesce(F.year(c) * 100 + F.month(c), F.lit(0))
        return c.cast("int") if self.by == "value" else F.pmod(F.xxhash64(c), F.lit(int(self.by))).cast("int")


def hash_bucket(column: str, buckets: int = 64) -> PartitionRule:
    """Partition rule: a stable hash bucket of a key column."""
    return PartitionRule(column, str(buckets))


def month_of(column: str) -> PartitionRule:
    """Partition rule: the calendar month of a date column of the key."""
    return PartitionRule(column, "month")


def merge_latest(
    store: TableStore,
    name: str,
    batch: DataFrame,
    keys: Sequence[str],
    version: str,
    partition: PartitionRule,
    progress: dict | None = None,
    dated: dt.date | None = None,
) -> tuple[DataFrame, set[str]]:
    """Merge ``batch`` into stored table ``name``, which the first merge creates.

    Returns the table's rows and the partitions that the batch touched.
    ``progress`` is noted with the table in the same step; the edition bears
    the date ``dated`` (today by default).
    """
    before = store.current(name)
    if before:
        partition = PartitionRule.of(before.rule)
    # The partition is a function of the key, so the raw batch names the
    # touched partitions without choosing records first.
    touched = {str(r[0]) for r in batch.select(partition.value()).distinct().collect()}
    rows = latest_record(batch, keys, version)
    if before:
        stored = store.read(name, before, touched).select(*batch.columns)
        rows = latest_record(stored.unionByName(rows), keys, version)
    replace_partitions(rows, store, name, touched, partition, progress, dated)
    return store.load(name).select(*batch.columns), touched


def replace_partitions(
    rows: DataFrame,
    store: TableStore,
    name: str,
    touched: Collection[str] | None,
    partition: PartitionRule,
    progress: dict | None = None,
    dated: dt.date | None = None,
) -> None:
    """Publish ``rows`` in place of the ``touched`` partitions of ``name`` (of all, when ``None``).

    A touched partition without rows leaves the table.
    """
    before = store.current(name)
    kept = {} if before is None or touched is None else {p: f for p, f in before.parts.items() if p not in touched}
    parts = store.write(rows.withColumn(PART, partition.value()), name, by_part=True) if touched or touched is None else {}
    noted = (before.progress if before else {}) | (progress or {})
    store.publish(name, rows.schema, kept | parts, str(partition), noted, dated, before)

"""Tables kept as a log of changed rows: appended by streams, newest row per key on reading.

Parquet files cannot be updated in place, so a run only adds the rows it
changed, as partition ``_batch=<id>`` of ``changes``; a retried batch replaces
its own partition. Compaction writes the newest rows into a new folder and
then names it in ``compactions``; readers take it from there, with the batches
after it. A compaction that stops halfway is never named. Older files stay
until the storage's retention rule removes them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.streaming.tables import BATCH_COLUMN, read_if_exists, write_batch

#: Optional column of changes: true for a key whose row leaves the table.
GONE = "_gone"


@dataclass(frozen=True)
class ChangeTable:
    """A table at ``path`` with one row per ``keys``, the one with the greatest ``version``."""

    spark: SparkSession
    path: str
    keys: tuple[str, ...]
    version: str = BATCH_COLUMN

    def append(self, changed: DataFrame, batch_id: int) -> None:
        """Add a batch of changed rows, at most one for each key."""
        write_batch(changed, f"{self.path}/changes", batch_id)

    def _compacted(self) -> tuple[int, DataFrame | None]:
        """The last batch that the newest compaction holds, and its rows."""
        named = read_if_exists(self.spark, f"{self.path}/compactions")
        if named is None:
            return -1, None
        last = named.agg(F.max_by(F.struct("upto", "folder"), "upto")).first()[0]
        return last.upto, self.spark.read.parquet(f"{self.path}/{last.folder}")

    def _rows(self) -> DataFrame | None:
        """The rows of the newest compaction and of all batches after it."""
        changes = read_if_exists(self.spark, f"{self.path}/changes")
        if changes is None:
            return None
        upto, compacted = self._compacted()
        rows = changes.withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("bigint")).where(F.col(BATCH_COLUMN) > upto)
        return rows if compacted is None else rows.unionByName(compacted, allowMissingColumns=True)

    def _newest(self) -> DataFrame | None:
        rows = self._rows()
        if rows is None:
            return None
        rest = [c for c in rows.columns if c not in self.keys]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*rest), self.version).alias("_row")).select(*self.keys, "_row.*")
        return newest.where(~F.coalesce(F.col(GONE), F.lit(False))).drop(GONE) if GONE in rest else newest

    def read(self) -> DataFrame | None:
        """The table's rows, or None before the first batch."""
        newest = self._newest()
        return None if newest is None else newest.drop(BATCH_COLUMN, self.version)

    def compact(self, batches: int = 1) -> str | None:
        """Compact if at least so many batches came since the last time; return the newest compaction's folder."""
        changes = read_if_exists(self.spark, f"{self.path}/changes")
        if changes is None:
            return None
        upto, _ = self._compacted()
        waiting = changes.where(F.col(BATCH_COLUMN) > upto).agg(F.count_distinct(BATCH_COLUMN), F.max(BATCH_COLUMN)).first()
        if waiting[0] >= max(1, batches):
            upto = waiting[1]
            self._newest().write.mode("overwrite").parquet(f"{self.path}/compacted-{upto}")
            named = self.spark.createDataFrame([(upto, f"compacted-{upto}")], "upto bigint, folder string")
            named.coalesce(1).write.mode("append").parquet(f"{self.path}/compactions")
        return f"{self.path}/compacted-{upto}" if upto >= 0 else None


@dataclass(frozen=True)
class SumTable(ChangeTable):
    """A table whose batches hold sums over their own rows alone: a key's ``total`` adds up those of all batches.

    So a stream keeps no totals of its own, and a batch costs what its rows cost, however many keys there are.
    """

    total: str = "total"

    def _newest(self) -> DataFrame | None:
        rows = self._rows()
        return None if rows is None else rows.groupBy(*self.keys).agg(F.sum(self.total).alias(self.total))

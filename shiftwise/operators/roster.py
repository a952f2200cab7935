"""The current roster: one row per person (SSN), the latest landed version winning.

Roster drops are merged with an aggregate, ``max`` over a struct that leads
with (landed_at, roster_file). That is associative and commutative, so
re-applying a drop or applying drops in any order gives the same roster, and
Spark combines each person's rows inside every task before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.session import work_dir

# Columns whose change makes a roster row an update.
TRACKED_COLUMNS = [
    "FName", "LName", "Credentials", "DateAvailable", "Shift", "Unit",
    "Phone", "HrsThisYear", "AvgWeeklyHrs",
]


def latest_per_person(rows: DataFrame, order_columns: tuple[str, ...] = ("landed_at", "roster_file"),
                      key: str = "SSN") -> DataFrame:
    """Per ``key``, the row that is greatest on ``order_columns`` (then on the rest)."""
    rest = [c for c in rows.columns if c not in order_columns and c != key]
    newest = rows.groupBy(key).agg(F.max(F.struct(*order_columns, *rest)).alias("_row"))
    return newest.select(*[(F.col(key) if c == key else F.col(f"_row.{c}")).alias(c) for c in rows.columns])


def upsert_roster(current: DataFrame | None, drops: DataFrame) -> DataFrame:
    """Merge roster drops into a current roster keyed by SSN.

    New SSNs are inserted, known ones take the newer row, and a row older than
    the current one never replaces it.
    """
    rows = drops if current is None else current.unionByName(drops)
    return latest_per_person(rows)


def change_feed(staff: DataFrame, partitions: int | None = None) -> DataFrame:
    """Inserts and updates per roster drop, with the names of changed columns.

    Distinct rows are taken in (landed_at, roster_file) order per SSN (ties
    by the tracked values) and each is compared with the person's previous
    row, NULL equal to NULL.

    Rows are range-partitioned on the whole order key, so one SSN holding a
    large share of the rows is split over several tasks. Consecutive rows are
    compared within each range partition; the first row of an SSN in a
    partition is compared with that SSN's last row in the partition before,
    found by a small aggregate and join. Exact duplicates sort next to each
    other in one partition and are dropped on the way.
    """
    spark = staff.sparkSession
    count = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = ["landed_at", "roster_file", *TRACKED_COLUMNS]
    rows = staff.select("SSN", *order_cols)
    # Checkpointed (to the shared checkpoint folder) because both the row
    # comparison and the boundary summary read it; recomputing would sample
    # and shuffle the roster again for each.
    work_dir(spark)
    ranged = (rows.repartitionByRange(count, "SSN", *order_cols)
              .withColumn("_part", F.spark_partition_id()).checkpoint())
    within = Window.partitionBy("_part", "SSN").orderBy(*order_cols)
    previous = F.struct(*[F.lag(c).over(within).alias(c) for c in order_cols])
    compared = ranged.select("*", previous.alias("_prev"))
    # Drop exact repeats: a row equal to the one before it in its partition.
    same = [F.col(c).eqNullSafe(F.col(f"_prev.{c}")) for c in order_cols]
    compared = compared.where(~reduce(lambda a, b: a & b, same))
    # Per (partition, SSN) its last row; the row before a partition's first
    # row is the last row of the nearest earlier partition holding the SSN
    # (at most one summary row per partition, so this window stays small).
    parts = Window.partitionBy("SSN").orderBy("_part")
    boundary = (ranged.groupBy("_part", "SSN").agg(F.max(F.struct(*order_cols)).alias("_last"))
                .select("SSN", "_part", F.lag("_last").over(parts).alias("_prev")))
    firsts = compared.where(F.col("_prev.roster_file").isNull()).drop("_prev").join(
        boundary, ["SSN", "_part"], "left")
    linked = compared.where(F.col("_prev.roster_file").isNotNull()).unionByName(firsts)
    changed = F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_prev.{c}")), F.lit(c)) for c in TRACKED_COLUMNS
    ])
    result = linked.select(
        "SSN", "roster_file", "landed_at",
        F.col("_prev.roster_file").isNull().alias("_first"),
        F.filter(changed, lambda n: n.isNotNull()).alias("_changed"),
    )
    return result.where(F.col("_first") | (F.size("_changed") > 0)).select(
        "SSN", "roster_file", "landed_at",
        F.when(F.col("_first"), F.lit("insert")).otherwise(F.lit("update")).alias("change_type"),
        F.when(F.col("_first"), F.array().cast("array<string>")).otherwise(F.col("_changed"))
        .alias("changed_columns"),
    )

"""Streaming upsert of landed roster files into a current staff table keyed by SSN.

Each micro-batch keeps, per SSN, its newest row: latest landed file, then
the greatest index value within the file. It appends these to the current
table, which shows the newest row of each SSN on reading. So a batch writes
only people it changed, and retrying it, or taking files in other batch sizes,
gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.functions.parsing import parse_whole_number
from shiftwise.operators.roster import latest_per_person
from shiftwise.operators.typing import type_staff
from shiftwise.streaming.changes import ChangeTable
from shiftwise.streaming.ingest import EVERY_FILE, StreamPaths, run_to_end, without_rescue

ORDER_COLUMN = "_version"
#: Batches that a run leaves uncompacted at most.
BATCHES_BEFORE_COMPACTION = 20


def newest_rows(text_rows: DataFrame) -> DataFrame:
    """Typed rows with non-NULL SSN, one per SSN: the newest version."""
    typed = type_staff(text_rows, keep=("source_file", "landed_at", "_c0")).where(F.col("SSN").isNotNull())
    versioned = typed.withColumn(
        ORDER_COLUMN, F.struct("landed_at", "source_file", parse_whole_number(F.col("_c0"), "bigint").alias("row")),
    ).drop("landed_at", "_c0")
    return latest_per_person(versioned, order_columns=(ORDER_COLUMN,))


def _current(spark: SparkSession, path: str) -> ChangeTable:
    return ChangeTable(spark, path, ("SSN",), ORDER_COLUMN)


def upsert_stream(spark: SparkSession, bronze_staff_path: str, state_root: str, name: str = "current_staff") -> str:
    """Merge every bronze roster batch not yet merged into the current table; return its path."""
    paths = StreamPaths.under(state_root, name)
    table = _current(spark, paths.output)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.append(newest_rows(without_rescue(batch)), batch_id)

    source = spark.readStream.options(**EVERY_FILE).schema(spark.read.parquet(bronze_staff_path).schema).parquet(bronze_staff_path)
    run_to_end(spark, source.writeStream.foreachBatch(merge).option("checkpointLocation", paths.checkpoint))
    table.compact(BATCHES_BEFORE_COMPACTION)
    return paths.output


def current_staff(spark: SparkSession, path: str) -> DataFrame | None:
    """The current staff table without its internal columns."""
    return _current(spark, path).read()

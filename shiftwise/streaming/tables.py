"""Parquet tables maintained by streams: reads that allow for a missing table, and batch-keyed writes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

BATCH_COLUMN = "_batch"


def nothing_there(error: AnalysisException) -> bool:
    """Whether a read failed because its folder is missing or holds no files yet.

    The last condition is that of a streaming table whose log names no file.
    """
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA", "_LEGACY_ERROR_TEMP_1134")


def read_if_exists(spark: SparkSession, path: str, text_columns: Sequence[str] = ()) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet.

    Spark guesses the types of partition columns from their values;
    ``text_columns`` names those that are text whatever they hold.
    """
    try:
        table = spark.read.parquet(path)
    except AnalysisException as error:
        if nothing_there(error):
            return None
        raise
    schema = T.StructType([T.StructField(f.name, T.StringType()) if f.name in text_columns else f for f in table.schema])
    return table if schema == table.schema else spark.read.schema(schema).parquet(path)


def text_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The lines of the text files at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.text(path)
    except AnalysisException as error:
        if nothing_there(error):
            return None
        raise


def write_batch(df: DataFrame, table_path: str, batch_id: int, *partition_by: str) -> None:
    """Write a micro-batch's rows as partition ``_batch=<batch_id>``, replacing an earlier try.

    ``partition_by`` are further partition columns; each of their partitions gets few files.
    """
    rows = df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
    rows = rows.hint("rebalance", *partition_by) if partition_by else rows
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COLUMN, *partition_by).parquet(table_path))

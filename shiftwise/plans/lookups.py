"""Lookup tables: batch loads of landed lookup files and snapshots of stored lookups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.plans.sinks import ensure_namespace, write_replace_schema
from shiftwise.schemas import LOOKUP_NAMES
from shiftwise.sources import tables as tb
from shiftwise.sources.landed import CSV_READ_OPTIONS

LOOKUP_NAMESPACE = "staffing_lookups"


def _as_lookup_rows(df: DataFrame, name: str) -> DataFrame:
    cols = [F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c)
            for c in ("Short", "Long", "Description")]
    return df.select(F.lit(name).alias("lookup"), *cols)


def load_lookup_files(spark: SparkSession, landing_root: str, namespace: str = LOOKUP_NAMESPACE) -> DataFrame:
    """Load every landed file of each lookup as text into table ``l_<lookup>``, replacing it.

    Returns the union of the three tables with a ``lookup`` column.
    """
    ensure_namespace(spark, namespace)
    parts = []
    for name in LOOKUP_NAMES:
        rows = (spark.read.options(**CSV_READ_OPTIONS).option("recursiveFileLookup", "true")
                .csv(f"{landing_root.rstrip('/')}/lookups/{name}"))
        table = f"`{namespace}`.l_{name}"
        write_replace_schema(rows, table)
        parts.append(_as_lookup_rows(spark.table(table), name))
    return reduce(DataFrame.unionByName, parts)


def snapshot_lookups(spark: SparkSession, root: str, namespace: str = LOOKUP_NAMESPACE) -> DataFrame:
    """Copy the stored lookups into tables ``lookup_<name>``, replacing rows and schema."""
    ensure_namespace(spark, namespace)
    parts = []
    for name in LOOKUP_NAMES:
        table = f"`{namespace}`.lookup_{name}"
        write_replace_schema(tb.read_table(spark, root, name), table)
        parts.append(_as_lookup_rows(spark.table(table), name))
    return reduce(DataFrame.unionByName, parts)

"""Helpers shared by the text operators."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftwise.session import new_folder

#: Words are runs of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


_PASSING: ContextVar[list | None] = ContextVar("passing folders", default=None)


def passing_folder(spark: SparkSession, name: str) -> str:
    """A new folder in the shared work folder; what is written to it goes when the application ends.

    Inside a ``passing_folders`` block it goes when the block ends.
    """
    folder = new_folder(spark, name)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    storage = path.getFileSystem(spark._jsc.hadoopConfiguration())
    storage.deleteOnExit(path)
    if (made := _PASSING.get()) is not None:
        made.append((storage, path))
    return folder


@contextmanager
def passing_folders() -> Iterator[None]:
    """Delete the passing folders made in this block when it ends; results must be written by then."""
    made: list = []
    outer = _PASSING.set(made)
    try:
        yield
    finally:
        _PASSING.reset(outer)
        for storage, path in made:
            storage.delete(path, True)


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet to the shared work folder and read it from there.

    Used for narrow tables that several later steps read: their work is not
    repeated, a lost executor costs one file read, and the planner knows their
    sizes. The files go when the application ends.
    """
    spark, folder = df.sparkSession, passing_folder(df.sparkSession, "saved")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def numbered(df: DataFrame) -> DataFrame:
    """Store ``df`` with a number of its own for every row, as ``_row``.

    Ids may be null or repeated; results found for single rows are joined to
    them by this number. It is stored because it would change between reads.
    """
    return saved(df.withColumn("_row", F.monotonically_increasing_id()))


def small_broadcast(df: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """Mark a narrow table for broadcast if it is small; a larger one is left to a shuffle join."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


@lru_cache(maxsize=4)
def _sent_to(application_id: str) -> bool:
    package = Path(__file__).parents[1]
    archive = Path(tempfile.mkdtemp(prefix="shiftwise-package-")) / "shiftwise.zip"
    with zipfile.ZipFile(archive, "w") as file:
        for module in package.rglob("*.py"):
            file.write(module, module.relative_to(package.parent))
    SparkSession.active().sparkContext.addPyFile(str(archive))
    return True


def send_package(spark: SparkSession) -> None:
    """Let Python functions on the executors import this package, once per application.

    Spark hands the archive from the driver to every executor, so nothing has
    to be installed there.
    """
    _sent_to(spark.sparkContext.applicationId)


def shuffle_width(spark: SparkSession) -> int:
    """Number of shuffle partitions of the session."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def source_key(source: Column) -> Column:
    """A key that is never null: '' for null, else '=' and the value."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def uniform_draw(seed: int, *columns: Column) -> Column:
    """A repeatable draw from [0, 1) that depends only on the seed and the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) * F.lit(2.0**-53)


def with_rank(df: DataFrame, group: list[str], order: str, ties: list[str], rank: str, total: str) -> DataFrame:
    """Add each row's place (from 0) in its group, and the group's size.

    ``order`` holds numbers in [0, 1), spread about evenly. Each group is cut
    into as many slices of that range as there are shuffle partitions; rows
    are sorted within a slice only, and the slices' counts give each slice its
    first place. A group may hold any share of all rows.
    """
    width = shuffle_width(df.sparkSession)
    sliced = df.withColumn("_slice", F.floor(F.col(order) * width))
    by = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    before = by.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = sliced.groupBy(*group, "_slice").agg(F.count(F.lit(1)).alias("_n")).select(
        *group, "_slice",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"), F.sum("_n").over(by).alias(total))
    within = Window.partitionBy(*group, "_slice").orderBy(order, *ties)
    return (sliced.join(counts, [*group, "_slice"])
            .withColumn(rank, F.col("_first") + F.row_number().over(within) - 1)
            .drop("_slice", "_first"))

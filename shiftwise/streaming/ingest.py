"""Incremental ingest of landed CSV files into bronze tables of text columns.

Each landing folder is read by a file-source stream with the folder's saved
schema; the checkpoint records which files were taken, so reruns and restarts
add each file exactly once. Spark's Parquet file sink appends the rows and
commits each batch in its own log, so readers never see a half-written batch.
Lines whose field count differs from the header's are kept, with their raw
text in ``_rescued_line``, instead of failing the run.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from shiftwise.sources.landed import (
    CSV_READ_OPTIONS,
    RESCUED_COLUMN,
    list_files,
    rows_of_whole_files,
    saved_schema,
    with_landing_columns,
)


@dataclass(frozen=True)
class StreamPaths:
    """Where one stream keeps its output, checkpoint and saved schema."""

    output: str
    checkpoint: str
    schema: str

    @classmethod
    def under(cls, state_root: str, name: str) -> "StreamPaths":
        base = f"{state_root.rstrip('/')}"
        return cls(f"{base}/tables/{name}", f"{base}/checkpoints/{name}", f"{base}/checkpoints/{name}_schema")


#: A file source skips files this much older than the newest one it has seen. Landed files may keep
#: any old modification time, so none is ever too old; the source remembers every file's name instead.
EVERY_FILE = {"maxFileAge": "36500d"}
#: Bytes of landed files that a batch takes, unless a number of files bounds it.
BATCH_BYTES = 256 * 1024 * 1024
#: Files up to this size may be read whole.
WHOLE_FILE_BYTES = 16 * 1024 * 1024
WHOLE_FILE = "path string, modificationTime timestamp, length bigint, content binary"
#: Streams read many small files. By default Spark lists each of a batch's files in a task of its own and
#: reads at most 32 in one task; so few tasks list them, and a task reads hundreds. Such a task has no best host,
#: so the files' hosts are not looked up and sent to the driver. Values set by the user stay.
MANY_FILES = {
    "spark.sql.sources.ignoreDataLocality": "true",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.sql.files.openCostInBytes": str(256 * 1024),
}
#: On a mounted file system, looking at a file takes microseconds. So a batch's files are looked at where the stream
#: runs, instead of in tasks that would send back the status of every file.
MOUNTED_FILES = {"spark.sql.sources.parallelPartitionDiscovery.threshold": str(10**9)}


def only_small_files(files: DataFrame) -> bool:
    """Whether every listed file can be held in memory whole, and none is compressed.

    Conditions on metadata are checked on the list itself, without opening files.
    """
    large = (F.col("_metadata.file_size") > WHOLE_FILE_BYTES) | ~F.lower("_metadata.file_path").endswith(".csv")
    return files.where(large).isEmpty()


def landed_stream(spark: SparkSession, folder: str, schema: T.StructType, landing_root: str,
                  max_files_per_trigger: int | None = None, files: DataFrame | None = None) -> DataFrame:
    """Stream of a landing folder's rows with source_file, landed_at and _rescued_line.

    Files are taken oldest first. A batch takes ``max_files_per_trigger`` files
    or, by default, as many as hold BATCH_BYTES, at least one. ``files`` is a
    list of the folder made before, which saves listing it again.
    """
    full = T.StructType(schema.fields + [T.StructField(RESCUED_COLUMN, T.StringType())])
    reader = spark.readStream.option("recursiveFileLookup", "true").options(**EVERY_FILE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if only_small_files(list_files(spark, folder) if files is None else files):
        whole = with_landing_columns(reader.format("binaryFile").schema(WHOLE_FILE).load(folder), landing_root)
        return rows_of_whole_files(whole.select("content", "source_file", "landed_at"), full)
    reader = reader.options(**CSV_READ_OPTIONS).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", RESCUED_COLUMN)
    return with_landing_columns(reader.schema(full).csv(folder), landing_root)


def is_mounted(spark: SparkSession, folder: str) -> bool:
    """Whether a folder is on a local or mounted file system, not on a remote store."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).getUri().getScheme() == "file"


@contextmanager
def many_files(spark: SparkSession, folder: str | None = None) -> Iterator[None]:
    """Session settings for listing and reading many small files, for as long as the block runs.

    ``folder`` is where the files have landed, if they are landed files.
    """
    settings = MANY_FILES | (MOUNTED_FILES if folder and is_mounted(spark, folder) else {})
    ours = {name: value for name, value in settings.items() if spark.conf.get(name, None) is None}
    for name, value in ours.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in ours:
            spark.conf.unset(name)


def run_to_end(spark: SparkSession, writer: DataStreamWriter, path: str | None = None) -> None:
    """Let a stream take everything available now, then stop."""
    with many_files(spark):
        writer.trigger(availableNow=True).start(path).awaitTermination()  # sources follow the session's settings throughout


def run_available(df: DataFrame, paths: StreamPaths, partition_by: tuple[str, ...] = ()) -> None:
    """Append everything available now to the Parquet table at ``paths.output``, then stop."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", paths.checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    run_to_end(df.sparkSession, writer, paths.output)


def ingest_folder(spark: SparkSession, landing_root: str, folder: str, state_root: str, name: str,
                  max_files_per_trigger: int | None = None, leave_out: DataFrame | None = None) -> str:
    """Ingest what has landed in ``landing_root/folder`` into bronze table ``name``.

    The folder's schema comes from its first landed file and is saved beside
    the checkpoint. Files named in ``leave_out`` (column source_file) add no
    rows. Returns the bronze table's path.
    """
    paths = StreamPaths.under(state_root, name)
    source = f"{landing_root.rstrip('/')}/{folder}"
    with many_files(spark, source):
        files = list_files(spark, source)
        schema = saved_schema(spark, source, paths.schema, files)
        rows = landed_stream(spark, source, schema, landing_root, max_files_per_trigger, files)
        if leave_out is not None:
            rows = rows.join(leave_out, "source_file", "left_anti").select(*rows.columns)
        run_available(rows, paths)
    return paths.output


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a bronze table written by the file sink (committed batches only)."""
    return spark.read.parquet(path)


def rescued_lines(bronze: DataFrame, folder: str) -> DataFrame:
    """Lines kept because their field count differed from the header's."""
    return bronze.where(F.col(RESCUED_COLUMN).isNotNull()).select(
        F.lit(folder).alias("folder"), "source_file", "_c0",
        F.regexp_replace(F.col(RESCUED_COLUMN), r"\r\z", "").alias("raw_line"),
    )


def without_rescue(bronze: DataFrame) -> DataFrame:
    """Bronze rows without the rescue column, as typing expects."""
    return bronze.drop(RESCUED_COLUMN)


LOOKUP_COLUMNS = ("Short", "Long", "Description")


def lookup_rows(rows: DataFrame, lookup: str) -> DataFrame:
    """A lookup's landed rows as (lookup, Short, Long, Description, source_file)."""
    cols = [F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in LOOKUP_COLUMNS]
    return rows.select(F.lit(lookup).alias("lookup"), *cols, "source_file")

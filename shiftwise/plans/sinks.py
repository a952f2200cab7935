"""Table writes: replace, merge-schema, drop-and-rebuild, and CSV landing.

Writes to partitioned tables first ask for a ``REBALANCE`` on the partition
columns: adaptive execution then evens out partition sizes (splitting a hot
facility over several tasks) so each output partition gets a few large files
instead of one file per task.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftwise.session import work_dir
from shiftwise.streaming.tables import read_if_exists

# Empty file in a table's folder that marks the rows there as dropped; readers skip it, the next write removes it.
DROPPED_MARK = "_dropped"

# CSV options for landed files: RFC 4180 quoting (a quote inside a quoted field
# is doubled) and values kept exactly, spaces included.
LANDING_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "emptyValue": "",
}


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> str:
    """Create the namespace (a database of the session catalog) when missing."""
    where = location or f"{work_dir(spark)}/warehouse/{namespace}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{where}'")
    return namespace


def _split(table: str) -> tuple[str, str]:
    namespace, name = table.replace("`", "").split(".")
    return namespace, name


def table_path(spark: SparkSession, table: str) -> str:
    """Storage folder of ``namespace.table``: a fixed folder under the namespace's location.

    Tables are stored by path and registered over it, so their data outlives a
    session whose catalog forgets them, and a later run replaces it.
    """
    namespace, name = _split(table)
    return f"{spark.catalog.getDatabase(namespace).locationUri.rstrip('/')}/{name}"


def register_table(spark: SparkSession, table: str, path: str, schema: T.StructType,
                   partition_by: Sequence[str] = (), comment: str | None = None,
                   properties: dict[str, str] | None = None) -> None:
    """(Re)create the catalog entry of ``table`` over ``path`` with an explicit schema.

    Partitions found under ``path`` are registered too; the data is untouched.
    """
    namespace, name = _split(table)
    ordered = [f for f in schema.fields if f.name not in partition_by] + \
        [schema[c] for c in partition_by]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ordered)
    parts = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    extra = f" COMMENT '{comment}'" if comment else ""
    if properties:
        extra += " TBLPROPERTIES (" + ", ".join(f"'{k}' = '{v}'" for k, v in properties.items()) + ")"
    spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{name}`")
    spark.sql(f"CREATE TABLE `{namespace}`.`{name}` ({columns}) USING parquet {parts} LOCATION '{path}'{extra}")
    if partition_by:
        spark.sql(f"ALTER TABLE `{namespace}`.`{name}` RECOVER PARTITIONS")


def balanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows dealt out for a table partitioned by ``partition_by``: few large files for each partition."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_replace_schema(df: DataFrame, table: str, partition_by: Sequence[str] = (), dealt_out: bool = False) -> None:
    """Overwrite ``table``'s rows and schema with ``df``.

    ``dealt_out`` says that ``balanced`` was applied earlier, where the rows were narrower.
    """
    spark = df.sparkSession
    path = table_path(spark, table)
    writer = (df if dealt_out else balanced(df, partition_by)).write.format("parquet").mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    register_table(spark, table, path, df.schema, partition_by)


def _dropped_mark(spark: SparkSession, table: str):
    """The file system and path of ``table``'s mark for dropped rows."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{table_path(spark, table)}/{DROPPED_MARK}")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()), mark


def _old_schema(spark: SparkSession, table: str) -> T.StructType | None:
    """The schema ``table`` has; None if it was never written, or dropped since."""
    if spark.catalog.tableExists(table):
        return spark.table(table).schema
    storage, mark = _dropped_mark(spark, table)
    stored = None if storage.exists(mark) else read_if_exists(spark, table_path(spark, table))
    return None if stored is None else stored.schema


def write_merge_schema(df: DataFrame, table: str, partition_by: Sequence[str] = (), dealt_out: bool = False) -> None:
    """Overwrite ``table``'s rows, keeping old columns the new rows lack as NULLs.

    Only the old table's schema is read, never its rows, so the write does not
    depend on the data it replaces.
    """
    old = _old_schema(df.sparkSession, table)
    if old is not None:
        new = set(df.columns)
        missing = [f for f in old.fields if f.name not in new]
        df = df.withColumns({f.name: F.lit(None).cast(f.dataType) for f in missing})
    write_replace_schema(df, table, partition_by, dealt_out)


def write_ctas(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> None:
    """Drop ``table`` if it exists and rebuild it from ``df``, partitioned as asked.

    The rebuild overwrites the table's folder, so rows of earlier runs never
    stack up, then creates the table over it.
    """
    spark = df.sparkSession
    namespace, name = _split(table)
    spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{name}`")
    write_replace_schema(df, table, partition_by)


def land_csv(df: DataFrame, landing_dir: str, prefix: str = "out", landing: str | None = None) -> str:
    """Land ``df`` as new CSV files with a header, named ``<prefix>_<write time>_<id>_<number>.csv``.

    Existing files are never touched. Files are written aside and appear in
    ``landing_dir`` complete. ``landing`` replaces write time and id: a landing
    of this name that is there already is not repeated. Timestamps are written
    ``yyyy-MM-dd HH:mm:ss``, NULL as an empty field, a column ``_c0`` (the
    index of landed files) without a name. Returns a pattern that matches the files.
    """
    spark, root = df.sparkSession, landing_dir.rstrip("/")
    name = landing or f"{dt.datetime.now(dt.timezone.utc):%Y-%m-%d_%H_%M_%S_%f}_{uuid.uuid4().hex[:8]}"
    path, files = spark._jvm.org.apache.hadoop.fs.Path, f"{root}/{prefix}_{name}_*.csv"
    storage = path(root).getFileSystem(spark._jsc.hadoopConfiguration())
    if landing and storage.globStatus(path(files)):
        return files
    aside = f"{root}/_writing_{uuid.uuid4().hex}"
    df.withColumnsRenamed({"_c0": ""}).write.mode("errorifexists").options(**LANDING_CSV_OPTIONS).csv(aside)
    for number, part in enumerate(storage.globStatus(path(f"{aside}/part-*"))):
        storage.rename(part.getPath(), path(f"{root}/{prefix}_{name}_{number:05d}.csv"))
    storage.delete(path(aside), True)  # made above
    return files


def read_landed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read landed CSV files back with their header, every value as text."""
    return spark.read.options(**LANDING_CSV_OPTIONS).option("inferSchema", "false").csv(path)


def drop_tables(spark: SparkSession, namespace: str, tables: Sequence[str]) -> list[str]:
    """Drop tables so a pipeline can start over; returns the names dropped.

    Files stay where they are, but their folder is marked as dropped, so a
    later schema merge starts afresh instead of bringing old columns back. This
    includes tables that only an earlier session's catalog knew. The next write
    of the table replaces its files.
    """
    dropped = []
    for name in tables:
        table = f"{namespace}.{name}"
        registered = spark.catalog.tableExists(table)
        spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{name}`")
        storage, mark = _dropped_mark(spark, table)
        stored = storage.exists(mark.getParent()) and not storage.exists(mark)
        if stored:
            storage.create(mark).close()
        if registered or stored:
            dropped.append(name)
    return dropped

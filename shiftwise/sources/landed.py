"""Landed CSV files: layout, options, header schemas and strict reads.

A landing root holds one folder per feed (``callouts``, ``staff``) and one per
lookup under ``lookups/``. A file's ``source_file`` is its path relative to
the landing root, and its landing time is its modification time.
"""

from __future__ import annotations

import json
import re
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftwise.streaming.tables import text_if_exists

# Column that keeps the raw text of a line whose field count differs from the header's.
RESCUED_COLUMN = "_rescued_line"

# RFC 4180 reading: quoted fields may hold commas, a doubled quote is one quote;
# values keep their spaces; an empty field reads as NULL.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
}


def _bare_path(path: str) -> str:
    parsed = urlparse(path)
    return (parsed.path if parsed.scheme else path).rstrip("/")


def relative_source(file_path: Column, landing_root: str) -> Column:
    """Path of a landed file relative to the landing root (``callouts/out_...csv``)."""
    bare = F.regexp_replace(file_path, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    prefix = re.escape(_bare_path(landing_root)) + "/+"
    return F.regexp_replace(bare, "^" + prefix, "")


def header_to_schema(names: list[str | None]) -> T.StructType:
    """All-text schema from header fields; an empty name at position i becomes ``_c<i>``."""
    return T.StructType([
        T.StructField(name if name else f"_c{i}", T.StringType()) for i, name in enumerate(names)
    ])


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files under ``folder`` with path and modification time; contents are not read."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
            .select("path", "modificationTime", "length"))


def first_header_schema(spark: SparkSession, folder: str, files: DataFrame | None = None) -> T.StructType:
    """Schema from the header of the earliest landed file (then smallest path).

    ``files`` is a list of the folder made before, which saves listing it again.
    """
    files = list_files(spark, folder) if files is None else files
    first = files.agg(F.min(F.struct("modificationTime", "path")).alias("f")).first()["f"]
    if first is None:
        raise FileNotFoundError(f"no landed file under {folder}")
    header = (spark.read.options(**{**CSV_READ_OPTIONS, "header": "false"}).csv(first["path"])
              .limit(1).first())
    return header_to_schema(list(header))


def saved_schema(spark: SparkSession, folder: str, location: str, files: DataFrame | None = None) -> T.StructType:
    """The folder's schema saved at ``location``; inferred and saved on first use.

    Once saved, the schema is reused by every later run and restart, whatever
    later files' headers say.
    """
    saved = text_if_exists(spark, location)
    if saved is not None:
        return T.StructType.fromJson(json.loads(saved.first()[0]))
    schema = first_header_schema(spark, folder, files)
    spark.range(1).select(F.lit(schema.json()).alias("value")).coalesce(1).write.mode("errorifexists").text(location)
    return schema


def csv_field_count(line: Column) -> Column:
    """Number of CSV fields in a line: commas outside quoted fields, plus one. An unclosed quote lasts to the end."""
    unquoted = F.regexp_replace(line, r'(^|,)"[^"]*+(?:""[^"]*+)*+(?:"|$)', "$1")
    return F.size(F.split(unquoted, ",", -1))


def read_strict(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed CSV file with its header, failing on any malformed line.

    All columns are read (a pruned read could skip the failing check), and
    every value stays text.
    """
    schema = first_header_schema(spark, path)
    df = spark.read.schema(schema).options(**CSV_READ_OPTIONS).option("mode", "FAILFAST").csv(path)
    return df.select(*schema.names)


def expose_strict_view(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Validate a landed file strictly and expose its rows as temporary view ``name``."""
    df = read_strict(spark, path)
    df.cache().count()
    df.createOrReplaceTempView(name)
    return spark.table(name)


def read_permissive(spark: SparkSession, folder: str, schema: T.StructType, landing_root: str) -> DataFrame:
    """Batch read of a folder's files with the given schema, keeping malformed lines.

    Adds ``source_file``, ``landed_at`` and ``_rescued_line``.
    """
    full = T.StructType(schema.fields + [T.StructField(RESCUED_COLUMN, T.StringType())])
    df = (spark.read.schema(full).options(**CSV_READ_OPTIONS)
          .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", RESCUED_COLUMN)
          .option("recursiveFileLookup", "true").csv(folder))
    return with_landing_columns(df, landing_root)


def rows_of_whole_files(files: DataFrame, schema: T.StructType) -> DataFrame:
    """The CSV rows of files that were read whole (column content), with the files' other columns.

    The rows are those of Spark's CSV reader, which spends milliseconds on
    opening each file; so this is the way to read very many small files.
    ``schema`` includes the column for malformed lines.
    """
    others = [c for c in files.columns if c != "content"]
    lines = F.filter(F.split(F.col("content").cast("string"), r"\r\n|\r|\n"), lambda line: line.rlike(r"[^\x00-\x20]"))
    data = files.select(*others, F.posexplode(lines).alias("_number", "_line")).where("_number > 0")  # the first is the header
    options = {**CSV_READ_OPTIONS, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": RESCUED_COLUMN}
    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in schema)
    return data.select(F.from_csv("_line", fields, options).alias("_row"), *others).select("_row.*", *others)


def utc_wall_clock(instant: Column) -> Column:
    """An instant as its UTC wall-clock time (timestamp_ntz), whatever the session time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def with_landing_columns(df: DataFrame, landing_root: str) -> DataFrame:
    """Add source_file and landed_at (modification time as UTC wall clock) from file metadata."""
    return df.withColumns({
        "source_file": relative_source(F.col("_metadata.file_path"), landing_root),
        "landed_at": utc_wall_clock(F.col("_metadata.file_modification_time")),
    })


def strict_file_report(spark: SparkSession, folder: str, landing_root: str) -> DataFrame:
    """Per landed file: would a strict read accept it, and how many data rows it has.

    One distributed pass over the folder replaces one strict read per file. A
    strict read fails exactly when some line has more or fewer fields than the
    file's own header, so an accepted file is one whose lines all have equally
    many. Blank lines are no rows, as in Spark's reader; a file without any
    other line has no row in the report.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(folder).where(F.col("value").rlike(r"[^\x00-\x20]"))
    fields = csv_field_count(F.col("value"))
    per_file = lines.groupBy(relative_source(F.col("_metadata.file_path"), landing_root).alias("source_file")).agg(
        F.count(F.lit(1)).alias("_lines"), (F.min(fields) == F.max(fields)).alias("accepted"))
    return per_file.select("source_file", "accepted", F.when(F.col("accepted"), F.col("_lines") - 1).alias("data_rows"))

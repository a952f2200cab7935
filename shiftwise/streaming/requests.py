"""The callout requests still open, kept up to date while requests and answers arrive.

Requests and accepted offers are read as one stream, keyed by request. The
state of a key holds the request, once it has come, and the people who have
accepted; so the order in which rows arrive does not matter. Each batch appends
the requests it changed to a table, marking those that are no longer open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.streaming.changes import GONE, ChangeTable
from shiftwise.streaming.ingest import EVERY_FILE, StreamPaths, run_to_end

REQUEST_COLUMNS = ["Date", "Shift", "Unit", "Reason", "Facility", "Number_Needed"]
#: Batches that a run leaves uncompacted at most.
BATCHES_BEFORE_COMPACTION = 20


def _arriving(spark: SparkSession, path: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.options(**EVERY_FILE).schema(spark.read.parquet(path).schema)
    # As a pattern, the path may also name a single file.
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(f"{path[:-1]}[{path[-1]}]")


def staffing_of_requests(requests: DataFrame, offers: DataFrame) -> DataFrame:
    """Every request that has come, with the number of different people who accepted it and how many it still needs."""
    no_request = F.lit(None).cast(requests.select(F.struct(*REQUEST_COLUMNS).alias("r")).schema["r"].dataType)
    arrived = requests.select("request_id", F.struct(*REQUEST_COLUMNS).alias("request"), F.lit(None).cast("string").alias("SSN"))
    accepted = offers.where(F.col("answer") == "accepted").select("request_id", no_request.alias("request"), "SSN")
    by_request = arrived.unionByName(accepted).groupBy("request_id").agg(
        F.max("request").alias("request"), F.size(F.collect_set("SSN")).cast("bigint").alias("accepted"))
    return by_request.where("request.Number_Needed is not null").select("request_id", "request.*", "accepted").withColumn(
        "still_needed", F.col("Number_Needed") - F.col("accepted"))


def open_requests_table(spark: SparkSession, state_root: str) -> ChangeTable:
    """The table of open requests; ``read`` it at any time between runs."""
    return ChangeTable(spark, StreamPaths.under(state_root, "open_requests").output, ("request_id",))


def update_open_requests(spark: SparkSession, requests_path: str, offers_path: str, state_root: str,
                         max_files: int | None = None) -> ChangeTable:
    """Take in all requests and offers that have arrived since the last run, and stop."""
    table = open_requests_table(spark, state_root)
    staffing = staffing_of_requests(_arriving(spark, requests_path, max_files), _arriving(spark, offers_path, max_files))
    changes = staffing.withColumn(GONE, F.col("still_needed") <= 0).writeStream.outputMode("update").foreachBatch(table.append)
    run_to_end(spark, changes.option("checkpointLocation", StreamPaths.under(state_root, "open_requests").checkpoint))
    table.compact(BATCHES_BEFORE_COMPACTION)
    return table

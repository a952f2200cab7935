"""Incremental refresh: bronze, silver and gold staffing tables kept up to date from landed files.

Every run processes what has landed and stops (``availableNow``), tier by
tier: bronze finishes before silver starts, silver before gold. Each table
has its own checkpoint under ``state_root/checkpoints``.

* Append tables (bronze, enriched, unfilled, summary, heavy, light) use
  Spark's Parquet file sink, exactly-once through its commit log; downstream
  tables read their upstream table as a stream.
* Weighted staff is written in ``foreachBatch`` as partition
  ``_batch=<id>``, and by Unit and Shift: a retried batch replaces its own partition. The
  Minimum_Hours_Met counts of the batch are written beside it.
* Availability and absences are summed for each batch alone and appended to
  tables that add up the sums of each group on reading (see ``changes``).

Two option sets are offered: ``FIXED`` (fixed
weight benchmarks, lookups from tables, wide enrichment, month-block DOW,
timestamp absences) and ``ARRIVAL_MEAN`` (lookups landed as files, weights
over the means of all roster rows landed so far, weekday DOW, daily absences).
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shiftwise.domains import DEFAULT_YEARLY_HOURS, MINIMUM_HOURS_RULE
from shiftwise.operators import callouts as co
from shiftwise.operators import staff as st
from shiftwise.operators.enrich import enrich_callouts, enrich_callouts_as_landed, enrich_callouts_wide
from shiftwise.operators.typing import type_callouts, type_staff
from shiftwise.plans.sinks import register_table
from shiftwise.schemas import LOOKUP_NAMES
from shiftwise.sources.landed import list_files, relative_source
from shiftwise.streaming.changes import SumTable
from shiftwise.streaming.ingest import EVERY_FILE, StreamPaths, ingest_folder, many_files, run_available, run_to_end, without_rescue
from shiftwise.streaming.tables import (
    nothing_there,
    BATCH_COLUMN,
    read_if_exists,
    write_batch,
)

LANDING_COLUMNS = ("source_file", "landed_at")
#: Text columns that tables may be partitioned by; a code such as 007 must stay text.
CODE_COLUMNS = ("Facility", "Shift", "Unit")
#: Tables that add up sums by batch on reading: the columns of a group, and the total.
SUMMED = {
    "staff_absences": (("Date", "Shift", "Unit", "Facility"), "Total_Needed"),
    "staff_availability": (("Credentials", "Shift", "Unit"), "count"),
}
#: Batches of sums that a run leaves uncompacted at most.
BATCHES_BEFORE_COMPACTION = 20
TOTALS = ("sum_hrs", "n_hrs", "sum_weekly", "n_weekly")


@dataclass(frozen=True)
class RefreshOptions:
    """Choices that differ between the two streaming flavours."""

    weights: str = "fixed"            # "fixed" or "arrival_mean"
    yearly_hours: str = DEFAULT_YEARLY_HOURS
    lookups_from_files: bool = False
    enrichment: str = "wide"          # "wide" or "nine"
    dow: str = "month_block"          # "month_block" or "weekday"
    absences: str = "instant"         # "instant" or "daily"
    # Landed files per micro-batch; by default their size bounds it.
    callout_files_per_trigger: int | None = None
    staff_files_per_trigger: int | None = None
    # Bound on table files per micro-batch when one table streams into the
    # next; keeps each batch (and the persisted staff batch) bounded at scale.
    table_files_per_trigger: int | None = None


FIXED = RefreshOptions()
ARRIVAL_MEAN = RefreshOptions(weights="arrival_mean", lookups_from_files=True, enrichment="nine",
                              dow="weekday", absences="daily")

TIERS = {
    "bronze_callouts": "bronze", "bronze_staff": "bronze",
    "lookup_facilities": "bronze", "lookup_med_units": "bronze", "lookup_nurse_positions": "bronze",
    "weighted_staff": "silver", "enriched_callouts": "silver", "unfilled_callouts": "silver",
    "unfilled_summary": "gold", "staff_availability": "gold", "staff_absences": "gold",
    "heavy_workers": "gold", "light_workers": "gold",
}

# What each table is made from, in the order of a run.
INPUTS = {
    "enriched_callouts": ("bronze_callouts", "lookup_facilities", "lookup_med_units"),
    "unfilled_callouts": ("enriched_callouts",),
    "weighted_staff": ("bronze_staff",),
    "unfilled_summary": ("unfilled_callouts",),
    "staff_availability": ("weighted_staff",),
    "staff_absences": ("enriched_callouts",),
    "heavy_workers": ("weighted_staff",),
    "light_workers": ("weighted_staff",),
}


def side_by_side(spark: SparkSession, *steps: Callable[[], None]) -> None:
    """Run steps that do not need each other at the same time; a failure is raised once all have ended."""
    with many_files(spark), ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    for step in running:
        step.result()


def with_dependents(names) -> set[str]:
    """The tables ``names`` and all that are made from them."""
    found = set(names)
    for table, inputs in INPUTS.items():  # inputs come before what is made from them
        if found.intersection(inputs):
            found.add(table)
    return found


# Partition columns of the tables written outside the file sink. Tables the
# file sink writes are read through its commit log, which already knows their
# files and partitions, so they are registered without a partition spec.
PARTITIONS = {
    "weighted_staff": (BATCH_COLUMN, "Unit", "Shift"),
}

COMMENTS = {
    "bronze_callouts": "Landed callout lines as text, one row per data line",
    "bronze_staff": "Landed roster lines as text, one row per data line",
    "lookup_facilities": "Facility lookup rows",
    "lookup_med_units": "Unit lookup rows",
    "lookup_nurse_positions": "Credential lookup rows",
    "weighted_staff": "Typed roster rows meeting Minimum_Hours_Met, with workload weights",
    "enriched_callouts": "Typed callouts joined to facility and unit lookups",
    "unfilled_callouts": "Enriched callouts that were not filled",
    "unfilled_summary": "Each unfilled callout with its DOW",
    "staff_availability": "Rule-passing staff per credential, shift and unit",
    "staff_absences": "Staff needed per callout time or day, shift, unit and facility",
    "heavy_workers": "Weighted staff with both weights above 1",
    "light_workers": "Weighted staff with both weights below 1",
}


class Pipeline:
    """One incremental staffing pipeline over a landing root and a state root."""

    def __init__(self, spark: SparkSession, landing_root: str, state_root: str,
                 options: RefreshOptions = FIXED, lookups: dict[str, DataFrame] | None = None,
                 generations: dict[str, str] | None = None, rebuilding: frozenset[str] = frozenset()):
        self.spark = spark
        self.landing = landing_root.rstrip("/")
        self.state = state_root.rstrip("/")
        self.options = options
        self.lookups = lookups or {}
        # Table name -> stored name, for tables that a full refresh has rebuilt.
        self.generations = self._saved_generations() if generations is None else generations
        # Tables that this run makes anew from all of their input.
        self.rebuilding = rebuilding

    # Paths ---------------------------------------------------------------------

    def stored_name(self, name: str) -> str:
        return self.generations.get(name, name)

    def paths(self, name: str) -> StreamPaths:
        return StreamPaths.under(self.state, self.stored_name(name))

    def table_path(self, name: str) -> str:
        # The rule counts belong to the weighted staff they were counted with.
        if name == "rule_metrics":
            return StreamPaths.under(self.state, f"{self.stored_name('weighted_staff')}_{name}").output
        return self.paths(name).output

    def read(self, name: str) -> DataFrame | None:
        """Batch read of a pipeline table (None before its first write)."""
        if name in SUMMED:
            return self._sums(name).read()
        return read_if_exists(self.spark, self.table_path(name), CODE_COLUMNS)

    def _sums(self, name: str) -> SumTable:
        keys, total = SUMMED[name]
        return SumTable(self.spark, f"{self.table_path(name)}/sums", keys, total=total)

    def _stream(self, name: str, bounded: bool = True) -> DataFrame:
        reader = self.spark.readStream.options(**EVERY_FILE).schema(self.read(name).schema)
        if bounded and self.options.table_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", int(self.options.table_files_per_trigger))
        return reader.parquet(self.table_path(name))

    def _ingest(self, folder: str, table: str, files_per_trigger: int | None = None, leave_out: DataFrame | None = None) -> None:
        """Ingest a landing folder, if anything has landed there yet."""
        try:
            ingest_folder(self.spark, self.landing, folder, self.state, self.stored_name(table), files_per_trigger, leave_out)
        except FileNotFoundError:
            pass
        except AnalysisException as error:
            if not nothing_there(error):
                raise

    # Bronze --------------------------------------------------------------------

    def run_bronze(self) -> None:
        """Lookups first, then the callout and roster feeds."""
        with many_files(self.spark, self.landing):
            self._run_bronze()

    def _run_bronze(self) -> None:
        if self.options.lookups_from_files:
            side_by_side(self.spark, *[partial(self._ingest, f"lookups/{name}", f"lookup_{name}") for name in LOOKUP_NAMES])
        else:
            for name, df in self.lookups.items():
                df.write.mode("overwrite").parquet(self.table_path(f"lookup_{name}"))
        side_by_side(
            self.spark,
            partial(self._ingest, "callouts", "bronze_callouts", self.options.callout_files_per_trigger, self.retracted_files()),
            partial(self._ingest, "staff", "bronze_staff", self.options.staff_files_per_trigger))

    # Silver: callouts -----------------------------------------------------------

    def enriched_stream(self) -> DataFrame:
        typed = type_callouts(without_rescue(self._stream("bronze_callouts")), keep=LANDING_COLUMNS)
        fac, unit = self.read("lookup_facilities"), self.read("lookup_med_units")
        if self.options.lookups_from_files and "enriched_callouts" in self.rebuilding:
            return enrich_callouts(typed, fac, unit)  # all lookup rows count, whenever they landed
        if self.options.lookups_from_files:
            return enrich_callouts_as_landed(typed, fac, unit)
        if self.options.enrichment == "wide":
            return enrich_callouts_wide(typed, fac, unit)
        return enrich_callouts(typed, fac, unit)

    def run_enriched(self) -> None:
        if self.read("bronze_callouts") is None or self.read("lookup_facilities") is None:
            return
        run_available(self.enriched_stream(), self.paths("enriched_callouts"), ("Facility",))

    def run_unfilled(self) -> None:
        if self.read("enriched_callouts") is None:
            return
        run_available(co.unfilled(self._stream("enriched_callouts")), self.paths("unfilled_callouts"), ("Shift",))

    # Silver: staff --------------------------------------------------------------

    def _file_totals(self) -> DataFrame:
        """Sums and counts of hours per landed roster file and batch; only roster rows new since the last run are read."""
        paths = StreamPaths.under(self.state, f"{self.stored_name('bronze_staff')}_totals")

        def add(batch: DataFrame, batch_id: int) -> None:
            typed = type_staff(without_rescue(batch), keep=LANDING_COLUMNS)
            write_batch(typed.groupBy(*LANDING_COLUMNS).agg(
                F.sum("HrsThisYear").alias("sum_hrs"), F.count("HrsThisYear").alias("n_hrs"),
                F.sum("AvgWeeklyHrs").alias("sum_weekly"), F.count("AvgWeeklyHrs").alias("n_weekly")), paths.output, batch_id)

        run_to_end(self.spark, self._stream("bronze_staff").writeStream.foreachBatch(add).option(
            "checkpointLocation", paths.checkpoint))
        return self.spark.read.parquet(paths.output)

    def file_means(self) -> DataFrame:
        """Per landed roster file, the mean hours over its rows and those of all earlier files.

        Totals take in finished bronze first, so they do not depend on how a
        file's rows are spread over table files and micro-batches. Days are
        summed first: only one row a day meets in a single task.
        """
        files = self._file_totals().groupBy(*LANDING_COLUMNS).agg(*[F.sum(c).alias(c) for c in TOTALS]).withColumn(
            "_day", F.to_date("landed_at"))
        earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
        days = files.groupBy("_day").agg(*[F.sum(c).alias(c) for c in TOTALS]).select(
            "_day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in TOTALS])
        upto = Window.partitionBy("_day").orderBy("landed_at", "source_file").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        total = {c: F.col(f"{c}_before") + F.coalesce(F.sum(c).over(upto), F.lit(0)) for c in TOTALS}
        return files.join(days, "_day").select(
            "source_file",
            F.try_divide(total["sum_hrs"], total["n_hrs"]).cast("double").alias("_m1"),
            F.try_divide(total["sum_weekly"], total["n_weekly"]).cast("double").alias("_m2"))

    def _weighted(self, typed: DataFrame, means: DataFrame | None) -> DataFrame:
        if self.options.weights == "fixed":
            return st.weights_by_fixed(typed, self.options.yearly_hours)
        if means is None:
            return st.weights_by_mean(typed)
        return st.weigh(typed.join(means, "source_file"), F.col("_m1"), F.col("_m2")).drop("_m1", "_m2")

    def run_weighted(self) -> None:
        """Weigh new roster rows; a rebuild takes all rows as one batch, over the means of all."""
        if self.read("bronze_staff") is None:
            return
        rebuilt = "weighted_staff" in self.rebuilding
        by_file = self.options.weights == "arrival_mean" and not rebuilt
        means = self.file_means().persist() if by_file else None

        def weigh(batch: DataFrame, batch_id: int) -> None:
            typed = type_staff(without_rescue(batch), keep=LANDING_COLUMNS).persist()
            counts = typed.agg(F.count_if(st.minimum_hours_met()).alias("passed"), F.count(F.lit(1)).alias("rows"))
            write_batch(st.meets_minimum_hours(self._weighted(typed, means)), self.table_path("weighted_staff"), batch_id,
                        "Unit", "Shift")
            write_batch(counts.select(F.lit(MINIMUM_HOURS_RULE).alias("rule_name"), "passed",
                                      (F.col("rows") - F.col("passed")).alias("failed")),
                        self.table_path("rule_metrics"), batch_id)
            typed.unpersist()

        run_to_end(self.spark, self._stream("bronze_staff", bounded=not rebuilt).writeStream.foreachBatch(weigh).option(
            "checkpointLocation", self.paths("weighted_staff").checkpoint))
        if means is not None:
            means.unpersist()

    # Gold -----------------------------------------------------------------------

    def run_summary(self) -> None:
        if self.read("unfilled_callouts") is None:
            return
        unfilled = self._stream("unfilled_callouts")
        summary = co.unfilled_summary(unfilled) if self.options.dow == "weekday" else co.unfilled_summary_aligned(unfilled)
        run_available(summary, self.paths("unfilled_summary"))

    def run_heavy_light(self) -> None:
        if self.read("weighted_staff") is None:
            return
        heavy, light = st.heavy_workers(self._stream("weighted_staff")), st.light_workers(self._stream("weighted_staff"))
        side_by_side(self.spark,
                     partial(run_available, heavy.drop(BATCH_COLUMN), self.paths("heavy_workers")),
                     partial(run_available, light.drop(BATCH_COLUMN), self.paths("light_workers")))

    def run_availability(self) -> None:
        self._run_sums("staff_availability", "weighted_staff", st.availability)

    def run_absences(self) -> None:
        totals = co.absences_by_day if self.options.absences == "daily" else co.absences_by_instant
        self._run_sums("staff_absences", "enriched_callouts", totals)

    def _run_sums(self, name: str, source: str, totals: Callable[[DataFrame], DataFrame]) -> None:
        """Append the totals of each new batch of ``source`` to table ``name``."""
        if self.read(source) is None:
            return
        table = self._sums(name)

        def add(batch: DataFrame, batch_id: int) -> None:
            table.append(totals(batch), batch_id)

        run_to_end(self.spark, self._stream(source).writeStream.foreachBatch(add).option(
            "checkpointLocation", f"{self.paths(name).checkpoint}_sums"))
        table.compact(BATCHES_BEFORE_COMPACTION)

    # Runs -----------------------------------------------------------------------

    def run(self) -> DataFrame:
        """One incremental run, tier by tier; returns (table_name, row_count)."""
        self.run_steps()
        return self.row_counts()

    def run_steps(self) -> None:
        """All tiers, one after the other; within a tier, callouts and staff do not wait for each other."""
        def silver_callouts() -> None:
            self.run_enriched()
            self.run_unfilled()

        self.run_bronze()
        side_by_side(self.spark, silver_callouts, self.run_weighted)
        side_by_side(self.spark, self.run_summary, self.run_availability, self.run_absences, self.run_heavy_light)

    def full_refresh(self, *names: str, generation: str | None = None) -> "Pipeline":
        """Rebuild the tables ``names``, and every table made from them, from all of their input.

        The rebuilt tables get new locations and checkpoints, so nothing is
        counted twice; other tables take what has landed, as in any run. Only
        once all steps have succeeded does the state folder name the new
        tables, for the returned pipeline and for later ones: all of them
        change together or not at all. The old files stay.
        """
        if unknown := set(names) - set(TIERS):
            raise ValueError(f"no such tables: {', '.join(sorted(unknown))}")
        fresh = with_dependents(names)
        return self._rebuild(fresh, frozenset(fresh), generation)

    def _rebuild(self, fresh: set[str], rebuilding: frozenset[str], generation: str | None = None) -> "Pipeline":
        generation = generation or uuid.uuid4().hex[:12]
        generations = self.generations | {table: f"{table}_{generation}" for table in fresh}
        Pipeline(self.spark, self.landing, self.state, self.options, self.lookups, generations, rebuilding).run_steps()
        self._save_generations(generations)
        return Pipeline(self.spark, self.landing, self.state, self.options, self.lookups, generations)

    def retracted_files(self) -> DataFrame | None:
        """The callout files that were taken back (column source_file)."""
        return read_if_exists(self.spark, f"{self.state}/retracted")

    def retract_callout_files(self, files: DataFrame) -> "Pipeline":
        """Take landed callout files (column source_file) out of all tables, as if they had never landed.

        The files are first noted, so that no later run adds them. If the
        tables hold any of their rows, the callout tables are made anew from
        the other files, and change together. A retraction that stopped halfway
        is completed by repeating it. Names of files that have not landed are
        ignored. Use the returned pipeline from then on.
        """
        landed = list_files(self.spark, f"{self.landing}/callouts").select(relative_source(F.col("path"), self.landing).alias("source_file"))
        found = files.select("source_file").distinct().join(landed, "source_file", "left_semi")
        noted = self.retracted_files()
        new = found if noted is None else found.join(noted, "source_file", "left_anti")
        with many_files(self.spark):
            new.write.mode("append").parquet(f"{self.state}/retracted")
        bronze = self.read("bronze_callouts")
        if bronze is None or bronze.join(self.retracted_files(), "source_file", "left_semi").isEmpty():
            return self
        return self._rebuild(with_dependents(["bronze_callouts"]), frozenset())

    def _saved_generations(self) -> dict[str, str]:
        """Stored names of rebuilt tables: a row per table and refresh, of which the newest count."""
        saved = read_if_exists(self.spark, f"{self.state}/generations")
        if saved is None:
            return {}
        newest = saved.groupBy("table_name").agg(F.max_by("stored_name", "saved_at").alias("stored_name"))
        return {row.table_name: row.stored_name for row in newest.collect()}

    def _save_generations(self, generations: dict[str, str]) -> None:
        rows = [(table, stored, time.time_ns()) for table, stored in generations.items()]
        (self.spark.createDataFrame(rows, "table_name string, stored_name string, saved_at bigint")
         .coalesce(1).write.mode("append").parquet(f"{self.state}/generations"))

    def row_counts(self) -> DataFrame:
        rows = [(name, count) for name, (count, _) in self.figures({}).items()]
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint")

    def figures(self, totals: Mapping[str, str]) -> dict[str, tuple[int, int | None]]:
        """Each table's number of rows and, where ``totals`` names a column of it, the sum of that; all in one job."""
        tables = {name: table for name in TIERS if (table := self.read(name)) is not None}
        counts = [table.agg(F.lit(name).alias("name"), F.count(F.lit(1)).alias("rows"),
                            (F.sum(totals[name]) if name in totals else F.lit(None)).cast("bigint").alias("total"))
                  for name, table in tables.items()]
        found = {row.name: (row.rows, row.total) for row in reduce(DataFrame.unionByName, counts).collect()} if counts else {}
        return {name: found.get(name, (0, None)) for name in TIERS}

    def rule_counts(self) -> DataFrame:
        """Minimum_Hours_Met passed and failed counts summed over all batches."""
        metrics = self.read("rule_metrics")
        return metrics.groupBy("rule_name").agg(
            F.sum("passed").cast("bigint").alias("passed"), F.sum("failed").cast("bigint").alias("failed"))

    def register(self, namespace: str) -> None:
        """Expose the tables in a namespace, tagged with a comment and a quality tier."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
        for name, tier in TIERS.items():
            table = self.read(name)
            if table is None:
                continue
            # The catalog shows sums as of now: it reads a folder that holds each group once.
            path = self._sums(name).compact() if name in SUMMED else self.table_path(name)
            register_table(self.spark, f"{namespace}.{name}", path, table.schema,
                           PARTITIONS.get(name, ()), COMMENTS[name], {"quality": tier})


def refresh_report(before: Pipeline, after: Pipeline) -> DataFrame:
    """Rows of every table before and after a full refresh, and the total that its absences or availability add up to."""
    old, new = before.figures({}), after.figures({"staff_absences": "Total_Needed", "staff_availability": "count"})
    rows = [(name, before.stored_name(name) != after.stored_name(name), old[name][0], *new[name]) for name in TIERS]
    return before.spark.createDataFrame(
        rows, "table_name string, refreshed boolean, rows_before bigint, rows_after bigint, total_after bigint")


def retraction_report(before: Pipeline, after: Pipeline) -> DataFrame:
    """Rows of every table before and after a retraction, and the staff needed in all absences."""
    old, new = (pipe.figures({"staff_absences": "Total_Needed"}) for pipe in (before, after))
    rows = [(name, old[name][0], new[name][0], old[name][1], new[name][1]) for name in TIERS]
    return before.spark.createDataFrame(
        rows, "table_name string, rows_before bigint, rows_after bigint, total_before bigint, total_after bigint")

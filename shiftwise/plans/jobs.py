"""Jobs that write tables or files under the shared work folder.

Each takes (spark, root), where ``root`` holds the bronze tables, and returns
what it wrote, read back. Job tables live in namespaces of the session
catalog located under :func:`shiftwise.session.work_dir`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.operators import callouts as co
from shiftwise.operators import fill_model, offer_model
from shiftwise.operators import generate as gen
from shiftwise.operators.coverage import open_slots
from shiftwise.operators.enrich import enrich_callouts, enrich_callouts_wide
from shiftwise.operators.history import acceptance_by_workload, add_drops, coverage_as_of_day, periods, roster_versions
from shiftwise.operators.need_forecast import need_forecast
from shiftwise.operators.roster import TRACKED_COLUMNS, latest_per_person
from shiftwise.plans import publish as pub
from shiftwise.plans.batch_refresh import batch_refresh
from shiftwise.plans.sinks import (
    balanced,
    ensure_namespace,
    land_csv,
    read_landed_csv,
    register_table,
    table_path,
    write_ctas,
    write_merge_schema,
    write_replace_schema,
)
from shiftwise.schemas import CALLOUT_COLUMNS
from shiftwise.session import new_folder, work_dir
from shiftwise.sources import tables as tb
from shiftwise.streaming.requests import update_open_requests

JOB_NAMESPACE = "staffing_jobs"


def _inputs(spark: SparkSession, root: str):
    return tb.callouts(spark, root), tb.facilities(spark, root), tb.med_units(spark, root)


def enriched_layout_migration(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the nine-column enriched table in the wide layout, keeping old columns.

    The table is first written, partitioned by Facility, in the nine-column
    layout; then overwritten with the wide layout and a merged schema. The
    overwrite is run twice to show it is repeatable. Callouts are dealt out by
    Facility before the lookups' texts make their rows wide.
    """
    ensure_namespace(spark, JOB_NAMESPACE)
    table = f"{JOB_NAMESPACE}.enriched_merged"
    callouts, *lookups = _inputs(spark, root)
    write_replace_schema(enrich_callouts(balanced(callouts.select(*CALLOUT_COLUMNS), ["Facility"]), *lookups), table, ["Facility"], dealt_out=True)
    for _ in range(2):
        write_merge_schema(enrich_callouts_wide(balanced(callouts, ["Facility"]), *lookups), table, ["Facility"], dealt_out=True)
    return spark.table(table)


def enriched_layout_replacement(spark: SparkSession, root: str) -> DataFrame:
    """Replace a wide enriched table by the nine-column layout, rows and schema."""
    ensure_namespace(spark, JOB_NAMESPACE)
    table = f"{JOB_NAMESPACE}.enriched_replaced"
    write_replace_schema(enrich_callouts_wide(*_inputs(spark, root)), table)
    for _ in range(2):
        write_replace_schema(enrich_callouts(*_inputs(spark, root)), table)
    return spark.table(table)


def rebuild_unfilled_summary(spark: SparkSession, root: str) -> DataFrame:
    """Drop and rebuild g_unfilled_summary, partitioned by Facility; run twice."""
    ensure_namespace(spark, JOB_NAMESPACE)
    table = f"{JOB_NAMESPACE}.g_unfilled_summary"
    for _ in range(2):
        write_ctas(co.unfilled_summary(co.unfilled(enrich_callouts(*_inputs(spark, root)))), table, ["Facility"])
    return spark.table(table)


def land_callouts(spark: SparkSession, root: str) -> DataFrame:
    """Land every callout as CSV in a landing folder and read the new files back."""
    landing = new_folder(spark, "landing-callouts")
    path = land_csv(tb.callouts(spark, root).select(*CALLOUT_COLUMNS), landing)
    return read_landed_csv(spark, path)


def split_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write clean and quarantined callouts in one pass; return the quarantine.

    Rows are checked once and written once, into a folder for each status. The
    tables ``callouts_clean`` and ``callouts_quarantine`` lie over these
    folders, so together they hold every input row exactly once.
    """
    ensure_namespace(spark, JOB_NAMESPACE)
    checked = co.check_callouts(*_inputs(spark, root)).withColumn(
        "status", F.when(F.size("failed_rules") > 0, F.lit("quarantine")).otherwise(F.lit("clean")))
    table = f"{JOB_NAMESPACE}.callouts_checked"
    write_replace_schema(checked, table, ["status"])
    for status, columns in (("clean", checked.drop("status", "failed_rules")), ("quarantine", checked.drop("status"))):
        register_table(spark, f"{JOB_NAMESPACE}.callouts_{status}", f"{table_path(spark, table)}/status={status}", columns.schema)
    return spark.table(f"{JOB_NAMESPACE}.callouts_quarantine")


def refresh_and_publish(spark: SparkSession, root: str) -> DataFrame:
    """Batch refresh, then export the external and internal shares; return both manifests."""
    batch_refresh(spark, root, "staffing", "sql")
    export_root = f"{work_dir(spark)}/exports"
    ext = pub.publish(spark, "staffing", pub.EXTERNAL, export_root)
    internal = pub.publish(spark, "staffing", pub.INTERNAL, export_root)
    return ext.unionByName(internal)


def read_published_summary(spark: SparkSession, root: str) -> DataFrame:
    """As a consumer of the external share, load external.gold.unfilled_summary."""
    refresh_and_publish(spark, root)
    return pub.load_table(spark, f"{work_dir(spark)}/exports", "external.gold.unfilled_summary")


# Training cutoff: callouts landed before it teach the model, later ones are scored.
FILL_MODEL_CUTOFF = "2025-07-01"


def fill_likelihood(spark: SparkSession, root: str, cutoff: str = FILL_MODEL_CUTOFF) -> DataFrame:
    """Train on callouts landed before ``cutoff``, save the model, score the rest."""
    callouts = tb.callouts(spark, root)
    at = F.lit(cutoff).cast("timestamp_ntz")
    model = fill_model.train(callouts.where(F.col("landed_at") < at))
    path = new_folder(spark, "fill-model")
    fill_model.save(model, path)
    later = callouts.where((F.col("landed_at") >= at) & F.col("Filled").isNotNull())
    return fill_model.score(fill_model.load(path), later)


def land_live_callouts(spark: SparkSession, facilities: DataFrame, units: DataFrame, as_of, landing_dir: str,
                       n: int = 50, seed: int = 42, zone: str = "US/Mountain") -> str:
    """Generate live callouts and land them as new CSV files, once for each ``as_of``; return their pattern."""
    rows = gen.live_callouts(spark, facilities, units, as_of, n=n, seed=seed, zone=zone)
    # Landed callout files start with an index column; ingestion matches columns by place.
    return land_csv(rows.select(F.col("row_id").alias("_c0"), *CALLOUT_COLUMNS).coalesce(1), landing_dir, "live",
                    f"{as_of:%Y-%m-%d_%H_%M_%S}")


# Offers made before this day teach the model, later ones are scored.
OFFER_MODEL_CUTOFF = "2025-07-01"


def offer_acceptance(spark: SparkSession, root: str, cutoff: str = OFFER_MODEL_CUTOFF) -> DataFrame:
    """Train on offers made before ``cutoff``, save the model, and score the later ones."""
    offers, requests = tb.read_table(spark, root, "callout_offers"), tb.read_table(spark, root, "callout_requests")
    roster, workplaces = latest_per_person(tb.staff_roster(spark, root)), tb.read_table(spark, root, "staff_facilities")
    at = F.lit(cutoff).cast("timestamp_ntz")
    history = offers.where(F.col("offered_at") < at)
    path = new_folder(spark, "offer-model")
    fill_model.save(offer_model.train(history, requests, roster, workplaces), path)
    return offer_model.score(fill_model.load(path), offers.where(F.col("offered_at") >= at), history, requests, roster, workplaces)


def next_quarter_need(spark: SparkSession, root: str) -> DataFrame:
    """Staff each unit is expected to need on each day of the last quarter of 2025, from the requests before it."""
    return need_forecast(tb.read_table(spark, root, "callout_requests"), dt.date(2024, 1, 1), dt.date(2025, 10, 1), dt.date(2026, 1, 1))


def open_requests(spark: SparkSession, root: str) -> DataFrame:
    """The stored requests that are still open, from a stream of requests and answers."""
    table = update_open_requests(spark, f"{root}/callout_requests.parquet", f"{root}/callout_offers.parquet", new_folder(spark, "open-requests"))
    return table.read().select("request_id", "Date", "Shift", "Unit", "Reason", "Facility", "Number_Needed", "accepted", "still_needed")


def _roster_periods(spark: SparkSession, root: str) -> DataFrame:
    versions = roster_versions(spark, new_folder(spark, "roster-versions"))
    add_drops(versions, tb.staff_roster(spark, root), 0)
    return periods(versions.read())


def staff_roster_history(spark: SparkSession, root: str) -> DataFrame:
    """Every person's roster details with the periods in which they held."""
    return _roster_periods(spark, root).select("SSN", *TRACKED_COLUMNS, "valid_from", "valid_to")


def slot_coverage_as_of_day(spark: SparkSession, root: str) -> DataFrame:
    """Open shifts against the people who were on the roster and available on that day."""
    slots = open_slots(co.unfilled(enrich_callouts(*_inputs(spark, root))))
    return coverage_as_of_day(slots, _roster_periods(spark, root))


def workload_acceptance(spark: SparkSession, root: str) -> DataFrame:
    """Whether people who already work more accept more callouts."""
    return acceptance_by_workload(tb.read_table(spark, root, "callout_offers"), _roster_periods(spark, root))

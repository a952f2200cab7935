"""Batch refresh: rebuild the silver and gold staffing tables from bronze.

Silver tables are written once and read back by the gold steps, so the
enrichment joins and the weight subqueries run once per refresh. Two option
sets ("flavours") are offered:

* ``sql``: mean weights, nine-column enrichment, weekday DOW, daily absences,
  heavy and light on both weights; every table is dropped and rebuilt.
* ``python``: rounded-mean weights, wide enrichment, month-block DOW,
  timestamp absences, heavy and light on yearly weight only; the three silver
  tables keep columns of earlier versions (schema merge).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.operators import callouts as co
from shiftwise.operators import staff as st
from shiftwise.operators.enrich import enrich_callouts, enrich_callouts_wide
from shiftwise.plans.sinks import ensure_namespace, write_ctas, write_merge_schema, write_replace_schema
from shiftwise.sources import tables as tb

TABLES = (
    "weighted_staff", "enriched_callouts", "unfilled_callouts", "unfilled_summary",
    "staff_availability", "staff_absences", "heavy_workers", "light_workers",
)

# Default partition columns per option set; callers may pass their own (for
# example a date column, which prunes far better than a handful of codes).
SQL_PARTITIONS = {"weighted_staff": ("Unit", "Shift"), "enriched_callouts": ("Facility",),
                  "unfilled_callouts": ("Shift",)}
PYTHON_PARTITIONS = {"weighted_staff": ("Unit", "Shift"), "enriched_callouts": ("Facility",),
                     "unfilled_callouts": ("Facility",), "unfilled_summary": ("Facility",)}


def _row_counts(spark: SparkSession, namespace: str) -> DataFrame:
    counts = [(name, spark.table(f"`{namespace}`.{name}").count()) for name in TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def refresh_sql_flavour(spark: SparkSession, callouts: DataFrame, staff: DataFrame,
                        facilities: DataFrame, units: DataFrame, namespace: str,
                        partitions: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Drop and rebuild the eight tables; return (table_name, row_count)."""
    ensure_namespace(spark, namespace)
    t = {name: f"`{namespace}`.{name}" for name in TABLES}
    p = SQL_PARTITIONS if partitions is None else partitions
    write_ctas(st.weights_by_mean(staff), t["weighted_staff"], p.get("weighted_staff", ()))
    write_ctas(enrich_callouts(callouts, facilities, units), t["enriched_callouts"], p.get("enriched_callouts", ()))
    enriched = spark.table(t["enriched_callouts"])
    write_ctas(co.unfilled(enriched), t["unfilled_callouts"], p.get("unfilled_callouts", ()))
    write_ctas(co.unfilled_summary(spark.table(t["unfilled_callouts"])), t["unfilled_summary"],
               p.get("unfilled_summary", ()))
    weighted = spark.table(t["weighted_staff"])
    write_ctas(st.availability(weighted), t["staff_availability"], p.get("staff_availability", ()))
    write_ctas(co.absences_by_day(enriched), t["staff_absences"], p.get("staff_absences", ()))
    write_ctas(st.heavy_workers(weighted), t["heavy_workers"], p.get("heavy_workers", ()))
    write_ctas(st.light_workers(weighted), t["light_workers"], p.get("light_workers", ()))
    return _row_counts(spark, namespace)


def refresh_python_flavour(spark: SparkSession, callouts: DataFrame, staff: DataFrame,
                           facilities: DataFrame, units: DataFrame, namespace: str,
                           partitions: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Rebuild the eight tables with the ``python`` option set; return row counts."""
    ensure_namespace(spark, namespace)
    t = {name: f"`{namespace}`.{name}" for name in TABLES}
    p = PYTHON_PARTITIONS if partitions is None else partitions
    write_merge_schema(st.weights_by_rounded_mean(staff), t["weighted_staff"], p.get("weighted_staff", ()))
    write_merge_schema(enrich_callouts_wide(callouts, facilities, units), t["enriched_callouts"],
                       p.get("enriched_callouts", ()))
    enriched = spark.table(t["enriched_callouts"])
    write_merge_schema(enriched.where(F.col("Filled") == F.lit(False)), t["unfilled_callouts"],
                       p.get("unfilled_callouts", ()))
    write_replace_schema(co.unfilled_summary_aligned(spark.table(t["unfilled_callouts"])),
                         t["unfilled_summary"], p.get("unfilled_summary", ()))
    weighted = spark.table(t["weighted_staff"])
    write_replace_schema(st.availability(weighted), t["staff_availability"], p.get("staff_availability", ()))
    write_replace_schema(co.absences_by_instant(enriched), t["staff_absences"], p.get("staff_absences", ()))
    write_replace_schema(st.heavy_workers_yearly(weighted), t["heavy_workers"], p.get("heavy_workers", ()))
    write_replace_schema(st.light_workers_yearly(weighted), t["light_workers"], p.get("light_workers", ()))
    return _row_counts(spark, namespace)


def batch_refresh(spark: SparkSession, root: str, namespace: str = "staffing",
                  flavour: str = "sql", partitions: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Refresh the namespace from the bronze tables under ``root``."""
    run = {"sql": refresh_sql_flavour, "python": refresh_python_flavour}[flavour]
    return run(spark, tb.callouts(spark, root), tb.staff_roster(spark, root),
               tb.facilities(spark, root), tb.med_units(spark, root), namespace, partitions)


def batch_refresh_sql(spark: SparkSession, root: str) -> DataFrame:
    """Batch refresh with the ``sql`` option set into namespace ``staffing``."""
    return batch_refresh(spark, root, "staffing", "sql")


def batch_refresh_python(spark: SparkSession, root: str) -> DataFrame:
    """Batch refresh with the ``python`` option set into namespace ``staffing_py``."""
    return batch_refresh(spark, root, "staffing_py", "python")

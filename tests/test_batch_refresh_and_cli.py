"""Batch refresh in both option sets, reruns, partitioning, and the command line."""

from __future__ import annotations

import pytest

from shiftwise.__main__ import main
from shiftwise.plans.batch_refresh import TABLES, batch_refresh


def _snapshot(spark, namespace):
    return {t: sorted(map(repr, spark.table(f"{namespace}.{t}").collect())) for t in TABLES}


@pytest.mark.parametrize("flavour", ["sql", "python"])
def test_rerun_leaves_tables_unchanged(spark, small, flavour):
    namespace = f"refresh_{flavour}"
    first = {r.table_name: r.row_count for r in batch_refresh(spark, small, namespace, flavour).collect()}
    before = _snapshot(spark, namespace)
    second = {r.table_name: r.row_count for r in batch_refresh(spark, small, namespace, flavour).collect()}
    assert first == second and set(first) == set(TABLES)
    assert _snapshot(spark, namespace) == before


def test_partition_columns_follow_the_option_set(spark, small):
    batch_refresh(spark, small, "refresh_parts", "sql")
    parts = {t: [c.name for c in spark.catalog.listColumns(f"refresh_parts.{t}") if c.isPartition] for t in TABLES}
    assert parts["weighted_staff"] == ["Unit", "Shift"]
    assert parts["enriched_callouts"] == ["Facility"]
    assert parts["unfilled_callouts"] == ["Shift"]


def test_python_option_set_keeps_old_silver_columns(spark, small):
    batch_refresh(spark, small, "refresh_mix", "sql")
    batch_refresh(spark, small, "refresh_mix", "python")
    enriched = spark.table("refresh_mix.enriched_callouts")
    assert {"Facility_Name", "unit_description", "fShort", "mDescription"} <= set(enriched.columns)
    assert enriched.where("Facility_Name IS NOT NULL").count() == 0
    summary = spark.table("refresh_mix.unfilled_summary")
    assert summary.where("DOW < 1 OR DOW > 7").count() == 0


def test_command_line_report(spark, small, tmp_dir):
    out = f"{tmp_dir}/absences"
    assert main(["report", "staff_absences_daily", "--tables", small, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["Date", "Shift", "Unit", "Facility", "Total_Needed"]


def test_partition_columns_are_a_parameter_and_tables_can_be_dropped(spark, small):
    from shiftwise.plans.sinks import drop_tables

    batch_refresh(spark, small, "refresh_custom", "sql", partitions={"staff_absences": ("Date",)})
    cols = [c.name for c in spark.catalog.listColumns("refresh_custom.staff_absences") if c.isPartition]
    assert cols == ["Date"]
    assert not [c for c in spark.catalog.listColumns("refresh_custom.weighted_staff") if c.isPartition]
    assert set(drop_tables(spark, "refresh_custom", TABLES)) == set(TABLES)
    assert not spark.catalog.tableExists("refresh_custom.heavy_workers")


def test_command_line_refresh_then_publish(spark, small, tmp_dir):
    import os

    assert main(["batch-refresh", "--tables", small, "--namespace", "cli_refresh"]) == 0
    assert spark.table("cli_refresh.unfilled_summary").count() > 0
    root = f"{tmp_dir}/exports"
    assert main(["publish", "--namespace", "cli_refresh", "--root", root]) == 0
    assert sorted(os.listdir(root)) == ["external", "internal"]

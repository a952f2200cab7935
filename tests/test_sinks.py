"""Table writes and exports: schema merge, replace, drop-and-rebuild, CSV landing, shares."""

from __future__ import annotations

import datetime as dt

import pytest

from shiftwise.plans import jobs
from shiftwise.plans.sinks import (
    drop_tables,
    ensure_namespace,
    land_csv,
    read_landed_csv,
    write_ctas,
    write_merge_schema,
    write_replace_schema,
)


def test_merge_keeps_old_columns_and_replace_drops_them(spark):
    ensure_namespace(spark, "sink_test")
    first = spark.createDataFrame([(1, "x")], "a int, b string")
    second = spark.createDataFrame([(2, "y")], "a int, c string")
    write_replace_schema(first, "sink_test.merged")
    write_merge_schema(second, "sink_test.merged")
    merged = spark.table("sink_test.merged")
    assert sorted(merged.columns) == ["a", "b", "c"]
    assert [(r.a, r.b, r.c) for r in merged.collect()] == [(2, None, "y")]
    write_replace_schema(first, "sink_test.replaced")
    write_replace_schema(second, "sink_test.replaced")
    assert sorted(spark.table("sink_test.replaced").columns) == ["a", "c"]


def test_a_dropped_table_does_not_bring_its_columns_back(spark):
    ensure_namespace(spark, "sink_test")
    first = spark.createDataFrame([(1, "x")], "a int, b string")
    second = spark.createDataFrame([(2, "y")], "a int, c string")
    for forgotten in (False, True):
        write_replace_schema(first, "sink_test.restarted")
        if forgotten:  # as by a new session whose catalog starts empty
            spark.sql("DROP TABLE sink_test.restarted")
        assert drop_tables(spark, "sink_test", ["restarted", "never_written"]) == ["restarted"]
        assert drop_tables(spark, "sink_test", ["restarted"]) == []
        write_merge_schema(second, "sink_test.restarted")
        assert spark.table("sink_test.restarted").columns == ["a", "c"]
        # The table lives again: from now on its columns count.
        spark.sql("DROP TABLE sink_test.restarted")
        write_merge_schema(first, "sink_test.restarted")
        assert sorted(spark.table("sink_test.restarted").columns) == ["a", "b", "c"]


def test_ctas_rebuilds_partitioned_table_without_stacking(spark):
    ensure_namespace(spark, "sink_test")
    df = spark.createDataFrame([(1, "VG"), (2, "SP"), (3, None)], "n int, Facility string")
    for _ in range(2):
        write_ctas(df, "sink_test.rebuilt", ["Facility"])
    got = sorted((r.n, r.Facility) for r in spark.table("sink_test.rebuilt").collect())
    assert got == [(1, "VG"), (2, "SP"), (3, None)]


def test_land_csv_round_trip_keeps_text_exactly(spark, tmp_dir):
    # Made-up callouts with commas, quotes, padded codes and NULLs.
    rows = [(dt.datetime(2024, 3, 1), "Day", " ICU", 2, 'Sick, "urgent"', "SP ", True),
            (dt.datetime(2024, 3, 1, 8, 5, 9), None, "PEDS", None, "PTO", "VG", False)]
    df = spark.createDataFrame(rows, "Date timestamp_ntz, Shift string, Unit string, Number_Needed int, "
                                     "Reason string, Facility string, Filled boolean")
    landing = f"{tmp_dir}/landing"
    first = land_csv(df, landing)
    second = land_csv(df, landing)
    assert first != second
    back = sorted(tuple(r) for r in read_landed_csv(spark, first).collect())
    assert back == sorted([
        ("2024-03-01 00:00:00", "Day", " ICU", "2", 'Sick, "urgent"', "SP ", "true"),
        ("2024-03-01 08:05:09", None, "PEDS", None, "PTO", "VG", "false"),
    ])
    assert read_landed_csv(spark, landing + "/*").count() == 4


def test_callouts_are_dealt_out_before_lookups_widen_them(spark, small, monkeypatch):
    plans, write = [], jobs.write_merge_schema
    monkeypatch.setattr(jobs, "write_merge_schema", lambda df, *args, **named: (
        plans.append(df._jdf.queryExecution().optimizedPlan().toString()), write(df, *args, **named)))
    rows = jobs.enriched_layout_migration(spark, small)
    assert rows.where("Facility is null or fShort <> Facility").isEmpty()
    assert [plan.index("Join") < plan.index("RebalancePartitions") for plan in plans] == [True, True]

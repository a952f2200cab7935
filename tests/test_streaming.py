"""Streaming tables: land, run, land, run; reruns, restarts, late rows and full refresh."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from glob import glob

import pytest
from pyspark.sql import functions as F

from shiftwise.streaming import pipeline as pl
from shiftwise.streaming.roster import current_staff, upsert_stream

from .landing import CALLOUT_HEADER, STAFF_HEADER, land, staff_line

T0 = dt.datetime(2024, 5, 1, 9, 0, 0)


def _weights(pipe, name="weighted_staff"):
    return sorted((r.HrsThisYear, round(r.HrsThisYearWeight, 6)) for r in pipe.read(name).collect())


@pytest.fixture()
def roots(tmp_dir):
    return f"{tmp_dir}/landing", f"{tmp_dir}/state"


def _lookups(spark):
    # Made-up lookups for the callout streams.
    fac = spark.createDataFrame([("VG", "Valley General", "Site")], "Short string, Long string, Description string")
    units = spark.createDataFrame([("ICU", "Critical care"), ("PEDS", "Children")], "Short string, Description string")
    pos = spark.createDataFrame([("RN", "Registered Nurse", "Licensed")], "Short string, Long string, Description string")
    return {"facilities": fac, "med_units": units, "nurse_positions": pos}


def test_arrival_means_then_full_refresh(spark, roots):
    landing, state = roots
    pipe = pl.Pipeline(spark, landing, state, pl.ARRIVAL_MEAN)
    land(landing, "staff/r1.csv", [STAFF_HEADER, staff_line(0, "901-00-0001", 300), staff_line(1, "901-00-0002", 500)], T0)
    pipe.run_bronze()
    pipe.run_weighted()
    assert _weights(pipe) == [(300, 0.75), (500, 1.25)]
    land(landing, "staff/r2.csv", [STAFF_HEADER, staff_line(0, "901-00-0003", 700)], T0 + dt.timedelta(days=1))
    pipe.run_bronze()
    pipe.run_weighted()
    assert _weights(pipe) == [(300, 0.75), (500, 1.25), (700, 1.4)]
    refreshed = pipe.full_refresh("weighted_staff")
    assert _weights(refreshed) == [(300, 0.6), (500, 1.0), (700, 1.4)]
    assert _weights(pipe) == [(300, 0.75), (500, 1.25), (700, 1.4)]


def test_arrival_means_do_not_depend_on_batch_size(spark, tmp_dir):
    results = []
    for files_per_batch in (1, None):
        landing, state = f"{tmp_dir}/l{files_per_batch}", f"{tmp_dir}/s{files_per_batch}"
        land(landing, "staff/r1.csv", [STAFF_HEADER, staff_line(0, "1", 300), staff_line(1, "2", 500)], T0)
        land(landing, "staff/r2.csv", [STAFF_HEADER, staff_line(0, "3", 700)], T0 + dt.timedelta(days=1))
        pipe = pl.Pipeline(spark, landing, state, replace(pl.ARRIVAL_MEAN, staff_files_per_trigger=files_per_batch))
        pipe.run_bronze()
        pipe.run_weighted()
        results.append(_weights(pipe))
    assert results[0] == results[1] == [(300, 0.75), (500, 1.25), (700, 1.4)]


def test_fixed_weights_rule_metrics_and_reruns(spark, roots):
    landing, state = roots
    land(landing, "staff/r1.csv", [STAFF_HEADER, staff_line(0, "1", 259), staff_line(1, "2", 400, 45),
                                   staff_line(2, "3", None), staff_line(3, "4", 300, 35)], T0)
    pipe = pl.Pipeline(spark, landing, state, pl.FIXED)
    for _ in range(2):
        pipe.run_bronze()
        pipe.run_weighted()
        pipe.run_heavy_light()
        pipe.run_availability()
    assert _weights(pipe) == [(300, 0.75), (400, 1.0)]
    metrics = pipe.rule_counts().first()
    assert (metrics.passed, metrics.failed) == (2, 2)
    assert pipe.read("heavy_workers").count() == 0
    assert [r.HrsThisYear for r in pipe.read("light_workers").collect()] == [300]
    # A restart is a new pipeline object over the same state: nothing is repeated.
    again = pl.Pipeline(spark, landing, state, pl.FIXED)
    again.run_bronze()
    again.run_weighted()
    assert again.read("bronze_staff").count() == 4
    assert again.rule_counts().first().passed == 2
    land(landing, "staff/r2.csv", [STAFF_HEADER, staff_line(0, "5", 500, 50)], T0 + dt.timedelta(days=2))
    again.run_bronze()
    again.run_weighted()
    again.run_availability()
    assert again.read("staff_availability").agg(F.sum("count")).first()[0] == 3


def test_availability_adds_up_without_streaming_state(spark, roots):
    landing, state = roots
    pipe = pl.Pipeline(spark, landing, state, pl.FIXED)
    for day in range(2):
        land(landing, f"staff/r{day}.csv", [STAFF_HEADER, staff_line(0, "1", 300), staff_line(1, "2", 300, unit=f"U{day}")],
             T0 + dt.timedelta(days=day))
        for step in (pipe.run_bronze, pipe.run_weighted, pipe.run_availability):
            step()
    counts = {row.Unit: row["count"] for row in pipe.read("staff_availability").collect()}
    assert counts == {"ICU": 2, "U0": 1, "U1": 1}
    assert not glob(f"{state}/checkpoints/staff_availability*/state")


def test_callout_chain_late_rows_and_absences(spark, roots):
    landing, state = roots
    pipe = pl.Pipeline(spark, landing, state, replace(pl.FIXED, enrichment="nine", dow="weekday"), _lookups(spark))
    # Made-up callouts; the second file brings a late row for an old time.
    land(landing, "callouts/c1.csv", [CALLOUT_HEADER, "0,2024-01-07 08:00:00,Day,ICU,2,Sick,VG,False",
                                      "1,2024-01-07 08:00:00,Day,ICU,3,PTO,VG,True",
                                      "2,2024-01-07 08:00:00,Day,ZZZ,3,PTO,VG,True"], T0)
    for _ in range(2):
        pipe.run()
    totals = {(r.Date, r.Unit): r.Total_Needed for r in pipe.read("staff_absences").collect()}
    assert totals == {(dt.datetime(2024, 1, 7, 8), "ICU"): 5}
    land(landing, "callouts/c2.csv", [CALLOUT_HEADER, "0,2024-01-07 08:00:00,Day,ICU,4,Sick,VG,false",
                                      "1,2024-02-01,Night,PEDS,1,Sick,VG,False"], T0 + dt.timedelta(days=40))
    counts = {r.table_name: r.row_count for r in pipe.run().collect()}
    totals = {(r.Date, r.Unit): r.Total_Needed for r in pipe.read("staff_absences").collect()}
    assert totals == {(dt.datetime(2024, 1, 7, 8), "ICU"): 9, (dt.datetime(2024, 2, 1), "PEDS"): 1}
    assert not glob(f"{state}/checkpoints/staff_absences*/state")  # no totals are kept beside the table
    assert counts["enriched_callouts"] == 4 and counts["unfilled_callouts"] == 3
    dows = sorted(r.DOW for r in pipe.read("unfilled_summary").collect())
    assert dows == [1, 1, 5]
    unchanged = {r.table_name: r.row_count for r in pipe.run().collect()}
    assert unchanged == counts


def test_lookups_landed_as_files_join_only_earlier_rows(spark, roots):
    landing, state = roots
    land(landing, "lookups/facilities/f.csv", ["Short,Long,Description", "VG,Valley,Site"], T0, crlf=True)
    land(landing, "lookups/med_units/m1.csv", ["Short,Description", "ICU,Care"], T0, crlf=True)
    land(landing, "lookups/nurse_positions/p.csv", ["Short,Long,Description", "RN,Nurse,Licensed"], T0, crlf=True)
    land(landing, "callouts/c1.csv", [CALLOUT_HEADER, "0,2024-05-01,Day,ICU,1,Sick,VG,True",
                                      "1,2024-05-01,Day,TELE,1,Sick,VG,True"], T0 + dt.timedelta(hours=1))
    pipe = pl.Pipeline(spark, landing, state, pl.ARRIVAL_MEAN)
    pipe.run()
    land(landing, "lookups/med_units/m2.csv", ["Short,Description", "TELE,Monitoring", "ICU,Care"],
         T0 + dt.timedelta(hours=2), crlf=True)
    land(landing, "callouts/c2.csv", [CALLOUT_HEADER, "0,2024-05-02,Day,TELE,2,Sick,VG,True",
                                      "1,2024-05-02,Day,ICU,2,Sick,VG,True"], T0 + dt.timedelta(hours=3))
    pipe.run()
    got = sorted((r.Date.day, r.Unit) for r in pipe.read("enriched_callouts").collect())
    # The TELE callout of the first file stays dropped; ICU doubles after ICU landed again.
    assert got == [(1, "ICU"), (2, "ICU"), (2, "ICU"), (2, "TELE")]


def test_roster_upsert_stream(spark, roots):
    landing, state = roots
    pipe = pl.Pipeline(spark, landing, state, pl.FIXED)
    land(landing, "staff/r1.csv", [STAFF_HEADER, staff_line(0, "1", 300), staff_line(1, "2", 400),
                                   staff_line(2, "1", 310)], T0)
    pipe.run_bronze()
    path = upsert_stream(spark, pipe.table_path("bronze_staff"), state)
    land(landing, "staff/r2.csv", [STAFF_HEADER, staff_line(0, "2", 420), staff_line(1, "", 999)],
         T0 + dt.timedelta(days=1))
    pipe.run_bronze()
    upsert_stream(spark, pipe.table_path("bronze_staff"), state)
    upsert_stream(spark, pipe.table_path("bronze_staff"), state)
    got = sorted((r.SSN, r.HrsThisYear, r.source_file) for r in current_staff(spark, path).collect())
    assert got == [("1", 310, "staff/r1.csv"), ("2", 420, "staff/r2.csv")]


def test_registered_tables_read_back_with_comment_and_tier(spark, roots):
    landing, state = roots
    pipe = pl.Pipeline(spark, landing, state, pl.FIXED, _lookups(spark))
    land(landing, "callouts/c1.csv", [CALLOUT_HEADER, "0,2024-01-07 08:00:00,Day,ICU,2,Sick,VG,False"], T0)
    land(landing, "staff/r1.csv", [STAFF_HEADER, staff_line(0, "1", 300), staff_line(1, "2", 500, 45)], T0)
    counts = {r.table_name: r.row_count for r in pipe.run().collect()}
    pipe.register("live_test")
    for name, tier in pl.TIERS.items():
        if counts[name] == 0:
            continue
        assert spark.table(f"live_test.{name}").count() == counts[name], name
        props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES live_test.{name}").collect()}
        assert props.get("quality") == tier
        comment = spark.catalog.getTable(f"live_test.{name}").description
        assert comment == pl.COMMENTS[name]


def test_table_streams_in_small_batches_give_the_same_tables(spark, tmp_dir):
    results = []
    for bound in (1, None):
        landing, state = f"{tmp_dir}/l{bound}", f"{tmp_dir}/s{bound}"
        for i in range(3):
            land(landing, f"staff/r{i}.csv", [STAFF_HEADER, staff_line(0, f"{i}a", 300 + 100 * i),
                                              staff_line(1, f"{i}b", 250 + 50 * i)], T0 + dt.timedelta(days=i))
        opts = replace(pl.ARRIVAL_MEAN, table_files_per_trigger=bound)
        pipe = pl.Pipeline(spark, landing, state, opts)
        pipe.run_bronze()
        pipe.run_weighted()
        pipe.run_availability()
        results.append((_weights(pipe), pipe.rule_counts().first().passed,
                        pipe.read("staff_availability").agg(F.sum("count")).first()[0]))
    assert results[0] == results[1]


def test_any_table_can_be_rebuilt_into_a_new_generation(spark, roots):
    landing, state = roots
    pipe = pl.Pipeline(spark, landing, state, pl.FIXED, _lookups(spark))
    land(landing, "callouts/c1.csv", [CALLOUT_HEADER, "0,2024-01-07 08:00:00,Day,ICU,2,Sick,VG,False"], T0)
    pipe.run()
    land(landing, "callouts/c2.csv", [CALLOUT_HEADER, "0,2024-01-07 08:00:00,Day,ICU,3,Sick,VG,True",
                                      "1,2024-01-08,Night,PEDS,1,PTO,VG,False"], T0 + dt.timedelta(days=3))
    pipe.run()
    for name in ("staff_absences", "enriched_callouts", "unfilled_summary"):
        rebuilt = pipe.full_refresh(name)
        assert rebuilt.table_path(name) != pipe.table_path(name)
        old = sorted(map(repr, pipe.read(name).collect()))
        new = sorted(map(repr, rebuilt.read(name).collect()))
        assert old == new, name


def test_refreshed_tables_and_those_made_from_them_count_nothing_twice(spark, roots):
    landing, state = roots
    land(landing, "callouts/c1.csv", [CALLOUT_HEADER, "0,2024-01-07 08:00:00,Day,ICU,2,Sick,VG,False"], T0)
    land(landing, "staff/r1.csv", [STAFF_HEADER, staff_line(0, "1", 300, 35), staff_line(1, "2", 500, 45)], T0)
    before = sorted(pl.Pipeline(spark, landing, state, pl.FIXED, _lookups(spark)).run().collect())
    for name in ("enriched_callouts", "weighted_staff"):
        pl.Pipeline(spark, landing, state, pl.FIXED, _lookups(spark)).full_refresh(name)
        restarted = pl.Pipeline(spark, landing, state, pl.FIXED, _lookups(spark))
        assert name in restarted.generations
        assert sorted(restarted.run().collect()) == before, name
        assert restarted.read("staff_absences").agg(F.sum("Total_Needed")).first()[0] == 2
        assert restarted.read("staff_availability").agg(F.sum("count")).first()[0] == 2


def test_a_landed_file_in_several_table_files_has_one_mean(spark, roots):
    landing, state = roots
    land(landing, "staff/r1.csv", [STAFF_HEADER, staff_line(0, "1", 300), staff_line(1, "2", 500)], T0)
    pipe = pl.Pipeline(spark, landing, state, replace(pl.ARRIVAL_MEAN, table_files_per_trigger=1))
    pipe.run_bronze()
    # Store the same bronze rows as two files, which then come in two batches.
    rows = pipe.read("bronze_staff").repartitionByRange(2, "SSN")
    rows.write.parquet(f"{state}/tables/split_staff")
    split = pl.Pipeline(spark, landing, state, pipe.options, generations={"bronze_staff": "split_staff"})
    split.run_weighted()
    assert split.read("weighted_staff").select("_batch").distinct().count() == 2
    assert _weights(split) == [(300, 0.75), (500, 1.25)]


def test_codes_of_digits_stay_text(spark, roots):
    landing, state = roots
    lookups = _lookups(spark)
    lookups["facilities"] = spark.createDataFrame([("007", "Seventh", "Site")], "Short string, Long string, Description string")
    land(landing, "callouts/c1.csv", [CALLOUT_HEADER, "0,2024-01-07 08:00:00,Day,ICU,2,Sick,007,False"], T0)
    pipe = pl.Pipeline(spark, landing, state, pl.FIXED, lookups)
    pipe.run()
    for name in ("enriched_callouts", "unfilled_callouts", "unfilled_summary", "staff_absences"):
        assert [r.Facility for r in pipe.read(name).collect()] == ["007"], name

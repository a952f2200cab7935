"""Callout edge rows with fixed answers, from landed text through the reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shiftwise.operators import callouts as co
from shiftwise.operators.enrich import enrich_callouts, enrich_callouts_wide
from shiftwise.operators.typing import type_callouts

# Made-up callout lines as they would land, including bad values.
LANDED = [
    ("0", "2024-01-07 08:00:00", "Day", "ICU", "2", "Sick", "VG", "False"),
    ("1", "2024-01-07 08:00:00", "Day", "ICU", "3", "PTO", "VG", "True"),
    ("2", "2024-01-07 09:30:00", "Day", "ICU", "4", "Sick", "VG", "False"),
    ("3", "2024-02-29 23:59:59", "Night", "PEDS", "1", "No-Show", "BCC", "false"),
    ("4", "2024-03-01", "Evening", "ONC", "5", "Training", "SP", "False"),
    ("5", "2024-03-01", "Day", "ICU", "1", "Sick", "ZZ", "False"),
    ("6", "2024-03-01", "Day", None, "1", "Sick", "VG", "False"),
    ("7", "2024-03-01", "Night", "ICU", "x", "Vacation", "SP", None),
]
TEXT_SCHEMA = "_c0 string, Date string, Shift string, Unit string, Number_Needed string, " \
              "Reason string, Facility string, Filled string"


@pytest.fixture(scope="module")
def lookups(spark):
    # Made-up lookup rows; the unit code ONC appears once, the rest too.
    fac = spark.createDataFrame(
        [("VG", "Valley General", "Teaching site, 500 beds"), ("SP", "Spruce Pavilion", "Second site"),
         ("BCC", "Birch Care Center", "Main site, north's")], "Short string, Long string, Description string")
    units = spark.createDataFrame(
        [("ICU", "Critical care"), ("PEDS", "Children"), ("ONC", "Oncology")], "Short string, Description string")
    return fac, units


@pytest.fixture(scope="module")
def typed(spark):
    return type_callouts(spark.createDataFrame(LANDED, TEXT_SCHEMA)).withColumn("_row", F.monotonically_increasing_id())


def test_typing_keeps_every_row_and_nulls_bad_values(spark):
    rows = type_callouts(spark.createDataFrame(LANDED, TEXT_SCHEMA)).collect()
    assert len(rows) == 8
    assert rows[4].Date == dt.datetime(2024, 3, 1)
    assert rows[3].Filled is False and rows[1].Filled is True and rows[7].Filled is None
    assert rows[7].Number_Needed is None
    assert rows[6].Unit is None


def test_enrichment_drops_unknown_and_null_codes(spark, typed, lookups):
    enriched = enrich_callouts(typed.drop("_row"), *lookups)
    assert enriched.count() == 6
    assert enriched.where("Facility = 'ZZ' OR Unit IS NULL").count() == 0
    wide = enrich_callouts_wide(typed.drop("_row"), *lookups)
    assert wide.where("fShort <> Facility OR mShort <> Unit").count() == 0
    assert wide.count() == 6


def test_unfilled_and_both_dow_rules(spark, typed, lookups):
    unfilled = co.unfilled(enrich_callouts(typed.drop("_row"), *lookups))
    weekday = sorted(r.DOW for r in co.unfilled_summary(unfilled).collect())
    aligned = sorted(r.DOW for r in co.unfilled_summary_aligned(unfilled).collect())
    assert weekday == sorted([1, 1, 5, 6])
    assert aligned == sorted([7, 7, 1, 1])


def test_absence_totals_by_instant_and_by_day(spark, typed, lookups):
    enriched = enrich_callouts(typed.drop("_row"), *lookups)
    instant = sorted((r.Total_Needed for r in co.absences_by_instant(enriched).collect()),
                     key=lambda v: (v is None, v))
    daily = sorted((r.Total_Needed for r in co.absences_by_day(enriched).collect()),
                   key=lambda v: (v is None, v))
    assert instant == [1, 4, 5, 5, None]
    assert daily == [1, 5, 9, None]


def test_demand_by_reason_order(spark, typed, lookups):
    result = [(r.Reason, r.Number_Needed) for r in co.demand_by_reason(enrich_callouts(typed.drop("_row"), *lookups)).collect()]
    assert result == [("Vacation", None), ("No-Show", 1), ("PTO", 3), ("Training", 5), ("Sick", 6)]


def test_demand_by_slot_order_biggest_first(spark, typed, lookups):
    summary = co.unfilled_summary_aligned(co.unfilled(enrich_callouts(typed.drop("_row"), *lookups)))
    needs = [r.Number_Needed for r in co.demand_by_slot(summary).collect()]
    assert needs == sorted(needs, reverse=True)


def test_unmatched_codes_account_for_dropped_rows(spark, typed, lookups):
    rows = {(r.Facility, r.Unit): r for r in co.unmatched_codes(typed.drop("_row"), *lookups).collect()}
    assert set(rows) == {("ZZ", "ICU"), ("VG", None)}
    assert rows[("ZZ", "ICU")].facility_known is False and rows[("ZZ", "ICU")].unit_known is True
    assert rows[("VG", None)].unit_known is False
    assert sum(r.callout_rows for r in rows.values()) == 2


def test_duplicate_lookup_code_multiplies_rows(spark, typed, lookups):
    fac, units = lookups
    doubled = units.unionByName(units.where("Short = 'ICU'"))
    icu_rows = enrich_callouts(typed.drop("_row"), fac, units).where("Unit = 'ICU'").count()
    assert icu_rows == 4
    assert enrich_callouts(typed.drop("_row"), fac, doubled).count() == 6 + icu_rows


def test_quarantine_names_rules_in_order_and_partitions_input(spark, typed, lookups):
    checked = co.check_callouts(typed.drop("_row"), *lookups)
    rules = {tuple(r.failed_rules) for r in co.quarantined(checked).collect()}
    assert ("facility_unknown",) in rules
    assert ("unit_unknown",) in rules
    assert ("need_invalid", "filled_missing") in rules
    assert co.quarantined(checked).count() + co.clean(checked).count() == len(LANDED)


def test_unfilled_rate_share(spark, typed, lookups):
    rows = {(r.Facility, r.Unit): r for r in co.unfilled_rate(enrich_callouts(typed.drop("_row"), *lookups)).collect()}
    vg = rows[("VG", "ICU")]
    assert (vg.callouts, vg.known_filled, vg.unfilled, vg.unfilled_needed) == (3, 3, 2, 6)
    assert vg.unfilled_share == pytest.approx(2 / 3)
    sp = rows[("SP", "ICU")]
    assert sp.known_filled == 0 and sp.unfilled_share is None and sp.unfilled_needed == 0


def test_weekly_demand_starts_on_monday(spark, typed, lookups):
    weeks = {r.week_start for r in co.weekly_demand(enrich_callouts(typed.drop("_row"), *lookups)).collect()}
    assert all(w.weekday() == 0 for w in weeks)
    assert dt.date(2024, 1, 1) in weeks and dt.date(2024, 2, 26) in weeks


def test_wall_clock_parsing_ignores_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Denver")
    try:
        # 02:30 on 2024-03-10 does not exist in Denver; it must stay as written.
        rows = [("0", "2024-03-10 02:30:00", "Day", "ICU", "1", "Sick", "VG", "t"),
                ("1", "2024-02-30", "Day", "ICU", "1", "Sick", "VG", "t"),
                ("2", "2024-03-10 2:30:00", "Day", "ICU", "1", "Sick", "VG", "t")]
        got = [r.Date for r in type_callouts(spark.createDataFrame(rows, TEXT_SCHEMA)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [dt.datetime(2024, 3, 10, 2, 30), None, None]


def test_more_callouts_are_compared_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(co, "COMPARED_ROWS", 10)
    rows = spark.range(300).select((F.col("id") % 299).alias("Number_Needed"), F.lit(None).cast("string").alias("Reason"))
    repeated = co.repeated_deliveries(rows)
    assert ", 31)" in repeated._jdf.queryExecution().executedPlan().toString()
    assert [tuple(row) for row in repeated.collect()] == [(0, None, 2)]

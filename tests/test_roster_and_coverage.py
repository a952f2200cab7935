"""Current roster laws, change feed, and open-slot coverage against brute force."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shiftwise.operators import coverage as cv
from shiftwise.operators import roster as ro
from shiftwise.operators.callouts import unfilled
from shiftwise.operators.enrich import enrich_callouts
from shiftwise.sources import tables as tb

SCHEMA = ("FName string, LName string, Credentials string, DateAvailable date, Shift string, Unit string, "
          "Phone string, SSN string, HrsThisYear bigint, AvgWeeklyHrs bigint, roster_file string, "
          "landed_at timestamp_ntz")


def _row(ssn, hrs, drop, at, unit="ICU", shift="Day", weekly=40, avail=dt.date(2024, 1, 1)):
    return ("A", "B", "RN", avail, shift, unit, None, ssn, hrs, weekly, drop, at)


@pytest.fixture(scope="module")
def drops(spark):
    # Made-up roster drops: person 1 changes hours, person 2 appears twice in one drop.
    t1, t2 = dt.datetime(2024, 1, 1, 8), dt.datetime(2024, 2, 1, 8)
    first = spark.createDataFrame([_row("1", 300, "d1", t1), _row("2", 400, "d1", t1)], SCHEMA)
    second = spark.createDataFrame([_row("1", 350, "d2", t2), _row("3", 500, "d2", t2),
                                    _row("3", 500, "d2", t2)], SCHEMA)
    return first, second


def _current(df):
    return sorted((r.SSN, r.HrsThisYear, r.roster_file) for r in df.collect())


def test_upsert_is_order_independent_and_idempotent(drops):
    first, second = drops
    forward = ro.upsert_roster(ro.upsert_roster(None, first), second)
    backward = ro.upsert_roster(ro.upsert_roster(None, second), first)
    again = ro.upsert_roster(forward, second)
    expected = [("1", 350, "d2"), ("2", 400, "d1"), ("3", 500, "d2")]
    assert _current(forward) == _current(backward) == _current(again) == expected


def test_older_row_never_replaces_newer(drops):
    first, second = drops
    assert _current(ro.upsert_roster(ro.upsert_roster(None, second), first))[0] == ("1", 350, "d2")


def test_change_feed(drops):
    first, second = drops
    feed = {(r.SSN, r.roster_file): (r.change_type, list(r.changed_columns))
            for r in ro.change_feed(first.unionByName(second)).collect()}
    assert feed == {
        ("1", "d1"): ("insert", []), ("2", "d1"): ("insert", []),
        ("1", "d2"): ("update", ["HrsThisYear"]), ("3", "d2"): ("insert", []),
    }


def _brute_force(slots: pd.DataFrame, roster: pd.DataFrame):
    coverage, candidates = {}, {}
    for s in slots.itertuples(index=False):
        able = roster[(roster.Shift == s.Shift) & (roster.Unit == s.Unit) & roster.DateAvailable.notna()]
        able = able.loc[pd.Series([d <= s.day for d in able.DateAvailable], index=able.index, dtype=bool)]
        coverage[(s.day, s.Shift, s.Unit)] = len(able)
        ranked = able[able.HrsThisYear.notna()].assign(
            _missing=lambda d: d.AvgWeeklyHrs.isna()).sort_values(
            ["HrsThisYear", "_missing", "AvgWeeklyHrs", "SSN"])
        candidates[(s.day, s.Shift, s.Unit)] = list(ranked.SSN[:5])
    return coverage, candidates


def test_coverage_and_candidates_match_brute_force(spark, small):
    enriched = enrich_callouts(tb.callouts(spark, small), tb.facilities(spark, small), tb.med_units(spark, small))
    slots = cv.open_slots(unfilled(enriched))
    current = ro.upsert_roster(None, tb.staff_roster(spark, small))
    want_cov, want_cand = _brute_force(slots.toPandas(), current.toPandas())
    got_cov = {(r.day, r.Shift, r.Unit): r.available_staff for r in cv.slot_coverage(slots, current).collect()}
    assert got_cov == want_cov
    got_cand: dict = {}
    for r in cv.callback_candidates(slots, current).orderBy("rank").collect():
        got_cand.setdefault((r.day, r.Shift, r.Unit), []).append(r.SSN)
    assert {k: v for k, v in want_cand.items() if v} == got_cand


def test_assignment_covers_what_it_can_without_double_booking(spark, small):
    enriched = enrich_callouts(tb.callouts(spark, small), tb.facilities(spark, small), tb.med_units(spark, small))
    slots = cv.open_slots(unfilled(enriched))
    current = ro.upsert_roster(None, tb.staff_roster(spark, small))
    assigned = cv.assign_open_shifts(slots, current)
    assert assigned.groupBy("day", "SSN").count().where("count > 1").count() == 0
    coverage = cv.slot_coverage(slots, current).select(
        *cv.SLOT_KEYS, F.least("unfilled_needed", "available_staff").alias("k"))
    per_slot = assigned.groupBy(*cv.SLOT_KEYS).count()
    joined = coverage.join(per_slot, cv.SLOT_KEYS, "left").fillna(0, ["count"])
    assert joined.where("k <> count").count() == 0
    eligible = assigned.join(current.select("SSN", F.col("Shift").alias("s"), F.col("Unit").alias("u"),
                                            F.col("DateAvailable").alias("a")), "SSN")
    assert eligible.where("s <> Shift OR u <> Unit OR a > day").count() == 0


def test_change_feed_splits_a_hot_person_over_partitions(spark):
    # Made-up drops where one placeholder SSN holds most rows, changing every drop.
    base = dt.datetime(2024, 1, 1)
    rows = [_row("000-00-0000", 300 + i % 7, f"d{i:03d}", base + dt.timedelta(days=i)) for i in range(60)]
    rows += [_row("000-00-0000", 300 + 59 % 7, "d059", base + dt.timedelta(days=59))]
    rows += [_row(str(i), 400, "d000", base) for i in range(5)]
    df = spark.createDataFrame(rows, SCHEMA)
    for parts in (1, 7):
        feed = ro.change_feed(df, partitions=parts)
        hot = feed.where("SSN = '000-00-0000'").orderBy("landed_at").collect()
        assert hot[0].change_type == "insert"
        assert len(hot) == 60 and all(r.change_type == "update" for r in hot[1:])
        assert feed.where("SSN <> '000-00-0000'").count() == 5


def test_ranges_of_positions_are_joined_without_a_broadcast(spark):
    wanted = spark.createDataFrame([("a", 1, 1), ("a", 30, 70), ("a", 5, 4), ("b", 32, 33), ("c", 1, 9)], "k string, lo bigint, hi bigint")
    ranked = spark.range(1, 101).selectExpr("explode(array('a', 'b')) AS k", "id AS position")
    got = cv.at_positions(wanted, ranked, ["k"], F.col("lo"), F.col("hi"))
    assert sorted((r.k, r.lo, r.position) for r in got.collect()) == sorted(
        (k, lo, p) for k, lo, hi in (("a", 1, 1), ("a", 30, 70), ("b", 32, 33)) for p in range(lo, hi + 1))
    assert "Broadcast" not in got._jdf.queryExecution().executedPlan().toString()

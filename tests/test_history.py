"""Roster periods, coverage as of a day, acceptance by workload and traits of open shifts."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from shiftwise.operators.callouts import TRAITS
from shiftwise.operators.history import add_drops, periods, roster_versions
from shiftwise.operators.roster import TRACKED_COLUMNS
from shiftwise.plans import jobs, reports
from shiftwise.sources import tables as tb

from .conftest import duck


def test_drops_in_any_order_give_the_same_history(spark, small, tmp_dir):
    staff = tb.staff_roster(spark, small)
    rows = [row.asDict() for row in staff.collect()]

    def rank(row):  # null lowest, text by code point
        return [row["roster_file"].encode(), *[(row[c] is not None, row[c].encode() if isinstance(row[c], str) else row[c]) if row[c] is not None
                                               else (False,) for c in TRACKED_COLUMNS]]

    versions: dict = {}
    for row in rows:
        at = versions.setdefault(row["SSN"], {})
        if row["landed_at"] not in at or rank(row) > rank(at[row["landed_at"]]):
            at[row["landed_at"]] = row
    expected = []
    for ssn, at in versions.items():
        own = []
        for when in sorted(at):
            details = tuple(at[when][c] for c in TRACKED_COLUMNS)
            if not own or own[-1][0] != details:
                own.append((details, when))
        expected += [(ssn, *details, when, own[i + 1][1] if i + 1 < len(own) else None) for i, (details, when) in enumerate(own)]

    files = sorted({r["roster_file"] for r in rows})
    random.Random(3).shuffle(files)
    table = roster_versions(spark, f"{tmp_dir}/versions")
    for batch, names in enumerate([files[:1], files[1:], files[:2]]):  # some drops come again
        add_drops(table, staff.where(F.col("roster_file").isin(names)), batch)
    for got in (jobs.staff_roster_history(spark, small), periods(table.read())):
        found = [(r.SSN, *[getattr(r, c) for c in TRACKED_COLUMNS], r.valid_from, r.valid_to) for r in got.collect()]
        assert sorted(map(str, found)) == sorted(map(str, expected))


def test_reports_on_the_history_match_sql(spark, small):
    con = duck(small)
    con.register("periods", jobs.staff_roster_history(spark, small).toPandas())
    con.register("slots", reports.unfilled_slot_coverage(spark, small).toPandas())
    expected = con.sql("""
        SELECT s.day::date, s.Shift, s.Unit, count(p.SSN), count(*) FILTER (WHERE p.DateAvailable::date <= s.day::date)
        FROM slots s LEFT JOIN periods p ON p.Shift = s.Shift AND p.Unit = s.Unit AND p.valid_from < s.day::date + 1
            AND (p.valid_to IS NULL OR p.valid_to >= s.day::date + 1) GROUP BY 1, 2, 3""").fetchall()
    got = [(r.day, r.Shift, r.Unit, r.on_roster, r.available_staff) for r in jobs.slot_coverage_as_of_day(spark, small).collect()]
    assert sorted(got) == sorted(expected)
    expected = con.sql("""
        WITH asked AS (SELECT request_id, SSN, min(offered_at) AS asked_at, coalesce(bool_or(answer = 'accepted'), false) AS yes
                       FROM callout_offers GROUP BY ALL)
        SELECT CASE WHEN HrsThisYear IS NULL OR AvgWeeklyHrs IS NULL THEN 'unknown' WHEN HrsThisYear > 400 AND AvgWeeklyHrs > 40 THEN 'heavy'
                    WHEN HrsThisYear < 400 AND AvgWeeklyHrs < 40 THEN 'light' ELSE 'mixed' END, count(*), count(*) FILTER (WHERE yes)
        FROM asked LEFT JOIN periods p ON p.SSN = asked.SSN AND asked_at >= valid_from AND (valid_to IS NULL OR asked_at < valid_to) GROUP BY 1""").fetchall()
    assert sorted((r.workload, r.offered, r.accepted) for r in jobs.workload_acceptance(spark, small).collect()) == sorted(expected)


def test_traits_match_a_plain_count(spark, small):
    rows = [r for r in reports.callouts_enriched(spark, small).collect() if r.Filled is not None]
    callouts, unfilled = Counter(), Counter()
    for r in rows:
        values = {"DOW": r.Date and (r.Date - dt.datetime(2023, 12, 31)).days % 7 + 1, **{t: r[t] for t in TRAITS[1:]}}
        own = [(t, str(values[t])) for t in TRAITS if values[t] is not None]
        keys = [(*a, None, None) for a in own] + [(*a, *b) for a, b in combinations(own, 2)]
        callouts.update(keys)
        unfilled.update(keys if not r.Filled else [])
    overall = sum(not r.Filled for r in rows) / len(rows)
    got = reports.unfilled_relationships(spark, small).collect()
    assert {tuple(r)[:4]: (r.callouts, r.unfilled) for r in got} == {k: (n, unfilled[k]) for k, n in callouts.items()}
    assert all(abs(r.lift - r.unfilled / r.callouts / overall) < 1e-9 for r in got)

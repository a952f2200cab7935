"""The offer model, the need forecast, the scheduled cycle and joint refreshes."""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from shiftwise.__main__ import main
from shiftwise.operators import offer_model
from shiftwise.operators.need_forecast import need_forecast
from shiftwise.plans import jobs
from shiftwise.sources import tables as tb
from shiftwise.streaming import pipeline as pl

from .conftest import duck
from .landing import CALLOUT_HEADER, STAFF_HEADER, land, staff_line

T0 = dt.datetime(2024, 5, 1, 9, 0, 0)


def test_open_requests_match_sql(spark, small):
    expected = duck(small).sql("""
        SELECT r.request_id, count(DISTINCT o.SSN) AS accepted FROM callout_requests r
        LEFT JOIN callout_offers o ON o.request_id = r.request_id AND o.answer = 'accepted'
        GROUP BY r.request_id, r.Number_Needed HAVING count(DISTINCT o.SSN) < r.Number_Needed""").fetchall()
    got = jobs.open_requests(spark, small).collect()
    assert sorted((r.request_id, r.accepted) for r in got) == sorted(expected)
    assert all(r.still_needed == r.Number_Needed - r.accepted > 0 for r in got)


def test_later_offers_are_ranked_by_who_accepts(spark, data_root):
    root = f"{data_root}/sf0.01"
    scored = jobs.offer_acceptance(spark, root).toPandas()
    offers = duck(root).sql("SELECT request_id, SSN, offered_at, coalesce(answer = 'accepted', false) AS yes FROM callout_offers "
                            "WHERE offered_at >= '2025-07-01'").df()
    assert len(scored) == len(offers) and scored.p_accepted.between(0, 1).all()
    joined = scored.drop_duplicates(["request_id", "SSN", "offered_at"]).merge(offers, on=["request_id", "SSN", "offered_at"])
    rank, yes = joined.p_accepted.rank(), joined.yes
    area = (rank[yes].sum() - yes.sum() * (yes.sum() + 1) / 2) / (yes.sum() * (~yes).sum())
    assert area >= 0.66 and abs(joined.p_accepted.mean() - yes.mean()) <= 0.05


def test_scores_do_not_depend_on_later_answers(spark, small):
    offers, requests, places = (tb.read_table(spark, small, n) for n in ("callout_offers", "callout_requests", "staff_facilities"))
    roster = tb.staff_roster(spark, small).dropDuplicates(["SSN"])
    history, later = (offers.where(f"offered_at {sign} timestamp_ntz'2025-07-01'") for sign in ("<", ">="))
    model = offer_model.train(history, requests, roster, places)
    scores = [sorted(map(tuple, offer_model.score(model, rows, history, requests, roster, places).collect()), key=repr)
              for rows in (later, later.withColumn("answer", F.lit("accepted")))]
    assert scores[0] == scores[1] and len(scores[0]) == later.count()


def test_the_model_is_fitted_on_stored_features(spark, small, monkeypatch):
    stored, saved = [], offer_model.saved
    monkeypatch.setattr(offer_model, "saved", lambda rows: stored.append(saved(rows)) or stored[-1])
    offers, requests, places = (tb.read_table(spark, small, n) for n in ("callout_offers", "callout_requests", "staff_facilities"))
    offer_model.train(offers, requests, tb.staff_roster(spark, small).dropDuplicates(["SSN"]), places)
    assert [rows.count() for rows in stored] == [offers.count()]


def test_the_forecast_follows_weekdays_and_seasons(spark):
    # Made-up requests: unit A needs twice as much as B, weekends twice as much as weekdays, and winters more than summers.
    days = [dt.datetime(2024, 1, 1) + dt.timedelta(days=i) for i in range(731)]
    need = [math.exp(3 + 0.7 * (d.weekday() > 4) + 0.3 * math.cos(2 * math.pi * d.timetuple().tm_yday / 365.25)) for d in days]
    rows = [(d, unit, round(n * size)) for d, n in zip(days, need, strict=True) for unit, size in (("A", 2), ("B", 1), (None, 5))]
    rows += [(days[5], "C", None)]
    table = spark.createDataFrame(rows, "Date timestamp_ntz, Unit string, Number_Needed int")
    got = {(r.Unit, r.day): r.needed_forecast
           for r in need_forecast(table, dt.date(2024, 1, 1), dt.date(2025, 10, 1), dt.date(2026, 1, 1)).collect()}
    assert len(got) == 3 * 92 and all(v == 0 for (unit, _), v in got.items() if unit == "C")
    for d, n in zip(days, need, strict=True):
        if d >= dt.datetime(2025, 10, 1) and d.year == 2025:
            assert got["A", d.date()] == pytest.approx(2 * n, rel=0.03) and got["B", d.date()] == pytest.approx(n, rel=0.03)


def test_tables_are_refreshed_together(spark, tmp_dir):
    landing, state = f"{tmp_dir}/landing", f"{tmp_dir}/state"
    land(landing, "lookups/facilities/f.csv", ["Short,Long,Description", "VG,Valley,Site"], T0)
    land(landing, "lookups/med_units/m1.csv", ["Short,Description", "ICU,Care"], T0)
    land(landing, "lookups/nurse_positions/p.csv", ["Short,Long,Description", "RN,Nurse,Licensed"], T0)
    land(landing, "callouts/c1.csv", [CALLOUT_HEADER, "0,2024-05-01,Day,ICU,1,Sick,VG,True", "1,2024-05-01,Day,TELE,1,Sick,VG,False"], T0)
    land(landing, "staff/r1.csv", [STAFF_HEADER, staff_line(0, "1", 300), staff_line(1, "2", 500)], T0)
    pipe = pl.Pipeline(spark, landing, state, replace(pl.ARRIVAL_MEAN, callout_files_per_trigger=None))
    pipe.run_steps()
    land(landing, "lookups/med_units/m2.csv", ["Short,Description", "TELE,Monitoring"], T0 + dt.timedelta(days=1))
    land(landing, "staff/r2.csv", [STAFF_HEADER, staff_line(0, "3", 700)], T0 + dt.timedelta(days=1))
    pipe.run_steps()
    with pytest.raises(ValueError):
        pipe.full_refresh("no_such_table")
    after = pipe.full_refresh("enriched_callouts", "weighted_staff")
    report = {r.table_name: tuple(r)[1:] for r in pl.refresh_report(pipe, after).collect()}
    assert report["enriched_callouts"] == (True, 1, 2, None) and report["unfilled_callouts"] == (True, 0, 1, None)
    assert report["staff_absences"] == (True, 1, 2, 2) and report["staff_availability"][3] == 3
    assert [name for name, row in report.items() if not row[0]] == [
        "bronze_callouts", "bronze_staff", "lookup_facilities", "lookup_med_units", "lookup_nurse_positions"]
    assert sorted(round(r.HrsThisYearWeight, 2) for r in after.read("weighted_staff").collect()) == [0.6, 1.0, 1.4]
    assert {"Unit", "Shift"} <= {f.name for f in spark.read.parquet(after.table_path("weighted_staff")).schema[-2:]}


def test_the_cycle_and_open_requests_run_from_the_command_line(spark, small, tmp_dir, capsys):
    land(f"{tmp_dir}/landing", "callouts/c1.csv", [CALLOUT_HEADER, "0,2024-01-07 08:00:00,Day,ICU,2,Sick,VG,False"], T0)
    paths = [f"--{name}={tmp_dir}/{name}" for name in ("landing", "state", "exports")]
    assert main(["cycle", *paths, f"--tables={small}", "--as-of=2026-01-05T17:00:00", "--callouts=7"]) == 0
    assert "reason" in capsys.readouterr().out
    offers = [f"--requests={small}/callout_requests.parquet", f"--offers={small}/callout_offers.parquet", f"--state={tmp_dir}/open"]
    assert main(["open-requests", *offers]) == 0
    assert "still_needed" in capsys.readouterr().out

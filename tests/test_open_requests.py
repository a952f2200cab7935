"""Open requests: any arrival order and batch size gives the same list; nothing is lost or repeated."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from shiftwise.operators import requests as rq
from shiftwise.operators.coverage import at_positions
from shiftwise.session import work_dir
from shiftwise.streaming.changes import ChangeTable, SumTable
from shiftwise.streaming.requests import open_requests_table, update_open_requests

REQUEST = "request_id long, Date timestamp_ntz, Shift string, Unit string, Number_Needed int, Reason string, Facility string"
OFFER = "request_id long, SSN string, offered_at timestamp_ntz, answer string, answered_at timestamp_ntz"
T0 = dt.datetime(2025, 1, 1)

# Made-up requests and answers.
REQUESTS = [(i, None if i == 4 else T0, "Day", "ICU", [2, 1, 1, None, 3, 2][i - 1], "Sick", "VG") for i in range(1, 7)]
OFFERS = [(r, s, T0, a, None) for r, s, a in [
    (1, "x", "accepted"), (1, "x", "accepted"), (1, "y", "declined"), (2, "x", "declined"), (2, "x", "accepted"), (3, "z", None),
    (4, "x", "accepted"), (5, "x", "accepted"), (5, "y", "accepted"), (6, "x", "accepted"), (6, "y", "accepted"), (9, "x", "accepted")]]
STILL_OPEN = {1: (1, 1), 3: (0, 1), 5: (2, 1)}


def listed(table) -> dict:
    return {r.request_id: (r.accepted, r.still_needed) for r in table.read().collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_the_list_does_not_depend_on_arrival(spark, tmp_dir, seed):
    draw = random.Random(seed)
    waves = [([r for r in REQUESTS if draw.random() < 0.5], [o for o in OFFERS if draw.random() < 0.5])]
    waves.append(([r for r in REQUESTS if r not in waves[0][0]], [o for o in OFFERS if o not in waves[0][1]]))
    for requests, offers in waves:
        spark.createDataFrame(requests, REQUEST).repartition(2).write.mode("append").parquet(f"{tmp_dir}/requests")
        spark.createDataFrame(offers, OFFER).repartition(3).write.mode("append").parquet(f"{tmp_dir}/offers")
        update_open_requests(spark, f"{tmp_dir}/requests", f"{tmp_dir}/offers", f"{tmp_dir}/state", max_files=seed)
    assert listed(open_requests_table(spark, f"{tmp_dir}/state")) == STILL_OPEN
    # A restart without new files changes nothing, nor does compaction.
    table = update_open_requests(spark, f"{tmp_dir}/requests", f"{tmp_dir}/offers", f"{tmp_dir}/state")
    assert listed(table) == STILL_OPEN
    assert table.compact() and listed(table) == STILL_OPEN
    # A late answer closes a request.
    spark.createDataFrame([(3, "q", T0, "accepted", T0)], OFFER).write.mode("append").parquet(f"{tmp_dir}/offers")
    update_open_requests(spark, f"{tmp_dir}/requests", f"{tmp_dir}/offers", f"{tmp_dir}/state")
    assert listed(table) == {i: v for i, v in STILL_OPEN.items() if i != 3}


def test_a_batch_writes_only_changed_rows_and_may_be_retried(spark, tmp_dir):
    table = ChangeTable(spark, f"{tmp_dir}/t", ("k",))

    def batch(number, *rows):
        table.append(spark.createDataFrame(rows, "k string, v long, _gone boolean"), number)

    def rows():
        return sorted((r.k or "", r.v) for r in table.read().collect())

    assert table.read() is None and table.compact() is None
    batch(0, ("a", 1, False), (None, 2, False), ("b", 3, False))
    for _ in range(2):
        batch(1, ("a", 5, False), ("b", 3, True))
    assert spark.read.parquet(f"{tmp_dir}/t/changes").where("_batch = 1").count() == 2
    assert rows() == [("", 2), ("a", 5)]
    table.compact()
    assert table.compact(5) == f"{tmp_dir}/t/compacted-1" and rows() == [("", 2), ("a", 5)]
    batch(2, ("b", 7, False))
    assert rows() == [("", 2), ("a", 5), ("b", 7)]


def test_requests_of_a_place_share_one_list_of_people(spark, monkeypatch):
    # Made-up people; 20 of them are busy on the day for which 20 requests are open at one place.
    day, looked_up = dt.datetime(2024, 5, 1, 8), []

    def counted(wanted, ranked, keys, first, last):
        looked_up.append(wanted.agg(F.sum(last - first + 1)).first()[0])
        return at_positions(wanted, ranked, keys, first, last)

    monkeypatch.setattr(rq, "at_positions", counted)
    work_dir(spark)
    requests = spark.createDataFrame([(i, day, "Day", "ICU", "VG") for i in range(40)],
                                     "request_id bigint, Date timestamp_ntz, Shift string, Unit string, Facility string")
    offers = spark.createDataFrame([(20 + i, f"{i:02}", "accepted") for i in range(20)] + [(0, "20", "declined")],
                                   "request_id bigint, SSN string, answer string")
    roster = spark.createDataFrame([(f"{i:02}", "Ann", "Tester", None, "RN", "Day", "ICU", day.date() - dt.timedelta(days=i)) for i in range(23)],
                                   "SSN string, FName string, LName string, Phone string, Credentials string, Shift string, Unit string, DateAvailable date")
    open_now = requests.where("request_id < 20").withColumn("still_needed", F.lit(2))
    got = rq.next_to_ask(open_now, requests, offers, roster, roster.select("SSN", F.lit("VG").alias("Facility"))).collect()
    wanted = {(i, 1 + n, p) for i in range(20) for n, p in enumerate(("21", "22") if i == 0 else ("20", "21"))}
    assert {(r.request_id, r["rank"], r.SSN) for r in got} == wanted and len(got) == 40
    assert looked_up[0] <= 17 * 3 + 20


def test_sums_of_batches_add_up_with_retries_and_compaction(spark, tmp_dir):
    table = SumTable(spark, f"{tmp_dir}/t", ("k",), total="n")

    def batch(number, *rows):
        table.append(spark.createDataFrame(rows, "k string, n long"), number)

    def rows():
        return sorted(((r.k or "", r.n) for r in table.read().collect()), key=lambda row: row[0])

    batch(0, ("a", 1), (None, 2), ("b", None))
    for _ in range(2):  # a retried batch counts once
        batch(1, ("a", 5), (None, 1))
    assert [r for r in rows() if r[0] != "b"] == [("", 3), ("a", 6)] and table.read().where("k = 'b' AND n IS NULL").count() == 1
    table.compact()
    batch(2, ("a", 1), ("b", 4))
    assert rows() == [("", 3), ("a", 7), ("b", 4)]
    table.compact()
    assert rows() == [("", 3), ("a", 7), ("b", 4)]

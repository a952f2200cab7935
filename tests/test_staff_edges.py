"""Staff edge rows that tell the four weighting flavours apart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shiftwise.operators import staff as st
from shiftwise.functions.numbers import round_2dp_exact

HOURS = [(259, 30), (260, 35), (400, 40), (560, 50), (495, 32), (300, 48),
         (402, 41), (559, 46), (405, None), (None, None), (410, 45)]


@pytest.fixture(scope="module")
def roster(spark):
    # Made-up roster rows: person i has the i-th pair of hours above.
    rows = [(f"P{i}", "Test", "RN", None, "Day", "ICU", None, f"900-00-{i:04d}", h, w, "drop-1", None)
            for i, (h, w) in enumerate(HOURS, start=1)]
    schema = ("FName string, LName string, Credentials string, DateAvailable date, Shift string, Unit string, "
              "Phone string, SSN string, HrsThisYear bigint, AvgWeeklyHrs bigint, roster_file string, "
              "landed_at timestamp_ntz")
    return spark.createDataFrame(rows, schema)


def people(df):
    return sorted(int(r.FName[1:]) for r in df.select("FName").collect())


def test_baseline_means(roster):
    row = st.hours_baseline(roster).first()
    assert row.avg_hrs_this_year == pytest.approx(405.0)
    assert row.avg_weekly_hrs == pytest.approx(367 / 9)


def test_sql_batch_flavour(roster):
    weighted = st.weights_by_mean(roster)
    assert people(st.heavy_workers(weighted)) == [4, 8, 11]
    assert people(st.light_workers(weighted)) == [1, 2, 3]
    assert st.heavy_workers(weighted).join(st.light_workers(weighted), "SSN").count() == 0


def test_python_batch_flavour_rounded_means_yearly_only(roster):
    weighted = st.weights_by_rounded_mean(roster)
    assert people(st.heavy_workers_yearly(weighted)) == [4, 5, 8, 11]
    assert people(st.light_workers_yearly(weighted)) == [1, 2, 3, 6, 7]


def test_fixed_benchmarks_after_minimum_hours(roster):
    weighted = st.meets_minimum_hours(st.weights_by_fixed(roster))
    assert people(roster.exceptAll(st.meets_minimum_hours(roster))) == [1, 10]
    assert people(st.heavy_workers(weighted)) == [4, 7, 8, 11]
    assert people(st.light_workers(weighted)) == [2]
    assert {r["index"] for r in weighted.collect()} == {"400"}


def test_means_of_one_drop_with_rule_after_means(roster):
    weighted = st.meets_minimum_hours(st.weights_by_mean(roster))
    assert people(st.heavy_workers(weighted)) == [4, 8, 11]
    assert people(st.light_workers(weighted)) == [2, 3]


def test_fixed_setting_that_is_not_a_number_gives_null_weights(roster):
    weighted = st.weights_by_fixed(roster, yearly_hours="lots")
    assert weighted.where(F.col("HrsThisYearWeight").isNotNull()).count() == 0


@pytest.mark.parametrize("value, expected", [(400.125, 400.12), (400.135, 400.13), (40.005, 40.01), (39.995, 39.99)])
def test_rounding_uses_exact_binary_value(spark, value, expected):
    got = spark.createDataFrame([(value,)], "x double").select(round_2dp_exact(F.col("x"))).first()[0]
    assert got == expected


def test_median_and_approximate_median(roster):
    med = st.weights_by_median(roster).where("FName = 'P3'").first()
    # Non-NULL yearly hours sorted: the middle of ten values is (402 + 405) / 2.
    assert med.HrsThisYearWeight == pytest.approx(400 / 403.5)
    approx = st.weights_by_approx_median(roster).first()
    values = sorted(h for h, _ in HOURS if h is not None)
    share = sum(v <= approx.hrs_divisor for v in values) / len(values)
    assert 0.4 <= share <= 0.6


def test_rule_metrics_partition_rows(roster):
    row = st.rule_metrics(roster).first()
    assert (row.rule_name, row.passed, row.failed) == ("Minimum_Hours_Met", 9, 2)


def test_availability_adds_up(roster):
    assert sum(r["count"] for r in st.availability(roster).collect()) == roster.count()


def test_empty_roster_gives_empty_outputs(spark, roster):
    empty = roster.limit(0)
    assert st.weights_by_rounded_mean(empty).count() == 0
    assert st.weights_by_mean(empty).count() == 0
    base = st.hours_baseline(empty).collect()
    assert len(base) == 1 and base[0].avg_hrs_this_year is None

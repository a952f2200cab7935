"""Generators, approximate percentiles, relanded files and the fill model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from shiftwise.operators.callouts import daily_need_quantiles
from shiftwise.operators.enrich import enrich_callouts
from shiftwise.plans import jobs
from shiftwise.sources import tables as tb


def test_daily_need_quantiles_within_rank_tolerance(spark, small):
    enriched = enrich_callouts(tb.callouts(spark, small), tb.facilities(spark, small), tb.med_units(spark, small))
    daily = (enriched.where("Date IS NOT NULL AND Unit IS NOT NULL")
             .groupBy("Unit", F.to_date("Date").alias("d"))
             .agg(F.coalesce(F.sum("Number_Needed"), F.lit(0)).alias("t")).toPandas())
    got = {r.Unit: r for r in daily_need_quantiles(enriched).collect()}
    for unit, group in daily.groupby("Unit"):
        totals = sorted(group.t)
        n = len(totals)
        assert got[unit].days == n
        for q, value in ((0.5, got[unit].p50), (0.9, got[unit].p90)):
            exact_rank = -(-q * n // 1)
            ranks = [i + 1 for i, v in enumerate(totals) if v == value]
            tolerance = max(1, 0.01 * n)
            assert any(abs(r - exact_rank) <= tolerance for r in ranks)


def test_fill_model_held_out_accuracy(spark, data_root):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scored = jobs.fill_likelihood(spark, f"{data_root}/sf0.01")
    auc = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="y").evaluate(
        scored.select(F.col("Filled").cast("double").alias("y"), F.col("p_filled").alias("p")))
    mean_p, share = scored.agg(F.avg("p_filled"), F.avg(F.col("Filled").cast("double"))).first()
    assert auc >= 0.64
    assert abs(mean_p - share) <= 0.02
    assert scored.where("p_filled < 0 OR p_filled > 1").count() == 0


def test_generated_live_callouts_can_be_landed(spark, small, tmp_dir):
    from shiftwise.plans.sinks import read_landed_csv

    instant = dt.datetime(2024, 1, 15, 7, 0, 0, tzinfo=dt.timezone.utc)
    path = jobs.land_live_callouts(spark, tb.facilities(spark, small), tb.med_units(spark, small), instant,
                                   f"{tmp_dir}/landing", n=12)
    back = read_landed_csv(spark, path)
    assert back.count() == 12
    assert back.columns == ["_c0", "Date", "Shift", "Unit", "Number_Needed", "Reason", "Facility", "Filled"]
    assert {r.Date for r in back.collect()} == {"2024-01-15 00:00:00"}


def test_approximate_median_divisors_are_within_one_percent_of_rank(spark, data_root):
    from shiftwise.operators.staff import weights_by_approx_median

    staff = tb.staff_roster(spark, f"{data_root}/sf0.01")
    row = weights_by_approx_median(staff).select("hrs_divisor", "weekly_divisor").first()
    for column, divisor in (("HrsThisYear", row.hrs_divisor), ("AvgWeeklyHrs", row.weekly_divisor)):
        values = staff.where(F.col(column).isNotNull())
        total = values.count()
        at_most = values.where(F.col(column) <= divisor).count()
        below = values.where(F.col(column) < divisor).count()
        # Some rank of the divisor's value lies within 1% of the median rank.
        assert below / total <= 0.51 and at_most / total >= 0.49

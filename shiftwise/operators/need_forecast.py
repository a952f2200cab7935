"""Forecast of the staff that units need each day, from seasons and weekdays.

All units share one yearly and weekly rhythm, which a Poisson regression learns
from the daily need of all of them together; a unit's part of the need is its
part of the past. So the model sees one row a day, however many requests there are.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.functions.dates import calendar_day

#: Waves in a year that the rhythm is made of.
WAVES = (1,)


def _calendar(spark: SparkSession, first: dt.date, until: dt.date) -> DataFrame:
    """One row for each day from ``first`` up to, not including, ``until``, with the features of the model."""
    day = F.date_add(F.lit(first.isoformat()).cast("date"), F.col("id").cast("int"))
    angle = F.dayofyear("day") * (2 * math.pi / 365.25)
    waves = {f"{name}{k}": wave(angle * k) for k in WAVES for name, wave in (("sin", F.sin), ("cos", F.cos))}
    return spark.range((until - first).days).select(day.alias("day")).withColumns({"weekday": F.weekday("day").cast("double"), **waves})


def need_forecast(requests: DataFrame, first: dt.date, start: dt.date, end: dt.date) -> DataFrame:
    """Expected staff needed for every unit and day from ``start`` up to, not including, ``end``.

    Learns from the requests from ``first`` up to, not including, ``start``;
    days without requests count, requests without a unit don't. Returns day,
    Unit and needed_forecast for each unit among these requests.
    """
    spark = requests.sparkSession
    past = requests.where((F.col("Date") >= F.lit(first)) & (F.col("Date") < F.lit(start)) & F.col("Unit").isNotNull())
    daily = past.groupBy("Unit", calendar_day(F.col("Date")).alias("day")).agg(F.coalesce(F.sum("Number_Needed"), F.lit(0)).alias("need"))
    needed = _calendar(spark, first, start).join(daily.groupBy("day").agg(F.sum("need").alias("need")), "day", "left").fillna(0, ["need"])
    columns = [f"{name}{k}" for k in WAVES for name in ("sin", "cos")]
    model = Pipeline(stages=[
        OneHotEncoder(inputCols=["weekday"], outputCols=["weekdays"], handleInvalid="keep"),
        VectorAssembler(inputCols=["weekdays", *columns], outputCol="features"),
        GeneralizedLinearRegression(family="poisson", link="log", labelCol="need", regParam=1e-6)]).fit(needed)
    total = needed.select(F.sum("need")).scalar()
    shares = daily.groupBy("Unit").agg(F.coalesce(F.try_divide(F.sum("need"), total), F.lit(0.0)).alias("share"))
    days = model.transform(_calendar(spark, start, end)).select("day", "prediction")
    return shares.join(F.broadcast(days)).select(  # one row for each day to forecast
        "day", "Unit", (F.col("share") * F.col("prediction")).cast("double").alias("needed_forecast"))

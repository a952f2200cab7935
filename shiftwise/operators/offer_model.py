"""Who accepts a callout: a logistic-regression model of single offers.

A person's record counts as it stood when they were asked: the offers made to
them before, and how many of these they accepted, shrunk towards the mean of
all offers, so that few answers say little. Later answers are never used. Other
features compare the request with the person's usual shift and unit and with
the facilities where they work. A saved model holds the record's mean as a
feature of the offers it is given, so scoring needs the history again.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.llm.common import saved

CATEGORICAL = ["_shift", "_unit", "_reason", "_weekday"]
NUMERIC = ["_record", "_asked", "_usual_shift", "_usual_unit", "_works_there", "_need", "_known_person"]
#: Offers of average outcome that a person's record is mixed with.
PRIOR_OFFERS = 6.0


def _accepted() -> Column:
    return F.coalesce(F.col("answer") == "accepted", F.lit(False)).cast("double")


def _with_record(offers: DataFrame, asked: Column, accepted: Column, mean: Column) -> DataFrame:
    asked, accepted = F.coalesce(asked, F.lit(0)), F.coalesce(accepted, F.lit(0.0))
    return offers.withColumns({
        "_asked": F.log1p(asked.cast("double")),
        "_record": F.coalesce((accepted + PRIOR_OFFERS * mean) / (asked + PRIOR_OFFERS), F.lit(0.0))})


def with_features(offers: DataFrame, requests: DataFrame, roster: DataFrame, workplaces: DataFrame) -> DataFrame:
    """Add what is known of the request and the person; offers of unknown requests or people stay.

    ``roster`` has one row per person.
    """
    wanted = requests.select("request_id", F.col("Date").alias("_date"), F.col("Shift").alias("_wanted_shift"),
                             F.col("Unit").alias("_wanted_unit"), F.col("Reason").alias("_why"), F.col("Facility").alias("_place"),
                             F.col("Number_Needed").alias("_number"))
    people = roster.select("SSN", F.col("Shift").alias("_own_shift"), F.col("Unit").alias("_own_unit"), F.lit(1.0).alias("_known"))
    places = workplaces.where("Facility is not null").select("SSN", F.col("Facility").alias("_place"), F.lit(1.0).alias("_there")).distinct()
    rows = offers.join(wanted, "request_id", "left").join(people, "SSN", "left").join(places, ["SSN", "_place"], "left")

    def same(a: str, b: str) -> Column:
        return F.coalesce(F.col(a) == F.lower(F.trim(b)), F.lit(False)).cast("double")

    return rows.withColumns({
        "_shift": F.coalesce("_wanted_shift", F.lit("?")), "_unit": F.coalesce("_wanted_unit", F.lit("?")),
        "_reason": F.coalesce("_why", F.lit("?")), "_weekday": F.coalesce(F.dayofweek("_date").cast("string"), F.lit("?")),
        "_wanted_shift": F.lower("_wanted_shift"), "_wanted_unit": F.lower("_wanted_unit")}).withColumns({
            "_usual_shift": same("_wanted_shift", "_own_shift"), "_usual_unit": same("_wanted_unit", "_own_unit"),
            "_works_there": F.coalesce("_there", F.lit(0.0)), "_need": F.coalesce("_number", F.lit(0)).cast("double"),
            "_known_person": F.coalesce("_known", F.lit(0.0))})


def train(history: DataFrame, requests: DataFrame, roster: DataFrame, workplaces: DataFrame) -> PipelineModel:
    """Fit the model on past offers; one without an answer was not accepted.

    The features are stored once: the fit reads them several times.
    """
    rows = history.withColumn("_label", _accepted()).withColumn("_at", F.unix_micros(F.col("offered_at").cast("timestamp")))
    before = Window.partitionBy("SSN").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    mean = history.select(F.avg(_accepted())).scalar()
    rows = _with_record(rows, F.count(F.lit(1)).over(before), F.sum("_label").over(before), mean)
    stages = [
        StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_index" for c in CATEGORICAL], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_index" for c in CATEGORICAL], outputCols=[f"{c}_vector" for c in CATEGORICAL]),
        VectorAssembler(inputCols=[*NUMERIC, *[f"{c}_vector" for c in CATEGORICAL]], outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="_label", maxIter=50, regParam=1e-4)]
    features = with_features(rows, requests, roster, workplaces).select("_label", *NUMERIC, *CATEGORICAL)
    return Pipeline(stages=stages).fit(saved(features))


def score(model: PipelineModel, offers: DataFrame, history: DataFrame, requests: DataFrame, roster: DataFrame,
          workplaces: DataFrame) -> DataFrame:
    """Offers with ``p_accepted``, the chance that each is accepted, from the people's records in ``history``.

    The answers of ``offers`` themselves are not read.
    """
    records = history.groupBy("SSN").agg(F.count(F.lit(1)).alias("_offers"), F.sum(_accepted()).alias("_yes"))
    asked = offers.select("request_id", "SSN", "offered_at").join(records, "SSN", "left")
    rows = _with_record(asked, F.col("_offers"), F.col("_yes"), history.select(F.avg(_accepted())).scalar())
    scored = model.transform(with_features(rows, requests, roster, workplaces))
    return scored.select("request_id", "SSN", "offered_at", vector_to_array("probability")[1].alias("p_accepted"))

"""Fill likelihood: a logistic-regression model of whether a callout gets filled.

Features come from the callout itself: shift, unit, reason and facility
(one-hot, unseen codes get their own slot), staff needed, hour of day, whether
the file gave a bare date, and how many days after its date the row landed.
Training and scoring are Spark ML pipelines, so both run distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ["Shift", "Unit", "Reason", "Facility"]
NUMERIC = ["_need", "_need_missing", "_hour", "_bare_date", "_late_days", "_late_missing"]


def with_features(callouts: DataFrame) -> DataFrame:
    """Callouts plus the numeric feature columns (categoricals stay text)."""
    late = F.datediff(F.col("landed_at"), F.col("Date"))
    return callouts.withColumns({
        "_need": F.coalesce(F.col("Number_Needed"), F.lit(0)).cast("double"),
        "_need_missing": F.col("Number_Needed").isNull().cast("double"),
        "_hour": F.coalesce(F.hour("Date"), F.lit(-1)).cast("double"),
        "_bare_date": F.coalesce(F.date_format("Date", "HH:mm:ss") == "00:00:00", F.lit(False)).cast("double"),
        "_late_days": F.greatest(F.coalesce(late, F.lit(0)), F.lit(0)).cast("double"),
        "_late_missing": late.isNull().cast("double"),
        **{f"_{c}_text": F.coalesce(F.col(c), F.lit("<null>")) for c in CATEGORICAL},
    })


def _pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=f"_{c}_text", outputCol=f"_{c}_idx", handleInvalid="keep")
                for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"_{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"_{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"_{c}_vec" for c in CATEGORICAL] + NUMERIC, outputCol="_features")
    model = LogisticRegression(featuresCol="_features", labelCol="_label", maxIter=100, regParam=1e-4)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def train(history: DataFrame) -> PipelineModel:
    """Fit the model on callouts with a known outcome."""
    rows = with_features(history.where(F.col("Filled").isNotNull()))
    return _pipeline().fit(rows.withColumn("_label", F.col("Filled").cast("double")))


def score(model: PipelineModel, callouts: DataFrame) -> DataFrame:
    """Callouts with ``p_filled``, the model's chance that Filled is true."""
    scored = model.transform(with_features(callouts))
    return scored.select(*callouts.columns, vector_to_array("probability")[1].alias("p_filled"))


def save(model: PipelineModel, path: str) -> None:
    """Save the fitted pipeline for later scoring."""
    model.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    """Load a saved pipeline."""
    return PipelineModel.load(path)

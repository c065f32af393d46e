"""Which customers are likely to stop transacting, learnt from those who stopped before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FEATURES = ("pace", "idle")


def _figures(cutoff: dt.date, days: int) -> Column:
    """A customer's rows known at ``cutoff``, the last day among them, and whether none came in the ``days`` after it."""
    limit, day = F.lit(cutoff), F.to_date("event_ts")
    known = F.col("batch_date") <= limit
    after = (F.col("batch_date") > limit) & (F.col("batch_date") <= F.lit(cutoff + dt.timedelta(days=days))) & (day > limit)
    return F.struct(F.count_if(known).alias("known_transactions"), F.max(F.when(known, day)).alias("last_day"),
                    (F.count_if(after) == 0).alias("has_left"))


def _features(figures: DataFrame, cutoff: dt.date, first: dt.date) -> DataFrame:
    """Model inputs that mean the same at any cutoff: transactions a day, and days since the last one."""
    known_days = max((cutoff - first).days + 1, 1)
    idle = F.greatest(F.datediff(F.lit(cutoff), "last_day"), F.lit(0))
    return figures.where("known_transactions > 0").withColumns({
        "pace": F.log(F.col("known_transactions") / F.lit(float(known_days))), "idle": F.log1p(idle),
        "label": F.col("has_left").cast("double")})


def churn_risk(silver: DataFrame, first: dt.date, last: dt.date, model_path: str, days: int = 30) -> DataFrame:
    """Each customer known ``days`` before ``last``, with the chance of no transaction since and whether there was none.

    The model learns from the ``days`` before that cutoff: who was known at their start and gone at their
    end.  ``first`` and ``last`` are the delivery dates that ``silver`` spans.  Without such customers to learn from
    every chance is one half.  The fitted model is saved at ``model_path``.
    """
    cutoff = last - dt.timedelta(days=days)
    earlier = cutoff - dt.timedelta(days=days)
    customers = silver.where("customer_id is not null and event_ts is not null").groupBy("customer_id").agg(
        _figures(earlier, days).alias("then"), _figures(cutoff, days).alias("now"))
    past = _features(customers.select("then.*"), earlier, first)
    known = _features(customers.select("customer_id", "now.*"), cutoff, first)
    columns = ["customer_id", "known_transactions", "has_left"]
    if past.isEmpty():
        return known.select(*columns, F.lit(0.5).alias("leave_score"))
    steps = [VectorAssembler(inputCols=list(_FEATURES), outputCol="features"), LogisticRegression(regParam=0.001)]
    Pipeline(stages=steps).fit(past).write().save(model_path)
    scored = PipelineModel.load(model_path).transform(known)
    return scored.select(*columns, vector_to_array("probability")[1].alias("leave_score"))

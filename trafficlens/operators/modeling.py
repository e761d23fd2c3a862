"""Predictive jobs: purchase propensity of sessions and a sessions / revenue forecast.

The propensity model is an MLlib pipeline (feature hashing and logistic
regression) trained and applied on the cluster. The forecast is
each channel's level over the last four weeks times the weekday profile of its
point of sale, computed with grouped aggregates and generated calendars.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.cleaning import fill_not_set, is_calendar_date
from trafficlens.session import materialize

# Events a model may look at: everything except the outcome-revealing ones.
BEHAVIOUR_EVENTS = ("session_start", "page_view", "view_item", "scroll", "user_engagement",
                    "add_to_cart", "view_search_results")
# Campaign names are kept as a column but not encoded: thousands of rare names mostly add noise.
CATEGORICAL = ("property_id", "source_medium", "channel_group", "start_hour", "weekday")
HASHED_LABELS = 1 << 14


def propensity_features(sessions: DataFrame) -> DataFrame:
    """Session features allowed for the propensity model, plus the purchase label."""
    behaviour = sum((F.col(f"n_{n}") for n in BEHAVIOUR_EVENTS), F.lit(0))
    return sessions.select(
        "user_pseudo_id", "session_id", "start_ts",
        F.coalesce("property_id", F.lit("(none)")).alias("property_id"),
        fill_not_set("source_medium").alias("source_medium"),
        fill_not_set("campaign").alias("campaign"),
        "channel_group",
        F.hour("start_ts").cast("string").alias("start_hour"),
        F.dayofweek("start_ts").cast("string").alias("weekday"),
        *[F.log1p(F.col(f"n_{n}").cast("double")).alias(f"log_{n}") for n in BEHAVIOUR_EVENTS],
        *[(F.col(f"n_{n}") > 0).cast("double").alias(f"has_{n}") for n in BEHAVIOUR_EVENTS],
        F.log1p(behaviour.cast("double")).alias("log_behaviour_events"),
        (F.col("purchases") > 0).cast("double").alias("label"),
    )


def purchase_propensity(sessions: DataFrame, split_date: str = "2025-05-01") -> DataFrame:
    """Train on sessions starting before ``split_date``; score every session from it on."""
    # The optimizer passes over the training rows many times; they are computed once.
    feats = materialize(propensity_features(sessions))
    split = F.to_timestamp_ntz(F.lit(f"{split_date} 00:00:00"))
    train = feats.where(F.col("start_ts") < split)
    score = feats.where(F.col("start_ts") >= split)
    # Hashing needs no list of labels, which would grow with the data.
    hasher = FeatureHasher(inputCols=list(CATEGORICAL), outputCol="labels", numFeatures=HASHED_LABELS)
    numeric = ([f"log_{n}" for n in BEHAVIOUR_EVENTS] + [f"has_{n}" for n in BEHAVIOUR_EVENTS]
               + ["log_behaviour_events"])
    assembler = VectorAssembler(inputCols=["labels", *numeric], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                            elasticNetParam=0.0)
    model = Pipeline(stages=[hasher, assembler, lr]).fit(train)
    return model.transform(score).select(
        "user_pseudo_id", "session_id", vector_to_array("probability")[1].alias("score"))


def roc_auc(scored: DataFrame, labels: DataFrame) -> float:
    """Area under the ROC curve of ``score`` against the purchase label (one bounded number)."""
    j = scored.join(labels, ["user_pseudo_id", "session_id"])
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC")
    return float(ev.evaluate(j))


def sessions_forecast(daily: DataFrame, horizon: int = 28, history_days: int = 28,
                      as_of: str | dt.date | None = None) -> DataFrame:
    """Forecast of daily sessions and revenue per point of sale and channel.

    Each future day gets the channel's daily mean over the last ``history_days`` days before the
    forecast start (missing days count as zero), times how much its weekday differs from the mean day
    in the whole point of sale. A small channel's own weekdays would mostly be noise. The start is the day after ``as_of``, the last full day. By default the last date present
    counts as still running: it is forecast too, and only the days before it are history.
    """
    d = materialize(daily.where(is_calendar_date("report_date"))
                    .select("point_of_sale", "channel_group", F.to_date("report_date").alias("day"), "sessions", "revenue"))
    if as_of is None:
        last = d.agg(F.date_sub(F.max("day"), 1).alias("last"))
    else:
        last = d.sparkSession.createDataFrame([(str(as_of),)], "last string").select(F.to_date("last").alias("last"))
    # The one-row forecast start is attached by a broadcast equi-join on a constant key.
    groups = (d.select("point_of_sale", "channel_group").distinct().withColumn("_one", F.lit(1))
              .join(F.broadcast(last.withColumn("_one", F.lit(1))), "_one").drop("_one"))
    hist_cal = groups.select("point_of_sale", "channel_group",
                             F.explode(F.sequence(F.date_sub("last", history_days - 1), F.col("last"))).alias("day"))
    hist = hist_cal.join(d, ["point_of_sale", "channel_group", "day"], "left")
    keys, measures = ["point_of_sale", "channel_group"], ["sessions", "revenue"]
    means = [(F.sum(F.coalesce(F.col(m).cast("double"), F.lit(0.0))) / F.count(F.lit(1))).alias(m) for m in measures]
    level = hist.groupBy(*keys).agg(*means)
    usual = hist.groupBy("point_of_sale").agg(*(m.alias(f"usual_{n}") for m, n in zip(means, measures)))
    weekday = hist.groupBy("point_of_sale", F.dayofweek("day").alias("wd")).agg(
        *(m.alias(f"weekday_{n}") for m, n in zip(means, measures))).join(usual, "point_of_sale")
    wk = level.join(weekday, "point_of_sale").select(*keys, "wd", *(
        F.when(F.col(f"usual_{m}") != 0, F.col(m) * F.col(f"weekday_{m}") / F.col(f"usual_{m}")).alias(f"{m}_forecast")
        for m in measures))
    fut = groups.select("point_of_sale", "channel_group",
                        F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", horizon))).alias("day"))
    return (fut.withColumn("wd", F.dayofweek("day")).join(wk, ["point_of_sale", "channel_group", "wd"], "left")
            .select("point_of_sale", "channel_group", F.date_format("day", "yyyy-MM-dd").alias("forecast_date"),
                    F.coalesce("sessions_forecast", F.lit(0.0)).alias("sessions_forecast"),
                    F.coalesce("revenue_forecast", F.lit(0.0)).alias("revenue_forecast")))

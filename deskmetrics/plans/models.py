"""Learned views of the clean tickets, with Spark ML.

* :func:`breach_risk_model` - logistic regression on intake fields that
  predicts whether a resolved ticket breaches its SLA; trained on tickets
  created before a cut-off date and scoring those created on or after it.
* :func:`csat_prediction` - linear regression of the satisfaction score of
  resolved tickets on their handling fields, with the same time split.
* :func:`ticket_clusters` - k-means over standardized handling profiles.
* :func:`weekly_volume_forecast` - per-team linear trend over the recent
  weekly history, fitted with grouped sums (one small aggregate per team).

Training runs as distributed Spark jobs over the whole clean table; no
ticket rows pass through the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.functions.times import week_label, week_start
from deskmetrics.plans.reports import labeled, resolved

# Tickets created before this day train the models; later ones are scored.
SPLIT_DATE = "2025-10-01"
INTAKE_LABELS = ["priority", "category", "assigned_team", "channel", "source_system"]
SEED = 42


def _fit_cached(pipeline: Pipeline, train: DataFrame):
    """Fit on a persisted copy of ``train``: iterative optimizers pass over it many times,
    and without the cache each pass would rerun the cleaning shuffle."""
    cached = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline.fit(cached)
    finally:
        cached.unpersist()


def _split_flag() -> F.Column:
    return F.col("created_at") < F.expr(f"TIMESTAMP_NTZ'{SPLIT_DATE} 00:00:00'")


def _label_features(prefix: str = "") -> list:
    """Index all intake labels in one pass, then one-hot encode them."""
    indexed = [f"{prefix}{c}_ix" for c in INTAKE_LABELS]
    return [
        StringIndexer(inputCols=INTAKE_LABELS, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=[f"{prefix}{c}_oh" for c in INTAKE_LABELS], handleInvalid="keep"),
    ]


def _intake_columns(df: DataFrame) -> DataFrame:
    minutes = F.col("first_response_minutes")
    target = F.col("first_response_target_min").cast("double")
    return df.withColumns(
        {
            # Missing and blank labels become named levels of their own.
            **{c: F.when(F.coalesce(F.col(c), F.lit("")) == "", F.lit("(missing)")).otherwise(F.col(c)) for c in INTAKE_LABELS},
            "f_minutes": F.log1p(F.greatest(minutes, F.lit(0.0))),
            "f_target": F.log1p(target),
            "f_ratio": minutes / target,
            "f_late_response": (minutes > target).cast("double"),
            "f_hour": F.hour("created_at").cast("double"),
            "f_weekday": F.dayofweek(F.to_date("created_at")).cast("double"),
        }
    )


INTAKE_NUMERIC = ["f_minutes", "f_target", "f_ratio", "f_late_response", "f_hour", "f_weekday"]


def breach_risk_model(clean: DataFrame) -> DataFrame:
    """Breach probability of each resolved ticket created on or after the cut-off.

    Features use only intake fields (labels, response minutes and target,
    creation time); the label is 1 when overall_sla_met is 0.
    """
    rows = _intake_columns(clean.filter(resolved())).withColumn(
        "label", (F.col("overall_sla_met") == 0).cast("double")
    )
    train, score = rows.filter(_split_flag()), rows.filter(~_split_flag())
    assembler = VectorAssembler(
        inputCols=[f"{c}_oh" for c in INTAKE_LABELS] + INTAKE_NUMERIC, outputCol="features", handleInvalid="keep"
    )
    stages = _label_features() + [assembler, LogisticRegression(maxIter=20, regParam=0.01, elasticNetParam=0.0)]
    model = _fit_cached(Pipeline(stages=stages), train)
    return model.transform(score).select(
        "ticket_id", vector_to_array("probability")[1].alias("breach_probability")
    )


def csat_prediction(clean: DataFrame) -> DataFrame:
    """Predicted satisfaction of every resolved ticket without a score.

    Learnt from all resolved tickets that have one.
    """
    rows = _intake_columns(clean.filter(resolved())).withColumns(
        {
            "f_hours": F.log1p(F.greatest(F.col("resolution_hours"), F.lit(0.0))),
            "f_met": F.col("overall_sla_met").cast("double"),
            "f_reopened": F.col("is_reopened").cast("double"),
        }
    )
    train, score = rows.filter(F.col("csat_score").isNotNull()), rows.filter(F.col("csat_score").isNull())
    assembler = VectorAssembler(
        inputCols=[f"{c}_oh" for c in INTAKE_LABELS] + INTAKE_NUMERIC + ["f_hours", "f_met", "f_reopened"],
        outputCol="features",
        handleInvalid="keep",
    )
    stages = _label_features() + [assembler, LinearRegression(labelCol="csat_score", regParam=0.01)]
    model = _fit_cached(Pipeline(stages=stages), train)
    predicted = F.least(F.greatest(F.col("prediction"), F.lit(1.0)), F.lit(5.0))
    return model.transform(score).select("ticket_id", predicted.alias("predicted_csat"))


def ticket_clusters(clean: DataFrame, k: int = 6) -> DataFrame:
    """Cluster of each clean ticket by handling profile (response, resolution, outcome flags)."""
    hours = F.when(resolved(), F.log1p(F.greatest(F.col("resolution_hours"), F.lit(0.0)))).otherwise(F.lit(0.0))
    rows = clean.withColumns(
        {
            "p_response": F.log1p(F.greatest(F.col("first_response_minutes"), F.lit(0.0))),
            "p_hours": hours,
            "p_resolved": resolved().cast("double"),
            "p_response_met": F.col("first_response_sla_met").cast("double"),
            "p_resolution_met": F.coalesce(F.col("resolution_sla_met"), F.lit(0)).cast("double"),
            "p_reopened": F.col("is_reopened").cast("double"),
        }
    )
    inputs = ["p_response", "p_hours", "p_resolved", "p_response_met", "p_resolution_met", "p_reopened"]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="raw_features", handleInvalid="keep"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = _fit_cached(pipeline, rows.select("ticket_id", "priority", "assigned_team", "status", *inputs))
    return model.transform(rows).select("ticket_id", F.col("cluster").cast("int"), "priority", "assigned_team", "status")


def weekly_volume_forecast(clean: DataFrame, horizon: int = 4) -> DataFrame:
    """Per team, forecast ticket volume for the ``horizon`` weeks after the last complete week.

    A least-squares line through all complete weeks since the first ticket
    (empty weeks count as 0), fitted from grouped sums; forecasts are clipped
    at 0. The newest week counts as complete only if a ticket was created on
    its Sunday.
    """
    weekly = (
        labeled(clean, "assigned_team")
        .groupBy("assigned_team", week_start(F.col("created_at")).alias("week"))
        .agg(F.count(F.lit(1)).alias("tickets"))
    )
    newest = F.max(F.col("created_at").cast("date"))
    last = labeled(clean, "assigned_team").agg(
        F.date_sub(F.trunc(F.date_add(newest, 1), "week"), 7).alias("_last"), F.min(week_start(F.col("created_at"))).alias("_first")
    )
    teams = weekly.select("assigned_team").distinct()
    grid = teams.crossJoin(last).select(
        "assigned_team",
        "_last",
        F.explode(F.sequence(F.least(F.lit(0), F.floor(F.datediff("_first", "_last") / 7).cast("int")), F.lit(0))).alias("x"),
    ).withColumn("week", F.date_add("_last", F.col("x") * 7))
    history = grid.join(weekly, ["assigned_team", "week"], "left").fillna(0, subset=["tickets"])
    fit = history.groupBy("assigned_team", "_last").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("x").alias("sx"),
        F.sum("tickets").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * F.col("tickets")).alias("sxy"),
    )
    slope = (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / (
        F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    )
    fit = fit.withColumn("slope", F.coalesce(slope, F.lit(0.0))).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n")
    )
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    return ahead.select(
        "assigned_team",
        week_label(F.date_add("_last", F.col("h") * 7).cast("timestamp_ntz")).alias("forecast_week"),
        F.greatest(F.col("intercept") + F.col("slope") * F.col("h"), F.lit(0.0)).alias("forecast_tickets"),
    ).orderBy("assigned_team", "forecast_week")

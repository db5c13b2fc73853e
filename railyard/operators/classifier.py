"""Transport mode of routes whose type code is unknown, learned from the routes that have one.

Features come from everything but the code: words of the route's names and
colour, its agency's name, and the shape of its timetable (trips, calls per
trip, trip duration, on-demand share).  Timetable features are aggregated per
trip and then per route, so the large stop-times table is reduced before any
join.  The model is Spark ML's multinomial logistic regression on hashed words
plus scaled numbers.  A fixed hash of the route key deals routes into five folds:
one is held out to score the model, the others choose how strongly it is
regularised, since a small feed set has far fewer routes than words.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import (HashingTF, IndexToString, RegexTokenizer, StandardScaler, StringIndexer,
                                VectorAssembler)
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard import config
from railyard.functions.text import fold_accents
from railyard.functions.values import mode_category
from railyard.operators.network import first_routes

NUMERIC = ["log_trips", "calls_per_trip", "log_minutes", "on_demand_share", "short_name_len"]
#: Folds that routes are dealt into, and the penalties tried; of equally good ones the first is taken.
FOLDS, PENALTIES = 5, [1.0, 0.1, 0.01]


def _seconds(t):
    parts = F.regexp_extract(t, r"^\s*(\d+):(\d\d):(\d\d)\s*$", 0)
    h = F.regexp_extract(t, r"^\s*(\d+):", 1)
    m = F.regexp_extract(t, r":(\d\d):", 1)
    s = F.regexp_extract(t, r":(\d\d)\s*$", 1)
    return F.when(parts != "", h.cast("long") * 3600 + m.cast("long") * 60 + s.cast("long"))


def route_features(routes: DataFrame, trips: DataFrame, stop_times: DataFrame, agency: DataFrame) -> DataFrame:
    """One row per (feed, route) with its words, timetable measures and known mode (or NULL)."""
    r = first_routes(routes)
    per_trip = (stop_times.where(F.col("trip_id").isNotNull())
                .withColumn("sec", _seconds(F.col("arrival_time")))
                .groupBy("dataset_id", "trip_id")
                .agg(F.count("*").alias("calls"), (F.max("sec") - F.min("sec")).alias("span"),
                     F.avg((F.col("drop_off_type") == "2").cast("double")).alias("od")))
    trip_route = trips.where(F.col("trip_id").isNotNull()).select("dataset_id", "trip_id", "route_id").distinct()
    per_route = (per_trip.join(trip_route, ["dataset_id", "trip_id"])
                 .groupBy("dataset_id", "route_id")
                 .agg(F.count("*").alias("trips"), F.avg("calls").alias("calls_per_trip"),
                      F.avg("span").alias("span"), F.avg("od").alias("on_demand_share")))
    names = agency.groupBy("dataset_id", "agency_id").agg(F.min("agency_name").alias("agency_name"))
    words = F.concat_ws(" ", F.concat(F.lit("s_"), F.coalesce("route_short_name", F.lit(""))),
                        "route_short_name", "route_long_name", "agency_name",
                        F.concat(F.lit("c_"), F.coalesce("route_color", F.lit(""))))
    mode = mode_category(F.col("route_type"))
    return (r.join(per_route, ["dataset_id", "route_id"], "left")
            .join(names, ["dataset_id", "agency_id"], "left")
            .select("dataset_id", "route_id",
                    F.lower(fold_accents(words)).alias("text"),
                    F.log1p(F.coalesce("trips", F.lit(0))).alias("log_trips"),
                    F.coalesce("calls_per_trip", F.lit(0.0)).alias("calls_per_trip"),
                    F.log1p(F.coalesce(F.col("span") / 60.0, F.lit(0.0))).alias("log_minutes"),
                    F.coalesce("on_demand_share", F.lit(0.0)).alias("on_demand_share"),
                    F.coalesce(F.length("route_short_name"), F.lit(0)).cast("double").alias("short_name_len"),
                    F.when(mode != config.UNKNOWN_MODE, mode).alias("mode")))


def holdout(df: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Deals routes into folds by the hash of '<feed>_<route>' and marks fold 0 as held out."""
    key = F.concat(F.col("dataset_id"), F.lit("_"), F.col("route_id"))
    return (df.withColumn("fold", F.pmod(F.xxhash64(key), F.lit(folds)).cast("int"))
            .withColumn("held_out", F.col("fold") == 0))


def _preparation() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="mode", outputCol="label", handleInvalid="skip"),
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}_]+"),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 14),
        VectorAssembler(inputCols=NUMERIC, outputCol="num"),
        StandardScaler(inputCol="num", outputCol="num_scaled"),
        VectorAssembler(inputCols=["tf", "num_scaled"], outputCol="features"),
    ])


def _fit(ready: DataFrame):
    """The regression with the penalty that does best over the folds of the training rows.

    Where some fold is empty there are too few routes to compare, and the strongest penalty is taken.
    """
    regression = LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=PENALTIES[0],
                                    family="multinomial")
    ready = ready.select("features", "label", (F.col("fold") - 1).alias("fold"))
    if ready.select("fold").distinct().count() < FOLDS - 1:
        return regression.fit(ready)
    search = CrossValidator(estimator=regression, numFolds=FOLDS - 1, foldCol="fold", parallelism=4,
                            estimatorParamMaps=ParamGridBuilder().addGrid(regression.regParam, PENALTIES).build(),
                            evaluator=MulticlassClassificationEvaluator(metricName="accuracy"))
    return search.fit(ready).bestModel


@dataclass
class ModeModel:
    model: PipelineModel
    held_out_accuracy: float
    baseline_accuracy: float


def train(features: DataFrame) -> ModeModel:
    """Fit on the routes with a known mode outside the held-out fifth and score the fifth."""
    known = holdout(features.where(F.col("mode").isNotNull()))
    train_rows = known.where(~F.col("held_out"))
    test_rows = known.where("held_out")
    preparation = _preparation().fit(train_rows)
    model = PipelineModel([*preparation.stages, _fit(preparation.transform(train_rows))])
    labels = model.stages[0].labels
    scored = model.transform(test_rows)
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0] or 0.0
    majority = labels[0] if labels else None
    base = test_rows.agg(F.avg((F.col("mode") == F.lit(majority)).cast("double"))).first()[0] or 0.0
    return ModeModel(model, float(acc), float(base))


def predict_unknown(fitted: ModeModel, features: DataFrame) -> DataFrame:
    """Predicted mode of every route whose type code maps to no mode."""
    unknown = features.where(F.col("mode").isNull()).withColumn("mode", F.lit(None).cast("string"))
    labels = fitted.model.stages[0].labels
    scored = fitted.model.transform(unknown.fillna({"mode": labels[0]}))
    back = IndexToString(inputCol="prediction", outputCol="predicted_mode", labels=labels)
    return back.transform(scored).select("dataset_id", "route_id", "predicted_mode")

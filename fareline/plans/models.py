"""Learned expectations over clean trips: tip percentage of card trips and trip duration.

Both are Spark ML pipelines (categorical columns one-hot encoded, then a
regularised linear regression fitted with distributed aggregation). Trips are
split into training and held-out sets by a hash of the deduplication key,
so the split is the same on every run and independent of partitioning.
Fitting reads the trips many times, so the model inputs are persisted.
"""

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.derive import null_aware_hash
from fareline.plans.gold import card_fares
from fareline.schemas import DEDUPE_KEY

HOLDOUT_PERCENT = 20
# Duration and tip follow distance linearly up to here and by its logarithm beyond, so a stray reading has no leverage.
LINEAR_MILES = 100.0
DISTANCE_FEATURES = ["near_distance", "log_distance", "no_distance"]
# Regularisation strengths tried; the one with the lowest error on a validation share of the training trips is kept.
REG_PARAMS = [0.001, 0.01, 0.1, 1.0, 10.0]


def holdout_flag(percent: int = HOLDOUT_PERCENT):
    """True for trips in the held-out share, chosen by a hash of the trip key."""
    return F.pmod(null_aware_hash(*DEDUPE_KEY), F.lit(100)) < percent


def _finite(c):
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def _with_distance_features(trips: DataFrame) -> DataFrame:
    """Add the distance features; a trip without a usable distance is marked and counts as 0 miles."""
    miles = F.when(_finite(F.col("distance")), F.greatest("distance", F.lit(0.0))).otherwise(0.0)
    return trips.withColumns(
        {
            "near_distance": F.least(miles, F.lit(LINEAR_MILES)),
            "log_distance": F.log1p(miles),
            "no_distance": (~_finite(F.col("distance"))).cast("double"),
        }
    )


def _pipeline(categorical, numeric, label: str, prediction: str) -> TrainValidationSplit:
    """One-hot categories, assemble, ridge regression; the strength is chosen on a validation share."""
    indexed = [f"_{c}_idx" for c in categorical]
    encoded = [f"_{c}_vec" for c in categorical]
    regression = LinearRegression(featuresCol="_features", labelCol=label, predictionCol=prediction, elasticNetParam=0.0)
    stages = [
        StringIndexer(inputCols=categorical, outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded + numeric, outputCol="_features", handleInvalid="error"),
        regression,
    ]
    grid = ParamGridBuilder().addGrid(regression.regParam, REG_PARAMS).build()
    evaluator = RegressionEvaluator(labelCol=label, predictionCol=prediction, metricName="rmse")
    return TrainValidationSplit(
        estimator=Pipeline(stages=stages), estimatorParamMaps=grid, evaluator=evaluator, trainRatio=0.8, seed=7
    )


def tip_model_frame(clean: DataFrame) -> DataFrame:
    """Card trips with a known tip percentage, with model inputs prepared."""
    cards = card_fares(clean).filter(_finite(F.col("tip_pct")))
    rows = cards.select(
        *DEDUPE_KEY,
        F.col("pulocationid").cast("string").alias("pu_zone_id"),
        F.col("pickup_hour").cast("string").alias("hour"),
        "day_of_week",
        F.col("trip_distance").alias("distance"),
        F.coalesce(F.col("is_airport_trip").cast("double"), F.lit(0.0)).alias("airport"),
        (F.col("tip_pct") * 100).alias("tip_pct"),
        holdout_flag().alias("held_out"),
    )
    return _with_distance_features(rows)


def tip_pct_model(clean: DataFrame) -> DataFrame:
    """Fit on the training trips; score the held-out trips: actual and predicted tip percentage."""
    data = tip_model_frame(clean).persist()
    pipeline = _pipeline(["pu_zone_id", "hour", "day_of_week"], [*DISTANCE_FEATURES, "airport"], "tip_pct", "predicted_tip_pct")
    model = pipeline.fit(data.filter(~F.col("held_out"))).bestModel
    scored = model.transform(data.filter(F.col("held_out")))
    return scored.select(
        *DEDUPE_KEY,
        "pu_zone_id",
        "hour",
        "day_of_week",
        "distance",
        "airport",
        "tip_pct",
        F.round("predicted_tip_pct", 3).alias("predicted_tip_pct"),
        F.round(F.col("predicted_tip_pct") - F.col("tip_pct"), 3).alias("error"),
    )


def duration_model_frame(clean: DataFrame) -> DataFrame:
    rows = clean.select(
        *DEDUPE_KEY,
        F.col("pulocationid").cast("string").alias("pu_zone_id"),
        F.col("dolocationid").cast("string").alias("do_zone_id"),
        F.col("pickup_hour").cast("string").alias("hour"),
        F.col("trip_distance").alias("distance"),
        "duration_min",
        holdout_flag().alias("held_out"),
    )
    return _with_distance_features(rows)


def trip_duration_model(clean: DataFrame, far_sigmas: float = 3.0) -> DataFrame:
    """Expected duration per trip from zones, hour and distance; flag trips far from it.

    The model is fitted on the training trips; the spread of its errors there
    (root mean square) sets the threshold: a trip is far when its duration
    differs from the expectation by more than ``far_sigmas`` times that spread.
    Every trip is scored, with a held_out column saying which were unseen;
    trips of zero minutes teach the model nothing but are scored and flagged.
    """
    data = duration_model_frame(clean).persist()
    pipeline = _pipeline(
        ["pu_zone_id", "do_zone_id", "hour"], DISTANCE_FEATURES, "duration_min", "expected_duration_min"
    )
    train = data.filter(~F.col("held_out") & (F.col("duration_min") > 0))
    model = pipeline.fit(train).bestModel
    spread = model.stages[-1].summary.rootMeanSquaredError
    scored = model.transform(data)
    residual = F.col("duration_min") - F.col("expected_duration_min")
    return scored.select(
        *DEDUPE_KEY,
        "pu_zone_id",
        "do_zone_id",
        "hour",
        "distance",
        "duration_min",
        F.round("expected_duration_min", 2).alias("expected_duration_min"),
        F.round(residual, 2).alias("residual_min"),
        (F.abs(residual) > F.lit(far_sigmas * spread)).alias("is_far"),
        "held_out",
    )


def regression_quality(scored: DataFrame, actual: str, predicted: str, baseline: float) -> DataFrame:
    """One row: rows, RMSE and MAE of the predictions, and RMSE of a constant baseline prediction."""
    err = F.col(predicted) - F.col(actual)
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg((F.lit(baseline) - F.col(actual)) ** 2)).alias("baseline_rmse"),
    )

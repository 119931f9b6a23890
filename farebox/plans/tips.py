"""Predicting what card passengers tip."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Payment type of trips paid by card; only their tips are recorded.
CARD = 1
DEFAULT_DAY = "2020-01-01"
# Amounts that are known before the passenger tips.
AMOUNTS = ("fare_amount", "trip_distance", "extra", "mta_tax", "tolls_amount", "improvement_surcharge", "congestion_surcharge", "passenger_count")
# Amounts beyond this count as this, so that a slip of the meter doesn't bend the model.
MOST = 500.0
# The same for the tips that are learned from, as a few huge ones would outweigh thousands of ordinary ones.
MOST_TIP = 50.0


def _usable(c: Column, most: float = MOST) -> Column:
    """A number within the bounds, or null if it is missing, NaN or infinite."""
    return F.when(~F.isnan(c) & (F.abs(c) != float("inf")), F.greatest(F.least(c, F.lit(most)), F.lit(-most)))


def trip_features(trips: DataFrame) -> dict[str, Column]:
    """What the prediction looks at: amounts, a mark for each missing one, minutes on the way and the time of day."""
    found: dict[str, Column] = {}
    minutes = F.expr("timestampdiff(SECOND, tpep_pickup_datetime, tpep_dropoff_datetime)") / 60
    for name, value in {**{c: F.col(c).cast("double") for c in AMOUNTS if c in trips.columns}, "minutes": minutes}.items():
        found[f"_{name}"] = F.coalesce(_usable(value), F.lit(0.0))
        found[f"_no_{name}"] = _usable(value).isNull().cast("double")
    hour = F.hour("tpep_pickup_datetime")
    found["_night"] = ((hour >= 20) | (hour < 6)).cast("double")
    found["_weekend"] = F.dayofweek("tpep_pickup_datetime").isin(1, 7).cast("double")
    return found


def predict_tips(trips: DataFrame, day: str = DEFAULT_DAY) -> DataFrame:
    """Card trips from ``day`` on with ``predicted_tip``, learned from all card trips before it that have a tip.

    A linear model is fitted to all of these by Spark, in one pass. Neither the tip nor the total, which contains it, is looked at.
    Repeats stay, and trips without some values are predicted from the others. Fails if there is nothing to learn from.
    """
    cut = F.lit(f"{dt.date.fromisoformat(day)} 00:00:00").cast("timestamp_ntz")
    card = trips.where(F.col("payment_type") == CARD)
    features = trip_features(trips)
    past = card.where((F.col("tpep_pickup_datetime") < cut) & _usable(F.col("tip_amount")).isNotNull()).select(
        _usable(F.col("tip_amount"), MOST_TIP).alias("_tip"), *[c.alias(name) for name, c in features.items()])
    if past.isEmpty():
        raise ValueError(f"no card trips with a tip before {day}")
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(features), outputCol="_features"),
        LinearRegression(featuresCol="_features", labelCol="_tip", predictionCol="predicted_tip", solver="normal", regParam=1e-4),
    ]).fit(past)
    later = card.where(F.col("tpep_pickup_datetime") >= cut).select("*", *[c.alias(name) for name, c in features.items()])
    return model.transform(later).drop(*features, "_features")

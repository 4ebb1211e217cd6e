"""Attendance model: predict an event's turnout from its words, city and weekday.

The effects of words, city and weekday multiply, so a regularised linear regression learns the logarithm of
the turnout from hashed terms. Training and scoring are distributed; a fitted model is one vector of
coefficients, however many words and cities there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrail.functions.events import fold_city, search_terms
from tagtrail.session import store

#: Slots for the hashed terms, and how strongly coefficients are drawn to zero.
SLOTS, SHRINKAGE = 1 << 16, 0.002
FOLDS = 5
#: No more people than this are ever predicted (exp(25) is about 70 billion).
MOST = 25.0


def event_terms(name: Column, description: Column, city: Column, day: Column) -> Column:
    """What the model knows of an event: its distinct words, its city and its weekday.

    Missing values are terms of their own; case and surrounding whitespace of the city do not matter.
    """
    place = F.concat(F.lit("city: "), F.coalesce(fold_city(city), F.lit("")))
    weekday = F.concat(F.lit("weekday: "), F.coalesce(F.dayofweek(day).cast("string"), F.lit("")))
    return F.concat(search_terms(name, description), F.array(place, weekday))


def _hashed(events: DataFrame) -> DataFrame:
    return HashingTF(inputCol="terms", outputCol="features", numFeatures=SLOTS, binary=True).transform(events)


def _predicted(model: LinearRegressionModel, events: DataFrame) -> DataFrame:
    """``events`` with their predicted turnout, finite and not negative."""
    scored = model.transform(events)
    people = F.expm1(F.least(F.greatest("prediction", F.lit(0.0)), F.lit(MOST)))
    return scored.withColumn("predicted", people).drop("prediction")


def _regression() -> LinearRegression:
    return LinearRegression(regParam=SHRINKAGE, elasticNetParam=0.0, maxIter=30, standardization=False)


def training_events(past_events: DataFrame) -> DataFrame:
    """Past events with a known turnout as hashed features, stored once for all fits."""
    known = past_events.where("attendance >= 0").select(
        "event_id",
        event_terms(*(F.col(c) for c in ("name", "description", "city", "day"))).alias("terms"),
        F.log1p(F.col("attendance").cast("double")).alias("label"),
        F.pmod(F.xxhash64("event_id"), F.lit(FOLDS)).cast("int").alias("fold"),
    )
    return _hashed(store(known, "training_events"))


def predict_past_events(events: DataFrame) -> DataFrame:
    """event_id and predicted turnout of all ``training_events``, each by a model that never saw it.

    The events are dealt into folds by a hash of their id; each fold is predicted by a model of the others.
    Without events of other folds there is nothing to learn from, and the prediction is 0.
    """
    sizes = {row.fold: row["count"] for row in events.groupBy("fold").count().collect()}
    parts = []
    for fold, size in sorted(sizes.items()):
        held_out = events.where(F.col("fold") == fold)
        if sum(sizes.values()) == size:
            parts.append(held_out.withColumn("predicted", F.lit(0.0)))
        else:
            parts.append(_predicted(_regression().fit(events.where(F.col("fold") != fold)), held_out))
    nothing = events.withColumn("predicted", F.lit(0.0)).where("false")
    return reduce(DataFrame.unionByName, parts or [nothing]).select("event_id", "predicted")


def predict_listings(events: DataFrame, listings: DataFrame) -> DataFrame:
    """``listings`` (name, description, city, day, ...) with the turnout that all past events suggest."""
    terms = event_terms(*(F.col(c) for c in ("name", "description", "city", "day")))
    model = _regression().fit(events)
    return _predicted(model, _hashed(listings.withColumn("terms", terms))).drop("terms", "features")


def keyword_draw(keywords: DataFrame, predicted: DataFrame) -> DataFrame:
    """Mean predicted turnout of the listings that match each keyword: keyword, listings and draw.

    ``draw`` is null for keywords without a listing.
    """
    terms = predicted.select(F.explode(search_terms("name", "description")).alias("term"), "predicted")
    per_term = terms.groupBy("term").agg(F.count(F.lit(1)).alias("listings"), F.avg("predicted").alias("draw"))
    return (
        keywords.select("keyword", F.lower("keyword").alias("term"))
        .join(per_term, "term", "left")
        .select("keyword", F.coalesce("listings", F.lit(0)).alias("listings"), "draw")
    )

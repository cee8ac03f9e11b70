"""Weekly demand forecasts by exponential smoothing.

A product's forecast is the weighted mean of its earlier weeks, in which each
week weighs less than the one after it, drawn towards the mean of all products
because most products sell too rarely to speak for themselves. How fast weeks
fade and how strongly the mean draws is chosen for each forecast week by the
errors in the weeks before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions import utc_date
from basketry.session import checkpointed

HELD_OUT_WEEKS = 4
TUNING_WEEKS = 8
# What a week keeps of its weight when another one passes.
FADING = (0.98, 0.9, 0.7, 0.4)
# How many weeks of its own the mean of all products weighs.
DRAW = (0.0, 2.0, 8.0, 32.0)


def weekly_demand(adds: DataFrame, last_day: dt.date | None) -> DataFrame:
    """(id, week, demand): adds per product and week; week 0 begins after ``last_day``, earlier ones are negative."""
    week = F.floor((F.datediff(utc_date("ts"), F.lit(last_day).cast("date")) - 1) / 7).cast("int")
    return adds.groupBy(F.col("product_id").alias("id"), week.alias("week")).agg(F.count("*").alias("demand"))


def _candidates(first_week: int | None) -> list[Column]:
    """The forecast of a row by every pair of FADING and DRAW; 0 without an earlier week."""
    weeks = F.col("week") - F.lit(first_week)
    found = []
    for i, keep in enumerate(FADING):
        weight = (1 - F.pow(F.lit(keep), weeks)) / (1 - keep)
        for draw in DRAW:
            forecast = (F.col(f"_sum{i}") + draw * F.col(f"_mean{i}") / weight) / (weight + draw)
            found.append(F.when(weeks > 0, forecast).otherwise(0.0))
    return found


def forecast_demand(demand: DataFrame, products: DataFrame) -> DataFrame:
    """(id, week, demand, before, forecast) of every product for the held-out weeks and the coming one.

    ``demand`` comes from ``weekly_demand``; ``before`` is the demand of the
    week before. A forecast and the choice behind it use earlier weeks only.
    """
    demand = demand.transform(checkpointed)
    first_week = demand.agg(F.min("week")).first()[0]
    sums = [f"_sum{i}" for i in range(len(FADING))]
    weeks = F.explode(F.sequence(F.lit(-HELD_OUT_WEEKS - TUNING_WEEKS), F.lit(0))).alias("week")

    # Each week's demand, faded, counts in every later week that is forecast.
    later = demand.select("id", "demand", F.col("week").alias("_from"), weeks).filter(F.col("_from") <= F.col("week"))
    age = F.col("week") - F.col("_from") - 1
    faded = [F.sum(F.when(age >= 0, F.col("demand") * F.pow(F.lit(keep), age)).otherwise(0.0)).alias(s) for keep, s in zip(FADING, sums)]
    known = later.groupBy("id", "week").agg(
        F.sum(F.when(age == -1, F.col("demand"))).alias("demand"), F.sum(F.when(age == 0, F.col("demand"))).alias("before"), *faded
    )
    rows = products.select("id", weeks).join(known, ["id", "week"], "left").na.fill(0).transform(checkpointed)
    means = rows.groupBy("week").agg(*[F.avg(s).alias(f"_mean{i}") for i, s in enumerate(sums)])
    rows = rows.join(means, "week").select("id", "week", "demand", "before", F.array(*_candidates(first_week)).alias("_all"))
    rows = rows.transform(checkpointed)

    # One row per week and candidate.
    missed = rows.select("week", "demand", F.posexplode("_all").alias("_choice", "_forecast"))
    missed = missed.groupBy("week", "_choice").agg(F.sum(F.pow(F.col("_forecast") - F.col("demand"), 2)).alias("_error"))
    missed = missed.filter(F.col("week") > first_week).withColumnRenamed("week", "_past")
    targets = F.explode(F.sequence(F.lit(-HELD_OUT_WEEKS), F.lit(0))).alias("week")
    tried = missed.select("_choice", "_error", "_past", targets).filter(F.col("_past").between(F.col("week") - TUNING_WEEKS, F.col("week") - 1))
    tried = tried.groupBy("week", "_choice").agg(F.sum("_error").alias("_error"))
    best = tried.groupBy("week").agg(F.min(F.struct("_error", "_choice"))["_choice"].alias("_best"))
    chosen = F.get("_all", F.coalesce("_best", F.lit(0)))
    return rows.filter(F.col("week") >= -HELD_OUT_WEEKS).join(best, "week", "left").select("id", "week", "demand", "before", chosen.alias("forecast"))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Squared errors over the held-out weeks: of the forecasts, and of repeating the week before."""
    held_out = forecasts.filter("week < 0")
    return held_out.agg(
        F.sum(F.pow(F.col("forecast") - F.col("demand"), 2)).alias("forecast_error"),
        F.sum(F.pow(F.col("before") - F.col("demand"), 2)).alias("week_before_error"),
    )

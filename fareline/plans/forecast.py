"""Hourly demand per pickup zone, learnt from past weeks."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.session import stage

WEEK_HOURS = 7 * 24
#: Candidates for how many days a zone's hour of the day counts beside the days of the same weekday; None: it counts alone.
PRIOR_DAYS = (None, 64.0, 16.0, 4.0, 1.0)


def hourly_pickups(clean: DataFrame) -> DataFrame:
    """``pulocationid, hour_start, trips`` for hours with trips."""
    return clean.groupBy("pulocationid", F.date_trunc("hour", "pickup_ts").alias("hour_start")).agg(F.count("*").alias("trips"))


def week_profile(hourly: DataFrame, first_day: dt.date, week_start: dt.date) -> DataFrame:
    """The week from ``week_start`` for every zone with a pickup in the days before, one row per hour.

    ``trips`` is the zone's number in that hour; ``same_hour`` the mean of the hour
    of the day over all training days, ``same_slot`` the number picked up in that
    hour on that weekday, and ``days`` how many such weekdays the training has.
    """
    start, day = F.lit(week_start).cast("timestamp"), F.date_diff(F.col("hour_start").cast("date"), F.lit(week_start))
    training = hourly.where((F.col("hour_start") >= F.lit(first_day).cast("timestamp")) & (F.col("hour_start") < start))
    length = (week_start - first_day).days
    slots = training.groupBy("pulocationid", F.pmod(day, F.lit(7)).alias("day"), F.hour("hour_start").alias("hour")).agg(F.sum("trips").alias("same_slot"))
    hours = slots.groupBy("pulocationid", "hour").agg((F.sum("same_slot") / length).alias("same_hour"))
    grid = slots.select("pulocationid").distinct().select("pulocationid", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1))).alias("n"))
    grid = grid.select("pulocationid", F.timestamp_add("HOUR", "n", start).alias("hour_start"), F.floor(F.col("n") / 24).cast("int").alias("day"), (F.col("n") % 24).alias("hour"))
    known = grid.join(slots, ["pulocationid", "day", "hour"], "left").join(hours, ["pulocationid", "hour"], "left").join(hourly, ["pulocationid", "hour_start"], "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("trips", "same_hour", "same_slot")]
    # Day n of the week was day n - 7, n - 14, ... before it, as far back as the training goes.
    return known.select("pulocationid", "hour_start", *counts, F.floor((length + F.col("day")) / 7).alias("days"))


def expected(prior_days: float | None) -> Column:
    """Trips per hour: the mean over the same weekday and hour, drawn towards the hour's mean over all days."""
    if prior_days is None:
        return F.col("same_hour")
    return (F.col("same_slot") + prior_days * F.col("same_hour")) / (F.col("days") + prior_days)


def zone_demand_forecast(clean: DataFrame, first_day: dt.date = dt.date(2023, 1, 1), week_start: dt.date = dt.date(2023, 3, 25)) -> DataFrame:
    """The expected trips of every zone in each hour of the week from ``week_start``, beside the trips that came.

    Zones are those with a pickup from ``first_day`` until the week begins; only
    these trips shape the forecast. How far a zone's weekdays differ is learnt:
    the last training week is forecast from those before it with each of
    ``PRIOR_DAYS``, and the one with the least squared error is used. With less
    than two weeks before that, weekdays are not told apart.
    """
    hourly = stage(hourly_pickups(clean), "hourly-pickups")
    held_out, best = week_start - dt.timedelta(days=7), None
    if (held_out - first_day).days >= 14:
        errors = [F.sum((expected(p) - F.col("trips")) ** 2) for p in PRIOR_DAYS]
        found = week_profile(hourly, first_day, held_out).agg(*errors).first()
        best = min(zip(PRIOR_DAYS, found, strict=True), key=lambda pair: pair[1] or 0)[0]
    return week_profile(hourly, first_day, week_start).select("pulocationid", "hour_start", "trips", expected(best).alias("forecast"))

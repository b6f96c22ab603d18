"""What each station should measure in the hours of the next day.

A forecast is the station's own level plus a daily cycle. Recent days weigh more.
The cycle is the fleet's, corrected by the station's own as far as it has enough
values of that hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationwatch.config import FEATURES
from stationwatch.functions.timerange import utc_day
from stationwatch.operators.calibration import measured_values

# A day's weight halves when it is so many days old, and falls to a third after twice that.
FADING_DAYS = 2.0
# So many values of an hour count as much as the fleet's cycle.
FLEET_VALUES = 40.0
# A power of two, so it changes no digit; sums of the largest numbers stay finite.
SMALL = 2.0**-64


def forecast_readings(readings: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """For the UTC day of the latest reading, the value expected in each hour per
    station and feature, from the days before: station_id, feature, hour_start and
    forecast. Features without an earlier measurement have no row. No forecast
    leaves the range of the earlier values.
    """
    day = readings.agg(F.max(F.unix_date(utc_day("record_time")))).first()[0] or 0
    midnight = F.timestamp_seconds(F.lit(day * 86_400))
    rows = readings.where(F.col("record_time") < midnight).select("station_id", "record_time", *features).distinct()
    age = F.lit(day) - F.unix_date(utc_day("record_time"))
    hour = F.pmod(F.floor(F.unix_seconds("record_time") / 3600), F.lit(24)).cast("int")
    weighed = measured_values(rows, ["station_id", (1 / (1 + age / FADING_DAYS)).alias("weight"), hour.alias("hour")], features)
    # At most 24 rows per station and feature go on.
    hours = weighed.groupBy("station_id", "feature", "hour").agg(
        F.count(F.lit(1)).alias("n"), F.sum("weight").alias("weight"), F.sum(F.col("weight") * F.col("value") * SMALL).alias("total"),
        F.min("value").alias("least"), F.max("value").alias("most"),
    )
    sensor = Window.partitionBy("station_id", "feature")
    hours = hours.withColumn("level", F.sum("total").over(sensor) / F.sum("weight").over(sensor)).checkpoint()
    above = F.col("total") - F.col("level") * F.col("weight")
    cycle = hours.groupBy("feature", "hour").agg((F.sum(above) / F.sum("weight")).alias("cycle"))
    own = hours.select("station_id", "feature", "hour", "n", (above / F.col("weight")).alias("own"))
    stations = hours.groupBy("station_id", "feature").agg(F.first("level").alias("level"), F.min("least").alias("least"), F.max("most").alias("most"))
    expected = stations.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    # The fleet's cycle has 24 rows per feature.
    expected = expected.join(F.broadcast(cycle), ["feature", "hour"], "left").fillna(0.0, ["cycle"])
    own = own.select(F.col("station_id").alias("_station"), F.col("feature").alias("_feature"), F.col("hour").alias("_hour"), "n", "own")
    expected = expected.join(
        own, F.col("station_id").eqNullSafe(F.col("_station")) & (F.col("feature") == F.col("_feature")) & (F.col("hour") == F.col("_hour")), "left"
    )
    trust = F.coalesce(F.col("n") / (F.col("n") + FLEET_VALUES), F.lit(0.0))
    value = F.col("level") + F.col("cycle") + trust * (F.coalesce("own", F.lit(0.0)) - F.col("cycle"))
    within = F.greatest(F.col("least") * SMALL, F.least(F.col("most") * SMALL, value)) / SMALL
    return expected.select(
        "station_id", "feature", F.timestamp_seconds(F.lit(day * 86_400) + F.col("hour") * 3600).alias("hour_start"), within.alias("forecast")
    )

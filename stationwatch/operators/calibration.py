"""Is a sensor off? Stations compared with the fleet and with their own history.

Levels are exact medians, which a few wild values don't move. A busy station may
have a large share of all readings, so no task ever holds a station's history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationwatch.config import FEATURES
from stationwatch.functions.columns import is_finite
from stationwatch.functions.quantile import grouped_medians
from stationwatch.functions.timerange import utc_day
from stationwatch.operators.health import SENTINEL, single_readings

# Makes the median distance from the median comparable to a standard deviation.
NORMAL_SHARE = 0.6745
# Deviations this close to the limit count as equal to it.
ROUNDING = 1e-9


def usable(name: str) -> Column:
    """A real measurement: finite and not what a failed sensor reports."""
    return F.coalesce(is_finite(name) & (F.col(name) != SENTINEL), F.lit(False))


def measured_values(rows: DataFrame, keep: Sequence[str | Column], features: Sequence[str] = FEATURES) -> DataFrame:
    """The columns `keep`, feature and value of every real measurement."""
    values = F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in features))
    return rows.select(*keep, F.inline(values)).where(usable("value"))


def offset_trends(readings: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """How far each station's sensors sit from the fleet, and where they are going.

    A station's level is its median of a day, its offset the distance from the
    median of all stations' levels. Per station and feature: the days with a level,
    the mean offset, its change per day by a least-squares line (null for one day)
    and that slope's standard error (null below three days).
    """
    values = measured_values(readings.select("station_id", "record_time", *features).distinct(), ["station_id", utc_day("record_time").alias("day")], features)
    levels = grouped_medians(values, ["station_id", "feature", "day"], "value").withColumnRenamed("median", "level").checkpoint()
    fleet = grouped_medians(levels, ["feature", "day"], "level").select(
        F.col("feature").alias("_feature"), F.col("day").alias("_day"), F.col("median").alias("fleet")
    )
    # Levels without a record time belong to a day of their own.
    offsets = levels.join(fleet, (F.col("feature") == F.col("_feature")) & F.col("day").eqNullSafe(F.col("_day")))
    offsets = offsets.where("day is not null").select(
        "station_id", "feature", F.unix_date("day").alias("x"), (F.col("level") - F.col("fleet")).alias("y")
    )
    # One row a day, so a sensor's line is fitted in one task. Distances from the
    # means keep the sums exact enough for a slope near zero.
    sensor = Window.partitionBy("station_id", "feature")
    centred = offsets.withColumn("dx", F.col("x") - F.avg("x").over(sensor)).withColumn("dy", F.col("y") - F.avg("y").over(sensor))
    slope = F.try_divide(F.sum(F.col("dx") * F.col("dy")).over(sensor), F.sum(F.col("dx") * F.col("dx")).over(sensor))
    fitted = centred.withColumn("slope", slope).withColumn("rest", F.col("dy") - F.col("slope") * F.col("dx"))
    n, spread_x = F.count(F.lit(1)), F.sum(F.col("dx") * F.col("dx"))
    return fitted.groupBy("station_id", "feature").agg(
        n.alias("n_days"), F.avg("y").alias("mean_offset"), F.first("slope").alias("offset_per_day"),
        F.when(n > 2, F.sqrt(F.try_divide(F.sum(F.col("rest") * F.col("rest")), (n - 2) * spread_x))).alias("slope_error"),
    )


def relative_anomalies(readings: DataFrame, beyond: float = 3.5, features: Sequence[str] = FEATURES) -> DataFrame:
    """Readings that are odd for their own station.

    A deviation is a value's distance from its station's median, in units of the
    median distance. It is null for values that aren't measurements and where more
    than half of a station's values are equal. `model_verdict` is what the shared
    model said of the reading.
    """
    each = single_readings(readings, features).checkpoint()
    sensor = ["station_id", "feature"]
    counts = measured_values(each, ["station_id"], features).groupBy(*sensor, "value").agg(F.count(F.lit(1)).alias("n")).checkpoint()

    def per_station(medians: DataFrame, suffix: str) -> DataFrame:
        """One row per station, a column per feature."""
        return medians.groupBy(F.col("station_id").alias(f"station{suffix}")).agg(
            *(F.max(F.when(F.col("feature") == f, F.col("median"))).alias(f + suffix) for f in features)
        )

    centres = grouped_medians(counts, sensor, "value", weight="n").checkpoint()
    named = centres.select(F.col("station_id").alias("_station"), F.col("feature").alias("_feature"), "median")
    distances = counts.join(named, F.col("station_id").eqNullSafe(F.col("_station")) & (F.col("feature") == F.col("_feature")))
    distances = distances.select(*sensor, "n", F.abs(F.col("value") - F.col("median")).alias("distance"))
    spreads = grouped_medians(distances, sensor, "distance", weight="n")
    usual = per_station(centres, "_centre").join(
        per_station(spreads, "_spread"), F.col("station_centre").eqNullSafe(F.col("station_spread"))
    )
    rows = each.join(usual, F.col("station_id").eqNullSafe(F.col("station_centre")))
    deviation = lambda f: F.when(usable(f), F.try_divide(NORMAL_SHARE * (F.col(f) - F.col(f"{f}_centre")), F.col(f"{f}_spread")))
    found = rows.select(
        "station_id", "record_time", *features, *(deviation(f).alias(f"{f}_deviation") for f in features),
        F.when(F.col("flag") >= 0, F.col("flag") == 1).alias("model_verdict"),
    )
    odd = [F.coalesce(F.abs(F.col(f"{f}_deviation")) > beyond + ROUNDING, F.lit(False)) for f in features]
    return found.where(F.array_contains(F.array(*odd), True))

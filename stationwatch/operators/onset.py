"""When did a feature change? The day whose midnight splits its values best.

Every midnight is a possible split, and each has its own two distribution
functions. They are compared for all midnights in one pass over the values in
ascending order: a count per day of the values so far gives both functions of
every split. The pass runs in ranges of values, each starting from the counts of
the ranges before it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationwatch.config import FEATURES
from stationwatch.functions.columns import is_finite
from stationwatch.functions.quantile import grouped_medians
from stationwatch.functions.timerange import utc_day

# Strengths this close count as equal; the earliest day wins.
ROUNDING = 1e-9
# Counters that a task holds at once: values times days.
CELLS = 2_000_000


def _counts_before(sums: pd.DataFrame) -> pd.DataFrame:
    """For one feature, how many values of each day lie in earlier ranges."""
    table = sums.pivot_table(index="range", columns="day", values="n", aggfunc="sum", fill_value=0)
    before = (table.cumsum() - table).reset_index().melt(id_vars="range", value_name="n")
    return before.assign(feature=sums["feature"].iloc[0], n=before["n"].astype("int64"), day=before["day"].astype("int32"))


def _largest_gaps(days: dict[str, tuple[np.ndarray, np.ndarray]]):
    """A function for mapInPandas: the largest gap of each split within each range.
    `days` holds each feature's days, ascending, and their numbers of values."""

    def gaps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at = last = so_far = largest = None

        def compare(counts: np.ndarray) -> None:
            """`counts`: values so far per day, one row per distinct value."""
            if len(counts):
                below = counts.cumsum(axis=1)
                before = days[at[0]][1].cumsum()
                n = before[:-1]
                gap = np.abs(below[:, :-1] / n - (below[:, -1:] - below[:, :-1]) / (before[-1] - n))
                np.maximum(largest, gap.max(axis=0), out=largest)

        def result() -> pd.DataFrame:
            compare(so_far[None, :])
            return pd.DataFrame({"feature": at[0], "day": days[at[0]][0][:-1] + 1, "gap": largest})

        for batch in batches:
            for key, rows in batch.groupby(["feature", "range"], sort=False):
                if key != at:
                    if at:
                        yield result()
                    at, last = key, np.nan
                    so_far, largest = np.zeros(len(days[key[0]][0]), "int64"), np.zeros(len(days[key[0]][0]) - 1)
                step = max(CELLS // len(so_far), 1)
                for start in range(0, len(rows), step):
                    part = rows.iloc[start : start + step]
                    value = part["value"].to_numpy("float64", na_value=np.nan)
                    added = np.zeros((len(part) + 1, len(so_far)), "int64")
                    added[0] = so_far
                    added[np.arange(1, len(part) + 1), np.searchsorted(days[at[0]][0], part["day"])] = part["n"]
                    added = added.cumsum(axis=0)
                    # Counts are whole where the next value begins. Counts of earlier ranges have no value.
                    begins = (value != np.r_[last, value[:-1]]) & ~np.isnan(np.r_[last, value[:-1]])
                    compare(added[:-1][begins])
                    so_far, last = added[-1], value[-1]
        if at:
            yield result()

    return gaps


def split_distances(counts: DataFrame) -> DataFrame:
    """The Kolmogorov-Smirnov distance of every split: feature, day (as a number
    of days since 1970, the first one after the split), n_before, n_after and
    ks_statistic. `counts` has feature, value, day and n.

    Of days without values, only the first after a day with some is a split, as
    the others would split the values alike. Counts per day, one row for each day
    of the calendar, are the only thing that passes through the driver.
    """
    spark = counts.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = counts.repartitionByRange(parts, "feature", "value").withColumn("range", F.spark_partition_id()).checkpoint()
    per_day = ranged.groupBy("feature", "day").agg(F.sum("n").alias("n")).toPandas().sort_values("day")
    days = {f: (rows["day"].to_numpy("int64"), rows["n"].to_numpy("int64")) for f, rows in per_day.groupby("feature")}
    days = {f: found for f, found in days.items() if len(found[0]) > 1}
    sums = ranged.groupBy("feature", "range", "day").agg(F.sum("n").alias("n"))
    before = sums.groupBy("feature").applyInPandas(_counts_before, "feature string, range int, day int, n long")
    rows = ranged.select("feature", "range", "value", "day", "n").unionByName(before.where("n > 0"), allowMissingColumns=True)
    rows = rows.where(F.col("feature").isin(*days)).repartition(parts, "feature", "range")
    rows = rows.sortWithinPartitions("feature", "range", F.col("value").asc_nulls_first())
    gaps = rows.mapInPandas(_largest_gaps(days), "feature string, day long, gap double").groupBy("feature", "day").agg(F.max("gap").alias("ks_statistic"))
    sizes = [
        (f, int(day) + 1, int(n), int(of.sum() - n)) for f, (at, of) in days.items() for day, n in zip(at[:-1], of.cumsum()[:-1])
    ]
    return gaps.join(F.broadcast(spark.createDataFrame(sizes, "feature string, day long, n_before long, n_after long")), ["feature", "day"])


def drift_onset(readings: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """The UTC day from which each feature's values differ most from those before.

    Strength weighs the distance by the sizes of both sides, so that a few odd
    values at either end don't win. Features with finite values on one day only
    have no row.
    """
    values = F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in features))
    rows = readings.select(F.unix_date(utc_day("record_time")).alias("day"), F.inline(values)).where(is_finite("value") & F.col("day").isNotNull())
    counts = rows.groupBy("feature", "value", "day").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    n, m = F.col("n_before").cast("double"), F.col("n_after").cast("double")
    splits = split_distances(counts).withColumn("strength", F.col("ks_statistic") * F.sqrt(n * m / (n + m)))
    feature = Window.partitionBy("feature")
    best = splits.withColumn("best", F.max("strength").over(feature)).where(F.col("strength") >= F.col("best") - ROUNDING)
    best = best.withColumn("first", F.min("day").over(feature)).where("day = first").drop("best", "first").checkpoint()
    # One row per feature.
    sides = counts.join(F.broadcast(best.select("feature", F.col("day").alias("from"))), "feature")
    sides = sides.select("feature", (F.col("day") >= F.col("from")).alias("after"), "value", "n")
    medians = grouped_medians(sides, ["feature", "after"], "value", weight="n").groupBy("feature").agg(
        F.max(F.when(~F.col("after"), F.col("median"))).alias("median_before"), F.max(F.when(F.col("after"), F.col("median"))).alias("median_after")
    )
    return best.join(medians, "feature").select(
        "feature", F.date_from_unix_date(F.col("day").cast("int")).alias("changed_on"), "n_before", "n_after",
        "ks_statistic", "strength", "median_before", "median_after",
    )

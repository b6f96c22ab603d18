"""Linearly weighted baseline of each station's earlier readings.

A station's baseline at a row is the weighted mean of up to `keep` most
recent earlier finite values, the j-th oldest of n (j from 0) weighing
1 + 0.5 j / (n - 1), so the weights sum to 1.25 n.

The plan never puts a station in one task and never re-aggregates a frame:

1. rows are range-partitioned by (station, order) into slices, so a busy
   station spans many tasks; finite values are counted inside each slice, and
   a table with one row per (station, slice) makes the counts station-wide;
2. the station's finite values are cut into blocks of `keep`. Any window is
   the end of one block and the start of the next, and running sums from both
   ends of a block give the two parts at every value;
3. the parts are added per window and joined to the rows on (station, number
   of earlier values), a key no station can make hot.

No sum spans more than a block, so doubles lose nothing however long a
station's history is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationwatch.functions.columns import is_finite


def weighted_baseline(
    df: DataFrame,
    feature: str = "temperature",
    keep: int = 300,
    default: float | None = None,
    station_col: str = "station_id",
    order: tuple[str, ...] = ("record_time", "batch_id"),
    num_partitions: int | None = None,
) -> DataFrame:
    """Append `baseline`: the weighted mean of the station's up to `keep`
    earlier finite values of `feature`, ordered by `order` then the value
    (nulls last); `default` with no earlier value, the value itself with
    one. The row's own value never counts."""
    spark = df.sparkSession
    x = F.col(feature)
    keys = [F.col(station_col).asc_nulls_first()] + [F.col(c).asc_nulls_last() for c in order]
    keys.append(x.asc_nulls_last())
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))

    in_slice = Window.partitionBy(station_col, "_slice").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    sliced = (
        df.repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .withColumn("_ok", is_finite(x).cast("long"))
        .withColumn("_earlier", F.coalesce(F.sum("_ok").over(in_slice), F.lit(0)))
        .checkpoint(eager=True)
    )
    before = Window.partitionBy("_station").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sliced.groupBy(F.col(station_col).alias("_station"), F.col("_slice").alias("_part"))
        .agg(F.sum("_ok").alias("_n"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    )
    same_slice = F.col(station_col).eqNullSafe(F.col("_station")) & (F.col("_slice") == F.col("_part"))
    rows = sliced.join(offsets, same_slice).select(
        *df.columns, "_ok", (F.col("_offset") + F.col("_earlier")).alias("_count")
    )

    # Each finite value with its block and its place there, from 0.
    values = rows.where(F.col("_ok") == 1).select(
        F.col(station_col).alias("_station"),
        F.col("_count").alias("_index"),
        F.floor(F.col("_count") / keep).alias("_block"),
        (F.col("_count") % keep).alias("_place"),
        x.cast("double").alias("_x"),
    )
    block = Window.partitionBy("_station", "_block")
    start = block.orderBy("_place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = block.orderBy(F.col("_place").desc()).rowsBetween(Window.unboundedPreceding, -1)
    place, moment = F.col("_place"), F.col("_place") * F.col("_x")
    sums = values.select(
        "_station", "_index", "_place",
        F.sum("_x").over(start).alias("_first"), F.sum(moment).over(start).alias("_first_moment"),
        F.coalesce(F.sum("_x").over(end), F.lit(0.0)).alias("_last"),
        F.coalesce(F.sum(moment).over(end), F.lit(0.0)).alias("_last_moment"),
    )

    def part(total: str, tilt: Column, n: Column) -> Column:
        """What values contribute to the mean of n, `tilt` being the sum of j times the value."""
        return (F.col(total) + F.lit(0.5) * tilt / F.greatest(n - 1, F.lit(1))) / F.when(n == 1, 1.0).otherwise(1.25 * n)

    # The start of a block ends the window after this value; the values behind
    # this one in the block begin the window that ends `keep` values later.
    n = F.least(F.col("_index") + 1, F.lit(keep))
    newest = part("_first", F.col("_first_moment") + (n - 1 - place) * F.col("_first"), n)
    oldest = part("_last", F.col("_last_moment") - (place + 1) * F.col("_last"), F.lit(keep))
    windows = (
        sums.select("_station", F.explode(F.array(
            F.struct((F.col("_index") + 1).alias("at"), newest.alias("part")),
            F.struct((F.col("_index") + 1 + keep).alias("at"), oldest.alias("part")),
        )).alias("_w"))
        .groupBy("_station", F.col("_w.at").alias("_at"))
        .agg(F.sum("_w.part").alias("_mean"))
    )
    same_window = F.col(station_col).eqNullSafe(F.col("_station")) & (F.col("_count") == F.col("_at"))
    baseline = F.when(F.col("_count") == 0, F.lit(default).cast("double")).otherwise(F.col("_mean"))
    return rows.join(windows, same_window, "left").select(*df.columns, baseline.alias("baseline"))

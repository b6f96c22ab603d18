"""Positions 1..n over an ordering, computed without a single-task window.

`Window.orderBy(...)` with no partition, or a window partitioned by a hot key,
sends a whole group through one task. Here the rows are range-partitioned on
(group, order) so a hot group spans many tasks; each task numbers its own slice
and a small table of per-slice counts turns local numbers into global ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def rank_rows(
    df: DataFrame,
    order: Sequence[Column],
    partition_by: Sequence[str] = (),
    rank_col: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Append `rank_col`, the 1-based position of each row in `order` within its
    `partition_by` group (the whole table when none is given).

    The range-partitioned, numbered rows are checkpointed to the session's
    checkpoint folder, so both passes see the same layout and a lost executor
    does not renumber rows.
    """
    keys = [F.col(c).asc_nulls_first() for c in partition_by] + list(order)
    n = _partitions(df, num_partitions)
    tagged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    group = list(partition_by)
    keyed = [F.col(c).alias(f"_g{i}") for i, c in enumerate(group)]
    gkeys = [f"_g{i}" for i in range(len(group))]
    spans = tagged.groupBy(*keyed, F.col("_slice").alias("_s")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row_id").alias("_first_id")
    )
    before = Window.partitionBy(*gkeys).orderBy("_s").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # One row per (group, slice): far fewer than rows, bounded by groups + slices.
    spans = spans.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if not group:
        spans = F.broadcast(spans)  # one row per slice
    cond = [F.col(c).eqNullSafe(F.col(g)) for c, g in zip(group, gkeys)] + [
        F.col("_slice") == F.col("_s")
    ]
    joined = tagged.join(spans, cond, "inner")
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("_offset") + (F.col("_row_id") - F.col("_first_id")) + 1).alias(rank_col),
    )

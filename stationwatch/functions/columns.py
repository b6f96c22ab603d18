"""Column expressions shared by the operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationwatch.config import FEATURES


def is_finite(c: Column | str) -> Column:
    """True for a number that is neither null, NaN nor infinite."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def all_finite(features: Sequence[str] = FEATURES) -> Column:
    """True when every reading of the row is a finite number."""
    cond = F.lit(True)
    for f in features:
        cond = cond & is_finite(f)
    return cond


def finite_or_null(c: Column | str) -> Column:
    """The value when finite, else null (NaN would compare above every number)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(is_finite(c), c)


def round_exactly(c: Column | str) -> Column:
    """A double to two decimals, from its exact binary value, halves to even.

    Spark's own `round` and `bround` start from the shortest decimal text, which
    makes 2.675 a half although the stored value lies below it. Here the value is
    split into two parts whose products with 100 are exact.
    """
    c = F.col(c) if isinstance(c, str) else c
    wide = c * F.lit(float(2**27 + 1))
    high = wide - (wide - c)
    a, b = high * 100.0, (c - high) * 100.0
    whole = F.rint(a) + F.rint(b)
    rest_a, rest_b = a - F.rint(a), b - F.rint(b)
    odd = F.abs(whole % 2.0) == 1.0
    up, down = 0.5 - rest_a, -0.5 - rest_a
    step = F.when((rest_b > up) | ((rest_b == up) & odd), 1.0).when((rest_b < down) | ((rest_b == down) & odd), -1.0).otherwise(0.0)
    # From 2^46 on, neighbouring doubles are further apart than a hundredth.
    return F.when(F.abs(c) < float(2**46), (whole + step) / 100.0).otherwise(c)


def reading_tiebreak(features: Sequence[str] = FEATURES) -> list[Column]:
    """Order that makes a listing of readings repeatable once time, station and
    batch tie: readings ascending (NaN above numbers, nulls last), then model
    version, then the flag with false first and null last. Rows still tied are
    identical, so their order does not matter."""
    return [F.col(f).asc_nulls_last() for f in features] + [
        F.col("model_version").asc_nulls_last(),
        F.col("is_outlier").asc_nulls_last(),
    ]


def epoch_seconds(c: Column | str) -> Column:
    """A timestamp as fractional seconds since the epoch, at microsecond precision."""
    c = F.col(c) if isinstance(c, str) else c
    return F.unix_micros(c) / F.lit(1_000_000.0)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a batch input that would come in fewer tasks than the cluster
    has cores, before CPU-heavy per-row work such as tree walking. The number of
    tasks is judged by the plan's estimated size, so no job runs for it. Large
    inputs already have enough tasks and are left as they are."""
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    per_task = df._jdf.sparkSession().sessionState().conf().filesMaxPartitionBytes()
    return df.repartition(cores) if size < cores * per_task else df

"""Two-sample drift statistics per feature: Kolmogorov-Smirnov and Wasserstein.

Both come from one plan over the pooled empirical CDFs:

1. unpivot both samples to (feature, value, side) and count per distinct
   value - a partial aggregation, so a value repeated by a third of all rows
   becomes one row before the shuffle;
2. range-partition the counts on (feature, value) - Spark samples the bounds
   and places each value by binary search - and checkpoint them, so the
   readings are scanned once and every slice is one ordered run of values;
3. per (feature, slice): totals and first value, a table of about one row per
   slice; windows over it give each slice's offsets and the next slice's
   first value;
4. a window partitioned by (feature, slice) turns counts into the CDFs F and
   G at each value, with the next pooled value for the Wasserstein area;
5. D = max |F - G| and W = sum |F - G| * (next value - value) per feature.

The slice bounds only balance the work; they never change the result.
The p-value uses the limiting Kolmogorov distribution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationwatch.config import FEATURES
from stationwatch.functions.columns import is_finite

# Terms of the Kolmogorov series; at lambda >= 0.2 the 100th term is exp(-800).
SERIES_TERMS = 100


# Column that marks a row's sample in a single-scan drift input: true for the
# baseline, false for the current sample, null for neither.
SIDE_COLUMN = "_in_baseline"


def _long(df: DataFrame, features: Sequence[str], side: Column) -> DataFrame:
    """(feature, value, nb, nc) for every finite reading; `side` is true for
    the baseline and false for the current sample (null rows are left out)."""
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
                for f in features
            ]
        )
    )
    return (
        df.select(side.alias("_side"), pairs.alias("p"))
        .where(F.col("_side").isNotNull())
        .select("_side", "p.feature", "p.value")
        .where(is_finite("value"))
        .select(
            "feature",
            "value",
            F.when(F.col("_side"), 1).otherwise(0).alias("nb"),
            F.when(F.col("_side"), 0).otherwise(1).alias("nc"),
        )
    )


def split_samples(df: DataFrame, baseline: Column, current: Column) -> DataFrame:
    """Mark each row of one table with its sample, so both samples come from a
    single scan: SIDE_COLUMN is true where `baseline` holds, false where
    `current` holds, null otherwise."""
    return df.withColumn(SIDE_COLUMN, F.when(baseline, True).when(current, False))


def value_counts(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """How often each finite value of each feature occurs: feature, value, n.
    Counts of separate rows can be added up."""
    return _long(df, features, F.lit(True)).groupBy("feature", "value").agg(F.sum("nb").alias("n"))


def counted_samples(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Two samples given as value_counts, side by side: feature, value, cb, cc."""
    none = F.lit(0).cast("bigint")
    both = baseline.select("feature", "value", F.col("n").alias("cb"), none.alias("cc")).unionByName(
        current.select("feature", "value", none.alias("cb"), F.col("n").alias("cc"))
    )
    return both.groupBy("feature", "value").agg(F.sum("cb").alias("cb"), F.sum("cc").alias("cc"))


def sample_counts(baseline: DataFrame, current: DataFrame | None, features: Sequence[str] = FEATURES) -> DataFrame:
    """How often each value occurs in two samples of rows: feature, value, cb, cc.
    `current` None means `baseline` is one table marked by split_samples."""
    if current is None:
        pooled = _long(baseline, features, F.col(SIDE_COLUMN))
    else:
        pooled = _long(baseline, features, F.lit(True)).unionByName(_long(current, features, F.lit(False)))
    return pooled.groupBy("feature", "value").agg(
        F.sum("nb").cast("bigint").alias("cb"), F.sum("nc").cast("bigint").alias("cc")
    )


def pooled_cdf(counts: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Per feature and distinct pooled value: F, G and the next pooled value.

    Columns: feature, value, next_value, cdf_baseline, cdf_current,
    n_baseline, n_current. The per-value counts are range-partitioned on
    (feature, value) into `num_partitions` slices (the session's shuffle
    partitions by default) and checkpointed; a slice's rows form one ordered
    run of one or more features' values.
    """
    parts = num_partitions or int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = (
        counts.repartitionByRange(parts, "feature", "value")
        .withColumn("range_id", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    # One row per (feature, slice): far fewer than distinct values.
    totals = ranged.groupBy("feature", "range_id").agg(
        F.sum("cb").alias("rb"), F.sum("cc").alias("rc"), F.min("value").alias("first_value")
    )
    earlier = Window.partitionBy("feature").orderBy("range_id")
    before = earlier.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("feature")
    offsets = totals.select(
        "feature",
        "range_id",
        F.coalesce(F.sum("rb").over(before), F.lit(0)).alias("off_b"),
        F.coalesce(F.sum("rc").over(before), F.lit(0)).alias("off_c"),
        F.lead("first_value").over(earlier).alias("next_range_value"),
        F.sum("rb").over(whole).cast("bigint").alias("n_baseline"),
        F.sum("rc").over(whole).cast("bigint").alias("n_current"),
    )
    inside = Window.partitionBy("feature", "range_id").orderBy("value")
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = ranged.join(offsets, ["feature", "range_id"])
    return joined.select(
        "feature",
        "value",
        F.coalesce(F.lead("value").over(inside), F.col("next_range_value")).alias("next_value"),
        F.try_divide(F.col("off_b") + F.sum("cb").over(running), F.col("n_baseline")).alias(
            "cdf_baseline"
        ),
        F.try_divide(F.col("off_c") + F.sum("cc").over(running), F.col("n_current")).alias(
            "cdf_current"
        ),
        "n_baseline",
        "n_current",
    )


def ks_p_value_column(d: Column, n: Column, m: Column) -> Column:
    """Limiting Kolmogorov p-value of a two-sample KS distance d with sample
    sizes n and m: lambda = d sqrt(nm / (n + m)), p = 2 sum (-1)^(k-1)
    exp(-2 k^2 lambda^2), clamped to [0, 1], 1 when lambda < 0.2."""
    nd = n.cast("double")
    md = m.cast("double")
    lam = d * F.sqrt(F.try_divide(nd * md, nd + md))
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(SERIES_TERMS)),
        F.lit(0.0),
        lambda acc, k: acc
        + F.when(k % 2 == 1, F.lit(1.0)).otherwise(F.lit(-1.0))
        * F.exp(F.lit(-2.0) * k * k * lam * lam),
    )
    p = F.least(F.greatest(F.lit(2.0) * series, F.lit(0.0)), F.lit(1.0))
    return F.when(d.isNull(), F.lit(None).cast("double")).when(lam < 0.2, F.lit(1.0)).otherwise(p)


def drift_statistics(
    baseline: DataFrame,
    current: DataFrame | None,
    features: Sequence[str] = FEATURES,
    num_partitions: int | None = None,
) -> DataFrame:
    """One row per feature: ks_statistic, ks_p_value, wasserstein_distance,
    n_baseline, n_current. Statistics are null when a sample is empty."""
    return count_statistics(sample_counts(baseline, current, features), features, num_partitions)


def count_statistics(
    counts: DataFrame, features: Sequence[str] = FEATURES, num_partitions: int | None = None
) -> DataFrame:
    """drift_statistics of two samples given by the counts of their values
    (see sample_counts and counted_samples)."""
    spark = counts.sparkSession
    cdf = pooled_cdf(counts, num_partitions)
    gap = F.abs(F.col("cdf_baseline") - F.col("cdf_current"))
    stats = cdf.groupBy("feature").agg(
        F.max(gap).alias("d"),
        F.sum(F.coalesce(gap * (F.col("next_value") - F.col("value")), F.lit(0.0))).alias("w"),
        F.first("n_baseline").alias("nb"),
        F.first("n_current").alias("nc"),
    )
    names = spark.createDataFrame([(f, i) for i, f in enumerate(features)], "feature string, position int")
    out = F.broadcast(names).join(stats, "feature", "left")
    nb = F.coalesce(F.col("nb"), F.lit(0)).cast("bigint")
    nc = F.coalesce(F.col("nc"), F.lit(0)).cast("bigint")
    both = (nb > 0) & (nc > 0)
    d = F.when(both, F.col("d"))
    return out.select(
        "feature",
        d.alias("ks_statistic"),
        ks_p_value_column(d, nb, nc).alias("ks_p_value"),
        F.when(both, F.col("w")).alias("wasserstein_distance"),
        nb.alias("n_baseline"),
        nc.alias("n_current"),
        "position",
    )


def drift_report(
    baseline: DataFrame,
    current: DataFrame | None,
    features: Sequence[str] = FEATURES,
    alpha: float = 0.05,
    num_partitions: int | None = None,
) -> DataFrame:
    """drift_statistics plus `drifted` (p < alpha; false when a sample is
    empty). The Wasserstein distance is reported but never decides drift."""
    return with_verdict(drift_statistics(baseline, current, features, num_partitions), alpha)


def with_verdict(stats: DataFrame, alpha: float = 0.05) -> DataFrame:
    return stats.withColumn(
        "drifted", F.coalesce(F.col("ks_p_value") < F.lit(alpha), F.lit(False))
    )


def drift_detected(report: DataFrame) -> DataFrame:
    """One row: whether any feature drifted, and how many did."""
    return report.agg(
        F.coalesce(F.bool_or("drifted"), F.lit(False)).alias("drift_detected"),
        F.count_if("drifted").cast("bigint").alias("n_drifted"),
    )

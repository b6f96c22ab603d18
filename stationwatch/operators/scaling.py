"""Standard scaling: mean and population standard deviation per feature.

MLlib's StandardScaler divides by the sample deviation, so the statistics are
one partial aggregation of `avg` and `stddev_pop` instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationwatch.config import FEATURES
from stationwatch.functions.columns import all_finite


def fit_scaler(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """One row per feature: mean, scale (population deviation, 1 when it is
    0) and n_rows, over the rows whose features are all finite."""
    feats = list(features)
    rows = df.where(all_finite(feats))
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for f in feats:
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"{f}__mean"), F.stddev_pop(x).alias(f"{f}__sd")]
    stats = rows.agg(*aggs)
    per_feature = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("feature"),
                    F.col(f"{f}__mean").alias("mean"),
                    F.col(f"{f}__sd").alias("sd"),
                    F.lit(i).alias("position"),
                )
                for i, f in enumerate(feats)
            ]
        )
    )
    return (
        stats.select(per_feature.alias("s"), "n_rows")
        .select(
            F.col("s.feature").alias("feature"),
            F.col("s.mean").alias("mean"),
            F.when(F.col("s.sd") == 0, F.lit(1.0)).otherwise(F.col("s.sd")).alias("scale"),
            F.col("n_rows").cast("bigint").alias("n_rows"),
        )
    )


def scaler_from_rows(rows: Sequence, features: Sequence[str] = FEATURES) -> dict[str, tuple[float, float]]:
    """{feature: (mean, scale)} from collected scaler rows, checked to cover
    exactly the model's features."""
    stats = {r["feature"]: (float(r["mean"]), float(r["scale"])) for r in rows}
    missing = [f for f in features if f not in stats]
    if missing:
        raise ValueError(f"scaler has no statistics for {missing}")
    return {f: stats[f] for f in features}


def scaled_columns(stats: dict[str, tuple[float, float]]) -> list[Column]:
    """(value - mean) / scale per feature, as literal arithmetic."""
    return [
        ((F.col(f).cast("double") - F.lit(mean)) / F.lit(scale)).alias(f)
        for f, (mean, scale) in stats.items()
    ]


def apply_scaler(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """Replace each feature with its standardised value; other columns stay.
    Null stays null; NaN and infinities stay non-finite."""
    exprs = dict(zip(stats, scaled_columns(stats)))
    return df.select(*[exprs[c] if c in exprs else F.col(c) for c in df.columns])

"""What a stored model does to the readings: why it flags one, how its verdicts
differ from the current model's, and how large a fault it notices."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationwatch.config import FEATURES
from stationwatch.functions.columns import all_finite, spread
from stationwatch.operators.detection import detect_outliers
from stationwatch.operators.forest import anomaly_score_column
from stationwatch.operators.scaling import scaled_columns
from stationwatch.plans.models import AnomalyModel

MODELS_AT_ONCE = 8
COMPARISON = (
    "model_version string, is_current boolean, n_rows bigint, n_outliers bigint, "
    "n_both bigint, n_only_this bigint, n_only_current bigint"
)

# Scores this close count as equal, so that rounding never decides.
ROUNDING = 1e-9


def explain_anomalies(df: DataFrame, model: AnomalyModel) -> DataFrame:
    """The rows that `model` flags, with the score each would get if one reading
    were at the model's mean, and `main_feature`, whose replacement lowers the
    score most (the first in the model's order if several do).

    Only flagged rows are scored again; they are checkpointed in between.
    """
    flagged = detect_outliers(df, model).where("is_outlier").drop("is_outlier", "model_version").checkpoint()
    spark, without = df.sparkSession, {f: f"score_without_{f}" for f in model.features}
    scaled = dict(zip(model.scaler, scaled_columns(model.scaler), strict=True))
    scores = [
        # The mean itself is 0 once scaled.
        anomaly_score_column(
            spark, model.broadcast_forest(spark), model.sample_size,
            [F.lit(0.0) if g == f else column for g, column in scaled.items()],
        ).alias(name)
        for f, name in without.items()
    ]
    lowest = F.least(*without.values()) + ROUNDING
    main = F.coalesce(*(F.when(F.col(name) <= lowest, f) for f, name in without.items()))
    return flagged.select("*", *scores).withColumn("main_feature", main)


def compare_models(df: DataFrame, versions: list[str], current: str, load: Callable[[str], AnomalyModel | None]) -> DataFrame:
    """How many finite readings each of `versions` flags, alone and together with
    the `current` one. `load` gives a version's model; one without a usable model
    gives None and flags nothing.

    Models are loaded and sent out a few at a time, however many there are; each
    group scores the rows in one pass over them.
    """
    own, others, found = load(current), [v for v in versions if v != current], []
    for start in range(0, len(others) or 1, MODELS_AT_ONCE):
        group = {v: load(v) for v in others[start : start + MODELS_AT_ONCE]}
        rows = _compared(df, {current: own} | group, current).collect()
        found += rows if not found else [r for r in rows if r.model_version != current]
        for model in filter(None, group.values()):
            model.broadcast_forest(df.sparkSession).unpersist()
    return df.sparkSession.createDataFrame(sorted(found), COMPARISON)


def _compared(df: DataFrame, versions: dict[str, AnomalyModel | None], current: str) -> DataFrame:
    """One row per version, in a few sums over the rows."""
    features = sorted({f for model in versions.values() if model for f in model.features})
    rows = spread(df.where(all_finite()).select(*features)) if features else df.where(all_finite())
    spark, flags = df.sparkSession, []
    for i, model in enumerate(versions.values()):
        flag = F.lit(False)
        if model:
            score = anomaly_score_column(spark, model.broadcast_forest(spark), model.sample_size, scaled_columns(model.scaler))
            flag = score - F.lit(model.threshold) > ROUNDING
        flags.append(flag.alias(f"flag_{i}"))
    own = F.col(f"flag_{list(versions).index(current)}")
    counts = rows.select(*flags).agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(own).alias("n_current"), *(
        c for i in range(len(versions)) for c in (F.count_if(F.col(f"flag_{i}")).alias(f"n_{i}"), F.count_if(F.col(f"flag_{i}") & own).alias(f"both_{i}"))
    ))
    table = F.array(*(
        F.struct(
            F.lit(version).alias("model_version"), F.lit(version == current).alias("is_current"), F.col("n_rows"),
            F.col(f"n_{i}").alias("n_outliers"), F.col(f"both_{i}").alias("n_both"),
            (F.col(f"n_{i}") - F.col(f"both_{i}")).alias("n_only_this"), (F.col("n_current") - F.col(f"both_{i}")).alias("n_only_current"),
        )
        for i, version in enumerate(versions)
    ))
    return counts.select(F.inline(table))


def model_sensitivity(
    df: DataFrame, model: AnomalyModel | None, shifts: Sequence[int] = (-6, -3, 3, 6), features: Sequence[str] = FEATURES
) -> DataFrame:
    """The share of normal readings that `model` flags once one reading is off by
    so many of its scales: feature, shift, n_rows, n_flagged and flagged_share.

    Normal are the finite rows that the model doesn't flag as they are. Without a
    usable model (None) nothing is flagged.
    """
    rows = df.where(all_finite(features)).select(*features)
    cases = [(f, shift) for f in features for shift in shifts]
    flags = [F.lit(False)] * len(cases)
    if model:
        spark, forest = df.sparkSession, model.broadcast_forest(df.sparkSession)

        def flagged(off: str | None = None, shift: int = 0) -> Column:
            scaled = [
                ((F.col(f) + F.lit(shift * scale) if f == off else F.col(f)) - F.lit(mean)) / F.lit(scale) for f, (mean, scale) in model.scaler.items()
            ]
            score = anomaly_score_column(spark, forest, model.sample_size, scaled)
            return F.coalesce(score - F.lit(model.threshold) > ROUNDING, F.lit(False))

        rows = spread(rows).where(~flagged())
        flags = [flagged(*case) for case in cases]
    counts = rows.select(*(flag.alias(f"flag_{i}") for i, flag in enumerate(flags))).agg(
        F.count(F.lit(1)).alias("n_rows"), *(F.count_if(F.col(f"flag_{i}")).alias(f"n_{i}") for i in range(len(cases)))
    )
    return counts.select("n_rows", F.inline(F.array(*(
        F.struct(F.lit(f).alias("feature"), F.lit(shift).alias("shift"), F.col(f"n_{i}").alias("n_flagged")) for i, (f, shift) in enumerate(cases)
    )))).select("feature", "shift", "n_rows", "n_flagged", F.try_divide("n_flagged", "n_rows").alias("flagged_share"))

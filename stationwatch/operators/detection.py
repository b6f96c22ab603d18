"""Scale, score and flag readings with a loaded model, in batch or stream.

The plan stays narrow: scaling is literal column arithmetic, scoring is one
Arrow-batched pandas UDF over the three scaled columns, and the flag is a
comparison. No shuffle is added, so it runs inside a streaming micro-batch
exactly as over a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwatch.functions.columns import spread
from stationwatch.functions.quantile import linear_quantile
from stationwatch.operators.forest import anomaly_score_column
from stationwatch.operators.readings import stamp_model_version
from stationwatch.operators.scaling import scaled_columns
from stationwatch.plans.models import AnomalyModel


def anomaly_scores(df: DataFrame, model: AnomalyModel, score_col: str = "anomaly_score") -> DataFrame:
    """Append the isolation score in (0, 1]; null when a reading is not finite."""
    model.check_input(df)
    df = spread(df)
    scaled = scaled_columns(model.scaler)
    spark = df.sparkSession
    score = anomaly_score_column(spark, model.broadcast_forest(spark), model.sample_size, scaled)
    return df.withColumn(score_col, score)


def detect_outliers(df: DataFrame, model: AnomalyModel) -> DataFrame:
    """Append anomaly_score, is_outlier (score strictly above the model's
    threshold; null with the score) and model_version (the run id), replacing
    any earlier verdict columns."""
    base = df.drop("anomaly_score", "is_outlier", "model_version")
    scored = anomaly_scores(base, model)
    flagged = scored.withColumn("is_outlier", F.col("anomaly_score") > F.lit(model.threshold))
    return stamp_model_version(flagged, model.run_id)


def label_predictions(df: DataFrame, flag: str = "is_outlier") -> DataFrame:
    """Append `label`: Outlier for true, Normal for false, null for null."""
    return df.withColumn(
        "label",
        F.when(F.col(flag), F.lit("Outlier")).when(~F.col(flag), F.lit("Normal")),
    )


def contamination_threshold(
    scores: DataFrame,
    contamination: float | str = 0.00125,
    score_col: str = "anomaly_score",
    n_rows: int | None = None,
) -> tuple[float | None, int, int]:
    """(threshold, n_rows, flagged): the (1 - contamination) quantile of the
    non-null scores with linear interpolation, the number of scores, and how
    many lie strictly above it. `"auto"` gives the fixed cut-off 0.5.

    The quantile is exact at any size (see functions.quantile); persist or
    checkpoint `scores` first, because it may be scanned more than once.
    `n_rows`, the number of non-null scores, saves a pass when known.
    """
    col = F.col(score_col)
    if contamination == "auto":
        threshold = 0.5
        n = n_rows if n_rows is not None else scores.where(col.isNotNull()).count()
    else:
        c = float(contamination)
        if not 0.0 < c <= 0.5:
            raise ValueError("contamination must be in (0, 0.5] or 'auto'")
        threshold, n = linear_quantile(scores, score_col, 1.0 - c, n_rows)
    if threshold is None:
        return None, 0, 0
    flagged = scores.where(col > F.lit(threshold)).count()
    return float(threshold), int(n), int(flagged)

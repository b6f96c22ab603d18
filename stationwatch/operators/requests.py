"""Prediction requests: validate each body and answer it with the model.

Bodies are parsed as strict JSON with `try_parse_json` (double quotes only;
NaN, single quotes and truncation do not parse), then checked with variant
expressions: the body must be an object holding every feature, and each
feature must be a finite JSON number. Checks and scoring are JVM expressions
plus the forest's pandas UDF, so a table of requests is answered in one
pass, each repeated body independently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationwatch.config import FEATURES
from stationwatch.functions.columns import is_finite
from stationwatch.operators.detection import anomaly_scores
from stationwatch.plans.models import AnomalyModel

# Error texts the prediction service returns.
MISSING_FIELDS_ERROR = "Invalid input data. Required fields: humidity, noise_level, temperature"
BAD_VALUE_ERROR = "Invalid value for {}. It must be a number and not null."

# Variant types that count as JSON numbers.
_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _is_number(v: Column, name: str) -> Column:
    kind = F.schema_of_variant(_field(v, name))
    return kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL")


def parse_requests(df: DataFrame, features: Sequence[str] = FEATURES, body_col: str = "body") -> DataFrame:
    """Append `error` (null when the body is valid) and the features as
    doubles (null unless valid)."""
    v = F.try_parse_json(F.col(body_col))
    staged = df.withColumn("_v", v)
    sv = F.col("_v")
    is_object = F.coalesce(F.schema_of_variant(sv).startswith("OBJECT"), F.lit(False))
    # Text after the object would make the list below invalid or longer.
    alone = F.json_array_length(F.concat(F.lit("["), F.col(body_col), F.lit("]"))) == 1
    is_object = is_object & F.coalesce(alone, F.lit(False))
    has_all = F.lit(True)
    for f in features:
        has_all = has_all & _field(sv, f).isNotNull()
    missing = F.col(body_col).isNull() | sv.isNull() | ~is_object | ~has_all
    error = F.when(missing, F.lit(MISSING_FIELDS_ERROR))
    values = {f: F.try_variant_get(sv, f"$.{f}", "double") for f in features}
    for f in features:
        bad = ~F.coalesce(_is_number(sv, f) & is_finite(values[f]), F.lit(False))
        error = error.when(bad, F.lit(BAD_VALUE_ERROR.format(f)))
    staged = staged.withColumn("error", error)
    for f in features:
        staged = staged.withColumn(f, F.when(F.col("error").isNull(), values[f]))
    return staged.drop("_v")


def validate_requests(df: DataFrame, features: Sequence[str] = FEATURES, body_col: str = "body") -> DataFrame:
    """request_id and the service's error text for the first problem, or null."""
    return parse_requests(df, features, body_col).select("request_id", "error")


def score_requests(
    df: DataFrame, model: AnomalyModel, features: Sequence[str] = FEATURES, body_col: str = "body"
) -> DataFrame:
    """request_id, is_anomaly, features (the values as doubles), model_version
    and error; with an error the other answers are null."""
    parsed = parse_requests(df.select("request_id", body_col), features, body_col)
    scored = anomaly_scores(parsed, model)
    ok = F.col("error").isNull()
    return scored.select(
        "request_id",
        F.when(ok, F.col("anomaly_score") > F.lit(model.threshold)).alias("is_anomaly"),
        F.when(ok, F.struct(*[F.col(f).alias(f) for f in features])).alias("features"),
        F.when(ok, F.lit(model.run_id)).alias("model_version"),
        "error",
    )

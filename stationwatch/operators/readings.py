"""Projections, filters, counts and listings over the readings table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationwatch.config import FEATURES
from stationwatch.functions.columns import reading_tiebreak
from stationwatch.functions.ranking import rank_rows
from stationwatch.functions.timerange import parse_time_range
from stationwatch.sources.tables import stored_dates


def select_features(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """The readings in the fixed feature order, as doubles."""
    return df.select(*[F.col(f).cast("double").alias(f) for f in features])


def parse_record_time(df: DataFrame, col: str = "record_time", format: str | None = None) -> DataFrame:
    """Turn a text time column into a timestamp (ISO text by default, or the
    given pattern); text that does not parse becomes null."""
    c = F.col(col)
    parsed = F.try_to_timestamp(c, F.lit(format)) if format else c.try_cast("timestamp")
    return df.withColumn(col, parsed)


def stamp_model_version(df: DataFrame, version: str, col: str = "model_version") -> DataFrame:
    """Stamp every row with the id of the model that scored it."""
    return df.withColumn(col, F.lit(version))


def filter_outliers(df: DataFrame, outlier: bool = True) -> DataFrame:
    """Rows flagged (or, with outlier=False, not flagged); a null flag is in
    neither set."""
    return df.where(F.col("is_outlier") == F.lit(outlier))


def _from_date(df: DataFrame, time: datetime) -> DataFrame:
    """Without the dates before `time`, where the table is partitioned by UTC date."""
    if "record_date" not in df.columns:
        return df
    day = (time if time.tzinfo else time.astimezone()).astimezone(timezone.utc).date()
    return df.where(F.col("record_date") >= F.lit(day))


def rows_since(df: DataFrame, cutoff: datetime) -> DataFrame:
    """Rows recorded strictly after `cutoff`, at full precision."""
    return _from_date(df, cutoff).where(F.col("record_time") > F.lit(cutoff))


def rows_between(df: DataFrame, first: datetime, last: datetime) -> DataFrame:
    """Rows recorded from `first` to `last`, both included."""
    return _from_date(df, first).where(F.col("record_time").between(F.lit(first), F.lit(last)))


def within_range(df: DataFrame, time_range: str, now: datetime) -> DataFrame:
    """Rows with now - range <= record_time <= now, both ends inclusive."""
    return rows_between(df, now - parse_time_range(time_range), now)


def outliers_count(df: DataFrame, time_range: str, now: datetime) -> DataFrame:
    """One row: the range text and the number of flagged rows inside it."""
    rows = within_range(df, time_range, now)
    return rows.agg(
        F.lit(time_range).alias("time_range"),
        F.count_if(F.col("is_outlier")).cast("bigint").alias("outliers_count"),
    )


def count_readings(df: DataFrame) -> DataFrame:
    """One row: all rows, repeats and null readings included."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))


def count_by_station(df: DataFrame, station_id: str | None = None) -> DataFrame:
    """Rows per station (only `station_id` when given)."""
    if station_id is not None:
        df = df.where(F.col("station_id") == F.lit(station_id))
    return df.groupBy("station_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))


def training_cutoff(df: DataFrame) -> DataFrame:
    """One row: the latest record_time, after which readings count as new."""
    return df.agg(F.max("record_time").alias("cutoff"))


def summary_values(n_rows: int, normal: int, outlier: int) -> tuple[float | None, float | None, str | None]:
    """Percentages rounded to 2 decimals from the exact binary value, halves
    to even (Python's round: 0.125 -> 0.12, 2.675 -> 2.67), and the one-line
    summary with each percentage in shortest form (99.87, 0.1, 100.0)."""
    if not n_rows:
        return None, None, None
    normal_pct = round(normal / n_rows * 100, 2)
    outlier_pct = round(outlier / n_rows * 100, 2)
    text = f"Normal Datapoints ({normal_pct!r}%): {normal} - Outliers ({outlier_pct!r}%): {outlier}"
    return normal_pct, outlier_pct, text


SUMMARY_DDL = (
    "n_rows bigint, normal_datapoints bigint, outlier_datapoints bigint, unlabelled bigint, "
    "normal_pct double, outlier_pct double, summary string"
)


def label_summary(df: DataFrame, flag: str = "is_outlier") -> DataFrame:
    """Normal, outlier and unlabelled counts, their percentages and the
    one-line summary a training run logs. The counts are one partial
    aggregation; the rounding of that single row happens on the driver."""
    r = df.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(~F.col(flag)).cast("bigint").alias("normal_datapoints"),
        F.count_if(F.col(flag)).cast("bigint").alias("outlier_datapoints"),
        F.count_if(F.col(flag).isNull()).cast("bigint").alias("unlabelled"),
    ).first()
    values = summary_values(r["n_rows"], r["normal_datapoints"], r["outlier_datapoints"])
    return df.sparkSession.createDataFrame([(*r, *values)], SUMMARY_DDL)


def _newest_dates(df: DataFrame, limit: int) -> DataFrame:
    """`df` without the dates that can't be among the newest `limit` outliers.
    Looks at one date, then at twice as many each time, until it has enough."""
    dates = stored_dates(df) if "record_date" in df.columns else []
    found, start, n = 0, 0, 1
    while start < len(dates):
        part = dates[start : start + n]
        rows = df.where(F.col("record_date").between(part[-1], part[0]))
        found += filter_outliers(rows).limit(limit - found).count()
        if found >= limit:
            return df.where(F.col("record_date") >= part[-1])
        start, n = start + n, 2 * n
    return df


def latest_anomalies(df: DataFrame, limit: int = 10) -> DataFrame:
    """The newest `limit` flagged rows with rank 1..limit: record_time
    descending, then station ascending, then batch descending. Planned as a
    top-k (TakeOrderedAndProject), never a full sort. Of a table partitioned by
    record date only the newest dates are read, as many as it takes."""
    if limit < 0:
        raise ValueError("limit must not be negative")
    df = _newest_dates(df, limit)
    order = [
        F.col("record_time").desc_nulls_last(),
        F.col("station_id").asc_nulls_last(),
        F.col("batch_id").desc_nulls_last(),
    ] + reading_tiebreak()
    return _ranked_top(filter_outliers(df, True), order, limit)


def preview_readings(df: DataFrame, n: int = 10) -> DataFrame:
    """The first n rows in key order (station, newest first, latest batch)."""
    if n < 0:
        raise ValueError("n must not be negative")
    order = [
        F.col("station_id").asc_nulls_last(),
        F.col("record_time").desc_nulls_last(),
        F.col("batch_id").desc_nulls_last(),
    ] + reading_tiebreak()
    return _ranked_top(df, order, n)


def _ranked_top(df: DataFrame, order, k: int) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    # Numbering at most k rows is bounded work.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def order_by_time(df: DataFrame, descending: bool = False) -> DataFrame:
    """Every row with its position 1..n by record_time (ascending, or
    descending as outlier listings show them), then station ascending and
    batch in the same direction as time."""
    if descending:
        order = [
            F.col("record_time").desc_nulls_last(),
            F.col("station_id").asc_nulls_last(),
            F.col("batch_id").desc_nulls_last(),
        ]
    else:
        order = [
            F.col("record_time").asc_nulls_last(),
            F.col("station_id").asc_nulls_last(),
            F.col("batch_id").asc_nulls_last(),
        ]
    return rank_rows(df, order + reading_tiebreak(), rank_col="rank")


def station_history(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Each station's rows newest first with a position per station (the
    first `limit` per station when given). A busy station is spread over
    several tasks by range partitioning."""
    if limit is not None and limit < 0:
        raise ValueError("limit must not be negative")
    order = [
        F.col("record_time").desc_nulls_last(),
        F.col("batch_id").desc_nulls_last(),
    ] + reading_tiebreak()
    ranked = rank_rows(df, order, partition_by=["station_id"], rank_col="position")
    return ranked if limit is None else ranked.where(F.col("position") <= F.lit(limit))

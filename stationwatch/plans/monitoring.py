"""Ready-to-run jobs that watch stations, senders and models.

Like the jobs beside them, each takes a SparkSession and the folder holding the
tables and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stationwatch.config import FEATURES, new_work_path
from stationwatch.operators import calibration, forecast, health, model_reports, onset, series
from stationwatch.plans import models
from stationwatch.plans.jobs import current_model, messages, metric_samples, model_store, readings
from stationwatch.sources.messages import RECORD_DDL, decode_messages, stamp_record_time
from stationwatch.sources.recovery import restore_messages
from stationwatch.streaming import summaries
from stationwatch.streaming.scoring import read_sink, read_table_stream


def station_outlier_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's share of outliers per day, to find failing sensors."""
    return health.outlier_rates(readings(spark, folder))


def sentinel_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Device faults per station and write batch, apart from model outliers."""
    return health.device_faults(readings(spark, folder))


def sensor_offset_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Which sensors sit apart from the fleet's or move away, to calibrate them."""
    return calibration.offset_trends(readings(spark, folder))


def station_relative_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that are odd for their own station, whatever the shared model says."""
    return calibration.relative_anomalies(readings(spark, folder))


def drift_onset(spark: SparkSession, folder: str) -> DataFrame:
    """Since when each feature differs, to choose what a new model is trained on."""
    return onset.drift_onset(readings(spark, folder))


def late_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """How late each station's messages arrive, and whose clock runs ahead."""
    return health.lateness(decode_messages(messages(spark, folder), keep=("broker_time",)))


def duplicate_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Records that repeat an earlier one, as retries of a sender do."""
    return health.repeated_payloads(messages(spark, folder)).select(
        "ingest_id", "topic", "topic_partition", "partition_offset", "broker_time", "first_offset"
    )


def instance_restarts(spark: SparkSession, folder: str) -> DataFrame:
    """When each broker or application instance restarted, to explain gaps."""
    return series.restarts(metric_samples(spark, folder))


def station_outages(spark: SparkSession, folder: str) -> DataFrame:
    """When a station sent nothing for more than six hours."""
    return health.silences(decode_messages(messages(spark, folder), keep=("broker_time",)))


def stuck_sensor_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors that repeat one value for more than two hours."""
    decoded = decode_messages(messages(spark, folder), keep=("ingest_id", "broker_time"))
    return health.stuck_runs(stamp_record_time(decoded)).select(
        "station_id", "feature", "run_start", "run_end", "value", "n_readings", "duration_seconds"
    )


def explain_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Which reading makes each anomaly of the current model one."""
    rows = readings(spark, folder).select("station_id", "record_time", "batch_id", *FEATURES)
    return model_reports.explain_anomalies(rows, current_model(spark, folder))


def with_threshold(catalog: models.Catalog) -> set[str]:
    """The models that can flag a reading."""
    runs = catalog.runs
    return set(runs[runs["sample_size"].notna() & runs["score_threshold"].notna()]["run_id"])


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """What promoting or rolling back to each stored model would change."""
    store = model_store(spark, folder)
    catalog = models.Catalog(store)
    usable = with_threshold(catalog)
    return model_reports.compare_models(
        readings(spark, folder), sorted(catalog.with_model), catalog.resolve().run_id,
        lambda version: models.load_model(store, version, catalog=catalog) if version in usable else None,
    )


def model_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """How large a fault of each sensor must be before the current model notices."""
    catalog = models.Catalog(model_store(spark, folder))
    usable = catalog.resolve().run_id in with_threshold(catalog)
    return model_reports.model_sensitivity(readings(spark, folder), current_model(spark, folder) if usable else None)


def forecast_readings(spark: SparkSession, folder: str) -> DataFrame:
    """What each station should measure on the last day of the log, hour by hour."""
    return forecast.forecast_readings(readings(spark, folder))


def recover_malformed_messages(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Readings in messages that the stream could not read, scored and added to the
    readings table at `table` (a new one by default)."""
    return restore_messages(messages(spark, folder), current_model(spark, folder), table or new_work_path(spark, "readings"))


def _log_of_stream(spark: SparkSession, folder: str, name: str, start: Callable[..., StreamingQuery]) -> DataFrame:
    """Runs a stream over the recorded topic, and again from its checkpoint,
    which adds nothing; returns the log it wrote."""
    sink, checkpoint = new_work_path(spark, name), new_work_path(spark, f"{name}-checkpoint")
    for _ in range(2):
        stream = read_table_stream(spark, folder, "sensor_messages", RECORD_DDL)
        # Raises the stream's error, if it had one.
        start(stream, sink=sink, checkpoint=checkpoint, trigger={"availableNow": True}).awaitTermination()
    return read_sink(spark, sink)


def hourly_station_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly mean, minimum and maximum of each station's readings, streamed."""
    return summaries.hourly_trends(_log_of_stream(spark, folder, "hourly-parts", summaries.write_hourly_parts))


def anomaly_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per station and episode of outliers, streamed into a table."""
    model = current_model(spark, folder)
    log = _log_of_stream(spark, folder, "outlier-parts", lambda stream, **to: summaries.write_outlier_parts(stream, model, **to))
    path = new_work_path(spark, "alerts")
    summaries.alerts(log).write.parquet(path)
    return spark.read.parquet(path)


def live_station_status(spark: SparkSession, folder: str) -> DataFrame:
    """When each station was last heard and what it measures now, streamed."""
    model = current_model(spark, folder)
    log = _log_of_stream(spark, folder, "status-parts", lambda stream, **to: summaries.write_status_parts(stream, model, **to))
    return summaries.station_status(log)

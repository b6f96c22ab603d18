"""Ready-to-run jobs over a folder of tables.

Each job takes a SparkSession and the folder holding the tables
(`<folder>/<name>.parquet`) and returns a DataFrame. The fixed arguments of
each job (the drift split, the time range and "now" of the outlier count, the
metric names and steps of the dashboard queries) are the module constants
below, so the jobs are repeatable; the operators they call take them as
arguments.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwatch.config import FEATURES, READING_COLUMNS, new_work_path
from stationwatch.functions.columns import all_finite
from stationwatch.operators import baseline as baseline_ops
from stationwatch.operators import detection
from stationwatch.operators import drift as drift_ops
from stationwatch.operators import pca as pca_ops
from stationwatch.operators import readings as R
from stationwatch.operators import requests as request_ops
from stationwatch.operators import scaling
from stationwatch.operators import series
from stationwatch.plans import models
from stationwatch.plans import training
from stationwatch.session import ship_package
from stationwatch.sources import messages as message_ops
from stationwatch.sources import snapshots
from stationwatch.sources import tables
from stationwatch.streaming import scoring

UTC = timezone.utc

# Drift split of the readings: the baseline is everything before this instant.
DRIFT_SPLIT = datetime(2025, 3, 21, tzinfo=UTC)
# "now" and the ranges of the outlier-count and range-filter endpoints.
NOW = datetime(2025, 3, 31, tzinfo=UTC)
COUNT_RANGE = "7d"
FILTER_RANGE = "4h"
# Significance level of the drift test.
ALPHA = 0.05


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of `folder`; first makes this package importable on the
    session's Python workers, which the scoring UDFs need."""
    ship_package(spark)
    return tables.read_table(spark, folder, name)


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """The scored readings log."""
    ship_package(spark)
    return tables.scan_readings(spark, f"{folder.rstrip('/')}/scored_readings.parquet")


def model_store(spark: SparkSession, folder: str, writable: bool = False) -> models.ModelStore:
    """The model tables of `folder`; with `writable`, new versions go to a
    fresh folder under the session's shared folder."""
    ship_package(spark)
    root = new_work_path(spark, "model-store") if writable else None
    return models.ModelStore(spark, root=root, base=folder)


def current_model(spark: SparkSession, folder: str) -> models.AnomalyModel:
    """The serving model of the folder's model tables."""
    return models.load_model(model_store(spark, folder))


def count_readings(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the readings log, repeats and null readings included."""
    return R.count_readings(readings(spark, folder))


def count_by_station(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per station, compared exactly."""
    return R.count_by_station(readings(spark, folder))


def filter_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """The rows the model flagged; a null flag is never returned."""
    return R.filter_outliers(readings(spark, folder), True).select(*READING_COLUMNS)


def within_range(spark: SparkSession, folder: str) -> DataFrame:
    """Rows recorded in the 4 hours ending at NOW, both ends inclusive."""
    return R.within_range(readings(spark, folder), FILTER_RANGE, NOW).select(*READING_COLUMNS)


def outliers_count(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged rows in the 7 days ending at NOW, as one row."""
    return R.outliers_count(readings(spark, folder), COUNT_RANGE, NOW)


def training_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """The latest record time: readings after it count as new."""
    return R.training_cutoff(readings(spark, folder))


def label_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Every row with its verdict as the text Outlier or Normal."""
    return detection.label_predictions(readings(spark, folder).select(*READING_COLUMNS))


def label_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Normal, outlier and unlabelled counts with percentages and summary text."""
    return R.label_summary(readings(spark, folder))


def latest_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """The ten newest flagged rows, ranked."""
    return R.latest_anomalies(readings(spark, folder), 10).select(*READING_COLUMNS, "rank")


def preview_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten rows in key order, ranked."""
    return R.preview_readings(readings(spark, folder).select(*READING_COLUMNS), 10)


def order_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every row with its position by record time."""
    return R.order_by_time(readings(spark, folder).select(*READING_COLUMNS))


def station_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every row with its position in its station's newest-first history."""
    return R.station_history(readings(spark, folder).select(*READING_COLUMNS))


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    """The three readings of every row, as doubles in feature order."""
    return R.select_features(readings(spark, folder))


def upsert_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the log to a new keyed table, in which the last write per station
    and record time wins; returns the written table."""
    out = new_work_path(spark, "readings-upserted")
    return tables.merge_writes(readings(spark, folder), out).select(*READING_COLUMNS)


def rows_since_training(spark: SparkSession, folder: str) -> DataFrame:
    """Rows recorded strictly after the serving model's training range."""
    model = current_model(spark, folder)
    return R.rows_since(readings(spark, folder), model.run["train_to"]).select(*READING_COLUMNS)


def apply_scaler(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading standardised with the serving model's scaler."""
    model = current_model(spark, folder)
    rows = readings(spark, folder).select("station_id", "record_time", "batch_id", *FEATURES)
    return scaling.apply_scaler(rows, model.scaler)


def anomaly_score(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading's isolation score under the serving model."""
    model = current_model(spark, folder)
    rows = readings(spark, folder).select("station_id", "record_time", "batch_id", *FEATURES)
    return detection.anomaly_scores(rows, model).select(
        "station_id", "record_time", "batch_id", "anomaly_score"
    )


def detect_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading scored and flagged by the serving model."""
    model = current_model(spark, folder)
    rows = readings(spark, folder).select("station_id", "record_time", "batch_id", *FEATURES)
    return detection.detect_outliers(rows, model).select(
        "station_id", "record_time", "batch_id", "anomaly_score", "is_outlier", "model_version"
    )


def load_model(spark: SparkSession, folder: str) -> DataFrame:
    """What the serving side loads: resolved version, fallback, scaler and
    forest size, checked against the readings' columns."""
    model = current_model(spark, folder)
    model.check_input(readings(spark, folder))
    rows = [
        (
            f,
            model.requested_run_id,
            model.run_id,
            model.fell_back,
            model.scaler[f][0],
            model.scaler[f][1],
            model.forest.n_trees,
            model.n_nodes,
            model.sample_size,
            model.threshold,
        )
        for f in model.features
    ]
    return spark.createDataFrame(
        rows,
        "feature string, requested_run_id string, run_id string, fell_back boolean, "
        "mean double, scale double, n_trees bigint, n_nodes bigint, sample_size bigint, "
        "score_threshold double",
    )


def promote_model(spark: SparkSession, folder: str) -> DataFrame:
    """Each promotion with the time it stayed current and the run that served.

    The serving version is promoted again in a store of its own, after the
    check that its files exist; the log that was given stays as it is."""
    store = model_store(spark, folder, writable=True)
    models.promote_model(store, models.load_model(store).run_id)
    return models.promotion_history(model_store(spark, folder))


def finite_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The rows whose three readings are all finite."""
    return readings(spark, folder).where(all_finite(FEATURES))


def drift_samples(spark: SparkSession, folder: str) -> DataFrame:
    """The readings marked as baseline (before DRIFT_SPLIT) or current, so
    the drift test reads the table once."""
    rows = readings(spark, folder).select("record_time", *FEATURES)
    t = F.col("record_time")
    return drift_ops.split_samples(rows, t < F.lit(DRIFT_SPLIT), t >= F.lit(DRIFT_SPLIT))


def ks_statistic(spark: SparkSession, folder: str) -> DataFrame:
    """Two-sample KS distance per feature between baseline and current readings."""
    stats = drift_ops.drift_statistics(drift_samples(spark, folder), None)
    return stats.select("feature", "ks_statistic", "n_baseline", "n_current")


def ks_p_value(spark: SparkSession, folder: str) -> DataFrame:
    """The limiting Kolmogorov p-value of each feature's KS distance."""
    stats = drift_ops.drift_statistics(drift_samples(spark, folder), None)
    return stats.select("feature", "ks_statistic", "ks_p_value")


def wasserstein_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Area between the baseline and current empirical CDFs per feature."""
    stats = drift_ops.drift_statistics(drift_samples(spark, folder), None)
    return stats.select("feature", "wasserstein_distance")


def drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per feature: KS distance, p-value, Wasserstein distance and verdict."""
    return drift_ops.drift_report(drift_samples(spark, folder), None, alpha=ALPHA).select(
        "feature", "ks_statistic", "ks_p_value", "wasserstein_distance",
        "n_baseline", "n_current", "drifted",
    )


def drift_detected(spark: SparkSession, folder: str) -> DataFrame:
    """Whether any feature drifted, and how many did."""
    return drift_ops.drift_detected(drift_report(spark, folder))


def fit_scaler(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population deviation of each reading over finite rows."""
    return scaling.fit_scaler(readings(spark, folder))


def fit_pca(spark: SparkSession, folder: str) -> DataFrame:
    """The three principal axes of the standardised readings."""
    return pca_ops.fit_pca(readings(spark, folder), FEATURES, 3).axes_frame(spark)


def project_pca(spark: SparkSession, folder: str) -> DataFrame:
    """Every finite row's coordinates on the three principal axes."""
    rows = readings(spark, folder).select("station_id", "record_time", "batch_id", *FEATURES)
    return pca_ops.project_pca(rows, pca_ops.fit_pca(rows, FEATURES, 3), prefix="pca").select(
        "station_id", "record_time", "batch_id", "pca1", "pca2", "pca3"
    )


def eda_pca_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Every finite row's coordinates on the first two principal axes."""
    rows = readings(spark, folder).select("station_id", "record_time", "batch_id", *FEATURES)
    return pca_ops.project_pca(rows, pca_ops.fit_pca(rows, FEATURES, 2), prefix="pc").select(
        "station_id", "record_time", "batch_id", "pc1", "pc2"
    )


def outlier_map(spark: SparkSession, folder: str) -> DataFrame:
    """Plot data: three principal coordinates, label and recency shade of outliers."""
    rows = readings(spark, folder).select(
        "station_id", "record_time", "batch_id", "is_outlier", *FEATURES
    )
    return pca_ops.outlier_map(rows, FEATURES, 3).select(
        "station_id", "record_time", "batch_id", "is_outlier", "pc1", "pc2", "pc3",
        "label", "time_shade",
    )


def contamination_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """The score cut-off that flags 0.125% of the finite rows under the serving model."""
    model = current_model(spark, folder)
    rows = finite_readings(spark, folder).select(*FEATURES)
    scores = detection.anomaly_scores(rows, model).select("anomaly_score").checkpoint(eager=True)
    threshold, n, flagged = detection.contamination_threshold(scores, 0.00125)
    return spark.createDataFrame(
        [(threshold, n, flagged)], "threshold double, n_rows bigint, flagged bigint"
    )


def fit_isolation_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Grow the seeded forest on the standardised readings, store it with the
    scaler under a new version, and return the stored node table."""

    store = model_store(spark, folder, writable=True)
    run_id = training.train_model(readings(spark, folder), store).first()["run_id"]
    return (
        store.forest_nodes()
        .where(F.col("run_id") == run_id)
        .select("tree_id", "node_id", "depth", "feature", "threshold",
                "left_child", "right_child", "node_size")
    )


def train_initial_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, evaluate and store a model on the whole readings table."""
    store = model_store(spark, folder, writable=True)
    return training.train_model(readings(spark, folder), store, run_name="initial")


def retrain_on_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Test new rows for drift against the serving model's training rows; retrain on drift."""
    store = model_store(spark, folder, writable=True)
    baselines = new_work_path(spark, "drift-baselines")
    return training.retrain_on_drift(readings(spark, folder), store, FEATURES, alpha=ALPHA, baselines=baselines)


def backfill_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Rescore the whole table with the current model and write it back as a
    new readings table (partitioned by date); returns the written rows."""

    model = current_model(spark, folder)
    # Sorting into files samples its input first; from a stored copy, no row is scored twice.
    scored = new_work_path(spark, "readings-rescored")
    training.backfill_labels(readings(spark, folder), model).write.parquet(scored)
    rescored = spark.read.parquet(scored)
    out = new_work_path(spark, "readings-backfilled")
    tables.write_readings(rescored, out, mode="errorifexists")
    return spark.read.parquet(out).select(
        "station_id", "record_time", *FEATURES, "batch_id", "anomaly_score",
        "is_outlier", "model_version",
    )


def save_model(spark: SparkSession, folder: str) -> DataFrame:
    """Save the current model under a fresh version, load it back and score
    the readings with the reloaded copy."""

    store = model_store(spark, folder, writable=True)
    model = models.load_model(store)
    version = models.new_version()
    run = store.runs().where(F.col("run_id") == model.run_id).first().asDict()
    run.pop("run_id")
    run["run_name"] = f"copy of {model.run_id}"
    models.save_model(
        store,
        version,
        store.scaler_params().where(F.col("run_id") == model.run_id).dropDuplicates(["feature"]),
        store.forest_nodes().where(F.col("run_id") == model.run_id).dropDuplicates(["tree_id", "node_id"]),
        run,
        input_example=readings(spark, folder).where(all_finite(FEATURES)).select(*FEATURES).limit(1),
    )
    reloaded = models.load_model(store, version)
    rows = readings(spark, folder).select("station_id", "record_time", "batch_id", *FEATURES)
    return detection.detect_outliers(rows, reloaded).select(
        "station_id", "record_time", "batch_id", "anomaly_score", "is_outlier", "model_version"
    )


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """The raw topic records."""
    return read_table(spark, folder, "sensor_messages")


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic record as typed readings with a malformed flag."""
    return message_ops.decode_messages(messages(spark, folder)).select(
        "ingest_id", "station_id", "event_time", *FEATURES, "malformed"
    )


def quarantine_malformed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Write malformed records with their raw text to a quarantine table and
    return it."""

    out = new_work_path(spark, "quarantine")
    message_ops.quarantine_malformed(messages(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every stored reading as a replay message, write the messages as
    text files and return them with the row they came from. The readings are
    encoded once: the encoded rows are landed, and both the replay files and
    the result read that copy."""
    encoded = message_ops.encode_messages(readings(spark, folder)).select(
        "station_id", "record_time", "batch_id", "value"
    )
    landed = new_work_path(spark, "encoded-messages")
    encoded.write.parquet(landed)
    result = spark.read.parquet(landed)
    message_ops.write_messages(result, new_work_path(spark, "replay-messages"))
    return result


def stamp_record_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's time from its own event time, else the broker's, with lateness."""
    decoded = message_ops.decode_messages(messages(spark, folder), keep=("ingest_id", "broker_time", "payload"))
    return message_ops.stamp_record_time(decoded).select(
        "ingest_id", "broker_time", "event_time", "record_time", "lateness_seconds"
    )


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_message_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribe to the recorded topic from its start and land every record
    unchanged; returns the landed records."""

    sink = new_work_path(spark, "landed-messages")
    checkpoint = new_work_path(spark, "landed-messages-checkpoint")
    for _ in range(2):  # a restart from the checkpoint adds nothing
        stream = scoring.read_table_stream(spark, folder, "sensor_messages", message_ops.RECORD_DDL)
        _drain(scoring.write_scored_stream(stream, sink, checkpoint, trigger={"availableNow": True}))
    return scoring.read_sink(spark, sink)


def _run_scoring(spark: SparkSession, folder: str, refresh: bool, preview: str | None):
    store = model_store(spark, folder)
    sink = new_work_path(spark, "scored-stream")
    checkpoint = new_work_path(spark, "scored-stream-checkpoint")
    for _ in range(2):  # a restart from the checkpoint neither loses nor repeats
        stream = scoring.read_table_stream(spark, folder, "sensor_messages", message_ops.RECORD_DDL)
        _drain(
            scoring.score_message_stream(
                stream, store, sink, checkpoint, refresh_model=refresh, preview=preview,
                trigger={"availableNow": True},
            )
        )
    return sink


def score_message_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic through the pinned serving model into a new table, across a restart."""
    return scoring.read_sink(spark, _run_scoring(spark, folder, False, None)).select(*scoring.SCORED_STREAM_COLUMNS)


def score_stream_with_model_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The scoring stream re-resolving the serving model before every micro-batch."""
    return scoring.read_sink(spark, _run_scoring(spark, folder, True, None)).select(*scoring.SCORED_STREAM_COLUMNS)


def preview_scored_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The scoring stream's preview sink: scored rows without record time."""
    preview = new_work_path(spark, "scored-preview")
    _run_scoring(spark, folder, False, preview)
    return scoring.read_sink(spark, preview).select(
        "ingest_id", "station_id", *FEATURES, "is_outlier", "model_version"
    )


def write_scored_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the scored readings into a new table exactly once, across a
    restart; returns the sink table."""

    schema = readings(spark, folder).schema
    sink = new_work_path(spark, "readings-sink")
    checkpoint = new_work_path(spark, "readings-sink-checkpoint")
    for _ in range(2):
        stream = scoring.read_table_stream(spark, folder, "scored_readings", schema)
        _drain(scoring.write_scored_stream(stream, sink, checkpoint, trigger={"availableNow": True}))
    return scoring.read_sink(spark, sink).select(*READING_COLUMNS)


def predict_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The prediction request table."""
    return read_table(spark, folder, "predict_requests")


def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's validation error, or null when valid."""
    return request_ops.validate_requests(predict_requests(spark, folder))


def score_prediction_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's verdict under the serving model, or its error."""
    return request_ops.score_requests(predict_requests(spark, folder), current_model(spark, folder))


# Dashboard queries over the metric samples: evaluation steps and metrics.
RATE_STEPS = (datetime(2025, 3, 29, 1, tzinfo=UTC), datetime(2025, 3, 31, tzinfo=UTC), timedelta(hours=1))
INSTANT_STEPS = (datetime(2025, 3, 30, tzinfo=UTC), datetime(2025, 3, 31, tzinfo=UTC), timedelta(hours=1))
RATE_WINDOW = timedelta(minutes=5)
RETAINED_END = datetime(2025, 3, 31, tzinfo=UTC)
RETAINED_SPAN = timedelta(days=2)
MESSAGES_IN = "broker_topic_messages_in_total"
BYTES_IN = "broker_topic_bytes_in_total"
BYTES_OUT = "broker_topic_bytes_out_total"
FAILED_PRODUCE = "broker_failed_produce_requests_total"
CPU_IDLE = "process_cpu_idle_ratio"
PARTITION_COUNT = "replica_partition_count"


def metric_samples(spark: SparkSession, folder: str) -> DataFrame:
    """The scraped metric samples."""
    return read_table(spark, folder, "metric_samples")


def _rates(spark: SparkSession, folder: str, metrics: list[str]) -> DataFrame:
    samples = metric_samples(spark, folder).where(F.col("metric").isin(*metrics))
    return series.counter_rate(samples, *RATE_STEPS, RATE_WINDOW)


def select_series(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes-in samples of the brokers on station topics with an instance."""
    return series.select_series(
        metric_samples(spark, folder),
        BYTES_IN,
        [("job", "=", "brokers"), ("topic", "=~", "station-.*"), ("instance", "!=", "")],
    )


def label_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct instances of the brokers' messages-in series."""
    return series.label_values(metric_samples(spark, folder), MESSAGES_IN, "instance", [("job", "=", "brokers")])


def series_at(spark: SparkSession, folder: str) -> DataFrame:
    """Each series' latest sample at every hourly step of the last day."""
    return series.series_at(metric_samples(spark, folder), *INSTANT_STEPS, RATE_WINDOW).select(
        "metric", "job", "instance", "topic", "step_ts", "value", "sample_ts"
    )


def counter_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per-second messages-in rate over 5 minutes at every hourly step."""
    return _rates(spark, folder, [MESSAGES_IN])


def counter_irate(spark: SparkSession, folder: str) -> DataFrame:
    """Instant failed-produce rate from the last two samples at every hourly step."""
    samples = metric_samples(spark, folder).where(F.col("metric") == F.lit(FAILED_PRODUCE))
    return series.counter_irate(samples, *RATE_STEPS, RATE_WINDOW)


def counter_increase(spark: SparkSession, folder: str) -> DataFrame:
    """Messages-in growth over the whole two retained days."""
    samples = metric_samples(spark, folder).where(F.col("metric") == F.lit(MESSAGES_IN))
    out = series.counter_increase(samples, RETAINED_END, RETAINED_END, RETAINED_SPAN, RETAINED_SPAN)
    return out.select("metric", "job", "instance", "topic", "increase")


def aggregate_series(spark: SparkSession, folder: str) -> DataFrame:
    """Messages-in rate summed per topic at every step."""
    return series.aggregate_series(_rates(spark, folder, [MESSAGES_IN]), "rate", "sum", by=["topic"])


def transform_series(spark: SparkSession, folder: str) -> DataFrame:
    """CPU idle ratio as a busy percentage at every step."""
    samples = metric_samples(spark, folder).where(F.col("metric") == F.lit(CPU_IDLE))
    idle = series.series_at(samples, *INSTANT_STEPS, RATE_WINDOW)
    busy = series.transform_series(idle, -100.0, 100.0, metric="cpu_busy_percent")
    return busy.select("metric", "job", "instance", "topic", "step_ts", "value")


def threshold_status(spark: SparkSession, folder: str) -> DataFrame:
    """The display band of each busy percentage."""
    return series.threshold_status(transform_series(spark, folder)).select(
        "job", "instance", "topic", "step_ts", "value", "band"
    )


def series_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes out as a percentage of bytes in, per matched series and step."""
    return series.series_ratio(_rates(spark, folder, [BYTES_OUT, BYTES_IN]), BYTES_OUT, BYTES_IN)


def merge_series(spark: SparkSession, folder: str) -> DataFrame:
    """Messages-in, bytes-in and bytes-out rates side by side per series and step."""
    rates = _rates(spark, folder, [MESSAGES_IN, BYTES_IN, BYTES_OUT])
    return series.pivot_metrics(
        rates, "rate", {MESSAGES_IN: "messages_in", BYTES_IN: "bytes_in", BYTES_OUT: "bytes_out"}
    )


def reduce_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each series collapsed to last, last non-NaN, min, max and total."""
    return series.reduce_series(metric_samples(spark, folder))


def sort_series(spark: SparkSession, folder: str) -> DataFrame:
    """Partition-count series ranked by current value."""
    samples = metric_samples(spark, folder).where(F.col("metric") == F.lit(PARTITION_COUNT))
    current = series.reduce_series(samples).where(F.col("last_not_nan").isNotNull()).select(
        "metric", "job", "instance", "topic", F.col("last_not_nan").alias("value")
    )
    return series.sort_series(current)


def weighted_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's weighted mean of its station's earlier 300 finite temperatures."""
    rows = readings(spark, folder).select("station_id", "record_time", "batch_id", "temperature")
    return baseline_ops.weighted_baseline(rows, "temperature", keep=300, default=None)


def export_training_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Dump the whole readings table to a headed CSV snapshot and return the
    snapshot as read back."""

    path = new_work_path(spark, "training-snapshot")
    snapshots.export_snapshot_csv(readings(spark, folder).select(*READING_COLUMNS), path)
    return snapshots.read_snapshot_csv(spark, path)


def latest_rescored_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most recent readings that the current stored model flags:
    rescore the whole table, then take the top ten by time."""
    model = current_model(spark, folder)
    rows = readings(spark, folder).select(*READING_COLUMNS)
    rescored = detection.detect_outliers(rows, model).select(*READING_COLUMNS)
    return R.latest_anomalies(rescored, 10)

"""DuckDB statements that state what a job returns, for testing the jobs.

Each statement runs over the tables registered as views under their own
names (scored_readings, metric_samples, ...). The SQL lives in `sql/`
beside this module, one file per computation.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


@cache
def statement(name: str) -> str:
    """The SQL of `sql/<name>.sql`, with `{current_model}` expanded."""
    text = (_SQL_DIR / f"{name}.sql").read_text()
    if "{current_model}" in text:
        text = text.replace("{current_model}", statement("current_model"))
    return text


def _from_drift(columns: str) -> str:
    return f"SELECT {columns} FROM ({statement('drift_statistics')}) AS drift"


def drift_report_sql() -> str:
    return _from_drift(
        "feature, ks_statistic, ks_p_value, wasserstein_distance, n_baseline, n_current, "
        "coalesce(ks_p_value < 0.05, false) AS drifted"
    )


def oracle_statements() -> dict[str, str]:
    """Job name -> DuckDB SQL giving the job's rows."""
    report = drift_report_sql()
    return {
        "count_readings": statement("count_readings"),
        "count_by_station": statement("count_by_station"),
        "station_outlier_rates": statement("station_outlier_rates"),
        "sentinel_readings": statement("sentinel_readings"),
        "duplicate_payloads": statement("duplicate_payloads"),
        "instance_restarts": statement("instance_restarts"),
        "sensor_offset_trends": statement("sensor_offset_trends"),
        "station_relative_anomalies": statement("station_relative_anomalies"),
        "drift_onset": statement("drift_onset"),
        "filter_outliers": statement("filter_outliers"),
        "within_range": statement("within_range"),
        "outliers_count": statement("outliers_count"),
        "training_cutoff": statement("training_cutoff"),
        "label_predictions": statement("label_predictions"),
        "select_features": statement("select_features"),
        "latest_anomalies": statement("latest_anomalies"),
        "preview_readings": statement("preview_readings"),
        "order_by_time": statement("order_by_time"),
        "station_history": statement("station_history"),
        "fit_scaler": statement("fit_scaler"),
        "ks_statistic": _from_drift("feature, ks_statistic, n_baseline, n_current"),
        "ks_p_value": _from_drift("feature, ks_statistic, ks_p_value"),
        "wasserstein_distance": _from_drift("feature, wasserstein_distance"),
        "drift_report": report,
        "drift_detected": (
            "SELECT coalesce(bool_or(drifted), false) AS drift_detected, "
            f"CAST(count(*) FILTER (WHERE drifted) AS BIGINT) AS n_drifted FROM ({report}) AS r"
        ),
        "reduce_series": statement("reduce_series"),
        "select_series": statement("select_series"),
        "label_values": statement("label_values"),
        "series_at": statement("series_at"),
        "export_training_snapshot": statement("snapshot_round_trip"),
        "read_snapshot_csv": statement("snapshot_round_trip"),
        "write_scored_stream": statement("snapshot_round_trip"),
        "read_message_stream": statement("landed_messages"),
        "apply_scaler": statement("apply_scaler"),
        "rows_since_training": statement("rows_since_training"),
        "promote_model": statement("promotion_history"),
        **dashboard_statements(),
        **scoring_statements(),
        "weighted_baseline": statement("weighted_baseline"),
        "validate_requests": statement("validate_requests"),
        "upsert_readings": statement("upsert_readings"),
        "bulk_load_readings": (
            "SELECT station_id, record_time, humidity, noise_level, temperature, is_outlier, model_version "
            f"FROM ({statement('upsert_readings')}) AS u"
        ),
    }


# Evaluation grids of the dashboard jobs: first step, number of steps, step
# and window lengths in seconds.
RATE_GRID = {"first_step": "2025-03-29 01:00:00+00", "n_steps": 48, "step_seconds": 3600, "window_seconds": 300}
RETAINED_GRID = {"first_step": "2025-03-31 00:00:00+00", "n_steps": 1, "step_seconds": 172800, "window_seconds": 172800}


def counter_sql(kind: str, metrics: list[str], grid: dict) -> str:
    """counter_increase, counter_rate or counter_irate over `metrics`."""
    names = ", ".join(f"'{m}'" for m in metrics)
    if kind == "irate":
        return statement("counter_irate").format(metrics=names, **grid)
    summary = statement("counter_summary").format(metrics=names, **grid)
    increase = statement("counter_increase").format(counter_summary=summary, **grid)
    if kind == "increase":
        return increase
    return (
        "SELECT metric, job, instance, topic, step_ts, "
        f"increase / {grid['window_seconds']} AS rate FROM ({increase}) AS inc"
    )


def dashboard_statements() -> dict[str, str]:
    """Statements for the metric-sample jobs."""
    messages, b_in, b_out = (
        "broker_topic_messages_in_total",
        "broker_topic_bytes_in_total",
        "broker_topic_bytes_out_total",
    )
    rate_messages = counter_sql("rate", [messages], RATE_GRID)
    rates3 = counter_sql("rate", [messages, b_in, b_out], RATE_GRID)
    rates2 = counter_sql("rate", [b_in, b_out], RATE_GRID)
    busy = (
        "SELECT 'cpu_busy_percent' AS metric, job, instance, topic, step_ts, 100 - 100 * value AS value "
        f"FROM ({statement('series_at')}) AS s WHERE metric = 'process_cpu_idle_ratio'"
    )
    return {
        "counter_rate": rate_messages,
        "counter_irate": counter_sql("irate", ["broker_failed_produce_requests_total"], RATE_GRID),
        "counter_increase": (
            "SELECT metric, job, instance, topic, increase FROM "
            f"({counter_sql('increase', [messages], RETAINED_GRID)}) AS inc"
        ),
        "aggregate_series": (
            "SELECT topic, step_ts, sum(rate) AS value, CAST(count(*) AS BIGINT) AS n_series "
            f"FROM ({rate_messages}) AS r GROUP BY topic, step_ts"
        ),
        "merge_series": (
            "SELECT job, instance, topic, step_ts, "
            f"max(rate) FILTER (WHERE metric = '{messages}') AS messages_in, "
            f"max(rate) FILTER (WHERE metric = '{b_in}') AS bytes_in, "
            f"max(rate) FILTER (WHERE metric = '{b_out}') AS bytes_out "
            f"FROM ({rates3}) AS r GROUP BY job, instance, topic, step_ts"
        ),
        "series_ratio": (
            "SELECT job, instance, topic, step_ts, CASE WHEN r_in = 0 THEN NULL ELSE 100 * r_out / r_in END AS ratio "
            "FROM (SELECT job, instance, topic, step_ts, "
            f"max(rate) FILTER (WHERE metric = '{b_out}') AS r_out, max(rate) FILTER (WHERE metric = '{b_in}') AS r_in "
            f"FROM ({rates2}) AS r GROUP BY job, instance, topic, step_ts) AS w "
            "WHERE r_out IS NOT NULL AND r_in IS NOT NULL"
        ),
        "transform_series": busy,
        "threshold_status": (
            "SELECT job, instance, topic, step_ts, value, CASE WHEN value IS NULL THEN 'N/A' "
            "WHEN value >= 90 THEN '#d44a3a' WHEN value >= 80 THEN 'rgba(237, 129, 40, 0.89)' "
            f"ELSE '#299c46' END AS band FROM ({busy}) AS b"
        ),
    }


def scoring_statements() -> dict[str, str]:
    """Statements for the jobs that score readings with the serving model."""
    readings = (
        "SELECT station_id, record_time, batch_id, humidity, noise_level, temperature FROM scored_readings"
    )
    scores = statement("forest_scores").replace("{rows}", readings)
    requests = (
        "SELECT v.request_id, v.error, "
        + ", ".join(
            f"CASE WHEN v.error IS NULL THEN TRY_CAST(json_extract(CAST(q.body AS JSON), '$.{f}') AS DOUBLE) END AS {f}"
            for f in ("humidity", "noise_level", "temperature")
        )
        + f" FROM ({statement('validate_requests')}) AS v JOIN predict_requests q USING (request_id)"
    )
    request_scores = statement("forest_scores").replace("{rows}", requests)
    flagged = (
        "SELECT station_id, record_time, batch_id, humidity, noise_level, temperature, anomaly_score, "
        "anomaly_score > score_threshold AS is_outlier, run_id AS model_version "
        f"FROM ({scores}) AS s"
    )
    return {
        "anomaly_score": f"SELECT station_id, record_time, batch_id, anomaly_score FROM ({scores}) AS s",
        "detect_outliers": (
            "SELECT station_id, record_time, batch_id, anomaly_score, is_outlier, model_version "
            f"FROM ({flagged}) AS f"
        ),
        "backfill_labels": (
            "SELECT station_id, record_time, humidity, noise_level, temperature, batch_id, anomaly_score, "
            f"is_outlier, model_version FROM ({flagged}) AS f"
        ),
        "score_prediction_requests": (
            "SELECT request_id, CASE WHEN error IS NULL THEN anomaly_score > score_threshold END AS is_anomaly, "
            "CASE WHEN error IS NULL THEN struct_pack(humidity := humidity, noise_level := noise_level, "
            "temperature := temperature) END AS features, "
            "CASE WHEN error IS NULL THEN run_id END AS model_version, error "
            f"FROM ({request_scores}) AS s"
        ),
        "contamination_threshold": (
            "SELECT threshold, n_rows, CAST(count(*) FILTER (WHERE anomaly_score > threshold) AS BIGINT) AS flagged "
            "FROM (SELECT anomaly_score, quantile_cont(anomaly_score, 1 - 0.00125) OVER () AS threshold, "
            "CAST(count(*) OVER () AS BIGINT) AS n_rows "
            f"FROM ({scores}) AS s WHERE anomaly_score IS NOT NULL) AS q GROUP BY threshold, n_rows"
        ),
    }

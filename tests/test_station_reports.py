"""Forecasts, recovered messages, live status and model sensitivity on small rows."""

import math
import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from stationwatch.config import FEATURES, new_work_path
from stationwatch.operators.detection import anomaly_scores
from stationwatch.operators.forecast import forecast_readings
from stationwatch.operators.model_reports import model_sensitivity
from stationwatch.plans import jobs
from stationwatch.sources.messages import RECORD_DDL
from stationwatch.sources.recovery import recover_messages, restore_messages
from stationwatch.sources.tables import table_at

START = datetime(2025, 3, 1)


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def model(spark, folder):
    return jobs.current_model(spark, folder)


def records_of(spark, payloads):
    rows = [(i, "sensors", 0, i, START + timedelta(minutes=i), None, None if p is None else bytearray(p.encode())) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, RECORD_DDL)


# Payloads made up for the test, as a faulty sender might write them.
RECOVERABLE = {
    "{'station_id': 'a', 'humidity': '50.5', 'noise_level': 40, 'temperature': 2e1}": ("a", None, 50.5, 40.0, 20.0),
    "{'station_id': ' None ', 'timestamp': 1740000000, 'humidity': np.float64(50.5), 'noise_level': 40.25, 'temperature': np.float64(-5e-05)}": (" None ", 1740000000, 50.5, 40.25, -5e-05),
    """{"station_id": "it's np.float64(1)", "ok": True, "x": None, "humidity": 1, "noise_level": 2, "temperature": "3"}""": ("it's np.float64(1)", None, 1.0, 2.0, 3.0),
    "{'station_id': 'b', 'timestamp': 'now', 'inner': {'humidity': nan}, 'humidity': 1, 'noise_level': '2', 'temperature': 3}": ("b", None, 1.0, 2.0, 3.0),
}
LOST = [
    None, "", "junk", "{'station_id': 'a'",
    "{'station_id': 'a', 'humidity': 1, 'noise_level': 2, 'temperature': 3}",  # readable as it is
    "{'station_id': 7, 'humidity': '1', 'noise_level': 2, 'temperature': 3}",
    "{'station_id': None, 'humidity': 1, 'noise_level': 2, 'temperature': 3}",
    "{'station_id': 'a', 'humidity': nan, 'noise_level': 2, 'temperature': 3}",
    "{'station_id': 'a', 'humidity': True, 'noise_level': 2, 'temperature': 3}",
    "{'station_id': 'a', 'humidity': 'wet', 'noise_level': 2, 'temperature': 3}",
    "{'station_id': 'a', 'humidity': '1e999', 'noise_level': 2, 'temperature': 3}",
    "{'station_id': 'a', 'in': {'humidity': '1'}, 'noise_level': '2', 'temperature': 3}",
    "{'station_id': 'a', 'humidity': '1', 'noise_level': 2, 'temperature': 3} {}",
    "{'station_id': 'a', 'humidity': np.float64('1'), 'noise_level': 2, 'temperature': 3}",
]


def test_recovered_messages(spark):
    payloads = [*RECOVERABLE, *LOST]
    got = {r.ingest_id: r for r in recover_messages(records_of(spark, payloads)).collect()}
    assert sorted(got) == list(range(len(RECOVERABLE)))
    for i, (station, seconds, *values) in enumerate(RECOVERABLE.values()):
        time = START + timedelta(minutes=i) if seconds is None else datetime(1970, 1, 1) + timedelta(seconds=seconds)
        assert (got[i].station_id, got[i].record_time, *(got[i][f] for f in FEATURES)) == (station, time, *values)


def test_a_long_message_is_recovered(spark):
    noise = ", ".join(f"'k{i}': 'it\\\\'" for i in range(50_000))
    long = "{'station_id': 'a', 'humidity': '1', 'noise_level': 2, 'temperature': 3, " + noise + "}"
    assert recover_messages(records_of(spark, [long])).count() == 1


def test_recovering_twice_adds_nothing(spark, model):
    records, table = records_of(spark, [*RECOVERABLE, *LOST]), new_work_path(spark, "readings")
    first = restore_messages(records, model, table)
    assert first.where("anomaly_score is null or is_outlier is null").count() == 0
    stored = sorted(table_at(spark, table).collect())
    restore_messages(records, model, table)
    assert sorted(table_at(spark, table).collect()) == stored and len(stored) == len(RECOVERABLE)


def test_sensitivity_equals_scoring_shifted_rows(spark, folder, model):
    rows = jobs.readings(spark, folder).select(*FEATURES)
    flagged = F.col("anomaly_score") > model.threshold + 1e-9
    normal = anomaly_scores(rows, model).where(~flagged).select(*FEATURES)
    got = {(r.feature, r["shift"]): r for r in model_sensitivity(rows, model).collect()}
    assert len(got) == 12 and {r.n_rows for r in got.values()} == {normal.count()}
    for feature, shift in (("humidity", -6), ("temperature", 3)):
        shifted = normal.withColumn(feature, F.col(feature) + shift * model.scaler[feature][1])
        assert got[feature, shift].n_flagged == anomaly_scores(shifted, model).where(flagged).count()
    unusable = model_sensitivity(rows.where("false"), None).collect()
    assert len(unusable) == 12 and {(r.n_rows, r.n_flagged, r.flagged_share) for r in unusable} == {(0, 0, None)}


def daily_cycle(hours, level=20.0):
    """Readings made up for the test: three degrees warmer at noon than at midnight."""
    value = lambda h: level + 1.5 * (1 - math.cos(h * math.pi / 12))
    return [("s", START + timedelta(hours=h), 50.0, None, value(h), None, None, 0) for h in hours]


def test_forecast_follows_the_daily_cycle(readings_of):
    days = daily_cycle(range(10 * 24 + 5))
    got = forecast_readings(readings_of(days)).collect()
    assert len(got) == 48 and {r.feature for r in got} == {"humidity", "temperature"}
    for r in got:
        hour = (r.hour_start - START - timedelta(days=10)) // timedelta(hours=1)
        assert 0 <= hour < 24
        want = 50.0 if r.feature == "humidity" else 20 + 1.5 * (1 - math.cos(hour * math.pi / 12))
        assert r.forecast == pytest.approx(want, abs=1e-6)


def test_forecast_sees_earlier_days_only(readings_of):
    earlier = daily_cycle(range(48))
    one, other = (sorted(forecast_readings(readings_of(earlier + daily_cycle(range(48, 60), level))).collect()) for level in (20.0, 900.0))
    assert one == other
    # Finite for the largest values, and no row without an earlier measurement.
    odd = [("s", START, 1.7e308, math.nan, -999.0, None, None, 0), ("s", START + timedelta(hours=1), -1.7e308, math.inf, None, None, None, 0), ("t", START + timedelta(days=1), 1.0, 1.0, 1.0, None, None, 0)]
    got = forecast_readings(readings_of(odd)).collect()
    assert len(got) == 24 and all(math.isfinite(r.forecast) for r in got)
    assert forecast_readings(readings_of([])).count() == 0

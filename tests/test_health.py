"""Station health, model reports and streamed summaries against plain Python."""

import math
import os
import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from stationwatch.config import FEATURES
from stationwatch.functions.columns import round_exactly
from stationwatch.operators.detection import anomaly_scores
from stationwatch.plans import jobs, monitoring
from stationwatch.sources.messages import decode_messages, stamp_record_time

START = datetime(2025, 3, 1)


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def stamped(spark, folder):
    decoded = decode_messages(jobs.messages(spark, folder), keep=("ingest_id", "broker_time"))
    return stamp_record_time(decoded).collect()


def test_rounding_uses_the_exact_value(spark):
    rng = random.Random(4)
    values = [2.675, 1.005, 0.125, 0.375, -0.125, -2.675, 1e18, 4.6e13 + 0.3, 0.0, 1e-300, -999.0, 51.565]
    values += [rng.choice((rng.uniform(-200, 200), rng.randrange(10**6) / 1000, rng.uniform(-1e13, 1e13), rng.randrange(10**5) / 8)) for _ in range(20_000)]
    got = spark.createDataFrame([(v,) for v in values], "v double").select("v", round_exactly("v").alias("r")).collect()
    assert [(r.v, r.r) for r in got if r.r != round(r.v, 2)] == []
    odd = spark.createDataFrame([(None,), (math.nan,), (math.inf,)], "v double").select(round_exactly("v").alias("r")).collect()
    assert odd[0].r is None and math.isnan(odd[1].r) and odd[2].r == math.inf


def stuck_by_hand(rows, longest):
    found = set()
    for feature in FEATURES:
        series = defaultdict(list)
        for r in rows:
            if r.station_id is not None and r[feature] is not None and math.isfinite(r[feature]):
                series[r.station_id].append((r.record_time, r.ingest_id, round(r[feature], 2)))
        for station, values in series.items():
            for value, run in groupby(sorted(values), key=lambda v: v[2]):
                run = list(run)
                if run[-1][0] - run[0][0] > longest:
                    found.add((station, feature, run[0][0], run[-1][0], value, len(run)))
    return found


def test_stuck_runs(spark, folder, stamped):
    rows = [r for r in monitoring.stuck_sensor_runs(spark, folder).collect()]
    found = {(r.station_id, r.feature, r.run_start, r.run_end, r.value, r.n_readings) for r in rows}
    assert found == stuck_by_hand(stamped, timedelta(hours=2))


def test_outages(spark, folder, stamped):
    times, longest = defaultdict(list), timedelta(hours=6)
    for r in stamped:
        if r.station_id is not None:
            times[r.station_id.strip(" ").lower()].append(r.broker_time)
    latest = max(r.broker_time for r in stamped)
    want = set()
    for station, own in times.items():
        own.sort()
        want |= {(station, a, b, (b - a).total_seconds()) for a, b in zip(own, own[1:], strict=False) if b - a > longest}
        if latest - own[-1] > longest:
            want.add((station, own[-1], None, (latest - own[-1]).total_seconds()))
    assert {tuple(r) for r in monitoring.station_outages(spark, folder).collect()} == want


def test_lateness(spark, folder, stamped):
    want = defaultdict(list)
    for r in stamped:
        if r.event_time is not None:
            hour = r.broker_time.replace(minute=0, second=0, microsecond=0)
            want[r.station_id, hour].append((r.broker_time - r.event_time).total_seconds())
    got = {(r.station_id, r.hour_start): r for r in monitoring.late_message_report(spark, folder).collect()}
    assert got.keys() == want.keys()
    for key, late in want.items():
        r = got[key]
        assert (r.n_messages, r.n_ahead) == (len(late), sum(x < 0 for x in late))
        assert (r.min_lateness, r.mean_lateness, r.max_lateness) == pytest.approx((min(late), sum(late) / len(late), max(late)))


def test_hourly_trends(spark, folder, stamped):
    want = defaultdict(list)
    for r in stamped:
        for f in FEATURES:
            if r[f] is not None and math.isfinite(r[f]) and r[f] != -999:
                want[r.station_id, r.record_time.replace(minute=0, second=0, microsecond=0), f].append(r[f])
    rows = monitoring.hourly_station_trends(spark, folder).collect()
    assert len(rows) == len(want)
    for r in rows:
        own = want[r.station_id, r.hour_start, r.feature]
        assert (r.n_values, r.min_value, r.max_value) == (len(own), min(own), max(own))
        assert r.mean_value == pytest.approx(sum(own) / len(own))


def test_alerts_hold_every_outlier_of_the_stream(spark, folder):
    flagged = jobs.score_message_stream(spark, folder).where("is_outlier").agg(F.count("*"), F.max("anomaly_score")).first()
    alerts = monitoring.anomaly_alert_stream(spark, folder).agg(F.sum("n_outliers"), F.max("max_score")).first()
    assert tuple(alerts) == tuple(flagged)


def test_models_compared_and_anomalies_explained(spark, folder):
    flagged = jobs.detect_outliers(spark, folder).where("is_outlier")
    rows = monitoring.compare_models(spark, folder).collect()
    own = next(r for r in rows if r.is_current)
    assert (own.n_outliers, own.n_only_this, own.n_only_current) == (flagged.count(), 0, 0)
    assert all(r.n_outliers == r.n_both + r.n_only_this and r.n_both + r.n_only_current == own.n_outliers for r in rows)

    explained = monitoring.explain_anomalies(spark, folder).collect()
    assert len(explained) == own.n_outliers
    model = jobs.current_model(spark, folder)
    means = {f: mean for f, (mean, _) in model.scaler.items()}
    for r in explained:
        scores = [r[f"score_without_{f}"] for f in FEATURES]
        assert r.main_feature == next(f for f, s in zip(FEATURES, scores, strict=True) if s <= min(scores) + 1e-9)
    moved = spark.createDataFrame([{**{f: r[f] for f in FEATURES}, "humidity": means["humidity"], "want": r.score_without_humidity} for r in explained])
    assert all(r.anomaly_score == pytest.approx(r.want) for r in anomaly_scores(moved, model).collect())

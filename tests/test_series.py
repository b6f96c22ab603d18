from datetime import timedelta

import pytest

from station_times import utc
from stationwatch.operators.series import (
    counter_increase,
    counter_irate,
    counter_rate,
    reduce_series,
    restarts,
    select_series,
    series_at,
    series_ratio,
    sort_series,
    threshold_status,
)

T0 = utc(2025, 3, 29)
DDL = "metric string, job string, instance string, topic string, ts timestamp, value double"


def samples(spark, points, metric="m_total", topic=None, instance="i1"):
    return spark.createDataFrame([(metric, "j", instance, topic, T0 + timedelta(seconds=s), float(v)) for s, v in points], DDL)


def test_rate_increase_and_irate_example(spark):
    # 10, 20, 5, 15, 25 at 10..50 s, with a reset after 20; range (0, 60].
    df = samples(spark, [(10, 10), (20, 20), (30, 5), (40, 15), (50, 25), (50, 25)])
    end, window = T0 + timedelta(seconds=60), timedelta(seconds=60)
    inc = counter_increase(df, end, end, window, window).first()
    assert inc.increase == pytest.approx(52.5)
    assert counter_rate(df, end, end, window, window).first().rate == pytest.approx(0.875)
    assert counter_irate(df, end, end, window, window).first().irate == pytest.approx(1.0)


def test_irate_after_a_reset_uses_the_new_value(spark):
    df = samples(spark, [(40, 15), (50, 5)])
    end = T0 + timedelta(seconds=60)
    assert counter_irate(df, end, end, timedelta(seconds=60), timedelta(seconds=60)).first().irate == pytest.approx(0.5)


def test_counters_need_two_samples_and_skip_stale_markers(spark):
    df = samples(spark, [(10, 10), (20, float("nan"))])
    end = T0 + timedelta(seconds=60)
    assert counter_rate(df, end, end, timedelta(seconds=60), timedelta(seconds=60)).count() == 0


def test_increase_does_not_extrapolate_below_zero(spark):
    df = samples(spark, [(50, 1), (60, 11)])
    end = T0 + timedelta(seconds=60)
    inc = counter_increase(df, end, end, timedelta(seconds=60), timedelta(seconds=60)).first()
    # Zero is reached 1 s before the first sample: 10 * (10 + 1 + 0) / 10.
    assert inc.increase == pytest.approx(11.0)


def test_long_windows_span_chunks_with_resets(spark):
    import random

    rng = random.Random(4)
    points, v = [], 0.0
    for s in range(0, 4 * 3600, 15):
        v = 0.0 if rng.random() < 0.01 else v + rng.randint(0, 9)
        points.append((s + 1, v))
    df = samples(spark, points)
    end, window = T0 + timedelta(hours=4), timedelta(hours=4)
    got = counter_increase(df, end, end, window, window).first().increase
    inc = sum((b - a) if b >= a else b for (_, a), (_, b) in zip(points, points[1:]))
    t1, tk, n = points[0][0], points[-1][0], len(points)
    avg = (tk - t1) / (n - 1)
    start_gap = min(t1, (tk - t1) * points[0][1] / inc)
    span = (tk - t1) + (start_gap if start_gap < 1.1 * avg else avg / 2) + (4 * 3600 - tk if 4 * 3600 - tk < 1.1 * avg else avg / 2)
    assert got == pytest.approx(inc * span / (tk - t1))


def test_series_at_lookback_and_stale_marker(spark):
    df = samples(spark, [(3600 - 400, 1), (3600 - 100, 2), (7200 - 10, float("nan")), (7200 - 400, 5)])
    got = {r.step_ts: (r.value, r.sample_ts) for r in series_at(df, T0 + timedelta(hours=1), T0 + timedelta(hours=2), timedelta(hours=1)).collect()}
    assert list(got) == [(T0 + timedelta(hours=1)).replace(tzinfo=None)]
    assert got[(T0 + timedelta(hours=1)).replace(tzinfo=None)][0] == 2.0


def test_select_series_matchers(spark):
    df = spark.createDataFrame(
        [("m", "brokers", "i1", "station-a", T0, 1.0), ("m", "brokers", "", "station-b", T0, 2.0),
         ("m", "brokers", "i1", "xstation-c", T0, 3.0), ("m", "other", "i1", "station-d", T0, 4.0), ("m", "brokers", "i1", None, T0, 5.0)],
        DDL,
    )
    got = select_series(df, "m", [("job", "=", "brokers"), ("topic", "=~", "station-.*"), ("instance", "!=", "")]).collect()
    assert [r.value for r in got] == [1.0]


def test_reduce_and_sort_series(spark):
    a = samples(spark, [(1, 5), (2, 3), (2, 3), (3, float("nan"))], metric="g", instance="i1")
    b = samples(spark, [(1, 1), (2, 2)], metric="g", instance="i2")
    out = {r.instance: r for r in reduce_series(a.unionByName(b)).collect()}
    r = out["i1"]
    assert r.last != r.last and r.last_not_nan == 3.0 and (r.min, r.max, r.total, r.n_samples) == (3.0, 5.0, 8.0, 3)
    current = reduce_series(a.unionByName(b)).selectExpr("metric", "job", "instance", "topic", "last_not_nan AS value")
    ranked = [(r.instance, r.rank) for r in sort_series(current).orderBy("rank").collect()]
    assert ranked == [("i2", 1), ("i1", 2)]


def test_ratio_and_bands(spark):
    end = T0 + timedelta(seconds=60)
    rates = counter_rate(
        samples(spark, [(10, 0), (50, 40)], metric="out_total").unionByName(samples(spark, [(10, 0), (50, 80)], metric="in_total")),
        end, end, timedelta(seconds=60), timedelta(seconds=60),
    )
    assert series_ratio(rates, "out_total", "in_total").first().ratio == pytest.approx(50.0)
    vals = spark.createDataFrame([(79.99,), (80.0,), (90.0,), (None,)], "value double")
    assert [r.band for r in threshold_status(vals).collect()] == ["#299c46", "rgba(237, 129, 40, 0.89)", "#d44a3a", "N/A"]


def test_restarts_are_overlapping_falls(spark):
    def counter(metric, values, instance="i1", topic=None):
        return [(metric, "broker", instance, topic, utc(2025, 3, 1, hour, minute), float(v)) for hour, minute, v in values]

    rows = [
        *counter("a_total", [(0, 0, 5), (0, 30, 9), (2, 10, 1), (2, 20, 2), (2, 30, 0)]),  # falls across chunks, and in one
        *counter("b_sum", [(1, 0, 9), (1, 30, "nan"), (2, 5, 3)], topic="t"),  # overlaps the first fall
        *counter("b_sum", [(2, 10, 9), (2, 20, 3)]),  # only touches its neighbours
        *counter("gauge", [(0, 0, 9), (0, 1, 1)]),
        *counter("a_total", [(0, 0, 1), (1, 0, 1), (2, 0, 2)], instance="i2"),
    ]
    samples = spark.createDataFrame(rows + rows[::-1], "metric string, job string, instance string, topic string, ts timestamp, value double")
    found = sorted((r.instance, r.running_until, r.running_again_at, r.n_series) for r in restarts(samples).collect())
    at = lambda hour, minute: utc(2025, 3, 1, hour, minute).replace(tzinfo=None)
    plain = [(i, a.replace(tzinfo=None), b.replace(tzinfo=None), n) for i, a, b, n in found]
    assert plain == [("i1", at(0, 30), at(2, 10), 2), ("i1", at(2, 10), at(2, 20), 1), ("i1", at(2, 20), at(2, 30), 1)]
    assert restarts(samples.limit(0)).count() == 0

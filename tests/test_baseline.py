from datetime import timedelta

import pytest

from station_times import utc
from stationwatch.operators.baseline import weighted_baseline

T0 = utc(2025, 3, 1)
DDL = "station_id string, record_time timestamp, batch_id bigint, temperature double"


def brute(values, keep, default=None):
    out, history = [], []
    for v in values:
        h = history[-keep:]
        n = len(h)
        if n == 0:
            out.append(default)
        elif n == 1:
            out.append(h[0])
        else:
            w = [1 + 0.5 * j / (n - 1) for j in range(n)]
            out.append(sum(a * b for a, b in zip(w, h)) / sum(w))
        if v is not None and v == v and abs(v) != float("inf"):
            history.append(v)
    return out


def test_example(spark):
    df = spark.createDataFrame([("s", T0 + timedelta(minutes=i), 0, float(v)) for i, v in enumerate([10, 20, 30, 40])], DDL)
    got = [r.baseline for r in weighted_baseline(df).orderBy("record_time").collect()]
    assert got[0] is None
    assert got[1:] == pytest.approx([10.0, 16.0, 21.333333], abs=1e-6)


def test_matches_brute_force_with_gaps_and_small_keep(spark):
    import random

    rng = random.Random(2)
    values = [rng.choice([None, float("nan"), float("inf")]) if rng.random() < 0.15 else round(rng.uniform(15, 35), 3) for _ in range(120)]
    rows = [("s", T0 + timedelta(minutes=i), 0, v) for i, v in enumerate(values)]
    rows += [("t", T0 + timedelta(minutes=i), 0, 1.0 * i) for i in range(5)]
    df = spark.createDataFrame(rows, DDL).repartition(3)
    got = {r.record_time: r.baseline for r in weighted_baseline(df, keep=7, default=-1.0).where("station_id = 's'").collect()}
    want = brute(values, 7, default=-1.0)
    for i, expected in enumerate(want):
        assert got[(T0 + timedelta(minutes=i)).replace(tzinfo=None)] == pytest.approx(expected)


@pytest.mark.parametrize("value", [1e18, 1e-12])
def test_very_large_and_very_small_values_count(spark, value):
    df = spark.createDataFrame([("s", T0 + timedelta(minutes=i), 0, value) for i in range(4)], DDL)
    got = [r.baseline for r in weighted_baseline(df, keep=2).orderBy("record_time").collect()]
    assert got[0] is None
    assert got[1:] == pytest.approx([value] * 3, rel=1e-12, abs=0)

from datetime import timedelta

import pytest

from station_times import utc
from stationwatch.operators import readings as R
from stationwatch.sources.tables import upsert_readings

NOW = utc(2025, 3, 31)


def row(station, t, h=50.0, flag=False, batch=0, version="v1", n=50.0, temp=25.0):
    return (station, t, h, n, temp, flag, version, batch)


def test_within_range_is_inclusive_at_both_ends(readings_of):
    df = readings_of([
        row("a", NOW - timedelta(hours=4)),
        row("b", NOW),
        row("c", NOW - timedelta(hours=4, microseconds=1)),
        row("d", NOW + timedelta(microseconds=1)),
    ])
    assert sorted(r.station_id for r in R.within_range(df, "4h", NOW).collect()) == ["a", "b"]
    with pytest.raises(ValueError):
        R.within_range(df, "5x", NOW)


def test_outliers_count_always_one_row(readings_of):
    df = readings_of([row("a", NOW, flag=True), row("a", NOW, flag=True), row("b", NOW, flag=None), row("c", NOW - timedelta(days=9), flag=True)])
    assert R.outliers_count(df, "7d", NOW).collect()[0].asDict() == {"time_range": "7d", "outliers_count": 2}
    empty = R.outliers_count(df.limit(0), "5m", NOW).collect()
    assert [r.outliers_count for r in empty] == [0]


def test_filter_outliers_excludes_null_flags(readings_of):
    df = readings_of([row("a", NOW, flag=True), row("b", NOW, flag=False), row("c", NOW, flag=None)])
    assert [r.station_id for r in R.filter_outliers(df, True).collect()] == ["a"]
    assert [r.station_id for r in R.filter_outliers(df, False).collect()] == ["b"]


def test_latest_anomalies_order_ties_and_limits(readings_of):
    t = NOW
    df = readings_of([
        row("b", t, flag=True, batch=1),
        row("a", t, flag=True, batch=1),
        row("a", t, flag=True, batch=2),
        row("c", t - timedelta(minutes=1), flag=True),
        row("z", t + timedelta(minutes=1), flag=None),
        row("y", t + timedelta(minutes=2), flag=False),
    ])
    got = [(r.station_id, r.batch_id, r.rank) for r in R.latest_anomalies(df, 10).collect()]
    assert got == [("a", 2, 1), ("a", 1, 2), ("b", 1, 3), ("c", 0, 4)]
    assert R.latest_anomalies(df, 0).count() == 0
    assert R.latest_anomalies(df.limit(0), 5).count() == 0
    with pytest.raises(ValueError):
        R.latest_anomalies(df, -1)


def test_latest_anomalies_is_a_top_k(readings_of):
    df = readings_of([row("a", NOW, flag=True)])
    plan = R.latest_anomalies(df, 10)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_label_summary_rounds_like_the_training_log():
    assert R.summary_values(83_884, 83_779, 105) == (
        99.87, 0.13, "Normal Datapoints (99.87%): 83779 - Outliers (0.13%): 105"
    )
    assert R.summary_values(8, 7, 1)[1] == 12.5
    assert R.summary_values(1000, 999, 1) == (99.9, 0.1, "Normal Datapoints (99.9%): 999 - Outliers (0.1%): 1")
    # Exact halves in binary round to even; 2.675 is just below the half.
    assert R.summary_values(800, 1, 1)[1] == 0.12
    assert R.summary_values(1, 1, 0) == (100.0, 0.0, "Normal Datapoints (100.0%): 1 - Outliers (0.0%): 0")
    assert R.summary_values(0, 0, 0) == (None, None, None)


def test_label_summary_counts_unlabelled(readings_of):
    df = readings_of([row("a", NOW, flag=True), row("b", NOW, flag=False), row("c", NOW, flag=None), row("d", NOW, flag=False)])
    r = R.label_summary(df).first()
    assert (r.n_rows, r.normal_datapoints, r.outlier_datapoints, r.unlabelled) == (4, 2, 1, 1)
    assert (r.normal_pct, r.outlier_pct) == (50.0, 25.0)


def _brute_positions(rows, key):
    ordered = sorted(rows, key=key)
    return [(r, i + 1) for i, r in enumerate(ordered)]


def test_order_by_time_matches_a_local_sort(readings_of, spark):
    import random

    rng = random.Random(1)
    rows = [
        row(f"s{rng.randint(0, 3)}", NOW - timedelta(minutes=rng.randint(0, 20)), h=float(rng.randint(0, 3)), batch=rng.randint(0, 2))
        for _ in range(300)
    ]
    df = readings_of(rows).repartition(5)
    got = sorted((r.record_time, r.station_id, r.batch_id, r.humidity, r.rank) for r in R.order_by_time(df).collect())
    expected = _brute_positions(rows, key=lambda r: (r[1], r[0], r[7], r[2]))
    want = sorted((r[1].replace(tzinfo=None), r[0], r[7], r[2], pos) for r, pos in expected)
    assert got == want


def test_station_history_positions_with_a_hot_station(readings_of):
    rows = [row("hot", NOW - timedelta(seconds=i), batch=i % 3) for i in range(400)]
    rows += [row(f"cold{i % 3}", NOW - timedelta(seconds=i)) for i in range(30)]
    out = R.station_history(readings_of(rows).repartition(7)).collect()
    hot = sorted((r.position, r.record_time) for r in out if r.station_id == "hot")
    assert [p for p, _ in hot] == list(range(1, 401))
    assert all(hot[i][1] >= hot[i + 1][1] for i in range(399))
    for name in ("cold0", "cold1", "cold2"):
        assert sorted(r.position for r in out if r.station_id == name) == list(range(1, 11))


def test_upsert_keeps_the_last_write_per_key(readings_of):
    t = NOW
    log = readings_of([
        row("a", t, h=1.0, batch=1),
        row("a", t, h=2.0, batch=3),
        row("a", t, h=2.0, batch=3),
        row("A", t, h=5.0, batch=0),
        row("a", t - timedelta(hours=1), h=9.0, batch=0),
    ])
    out = {(r.station_id, r.record_time, r.humidity) for r in upsert_readings(None, log).collect()}
    naive = t.replace(tzinfo=None)
    assert out == {("a", naive, 2.0), ("A", naive, 5.0), ("a", naive - timedelta(hours=1), 9.0)}
    once = upsert_readings(None, log)
    again = upsert_readings(once, log)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, once.collect()))
    tied = readings_of([row("t", t, h=1.0, batch=5), row("t", t, h=2.0, batch=5)])
    first = upsert_readings(None, tied).collect()
    assert first == upsert_readings(None, tied.repartition(2)).collect()
    assert upsert_readings(upsert_readings(None, tied), tied).collect() == first


def test_parse_record_time_and_stamp(spark):
    df = spark.createDataFrame([("2025-03-01T01:02:03.456789Z",), ("not a time",)], "record_time string")
    got = [r.record_time for r in R.parse_record_time(df).collect()]
    assert got[0] == utc(2025, 3, 1, 1, 2, 3, 456789).replace(tzinfo=None) and got[1] is None
    assert {r.model_version for r in R.stamp_model_version(df, "v9").collect()} == {"v9"}


def test_descending_listing_and_history_limit(readings_of):
    rows = [row("a", NOW - timedelta(minutes=i), batch=i) for i in range(6)] + [row("b", NOW, batch=0)]
    desc = sorted((r.rank, r.station_id, r.batch_id) for r in R.order_by_time(readings_of(rows), descending=True).collect())
    assert desc[:3] == [(1, "a", 0), (2, "b", 0), (3, "a", 1)]
    top = R.station_history(readings_of(rows), limit=2).collect()
    assert sorted((r.station_id, r.position) for r in top) == [("a", 1), ("a", 2), ("b", 1)]

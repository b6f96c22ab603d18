"""Writes merged into a stored readings table, and reading only its newest dates."""

import os

from station_times import utc
from stationwatch.operators.readings import latest_anomalies
from stationwatch.sources.snapshots import bulk_load_csv, export_snapshot_csv, restore_backup
from stationwatch.sources.tables import merge_writes, scan_readings, stored_dates


def reading(station, day, value, batch, outlier=False):
    return (station, day and utc(2025, 3, day), value, 2.0, 3.0, outlier, f"v{batch}", batch)


def values(df):
    return sorted(((r.station_id, r.record_time and r.record_time.day, r.humidity) for r in df.collect()), key=str)


def files(path):
    found = [os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")]
    return {name: os.stat(name).st_mtime_ns for name in found}


def test_a_merge_replaces_rows_and_only_touched_dates(readings_of, tmp_path):
    path = str(tmp_path / "table")
    first = readings_of([reading("a", 1, 1.0, 1), reading("a", 2, 1.0, 1), reading("b", 2, 1.0, 5), reading("a", None, 1.0, 1), reading(None, 3, 1.0, 1)])
    merge_writes(first, path)
    before = files(path)
    # One row is newer, one older than the table's, one has a new key.
    later = readings_of([reading("a", 2, 9.0, 2), reading("b", 2, 9.0, 4), reading("c", 2, 9.0, 4), reading("a", None, 9.0, 2)])
    table = merge_writes(later, path)
    expected = sorted([("a", 1, 1.0), ("a", 2, 9.0), ("b", 2, 1.0), ("c", 2, 9.0), ("a", None, 9.0), (None, 3, 1.0)], key=str)
    assert values(table) == expected
    kept = {name: at for name, at in files(path).items() if name in before}
    assert kept == {name: at for name, at in before.items() if "2025-03-01" in name or "2025-03-03" in name}
    assert values(merge_writes(later, path)) == expected
    assert values(merge_writes(later.limit(0), path)) == expected
    assert [d.day for d in stored_dates(table)] == [3, 2, 1]


def test_a_newer_backup_replaces_rows_of_known_keys(spark, readings_of, tmp_path):
    for batch, rows in enumerate([[("a", 1), ("b", 1)], [("a", 1), ("c", 2)], [("a", 1), ("c", 2)]], 1):
        backup = str(tmp_path / f"backup-{batch}")
        export_snapshot_csv(readings_of([reading(station, day, float(batch), min(batch, 2)) for station, day in rows]), backup)
        loaded = bulk_load_csv(spark, backup, "readings_from_backups", str(tmp_path / "table"))
    assert values(loaded) == [("a", 1, 2.0), ("b", 1, 1.0), ("c", 2, 2.0)]
    assert loaded.columns == ["station_id", "record_time", "humidity", "noise_level", "temperature", "is_outlier", "model_version"]


def test_latest_anomalies_read_only_the_newest_dates(spark, readings_of, tmp_path):
    path = str(tmp_path / "table")
    log = readings_of([reading(f"s{i}", day, 1.0, i, outlier=i % 2 == 0) for day in range(1, 21) for i in range(4)] + [reading("x", None, 1.0, 1, True)])
    merge_writes(log, path)
    expected = [(r.station_id, r.record_time, r.rank) for r in latest_anomalies(log, 6).collect()]
    everything = latest_anomalies(log, 100).count()
    assert latest_anomalies(scan_readings(spark, path), 100).count() == everything == 41
    for name in files(path):
        if "record_date=2025-03-0" in name:
            # Made unreadable for the test.
            with open(name, "wb") as old:
                old.write(b"damaged")
    newest = latest_anomalies(spark.read.schema(log.schema.add("record_date", "date")).parquet(path), 6)
    assert [(r.station_id, r.record_time, r.rank) for r in newest.collect()] == expected


def test_a_backup_stands_whatever_its_batches(readings_of, spark, tmp_path):
    path, backup = str(tmp_path / "table"), str(tmp_path / "backup")
    merge_writes(readings_of([reading("a", 1, 1.0, 7), reading("a", 2, 1.0, 7), reading("b", 2, 1.0, 7), reading("a", None, 1.0, 7)]), path)
    before = files(path)
    # Older batches than the table's, one key twice, a null in place of a value, other case.
    rows = [reading("a", 2, 8.0, 1), reading("a", 2, 9.0, 2), reading("b", 2, None, 1), reading("A", 2, 9.0, 1), reading("c", 3, float("nan"), 1)]
    export_snapshot_csv(readings_of(rows).select("batch_id", "temperature", "record_time", "station_id", "humidity", "noise_level", "is_outlier", "model_version"), backup)
    expected = sorted([
        ("a", 1, "1.0", 7, False), ("a", 2, "9.0", 2, True), ("b", 2, "None", 1, True), ("A", 2, "9.0", 1, True),
        ("c", 3, "nan", 1, True), ("a", None, "1.0", 7, False),
    ], key=str)
    for _ in range(2):
        found = restore_backup(spark, backup, path).collect()
        assert sorted(((r.station_id, r.record_time and r.record_time.day, str(r.humidity), r.batch_id, r.restored) for r in found), key=str) == expected
    assert {name: at for name, at in files(path).items() if "2025-03-01" in name} == {name: at for name, at in before.items() if "2025-03-01" in name}


def test_a_backup_fills_a_missing_table(readings_of, spark, tmp_path):
    backup = str(tmp_path / "backup")
    export_snapshot_csv(readings_of([reading("a", 1, 1.0, 7)]), backup)
    assert [r.restored for r in restore_backup(spark, backup, str(tmp_path / "table")).collect()] == [True]

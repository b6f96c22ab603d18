from station_times import utc
from stationwatch.sources.csv_records import csv_lines
from stationwatch.sources.snapshots import bulk_load_csv, export_snapshot_csv, read_snapshot_csv

DDL = "station_id string, record_time timestamp, humidity double, noise_level double, temperature double, is_outlier boolean, model_version string, batch_id bigint"


def test_csv_round_trip_is_exact(spark, tmp_path):
    rows = [
        (" spaced ", utc(2025, 3, 1, 1, 2, 3, 456789), float("nan"), -999.0, 0.1 + 0.2, True, "v1", 1),
        ("", utc(2025, 3, 1), None, 1e-300, float("inf"), None, None, 2),
        (None, utc(2025, 3, 31, 23, 59, 59, 999999), 60.123456789012345, -0.0, 25.0, False, "Ünïcode, \"quoted\"", 3),
    ]
    df = spark.createDataFrame(rows, DDL)
    path = str(tmp_path / "snap")
    export_snapshot_csv(df, path)
    back = sorted(read_snapshot_csv(spark, path).collect(), key=lambda r: r.batch_id)
    for src, got in zip(rows, back):
        assert got.station_id == src[0]
        assert got.record_time == src[1].replace(tzinfo=None)
        for a, b in zip(src[2:5], (got.humidity, got.noise_level, got.temperature)):
            assert (a is None and b is None) or (a != a and b != b) or a == b
        assert (got.is_outlier, got.model_version, got.batch_id) == src[5:]


def test_columns_are_matched_by_header_and_legacy_name(spark, tmp_path):
    df = spark.createDataFrame([("s", utc(2025, 3, 1), 1.0, 2.0, 3.0, False, "run", 7)], DDL)
    path = str(tmp_path / "legacy")
    shuffled = df.withColumnRenamed("model_version", "mlflow_id").select(
        "batch_id", "mlflow_id", "temperature", "record_time", "is_outlier", "noise_level", "station_id", "humidity"
    )
    export_snapshot_csv(shuffled, path)
    assert read_snapshot_csv(spark, path).collect() == df.collect()


def test_a_repeated_bulk_load_adds_nothing(spark, tmp_path):
    rows = [("s", utc(2025, 3, 1), 1.0, 2.0, 3.0, False, "run", b) for b in (7, 8)]
    rows.append((None, utc(2025, 3, 2), 1.0, 2.0, 3.0, False, "run", 7))
    path = str(tmp_path / "backup")
    export_snapshot_csv(spark.createDataFrame(rows, DDL), path)
    for _ in range(2):
        loaded = bulk_load_csv(spark, path, "readings_loaded_twice", str(tmp_path / "table"))
        assert loaded.count() == 2


def test_one_file_with_line_breaks_in_fields_is_read_by_many_tasks(spark, tmp_path):
    # Invented texts; some are longer than a block, so that records reach across several.
    texts = [["plain", 'a "quoted"\nline', "x\n\n\ny", "\r\n", '"\n"', "", "end,\n" * 300, None][i % 8] for i in range(400)]
    df = spark.createDataFrame([(text, None, float(i), 2.0, 3.0, None, "v", i) for i, text in enumerate(texts)], DDL)
    path = str(tmp_path / "one")
    export_snapshot_csv(df.coalesce(1), path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    spark.conf.set("spark.sql.files.openCostInBytes", "1000")
    try:
        read = read_snapshot_csv(spark, path)
        assert {r.batch_id: r.station_id for r in read.collect()} == dict(enumerate(texts))
        assert read.count() == len(texts)
        assert csv_lines(spark, path).select("file", "start").distinct().count() > 50
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.files.openCostInBytes")

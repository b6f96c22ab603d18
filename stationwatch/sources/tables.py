"""The readings table: scan, create, keyed upsert and writes.

Readings are keyed by (station_id, record_time); a later `batch_id` is a later
write. Storage is Parquet partitioned by record date and sorted by station and
time within files, so time filters prune partitions and per-station scans read
contiguous row groups. New writes are merged into a stored table date by date:
only the dates that they touch are read and written again.
"""

from __future__ import annotations

import re
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwatch.config import READING_COLUMNS, READING_KEY, new_work_path

# batch_id keeps the order of the writes, so that a later one can replace a row.
READINGS_DDL = (
    "station_id STRING, record_time TIMESTAMP, humidity DOUBLE, noise_level DOUBLE, "
    "temperature DOUBLE, is_outlier BOOLEAN, model_version STRING, batch_id BIGINT, record_date DATE"
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table stored as `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scan_readings(
    spark: SparkSession, path: str, format: str = "parquet", options: dict | None = None
) -> DataFrame:
    """Read the whole readings table from any Spark source (Parquet by default;
    a Cassandra or JDBC source through `format` and `options`)."""
    return spark.read.format(format).options(**(options or {})).load(path)


def create_readings_table(spark: SparkSession, name: str, location: str) -> None:
    """Create the readings table if absent, partitioned by date."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({READINGS_DDL}) USING parquet "
        f"PARTITIONED BY (record_date) LOCATION '{location}'"
    )


def with_record_date(df: DataFrame) -> DataFrame:
    """Add the partition column: the UTC date of record_time."""
    day = F.floor(F.unix_micros("record_time") / F.lit(86_400_000_000)).cast("int")
    return df.withColumn("record_date", F.date_from_unix_date(day))


def write_readings(df: DataFrame, path: str, mode: str = "append", num_partitions: int | None = None) -> None:
    """Write readings partitioned by record date, sorted by station and newest
    first inside each file (the table's clustering order). Rows are
    range-partitioned on (date, station, time), so a busy day or station is
    split across writers instead of landing in one task."""
    dated = with_record_date(df)
    parts = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    order = [F.col("record_date"), F.col("station_id"), F.col("record_time").desc()]
    (
        dated.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .write.mode(mode)
        .partitionBy("record_date")
        .parquet(path)
    )


def upsert_readings(
    existing: DataFrame | None, incoming: DataFrame, order_col: str = "batch_id"
) -> DataFrame:
    """Apply writes to a keyed table: one row per (station_id, record_time),
    the one with the largest `order_col`, kept whole. On a tie the existing
    row stays, so applying the same writes again changes nothing; rows still
    tied are chosen by their values, so the choice is repeatable. Keys
    compare exactly.

    One aggregation on the key with `max_by`, which combines map-side before
    the shuffle; a key holds only the writes of one station at one instant,
    so no group is hot.
    """
    rows = incoming.withColumn("_src", F.lit(1))
    if existing is not None:
        rows = existing.withColumn("_src", F.lit(0)).unionByName(rows, allowMissingColumns=True)
    cols = [c for c in rows.columns if c not in (*READING_KEY, "_src")]
    preference = F.struct(F.col(order_col), (F.lit(1) - F.col("_src")).alias("_old"), *cols)
    latest = rows.groupBy(*READING_KEY).agg(F.max_by(F.struct(*cols), preference).alias("_row"))
    return latest.select(*READING_KEY, *[F.col(f"_row.{c}").alias(c) for c in cols])


def stored_dates(df: DataFrame) -> list[date]:
    """The record dates that a partitioned table has files for, newest first,
    from the names of its folders; no file is opened. Rows without a record time
    have no date. A table that isn't partitioned by date gives none."""
    found = {re.search(r"/record_date=(\d{4}-\d\d-\d\d)/", name) for name in df.inputFiles()}
    return sorted({date.fromisoformat(match[1]) for match in found if match}, reverse=True)


def table_at(spark: SparkSession, path: str) -> DataFrame | None:
    """The readings table stored at `path`, or None if there is none yet."""
    try:
        return spark.read.schema(READINGS_DDL).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def merge_writes(writes: DataFrame, path: str) -> DataFrame:
    """Apply `writes` (a readings log with batch_id) to the table stored at
    `path`, by the rule of `upsert_readings`, and return the table.

    Only the record dates that occur in `writes` are read and replaced; the
    files of all other dates stay as they are. Applying the same writes again
    changes no row. One writer at a time: two that touch one date at once would
    lose each other's rows.
    """
    spark = writes.sparkSession
    table = table_at(spark, path)
    writes = upsert_readings(None, with_record_date(writes.select(*READING_COLUMNS)))
    if table is not None and table.inputFiles():
        # Staged by date: the dates are then known without reading the writes twice.
        staged = new_work_path(spark, "staged-writes")
        _by_date(writes).write.partitionBy("record_date").parquet(staged)
        writes = spark.read.schema(READINGS_DDL).parquet(staged)
        dates = stored_dates(writes)
        # Rows without a record time are few and lie in a folder of their own.
        touched = F.col("record_date").isin(dates) | F.col("record_date").isNull()
        writes = upsert_readings(table.where(touched), writes)
    _by_date(writes).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("record_date").parquet(path)
    return table_at(spark, path)


def replace_readings(rows: DataFrame, path: str) -> DataFrame:
    """Put `rows` (a readings log) in place of what the table stored at `path`
    holds for the same station and record time, whatever the batch ids, and add
    the keys that it lacks. Of several `rows` for one key, the one with the largest
    batch_id counts. Returns the table with `restored`, true where a row comes from
    `rows`.

    As in `merge_writes`, only the dates that occur in `rows` are read and written
    again, doing it twice changes nothing, and there may be one writer at a time.
    """
    spark = rows.sparkSession
    staged = new_work_path(spark, "staged-backup")
    _by_date(upsert_readings(None, with_record_date(rows.select(*READING_COLUMNS)))).write.partitionBy("record_date").parquet(staged)
    rows = spark.read.schema(READINGS_DDL).parquet(staged)
    table, standing = table_at(spark, path), rows
    if table is not None:
        touched = F.col("record_date").isin(stored_dates(rows)) | F.col("record_date").isNull()
        mark = lambda df, restored: df.withColumn("restored", F.lit(restored))
        standing = upsert_readings(mark(table.where(touched), False), mark(rows, True), order_col="restored").drop("restored")
    _by_date(standing).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("record_date").parquet(path)
    keys = rows.select(*(F.col(name).alias(f"_{name}") for name in READING_KEY), F.lit(True).alias("restored"))
    same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in READING_KEY]
    table = table_at(spark, path).join(keys, same, "left")
    return table.select(*READING_COLUMNS, F.coalesce("restored", F.lit(False)).alias("restored"))


def _by_date(rows: DataFrame) -> DataFrame:
    """Rows dealt by date for writing: large dates over several tasks, small
    ones together, sorted as the table is."""
    return rows.hint("rebalance", F.col("record_date")).sortWithinPartitions(
        "record_date", "station_id", F.col("record_time").desc()
    )

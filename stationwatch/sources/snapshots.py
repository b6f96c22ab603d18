"""Headed CSV snapshots of the readings table, and loading them back.

A snapshot is a folder of headed CSV part files written in parallel; every
part carries the header, so reading matches columns by header name, not by
position. Timestamps are written as ISO text with microseconds and an
explicit UTC offset, doubles in a form that reads back to the same value
(NaN and infinities included), and a null is an empty field while empty
text is a quoted empty field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwatch.config import LEGACY_VERSION_COLUMN
from stationwatch.sources.csv_records import block_starts, csv_lines, csv_records
from stationwatch.sources.tables import create_readings_table, merge_writes, replace_readings

# ISO 8601 with microseconds and UTC offset, e.g. 2025-03-01T01:24:28.475000Z.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timeZone": "UTC",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# Types of the readings columns when read back by name.
READING_TYPES = {
    "station_id": "string",
    "record_time": "timestamp",
    "humidity": "double",
    "noise_level": "double",
    "temperature": "double",
    "is_outlier": "boolean",
    "model_version": "string",
    "batch_id": "bigint",
}


def export_snapshot_csv(df: DataFrame, path: str) -> None:
    """Write `df` as one headed CSV snapshot (a folder of part files), with
    no index column. The folder must not exist yet: a snapshot never
    replaces another one."""
    df.write.mode("errorifexists").options(**_CSV_OPTIONS).csv(path)


def _typed(c: Column, kind: str) -> Column:
    if kind == "string":
        return c
    if kind == "timestamp":
        return F.coalesce(F.try_to_timestamp(c, F.lit(TIMESTAMP_FORMAT)), c.try_cast("timestamp"))
    return c.try_cast(kind)


def read_snapshot_csv(
    spark: SparkSession, path: str, types: dict[str, str] | None = None
) -> DataFrame:
    """Read a headed snapshot back with explicit types, matching columns by
    header name. The model version column may be headed `model_version` or
    `mlflow_id`; a timestamp that does not parse becomes null. A large file is
    read by many tasks, also if its fields hold line breaks; all files of a
    snapshot have the same header."""
    wanted = dict(types or READING_TYPES)
    # Null is written as an unquoted empty field and empty text as "".
    # A null marker that never occurs in text makes the reader keep the
    # two apart instead of reading both as null.
    options = {**_CSV_OPTIONS, "nullValue": "\u0000", "inferSchema": "false", "mode": "PERMISSIVE"}
    lines = csv_lines(spark, path)
    inside = block_starts(lines)
    if inside is None:
        raw = spark.read.options(**options, lineSep="\n").csv(path)
    else:
        header = spark.read.options(**options, multiLine="true").csv(path).columns
        names = ", ".join("`" + name.replace("`", "``") + "` string" for name in header)
        fields = F.from_csv("record", names, options)
        raw = csv_records(lines, inside).select(fields.alias("fields")).select("fields.*")
    present = set(raw.columns)
    cols = []
    for name, kind in wanted.items():
        source = name
        if name not in present and name == "model_version" and LEGACY_VERSION_COLUMN in present:
            source = LEGACY_VERSION_COLUMN
        if source not in present:
            raise ValueError(f"snapshot has no column {name}; it has {sorted(present)}")
        cols.append(_typed(F.col(f"`{source}`"), kind).alias(name))
    return raw.select(*cols)


def restore_backup(spark: SparkSession, path: str, location: str) -> DataFrame:
    """Read a headed backup by header name and let its rows stand in the readings
    table stored at `location`; see `replace_readings`."""
    return replace_readings(read_snapshot_csv(spark, path), location)


def bulk_load_csv(spark: SparkSession, path: str, table: str, location: str) -> DataFrame:
    """Load a headed backup into the keyed readings table: create the table if
    absent, read the backup by header name and apply it as writes, so that the
    last one (largest batch_id) per station and record time wins, whether it
    comes from the backup or is in the table. A repeated load changes nothing.
    Returns the table's readings."""
    create_readings_table(spark, table, location)
    merge_writes(read_snapshot_csv(spark, path), location)
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    spark.catalog.refreshTable(table)
    return spark.table(table).drop("record_date", "batch_id")

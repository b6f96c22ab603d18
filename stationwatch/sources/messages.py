"""Sensor topic messages: decode, stamp, quarantine and encode.

Payloads are a Python dict's text in most records (single quotes), strict
JSON in some. Decoding is one `from_json` with a corrupt-record column and a
second one that reads the event time and checks that the text is exactly one
object. Both see top-level values only, so keys inside other values never count.
Everything stays in JVM expressions, so decoding runs inside the scan's
code-generated stage, in batch or stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationwatch.config import FEATURES
from stationwatch.functions.columns import finite_or_null

# Columns of a topic record as the stream source delivers it.
RECORD_COLUMNS = (
    "ingest_id",
    "topic",
    "topic_partition",
    "partition_offset",
    "broker_time",
    "msg_key",
    "payload",
)

RECORD_DDL = (
    "ingest_id BIGINT, topic STRING, topic_partition INT, partition_offset BIGINT, "
    "broker_time TIMESTAMP, msg_key BINARY, payload BINARY"
)

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "true",
    "allowNonNumericNumbers": "true",
}


def payload_text(payload: Column) -> Column:
    """The payload bytes as UTF-8 text (bytes kept as they are)."""
    return payload.cast("string")


def readable_text(payload: Column) -> Column:
    """The payload as UTF-8 text with invalid bytes replaced by U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def one_object(text: Column, listed: Column) -> Column:
    """Whether a text is exactly one object. `listed` is what it gives in a list
    before an empty object."""
    return F.coalesce(F.ltrim(text, F.lit(" \t\r\n")).startswith("{") & (F.size(listed) == 2), F.lit(False))


def event_time(seconds: Column) -> Column:
    """Seconds since 1970 as a time. Those outside the years 1 to 9999 are none."""
    in_range = seconds.between(-62_135_596_800, 253_402_300_799)
    return F.timestamp_seconds(F.when(in_range, seconds))


def decode_messages(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    payload_col: str = "payload",
    keep: Sequence[str] = ("ingest_id",),
) -> DataFrame:
    """One row per record: `keep` columns, station_id, event_time, the
    readings as doubles and `malformed`. No record is dropped.

    A missing or null field is null. A field of another type is null and
    makes the record malformed. Text that is not exactly one object (null,
    empty, junk, truncated, Python tokens such as nan or None) gives all
    fields null and malformed true. NaN stays NaN; station text is kept
    exactly as sent.
    """
    feats = list(features)
    readings = ", ".join(f"{f} DOUBLE" for f in feats)
    text = F.col("_text")
    step = df.select(*keep, payload_text(F.col(payload_col)).alias("_text")).select(
        *keep,
        "_text",
        F.from_json(text, f"station_id STRING, {readings}, _corrupt STRING", JSON_OPTIONS).alias("_parsed"),
        # In a list before an empty object, text with anything beside its object
        # gives no list or one of another length. The event time is read here,
        # where a value of another type is null and spoils nothing else.
        F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), "array<struct<timestamp: bigint>>", JSON_OPTIONS).alias("_listed"),
    )
    whole_bad = F.col("_parsed").isNull() | ~one_object(text, F.col("_listed"))
    for f in feats:  # Infinity is no number of the format
        whole_bad = whole_bad | F.coalesce(F.abs(F.col(f"_parsed.{f}")) == float("inf"), F.lit(False))
    # Of quoted values, only 'NaN' is read as a number. Read as text, it has no
    # quotes, while the bare token gets some. Few records need this reading.
    as_text = F.from_json(text, readings.replace("DOUBLE", "STRING"), JSON_OPTIONS)
    quoted = {f: F.when(F.isnan(f"_parsed.{f}"), as_text[f] == "NaN").otherwise(False) for f in feats}
    field_bad = F.col("_parsed._corrupt").isNotNull()
    for f in feats:
        field_bad = field_bad | quoted[f]
    seconds = F.get("_listed", F.lit(0))["timestamp"]
    return step.select(
        *keep,
        F.when(~whole_bad, F.col("_parsed.station_id")).alias("station_id"),
        F.when(~whole_bad, event_time(seconds)).alias("event_time"),
        *[F.when(~whole_bad & ~quoted[f], F.col(f"_parsed.{f}")).alias(f) for f in feats],
        (whole_bad | field_bad).alias("malformed"),
    )


def stamp_record_time(decoded: DataFrame, broker_col: str = "broker_time") -> DataFrame:
    """record_time is the message's own event time when it has one, else the
    broker's append time; lateness_seconds is broker time minus record time
    (0 without event time, negative when the sender's clock runs ahead)."""
    record = F.coalesce(F.col("event_time"), F.col(broker_col))
    lateness = (F.unix_micros(F.col(broker_col)) - F.unix_micros(record)) / F.lit(1_000_000.0)
    return decoded.withColumn("record_time", record).withColumn("lateness_seconds", lateness)


def quarantine_malformed(records: DataFrame, decoded: DataFrame | None = None) -> DataFrame:
    """Malformed records with their raw text for inspection and replay:
    ingest_id, topic_partition, partition_offset, broker_time, raw_payload."""
    if decoded is None:
        decoded = decode_messages(
            records, keep=("ingest_id", "topic_partition", "partition_offset", "broker_time", "payload")
        )
    return decoded.where(F.col("malformed")).select(
        "ingest_id",
        "topic_partition",
        "partition_offset",
        "broker_time",
        readable_text(F.col("payload")).alias("raw_payload"),
    )


def encode_messages(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Adds `value`: a strict-JSON message with station_id and the readings.
    A null, NaN or infinite reading is written as null; numbers are written
    in a form that reads back to the same double."""
    body = F.struct(
        F.col("station_id").alias("station_id"),
        *[finite_or_null(F.col(f).cast("double")).alias(f) for f in features],
    )
    return df.withColumn("value", F.to_json(body, {"ignoreNullFields": "false"}))


def write_messages(
    messages: DataFrame, path: str | None = None, format: str = "text", options: dict | None = None
) -> None:
    """Publish encoded messages for replay: text files (one message per line)
    or a topic through the `kafka` writer (`options` names the servers and
    topic; station_id becomes the record key)."""
    if format == "kafka":
        (
            messages.select(F.col("station_id").alias("key"), F.col("value"))
            .write.format("kafka")
            .options(**(options or {}))
            .save()
        )
        return
    if path is None:
        raise ValueError("a text replay needs a path")
    messages.select("value").write.mode("errorifexists").options(**(options or {})).text(path)

"""Reading what senders meant: messages with quoted, wrapped or Python values.

A sender that prints a dict of its own values writes `None`, `True` or
`np.float64(21.5)`, which no JSON reader takes, and some senders quote numbers.
The text is cut into tokens, so that only those outside strings are replaced, and
every string gets a mark, so that text can be told from numbers afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationwatch.config import FEATURES, READING_COLUMNS, new_work_path
from stationwatch.functions.columns import is_finite
from stationwatch.operators.detection import detect_outliers
from stationwatch.plans.models import AnomalyModel
from stationwatch.sources.messages import JSON_OPTIONS, decode_messages, event_time, one_object, payload_text
from stationwatch.sources.tables import merge_writes

NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"
WRAPPED = rf"np\.float64\(\s*({NUMBER})\s*\)"
TOKEN = rf"""(?s)'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+"|{WRAPPED}|\w++|."""
PYTHON_TOKENS = {"None": "null", "nan": "null", "True": "true", "False": "false"}
TEXT_MARK = "t"


def readable_json(text: Column) -> Column:
    """The text with JSON values in place of Python ones and TEXT_MARK at the start
    of each string, names included."""

    def translated(token: Column) -> Column:
        found = F.when(token.startswith("'") | token.startswith('"'), F.concat(F.left(token, F.lit(1)), F.lit(TEXT_MARK), F.substring(token, 2, 2**31 - 1)))
        for python, json in PYTHON_TOKENS.items():
            found = found.when(token == python, json)
        return found.when(token.startswith("np.float64("), F.regexp_extract(token, WRAPPED, 1)).otherwise(token)

    return F.array_join(F.transform(F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0)), translated), "")


def recover_messages(records: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """The malformed ones among topic records that still hold a station and all
    readings: ingest_id, station_id, record_time and the readings.

    A reading may be a number, a number in quotes or one inside np.float64(...).
    The event time counts if it is a whole number, else the broker's time.
    """
    malformed = decode_messages(records, features, keep=("ingest_id", "broker_time", "payload")).where("malformed")
    names = ["station_id", "timestamp", *features]
    fields = ", ".join(f"`{TEXT_MARK}{name}`: string" for name in names)
    text = malformed.select("ingest_id", "broker_time", readable_json(payload_text(F.col("payload"))).alias("text"))
    listed = F.from_json(F.concat(F.lit("["), F.col("text"), F.lit(",{}]")), f"array<struct<{fields}>>", JSON_OPTIONS)
    rows = text.withColumn("listed", listed).where(one_object(F.col("text"), F.col("listed")))
    values = rows.select("ingest_id", "broker_time", *(F.get("listed", F.lit(0))[TEXT_MARK + name].alias(name) for name in names))

    def number(name: str) -> Column:
        bare = F.regexp_replace(name, f"^{TEXT_MARK}", "")
        return F.when(bare.rlike(rf"\A{NUMBER}\z"), bare.try_cast("double")).alias(name)

    whole = F.when(F.col("timestamp").rlike(r"\A-?[0-9]+\z"), F.col("timestamp").try_cast("bigint"))
    found = values.where(F.col("station_id").startswith(TEXT_MARK)).select(
        "ingest_id", F.substring("station_id", 2, 2**31 - 1).alias("station_id"),
        F.coalesce(event_time(whole), "broker_time").alias("record_time"), *map(number, features),
    )
    for name in features:
        found = found.where(is_finite(name))
    return found


def restore_messages(records: DataFrame, model: AnomalyModel, table: str) -> DataFrame:
    """Score what `recover_messages` finds and add it to the readings table stored at
    `table`. Returns the recovered rows.

    They belong to no write batch, so they never replace a reading that the table
    has for their station and time, and doing it again adds nothing.
    """
    spark, path = records.sparkSession, new_work_path(records.sparkSession, "recovered-messages")
    detect_outliers(recover_messages(records, model.features), model).write.parquet(path)
    recovered = spark.read.parquet(path)
    merge_writes(recovered.withColumn("batch_id", F.lit(None).cast("bigint")).select(*READING_COLUMNS), table)
    return recovered

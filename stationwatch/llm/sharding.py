"""Sharding over fixed virtual slots.

A record hashes into one of a few thousand slots and never leaves it. A small
map says which shard holds each slot. Balancing shards, or adding one, edits
that map and moves whole slots; each edit is stored as a new version.
"""

from __future__ import annotations

import bisect

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stationwatch.config import new_work_path
from stationwatch.llm.tables import stored, text_or_empty

SLOTS = 4096


def slot_rows(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """doc_id, size (bytes of the text plus one), checksum and virtual slot."""
    rows = docs.select("doc_id", text_or_empty().alias("text")).select(
        "doc_id",
        (F.octet_length("text") + F.lit(1)).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
    )
    return rows.withColumn(
        "virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int")
    )


def slot_sizes(rows: DataFrame) -> dict[int, int]:
    """Bytes per slot: at most one entry for each of the fixed slots."""
    return {r[0]: r[1] for r in rows.groupBy("virtual_slot").agg(F.sum("size")).collect()}


def rebalanced(slot_map: list[int], sizes: dict[int, int], shards: int) -> list[int]:
    """An edit of `slot_map` (the shard of each slot) that evens out the bytes.

    Slots move one at a time from the fullest shard to the emptiest, each time
    the slot nearest to half of their difference, until no move helps. A new
    shard starts empty, so growing moves slots only into it until it is full.
    The slots of shards that no longer exist are dealt out first.
    """
    edited = [shard if shard < shards else slot % shards for slot, shard in enumerate(slot_map)]
    held: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    for slot, shard in enumerate(edited):
        bisect.insort(held[shard], (sizes.get(slot, 0), slot))
    load = [sum(size for size, _ in own) for own in held]
    while True:
        full, empty = load.index(max(load)), load.index(min(load))
        gap = load[full] - load[empty]
        at = bisect.bisect_left(held[full], (gap / 2, -1))
        near = [x for x in held[full][max(at - 1, 0) : at + 1] if 0 < x[0] < gap]
        if not near:
            return edited
        size, slot = min(near, key=lambda x: abs(x[0] - gap / 2))
        held[full].remove((size, slot))
        bisect.insort(held[empty], (size, slot))
        load[full] -= size
        load[empty] += size
        edited[slot] = empty


def save_map(spark: SparkSession, path: str, version: int, slot_map: list[int]) -> None:
    """Append one version of the map; earlier versions stay readable."""
    spark.createDataFrame(
        [(version, slot, shard) for slot, shard in enumerate(slot_map)],
        "version int, virtual_slot int, shard int",
    ).coalesce(1).write.mode("append").parquet(path)


def load_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The map of `version`, or the newest one."""
    versions = spark.read.parquet(path)
    if version is None:
        version = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == version).select("virtual_slot", "shard")


def newest_map(spark: SparkSession, path: str) -> tuple[int, list[int]]:
    """The newest version's number and map; 0 and no slots if there is none yet."""
    try:
        versions = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, []
    version = versions.agg(F.max("version")).first()[0]
    return version, [r.shard for r in load_map(spark, path, version).orderBy("virtual_slot").collect()]


def shard_records(docs: DataFrame, shards: int = 8, slots: int = SLOTS, maps: str | None = None) -> DataFrame:
    """Deal every row of `docs` (doc_id, text) into `shards` shards of near
    equal bytes.

    `maps` is the folder of the map's versions. The newest one is edited, so that
    records stay where they are as far as balance allows, and the edit is stored
    as the next version; its number of slots holds. Without a folder the map is new.

    A null text has no bytes and a null id hashes like any other value. Returns
    doc_id, size, text_crc32, virtual_slot, shard and slot, the row's place
    within its shard, gapless from 0.
    """
    spark = docs.sparkSession
    path = maps or new_work_path(spark, "slot-map")
    version, old = newest_map(spark, path) if maps else (0, [])
    if not version:
        version, old = 1, [slot % shards for slot in range(slots)]
        save_map(spark, path, version, old)
    rows = stored(slot_rows(docs, len(old)), "slot-rows")
    edited = rebalanced(old, slot_sizes(rows), shards)
    if edited != old:
        version += 1
        save_map(spark, path, version, edited)
    slot_map = load_map(spark, path, version)

    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("n")).join(F.broadcast(slot_map), "virtual_slot")
        .select("virtual_slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    )
    inside = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    # One row for each of the fixed slots, so the broadcast has a proven bound.
    return (
        rows.withColumn("place", F.row_number().over(inside) - 1)
        .join(F.broadcast(starts), "virtual_slot")
        .select("doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("start") + F.col("place")).alias("slot"))
    )

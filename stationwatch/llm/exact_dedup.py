"""Exact de-duplication by a tree merge of sorted digest runs.

Every input partition reduces its rows to a sorted run with one entry per
distinct text. Runs then merge in rounds, eight neighbours at a time, until one
logical run is left. An entry keeps the group's size and its best row, so a text
that a third of all rows share is one entry per run from the first round on.
Only digests and ids move between machines, never texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwatch.llm.tables import stored, text_or_empty

MERGE_BITS = 3  # eight runs merge into one in each round
ENTRY = ["digest", "n_bytes", "check"]


def digest_rows(docs: DataFrame) -> DataFrame:
    """One row per document: its id, length in code points and the digests of
    its text without white space. `row_id` tells repeated rows apart; its upper
    bits are the number of the partition, which is the row's first run."""
    bare = docs.select("doc_id", text_or_empty().alias("text")).select(
        "doc_id",
        F.length("text").alias("n_chars"),
        F.regexp_replace("text", r"[\x20\x09-\x0D]+", "").alias("bare"),
    )
    return bare.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("bare"), 256).alias("digest"),
        F.octet_length("bare").alias("n_bytes"),
        F.xxhash64("bare").alias("check"),
        F.monotonically_increasing_id().alias("row_id"),
    )


def merge_runs(rows: DataFrame) -> DataFrame:
    """Groups of equal texts with their size and the row to keep.

    Two entries merge only if the SHA-256 digest, the length in bytes and an
    independent 64-bit hash all agree, at every level of the tree.
    """
    best = F.struct(
        (-F.col("n_chars")).alias("shorter"),
        F.col("doc_id").isNull().alias("no_id"),
        F.col("doc_id"),
        F.col("row_id"),
    )
    last = rows.agg(F.max(F.shiftright("row_id", 33))).first()[0] or 0
    runs = rows.groupBy(F.shiftright("row_id", 33).alias("run"), *ENTRY).agg(
        F.count(F.lit(1)).alias("group_size"), F.min(best).alias("best")
    )
    while last > 0:
        runs = (
            runs.withColumn("run", F.shiftright("run", MERGE_BITS))
            .groupBy("run", *ENTRY)
            .agg(F.sum("group_size").alias("group_size"), F.min("best").alias("best"))
        )
        last >>= MERGE_BITS
    return runs.drop("run")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For every row of `docs` (doc_id, text), the row that stands for its text.

    Texts are equal when they are identical without white space; a null text
    counts as empty. Of equal texts the longest original stays, then the one
    with the smallest doc_id (a null id comes last); of fully repeated rows
    exactly one stays. Other columns are ignored; no rows give no rows.

    Returns doc_id, keep_id, group_size, kept and text_sha256.
    """
    rows = stored(digest_rows(docs), "text-digests")
    groups = merge_runs(rows)
    return rows.join(groups, ENTRY).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row_id") == F.col("best.row_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )

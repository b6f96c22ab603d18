"""Mixing sources to target weights.

Each source gets a share of the words by weight. Its documents, in a permuted
order, form a stream that is repeated until the share is filled; the last
document is cut at the word where it is full. The stream is cut into blocks of
equal length. A splitting tree halves the shards again and again and draws, with
a multivariate hypergeometric distribution, how many blocks of each source go
left, so every shard gets an exact quota. Shards then take disjoint stretches of
the permuted blocks, and each shard is shuffled on its own.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stationwatch.llm.tables import stored

MAX_SOURCES = 100_000
BLOCK_WORDS = 4096
MOST_REPEATS = 3
MOST_DRAWN_FROM = 10**9  # numpy's hypergeometric distribution takes fewer
# Stretches of the permuted order within a source, so that a source with a
# third of all rows is spread over many tasks.
STRETCH_BITS = 10


def source_targets(sizes: list[int], weights: list[float], most: float = MOST_REPEATS) -> list[float]:
    """Words per source: shares by weight of the total, at most `most` times a
    source's own size. What a full source can't take goes to the others by
    weight, until none is above its limit."""
    targets = [0.0] * len(sizes)
    open_, left = [i for i, s in enumerate(sizes) if s], float(sum(sizes))
    while open_:
        each = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if each * weights[i] > most * sizes[i]]
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else each * weights[i]
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)] if full else []
    return targets


def drawn(own: int, others: int, draws: int, rng: np.random.Generator) -> int:
    """How many of `draws` blocks, taken without replacement, are a source's own."""
    if own + others < MOST_DRAWN_FROM:
        return int(rng.hypergeometric(own, others, draws))
    # Of so many blocks the number is normally distributed but for less than one block.
    share, every = own / (own + others), own + others
    spread = math.sqrt(draws * share * (1 - share) * (every - draws) / (every - 1))
    return min(max(round(draws * share + spread * rng.standard_normal()), draws - others, 0), own, draws)


def split_blocks(blocks: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (rows) for each shard (columns). Every node of the
    tree draws the left half's blocks from what it has, without replacement."""
    if shards == 1:
        return blocks[:, None]
    left_shards = shards // 2
    total = int(blocks.sum())
    draws, left = total * left_shards // shards, np.zeros_like(blocks)
    for i, own in enumerate(blocks):
        total -= int(own)
        left[i] = drawn(int(own), total, draws, rng) if draws and own else 0
        draws -= int(left[i])
    return np.hstack([split_blocks(left, left_shards, rng), split_blocks(blocks - left, shards - left_shards, rng)])


def coprime(n: int, rng: np.random.Generator) -> int:
    """A random factor that permutes 0 to n - 1. Its products with them stay within 64 bits."""
    while True:
        factor = int(rng.integers(1, min(n, 2**63 // n - 1) + 1))
        if math.gcd(factor, n) == 1:
            return factor


def mixing_plan(totals: list, shards: int, seed: int) -> list[tuple]:
    """One row per source, in code point order, null last: its target, whole
    repeats, remaining words, the permutation of its blocks and the shards' cuts."""
    sizes = [r.source_size for r in totals]
    targets = source_targets(sizes, [i % 3 + 1 for i in range(len(sizes))])
    words = [round(t) for t in targets]
    blocks = np.array([-(-w // BLOCK_WORDS) for w in words], dtype=np.int64)
    rng = np.random.default_rng(seed)
    cuts = split_blocks(blocks, shards, rng).cumsum(axis=1)
    plan = []
    for row, target, n_words, n_blocks, cut in zip(totals, targets, words, blocks.tolist(), cuts.tolist(), strict=True):
        factor = coprime(n_blocks, rng) if n_blocks else 1
        whole, rest = divmod(n_words, row.source_size) if row.source_size else (0, 0)
        plan.append((row.source, row.source_size, target, whole, rest, max(n_blocks, 1), factor, cut))
    return plan


PLAN = (
    "source string, source_size long, target double, whole long, rest long, "
    "n_blocks long, factor long, cuts array<long>"
)


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, shards: int = 8, seed: int = 7) -> DataFrame:
    """What the mix takes from every row of `docs` (doc_id, text, source).

    A null text has no words; a null source is a source of its own; a source
    without words has target 0. Reruns with one seed agree.

    Returns doc_id, source, size, source_size, target, taken (words, repeats
    counted), text_hash, and `copies`: for each time the mix takes the document,
    its words and its shard.
    """
    spark = docs.sparkSession
    rows = docs.select(
        "doc_id", "source", word_count("text").alias("size"), F.xxhash64("text").alias("text_hash")
    )
    rows = stored(rows.withColumn("order", F.xxhash64(F.lit(seed), "doc_id", "text_hash")), "mix-rows")
    totals = (
        rows.groupBy("source").agg(F.sum("size").alias("source_size"))
        .orderBy(F.col("source").asc_nulls_last()).limit(MAX_SOURCES + 1).collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them first")
    plan = F.broadcast(spark.createDataFrame(mixing_plan(totals, shards, seed), PLAN))

    rows = rows.withColumn("stretch", F.shiftrightunsigned("order", 64 - STRETCH_BITS))
    earlier = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("source", "stretch").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("s"), F.col("stretch").alias("t"),
        F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"),
    )
    inside = Window.partitionBy("source", "stretch").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        rows.withColumn("inner", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("stretch") == F.col("t")))
        .withColumn("before", F.col("start") + F.col("inner"))
        .join(plan.withColumnRenamed("source", "p"), F.col("source").eqNullSafe(F.col("p")))
    )

    part = F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("before")))
    block = lambda k: F.floor((k * F.col("source_size") + F.col("before")) / BLOCK_WORDS)
    permuted = lambda k: F.pmod(block(k) * F.col("factor"), F.col("n_blocks"))
    copy = lambda k: F.struct(
        F.when(k < F.col("whole"), F.col("size")).otherwise(part).alias("words"),
        F.size(F.filter("cuts", lambda cut: cut <= permuted(k))).alias("shard"),
    )
    copies = F.filter(F.transform(F.sequence(F.lit(0).cast("long"), "whole"), copy), lambda c: c["words"] > 0)
    return placed.select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("whole") * F.col("size") + part).alias("taken"), "text_hash", copies.alias("copies"),
    )


def mixed_documents(docs: DataFrame, shards: int = 8, seed: int = 7) -> DataFrame:
    """The mix itself, with the columns of `docs`: a document taken twice comes
    twice, one that isn't taken is left out, and the one document in which a
    source's share ends is cut after its last word taken. Rows lie by shard and
    are shuffled within it."""
    taken = mix_sources(docs, shards, seed).where(F.size("copies") > 0).select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("text_hash").alias("_hash"),
        F.col("size").alias("_size"), F.col("copies").alias("_copies"),
    ).dropDuplicates(["_id", "_source", "_hash"])
    match = (
        F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
        & (F.xxhash64("text") == F.col("_hash"))
    )
    rows = docs.join(taken, match).withColumn("_copy", F.explode("_copies"))
    # Only one document of a source is cut, so words are listed for few texts.
    words = F.regexp_extract_all("text", F.lit(r"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+)"), F.lit(1))
    cut = F.array_join(F.slice(words, F.lit(1), F.col("_copy.words").cast("int")), "")
    text = F.when(F.col("_copy.words") < F.col("_size"), cut).otherwise(F.col("text"))
    rows = rows.withColumn("text", text).withColumn("_order", F.xxhash64(F.lit(seed), "doc_id", "_copy"))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return (
        rows.repartition(F.col("_copy.shard"), F.shiftrightunsigned("_order", 64 - STRETCH_BITS))
        .sortWithinPartitions("_copy.shard", "_order").select(*docs.columns)
    )

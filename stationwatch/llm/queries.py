"""The corpus operators applied to a folder of tables.

`documents` holds doc_id, text, lang and source; `labels` holds 0/1 labels of
some documents; `benchmark` holds test questions and answers; `conversations`
holds turns; `embeddings` holds vectors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwatch.llm.collocations import collocations
from stationwatch.llm.decontamination import find_benchmark
from stationwatch.llm.exact_dedup import exact_duplicates
from stationwatch.llm.line_dedup import remove_repeated_lines
from stationwatch.llm.mixing import mix_sources
from stationwatch.llm.pii import find_personal_data
from stationwatch.llm.prefix_trie import conversation_keys, prefix_trie
from stationwatch.llm.quality import score_quality
from stationwatch.llm.sharding import shard_records
from stationwatch.llm.simhash import near_duplicates
from stationwatch.llm.tables import read_table, stored
from stationwatch.llm.toxicity import score_toxicity
from stationwatch.llm.training_order import training_order
from stationwatch.llm.vector_search import nearest_vectors

TOXIC_FROM = 0.3
GOOD_FROM = 0.7


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, chosen by id, from which no label is learnt."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def training_labels(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, "labels").where(~held_out()).select("doc_id", F.col(name).alias("label"))


def _predicted(scores: DataFrame, least: float) -> DataFrame:
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return near_duplicates(read_table(spark, folder, "documents")).select("doc_id", "fingerprint", "component_id")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages that an earlier one has."""
    return remove_repeated_lines(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic."""
    scores = score_toxicity(read_table(spark, folder, "documents"), training_labels(spark, folder, "toxic"))
    return _predicted(scores, TOXIC_FROM)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality."""
    scores = score_quality(read_table(spark, folder, "documents"), training_labels(spark, folder, "quality"))
    return _predicted(scores, GOOD_FROM)


def training_order_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents in training order, as binary shards."""
    return training_order(read_table(spark, folder, "documents"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of near equal bytes."""
    return shard_records(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return mix_sources(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", F.transform("copies", lambda c: c["shard"]).alias("shards")
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    base = ("email", "ip", "card", "phone")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    own = F.filter("spans", lambda s: s["kind"].isin(*base))
    return found.select("doc_id", *map(count, base), F.sha2(listed(own), 256).alias("base_sha256"), listed("spans").alias("spans"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each text."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with the benchmark."""
    found = find_benchmark(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def branched_conversations(own: DataFrame) -> DataFrame:
    """Conversations (conv_id, turns) that branch off: each starts with up to
    three turns of the nearest id divisible by 20 that isn't above its own, in
    place of as many of its own."""
    heads = own.where("conv_id % 20 = 0").select(F.col("conv_id").alias("base"), F.slice("turns", 1, 3).alias("head"))
    h = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % 4).cast("int")
    head = F.coalesce(F.slice("head", F.lit(1), h), F.expr("slice(turns, 1, 0)"))
    return own.join(heads, F.col("conv_id") - F.col("conv_id") % 20 == F.col("base"), "left").select(
        "conv_id", F.concat(head, F.slice("turns", h + 1, F.size("turns"))).alias("turns")
    )


def shared_conversation_starts(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix trie of all branched conversations."""
    own = stored(conversation_keys(read_table(spark, folder, "conversations")), "conversations")
    return prefix_trie(branched_conversations(own))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest word combinations of each language."""
    return collocations(read_table(spark, folder, "documents"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five most similar vectors for every fiftieth one."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)

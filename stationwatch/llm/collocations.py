"""Phrases whose words occur together far more often than apart.

A text has nearly as many different phrases as words, but few are frequent. A
first pass finds those that may be: every phrase hashes into one of many
buckets, and each bucket keeps a Misra-Gries summary. With more counters than
the bucket's occurrences divided by the threshold, no frequent phrase is ever
lost from it. A second pass counts only what the summaries kept, by the phrases
themselves, so the counts are exact.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationwatch.llm.tables import stored, text_or_empty
from stationwatch.session import ship_package

LONGEST = 4
BATCH_BYTES = 4 << 20  # text whose phrases are counted together; this takes some 30 times as much memory
BUCKET_BYTES = 16 << 20  # text for each bucket of phrases
LEAST_BUCKETS = 64
# What the summaries kept is sent as a filter of at most so many bits. The fuller
# it is, the more rare phrases are counted besides; no frequent one is lost.
FILTER_BITS = 29
MIX = np.uint64(0x9E3779B97F4A7C15)
# A-Z become a-z, tabs become spaces and all that ends a piece becomes a full stop.
FOLD = bytes(46 if chr(c) in ".,;:!?\n\v\f\r" else 32 if c == 9 else c for c in range(256)).lower()
COUNTS = "lang string, phrase binary, n long"


class Words(dict):
    """Numbers the different words in order; 0 stands for the end of a piece."""

    def __init__(self):
        self[b"."] = 0

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        return n


def numbered_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """For some texts of a language at a time: lang, the different words, and the
    numbers of all words in order."""
    texts, size = defaultdict(list), 0

    def numbered() -> Iterator[tuple[str, list[bytes], np.ndarray]]:
        for lang, own in texts.items():
            words = Words()
            # The list of all words is larger than the rest and has no name, so that it goes at once.
            numbers = np.fromiter(map(words.__getitem__, filter(None, b".".join(own).translate(FOLD).replace(b".", b" . ").split(b" "))), np.int64)
            yield lang, list(words), numbers

    for b in batches:
        for lang, text in zip(b["lang"].to_pylist(), b["text"], strict=True):
            texts[lang].append(text.as_py())
            size += len(texts[lang][-1])
            if size >= BATCH_BYTES:
                yield from numbered()
                texts, size = defaultdict(list), 0
    yield from numbered()


def mixed(codes: np.ndarray) -> np.ndarray:
    return (codes ^ codes >> np.uint64(29)) * MIX


def phrase_codes(lang: str, words: list[bytes], numbers: np.ndarray, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For phrases of 1, 2 and more words: where they start, and a code whose
    upper half is the bucket."""
    word = np.fromiter((xxhash.xxh64_intdigest(w) for w in words), np.uint64, len(words))[numbers]
    code, inside = np.full(len(numbers), xxhash.xxh64_intdigest(lang), np.uint64), np.ones(len(numbers), bool)
    for length in range(1, LONGEST + 1):
        if len(numbers) < length:
            return
        last = slice(length - 1, None)
        keep = slice(None, len(numbers) - length + 1)
        code, inside = mixed(code[keep] * MIX + word[last]), inside[keep] & (numbers[last] > 0)
        own = code[inside]
        half = np.uint64(32)
        yield np.flatnonzero(inside), (own >> half) % np.uint64(buckets) << half | own & np.uint64(0xFFFFFFFF)


def summed(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different codes in order with their total counts."""
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    starts = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]][: len(codes)])
    return codes[starts], np.add.reduceat(counts[order], starts) if len(codes) else counts


def counted_codes(lang: str, words: list[bytes], numbers: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The different codes of all phrases in order, and how often each occurs."""
    codes, n = np.empty(LONGEST * len(numbers), np.uint64), 0
    for _, own in phrase_codes(lang, words, numbers, buckets):
        codes[n : n + len(own)] = own
        n += len(own)
    codes = codes[:n]
    codes.sort()
    starts = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]][:n]).astype(np.uint32)
    return codes[starts], np.diff(starts, append=np.uint32(n))


def phrase_runs(docs: DataFrame, buckets: int) -> DataFrame:
    """How often some texts have each phrase: bucket, codes and counts as packed
    integers, and mass, the sum of the counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, numbers in numbered_words(batches):
            codes, counts = counted_codes(lang, words, numbers, buckets)
            if not len(codes):
                continue
            bucket = (codes >> np.uint64(32)).astype(np.uint32)
            starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]][: len(codes)])
            parts = [slice(*ends) for ends in zip(starts, [*starts[1:], len(codes)], strict=True)]
            yield pa.RecordBatch.from_arrays([
                pa.array(bucket[starts], pa.int64()), pa.array([codes[p].astype("<u4").tobytes() for p in parts], pa.binary()),
                pa.array([counts[p].astype("<u4").tobytes() for p in parts], pa.binary()), pa.array([counts[p].sum() for p in parts], pa.int64()),
            ], ["bucket", "codes", "counts", "mass"])

    return docs.mapInArrow(run, "bucket long, codes binary, counts binary, mass long")


class Summary:
    """Misra-Gries: at most `capacity` counters stay. A cut lowers all of them by
    one amount and so takes off `capacity` times as many occurrences. Hence
    `error`, the most that a count can be too low, stays under mass / capacity."""

    def __init__(self, capacity: int):
        self.capacity, self.error, self.waiting = capacity, 0, 0
        self.runs = [(np.zeros(0, "<u4"), np.zeros(0, np.int64))]

    def add(self, codes: np.ndarray, counts: np.ndarray) -> None:
        self.runs.append((codes, counts.astype(np.int64)))
        self.waiting += len(codes)
        if self.waiting > self.capacity:
            self.merge()

    def merge(self) -> None:
        codes, counts = summed(*map(np.concatenate, zip(*self.runs, strict=True)))
        if len(codes) > self.capacity:
            cut = np.partition(counts, -self.capacity - 1)[-self.capacity - 1]
            self.error += int(cut)
            codes, counts = codes[counts > cut], counts[counts > cut] - cut
        self.runs, self.waiting = [(codes, counts)], 0

    def frequent(self, least: int) -> np.ndarray:
        """All codes that may occur `least` times."""
        self.merge()
        codes, counts = self.runs[0]
        return codes[counts + self.error >= least]


def frequent_codes(runs: DataFrame, least: int) -> DataFrame:
    """The code of every phrase that may occur `least` times, and few others."""
    mass = runs.groupBy("bucket").agg(F.sum("mass").alias("mass")).agg(F.max("mass")).first()[0] or 0
    capacity = 2 * mass // least + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def kept() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array((np.int64(bucket) << 32) + summary.frequent(least).astype(np.int64))], ["code"])

        bucket, summary = None, None
        for b in batches:
            for own, codes, counts in zip(*(b[name].to_pylist() for name in ("bucket", "codes", "counts")), strict=True):
                if own != bucket:
                    if summary:
                        yield kept()
                    bucket, summary = own, Summary(capacity)
                summary.add(np.frombuffer(codes, "<u4"), np.frombuffer(counts, "<u4"))
        if summary:
            yield kept()

    return runs.select("bucket", "codes", "counts").repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "code long")


def slots(codes: np.ndarray, bits: int) -> np.ndarray:
    return (mixed(codes * MIX) >> np.uint64(64 - bits)).astype(np.int64)


def code_filter(codes: DataFrame) -> tuple[int, np.ndarray]:
    """The number of bits of a filter that holds all `codes`, and its bytes."""
    bits = min(max((64 * codes.count()).bit_length(), 15), FILTER_BITS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([pa.array(slots(b["code"].to_numpy().view(np.uint64), bits) + 1)], ["slot"])

    packed = codes.mapInArrow(run, "slot long").groupBy(F.bitmap_bucket_number("slot").alias("at")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    )
    held = np.zeros((1 << bits - 15, 1 << 12), np.uint8)
    for row in packed.toLocalIterator():
        held[row["at"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bits, held.ravel()


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """lang, phrase and n for every phrase of up to four words that occurs `least`
    times. The phrase of no words stands for every word and is always there."""
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(LEAST_BUCKETS, size // BUCKET_BYTES)
    codes = stored(frequent_codes(stored(phrase_runs(docs, buckets), "phrase-runs"), least), "frequent-codes")
    bits, held = code_filter(codes)
    sent = spark.sparkContext.broadcast(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, numbers in numbered_words(batches):
            phrases, counts = [b""], [np.array([np.count_nonzero(numbers)])]
            # The number of the phrase without its last word, where that phrase was kept.
            before = np.zeros(len(numbers) + 1, np.int64)
            for length, (starts, codes) in enumerate(phrase_codes(lang, words, numbers, buckets), 1):
                slot = slots(codes, bits)
                kept = (before[starts] >= 0) & (sent.value[slot >> 3] >> (slot & 7) & 1 > 0)
                starts = starts[kept]
                _, first, own, n = np.unique(
                    before[starts] << 32 | numbers[starts + length - 1], return_index=True, return_inverse=True, return_counts=True
                )
                before[:] = -1
                before[starts] = own
                phrases += [b" ".join([words[i] for i in numbers[at : at + length].tolist()]) for at in starts[first].tolist()]
                counts.append(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.binary()), pa.array(np.concatenate(counts))], ["lang", "phrase", "n"]
            )

    counted = docs.mapInArrow(run, COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counted.where((F.col("n") >= least) | (F.octet_length("phrase") == 0)).withColumn("phrase", F.col("phrase").cast("string"))


def collocations(docs: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """The phrases of two to four words of `docs` (text, lang) that belong together,
    the `top` best of each language.

    A-Z count as a-z; . , ; : ! ? and line ends part phrases, spaces and tabs part
    words. A null text is empty, a null language is `und`; repeated rows count
    again. A phrase cut in two scores 2,000,000 times its count over the sum of
    its parts' counts; its worst cut counts. A phrase that lies inside a longer
    one in four of five places is left out.

    Returns lang, rank, phrase, a (its count), l and r (its parts' counts), n
    (words of the language) and score.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text_or_empty().cast("binary").alias("text"))
    counts = stored(phrase_counts(rows, least), "phrase-counts")
    words = F.split("phrase", " ")
    part = lambda start, n: F.array_join(F.slice("words", start, n), " ")
    phrases = counts.withColumn("words", words).where(F.size("words") > 1).withColumnRenamed("n", "a")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.size("words") - F.col("k")).alias("rest")
    )
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    # Decimals, as the product may pass 64 bits.
    score = F.expr("(2000000 * cast(a as decimal(20, 0))) div (l + r)").alias("score")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))

    length, start = F.col("length"), F.col("start")
    longer = phrases.where(F.size("words") > 2).withColumn("length", F.explode(F.sequence(F.lit(2), F.size("words") - 1)))
    longer = longer.withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words") - length + 1)))
    longer = longer.groupBy("lang", part(start, length).alias("phrase")).agg(F.max("a").alias("inside"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        "inside is null or 100 * cast(inside as decimal(20, 0)) < 80 * cast(a as decimal(20, 0))"
    )

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    total = counts.where("phrase = ''").select("lang", "n")
    return best.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

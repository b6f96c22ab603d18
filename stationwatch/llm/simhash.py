"""SimHash near-duplicates: a binary trie of fingerprints joined with itself.

The join walks pairs of trie nodes together, adds up the bits in which they
differ and drops a pair once it exceeds the distance allowed. To spread it over
tasks, the 64 bits are seen as eight groups of eight. Two differing bits touch
two groups at most, so for each choice of two groups the other six form the top
of a trie, where a pair must agree, and a task walks the sixteen levels below.
A task's subtrie thus has at most 65,536 leaves, however many documents there
are and however alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwatch.llm.components import component_roots
from stationwatch.llm.tables import stored
from stationwatch.session import ship_package

SEED = 42
GROUP_BITS = 8
BITS_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64 bits, each set if it is set in over half of the hashes of the text's
    word shingles. A-Z count as a-z; a text of fewer words is one shingle; one
    without words has fingerprint zero."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
    hashes = np.frombuffer(b"".join([xxhash.xxh64_digest(b" ".join(g), SEED) for g in grams]), np.uint8).reshape(-1, 8)
    ones = sum(
        np.unpackbits(hashes[i : i + BITS_AT_ONCE], axis=1).sum(axis=0, dtype=np.int64)
        for i in range(0, len(hashes), BITS_AT_ONCE)
    )
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id, text_hash and fingerprint (a signed long) of every row."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in b["text"]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], b["text_hash"], pa.array(prints.view(np.int64))], ["doc_id", "text_hash", "fingerprint"]
            )

    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, text_hash long, fingerprint long")


def trie_links(group: np.ndarray, leaf: np.ndarray, bits: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the leaves that differ in 1 to `most` bits within a group.

    A node is a range of positions, as the leaves of each group are sorted. All
    groups walk down their tries together, a level at a time.
    """
    edges = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True])
    many = np.diff(edges) > 1
    lo, hi = edges[:-1][many], edges[1:][many]
    pairs = np.stack([lo, hi, lo, hi, np.zeros_like(lo)])
    for bit in range(bits - 1, -1, -1):
        ones = np.r_[0, np.cumsum(leaf >> bit & 1)]
        a0, a1, b0, b1, apart = pairs
        a, b = a1 - ones[a1] + ones[a0], b1 - ones[b1] + ones[b0]
        other = a0 != b0
        pairs = np.concatenate([
            np.stack([a0, a, b0, b, apart]),
            np.stack([a, a1, b, b1, apart]),
            np.stack([a0, a, b, b1, apart + 1]),
            np.stack([a, a1, b0, b, apart + 1])[:, other],
        ], axis=1)
        a0, a1, b0, b1, apart = pairs
        alone = (a0 == b0) & (a1 - a0 < 2)
        pairs = pairs[:, (a1 > a0) & (b1 > b0) & (apart <= most) & ~alone]
    return pairs[0], pairs[2]


def forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position that each of `n` positions reaches by the links."""
    root = np.arange(n)
    while len(a):
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], least)
        np.minimum.at(root, root[b], least)
        while (root != root[root]).any():
            root = root[root]
        open_ = root[a] != root[b]
        a, b = a[open_], b[open_]
    return root


def _subtrie_links(batches: Iterator[pa.RecordBatch], bits: int, most: int) -> Iterator[pa.RecordBatch]:
    """Links within the subtries of a partition, whose rows lie by subtrie. Only
    as many links come out as hold the linked leaves together."""
    def joined(choice, top, prints):
        free = np.zeros(len(prints), np.int64)
        for c, groups in enumerate(combinations(range(64 // GROUP_BITS), 2)):
            own = choice == c
            for g in groups:
                free[own] = free[own] << GROUP_BITS | prints[own] >> (64 - GROUP_BITS * (g + 1)) & 255
        new = np.r_[0, np.cumsum((choice[1:] != choice[:-1]) | (top[1:] != top[:-1]))]
        order = np.lexsort((free, new))
        prints = prints[order]
        root = forest(len(prints), *trie_links(new[order], free[order], bits, most))
        linked = root != np.arange(len(root))
        return pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[root[linked]])], ["a", "b"])

    kept = None
    for batch in batches:
        now = [batch[c].to_numpy(zero_copy_only=False) for c in ("choice", "top", "fingerprint")]
        if kept:
            now = [np.concatenate(x) for x in zip(kept, now, strict=True)]
        choice, top, _ = now
        ends = np.flatnonzero((choice[1:] != choice[:-1]) | (top[1:] != top[:-1]))
        cut = ends[-1] + 1 if len(ends) else 0
        if cut:
            yield joined(*(x[:cut] for x in now))
        kept = [x[cut:] for x in now]
    if kept and len(kept[0]):
        yield joined(*kept)


def near_links(prints: DataFrame, most: int = 2) -> DataFrame:
    """Links `a`, `b` that join all distinct fingerprints of at most `most`
    (1 or 2) differing bits, directly or through others."""
    if most not in (1, 2):
        raise ValueError("two groups of bits are left free: a distance of 1 or 2 is supported")
    ship_package(prints.sparkSession)
    tops = []
    for c, groups in enumerate(combinations(range(64 // GROUP_BITS), 2)):
        mask = ~sum(255 << (64 - GROUP_BITS * (g + 1)) for g in groups) & (1 << 64) - 1
        mask = mask - (1 << 64) if mask >> 63 else mask
        tops.append(F.struct(F.lit(c).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long")).alias("top")))
    rows = prints.select("fingerprint").distinct().select("fingerprint", F.inline(F.array(*tops)))
    dealt = rows.repartition("choice", "top").sortWithinPartitions("choice", "top")
    return dealt.mapInArrow(lambda batches: _subtrie_links(batches, 2 * GROUP_BITS, most), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, most: int = 2) -> DataFrame:
    """The group of near-duplicates of every row of `docs` (doc_id, text).

    Fingerprints over `shingle` words link at `most` or fewer differing bits;
    a group holds all rows that links reach. Null and blank texts have
    fingerprint zero and link like any other. Returns doc_id, text_hash,
    fingerprint (16 hex digits) and component_id, the smallest doc_id of the
    group (null only if no row of it has an id).
    """
    rows = stored(fingerprints(docs, shingle), "fingerprints")
    roots = component_roots(near_links(rows, most))
    least = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    placed = least.join(roots.withColumnRenamed("a", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("b", "fingerprint").alias("root"), "least"
    )
    # Only fingerprints move here: one row for each distinct one.
    groups = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    ids = placed.join(groups, "root").select("fingerprint", "component_id")
    return rows.join(ids, "fingerprint").select(
        "doc_id", "text_hash", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle: int = 3, most: int = 2) -> DataFrame:
    """`docs` with one document of each group of near-duplicates, the one with
    the smallest doc_id; rows without an id come last and repeated rows once."""
    groups = near_duplicates(docs, shingle, most)
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    group = F.coalesce(F.col("component_id").cast("string"), F.col("fingerprint"))
    kept = groups.groupBy(group).agg(F.min(place).alias("kept")).select(
        F.col("kept.doc_id").alias("_id"), F.col("kept.text_hash").alias("_hash")
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    return docs.join(kept, same).dropDuplicates(["_id", "_hash"]).select(*docs.columns)

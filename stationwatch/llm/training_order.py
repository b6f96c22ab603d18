"""Token ids in training order, as binary shards of equal records.

Documents are tokenised and packed into sequences of one length. A keyed Feistel
network permutes the sequence numbers; where it leaves their range it is applied
again, so every sequence gets one slot and no slot stays free. Each task writes
a stretch of slots as one file of fixed-size records. A reader finds a slot by
arithmetic, reads on in order and resumes anywhere.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwatch.config import new_work_path
from stationwatch.llm.tables import stored
from stationwatch.session import ship_package

# How the vocabulary files' tokenizer splits a text.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
END = 50256  # free in the vocabulary; ends a document and fills the last sequence
LENGTH = 2048
SHARD_BYTES = 64 << 20
KEPT_WORDS = 500_000
ROUNDS = 4
GAP = regex.compile(r" (?=\s)")


def record_bytes(length: int = LENGTH) -> int:
    """Two bytes a token, and two zero bytes after each sequence."""
    return 2 * length + 2


class Encoder(dict):
    """Token ids of texts as little-endian 16-bit numbers.

    The split pattern never joins a word to the one before, so the ids of a word
    with its leading space are looked up once and kept."""

    _built: dict[int, Encoder] = {}

    def __init__(self, ranks: bytes):
        lines = (line.split() for line in ranks.splitlines() if line)
        pairs = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.plain = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=pairs, special_tokens={})

    @classmethod
    def shared(cls, ranks: bytes) -> Encoder:
        key = zlib.crc32(ranks)
        if key not in cls._built:
            cls._built = {key: cls(ranks)}
        return cls._built[key]

    def whole(self, text: str) -> bytes:
        return np.array(self.plain.encode_ordinary(text), dtype="<u2").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = ids = self.whole(" " + word)
        return ids

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if GAP.search(text):
            return self.whole(text)
        first, *others = text.split(" ")
        return self.whole(first) + b"".join(map(self.__getitem__, others))


def packed(batches: Iterator[pa.RecordBatch], encoder: Encoder, length: int) -> Iterator[tuple[list, int, bytes]]:
    """The documents, tokens in use and ids of each sequence of a partition."""
    end, full = np.array([END], dtype="<u2").tobytes(), 2 * length
    ids, held = b"", []
    for b in batches:
        for doc, text in zip(b["doc_id"], b["text"], strict=True):
            own = encoder.encode(text.as_py()) + end
            held.append(doc.as_py())
            at, need = 0, full - len(ids)
            while len(own) - at >= need:
                yield held, length, ids + own[at : at + need]
                at, need, ids = at + need, full, b""
                held = [doc.as_py()] if at < len(own) else []
            ids += own[at:]
    if ids:
        yield held, len(ids) // 2, ids + end * (length - len(ids) // 2)


def permuted(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 to n - 1, applied to `index`."""
    half = np.uint64(max((n - 1).bit_length() + 1, 2) // 2)
    mask = np.uint64((1 << int(half)) - 1)
    found, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = found[todo] >> half, found[todo] & mask
        for step in range(ROUNDS):
            mixed = (right + np.uint64((key * ROUNDS + step + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ (mixed >> np.uint64(32) & mask)
        found[todo] = left << half | right
        todo = todo[found[todo] >= n]
    return found.astype(np.int64)


def write_training_order(
    docs: DataFrame, path: str, vocabulary: str | None = None, length: int = LENGTH, key: int = 1, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write `docs` (doc_id, text) as token ids to the new folder `path`.

    Record i of shard s is slot `s * records per shard + i`; the shard's file is
    the one named `part-` and s in five digits. `vocabulary` is a rank file, by
    default the one in the folder that TOKENIZER_DIR names. Null and empty texts
    are a lone end mark. Without documents there are no files.

    Returns one row per sequence: slot, shard, byte_offset in it, n_tokens in
    use, and the doc_ids it holds, in order.

    Each document is tokenised once. The sequences are stored before they are
    numbered, since their slots depend on how many there are.
    """
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(vocabulary, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())
    texts = docs.select("doc_id", "text")
    kind = texts.schema["doc_id"].dataType.simpleString()

    ids = pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string()
    listed = pa.schema([("part", pa.int64()), ("place", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(ids)), ("ids", pa.binary())])

    def tokenised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, rows = TaskContext.get().partitionId(), []
        for place, (held, used, ids) in enumerate(packed(batches, Encoder.shared(ranks.value), length)):
            rows.append({"part": part, "place": place, "n_tokens": used, "doc_ids": held, "ids": ids})
            if len(rows) == 1000:
                yield pa.RecordBatch.from_pylist(rows, listed)
                rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows, listed)

    schema = f"part long, place long, n_tokens long, doc_ids array<{kind}>, ids binary"
    sequences = stored(texts.mapInArrow(tokenised, schema), "sequences", compression="zstd")

    # One entry per partition of the input.
    starts, total = {}, 0
    for row in sequences.groupBy("part").agg(F.count(F.lit(1)).alias("n")).orderBy("part").collect():
        starts[row.part] = total
        total += row.n
    per_shard = max(shard_bytes // record_bytes(length), 1)
    shards = max(-(-total // per_shard), 1)

    def slots(b: pa.RecordBatch) -> pa.Array:
        index = np.array([starts[p] for p in b["part"].to_pylist()], np.int64) + b["place"].to_numpy()
        return pa.array(permuted(index, total, key))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor()
        for b in batches:
            yield pa.RecordBatch.from_arrays([slots(b), pa.array([press.compress(x.as_py()) for x in b["ids"]], pa.binary())], ["slot", "ids"])

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdDecompressor()
        for b in batches:
            for i in range(0, len(b), 1000):
                yield pa.RecordBatch.from_arrays([pa.array([press.decompress(x.as_py()) for x in b["ids"][i : i + 1000]], pa.binary())], ["ids"])

    if total:
        pressed = sequences.select("part", "place", "ids").mapInArrow(dealt, "slot long, ids binary")
        shard = F.floor(F.col("slot") / per_shard).cast("int")
        ordered = pressed.repartitionById(shards, shard).sortWithinPartitions("slot").mapInArrow(opened, "ids binary")
        ordered.select(F.col("ids").cast("string")).write.option("lineSep", "\0\0").text(path)

    def slotted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([slots(b), b["n_tokens"], b["doc_ids"]], ["slot", "n_tokens", "doc_ids"])

    placed = sequences.select("part", "place", "n_tokens", "doc_ids").mapInArrow(slotted, f"slot long, n_tokens long, doc_ids array<{kind}>")
    return placed.select(
        "slot", F.floor(F.col("slot") / per_shard).alias("shard"),
        (F.col("slot") % per_shard * record_bytes(length)).alias("byte_offset"), "n_tokens", "doc_ids",
    )


def training_order(docs: DataFrame, vocabulary: str | None = None, length: int = LENGTH, key: int = 1) -> DataFrame:
    """`write_training_order` to a new folder of the session's shared folder,
    which the column `path` names."""
    path = new_work_path(docs.sparkSession, "training-order")
    return write_training_order(docs, path, vocabulary, length, key).withColumn("path", F.lit(path))

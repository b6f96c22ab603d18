"""Finding benchmark questions and answers in documents.

Every benchmark item is cut into windows of 13 words. One Aho-Corasick automaton
over all windows reads each document once, a word at a time. Hits are mapped
back to the characters of the original text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwatch.llm.tables import schema_of, stored
from stationwatch.session import ship_package

HIT = ["first", "last", "start", "end"]
HITS = "n_words long, items array<string>, hits array<struct<first: long, last: long, start: long, end: long>>"
WINDOW = 13
# An automaton takes some 150 times its text in every Python worker.
PART_BYTES = 2 << 20
WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
# Bytes outside words become spaces and A-Z become a-z.
FOLD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLD).split(b" ")


class Windows:
    """The automaton over the windows of all items, built once per process."""

    _built: dict[str, Windows] = {}

    def __init__(self, items: list[tuple[str | None, str]]):
        self.ids: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str | None]] = {}
        for item, text in items:
            words = [self.ids.setdefault(w, len(self.ids) + 1) for w in words_of(text) if w]
            for i in range(max(len(words) - WINDOW, 0) + 1 if words else 0):
                found.setdefault(tuple(words[i : i + WINDOW]), set()).add(item)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for window, names in found.items():
            self.automaton.add_word(window, (len(window), names))
        if found:
            self.automaton.make_automaton()
        self.any = bool(found)

    @classmethod
    def shared(cls, key: str, items: list[tuple[str | None, str]]) -> Windows:
        if key not in cls._built:
            cls._built = {key: cls(items)}
        return cls._built[key]

    def scan(self, text: str | None) -> tuple[int, list[tuple[int, int]], set[str | None]]:
        """The number of words, the runs of words hit (end exclusive) and the
        items found."""
        get = self.ids.get
        words = [get(w, 0) for w in words_of(text) if w]
        runs: list[tuple[int, int]] = []
        items: set[str | None] = set()
        if self.any and words:
            for end, (length, names) in self.automaton.iter(tuple(words)):
                start = end + 1 - length
                items.update(names)
                while runs and runs[-1][1] >= start:
                    start = min(start, runs.pop()[0])
                runs.append((start, end + 1))
        return len(words), runs, items


def joined_hits(hits: list[dict]) -> list[dict]:
    """Stretches of words in order, those that overlap or touch made one."""
    joined: list[dict] = []
    for hit in sorted(hits, key=lambda h: h["first"]):
        if joined and hit["first"] <= joined[-1]["last"]:
            for name in ("last", "end"):
                joined[-1][name] = max(joined[-1][name], hit[name])
        else:
            joined.append(dict(hit))
    return joined


def scan_texts(rows: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The columns of `rows` but its text, and what each text shares with a
    benchmark that fits into one automaton."""
    items = [(r[0] if r[0] is None else str(r[0]), r[1]) for r in benchmark.where("text is not null").select("item_id", "text").distinct().collect()]
    key = hashlib.sha256(repr(sorted(items, key=repr)).encode("utf-8", "surrogatepass")).hexdigest()
    sent = rows.sparkSession.sparkContext.broadcast(items)
    kept = [name for name in rows.columns if name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows.shared(key, sent.value)
        for b in batches:
            n_words, found, hits = [], [], []
            for value in b["text"]:
                text = value.as_py()
                n, runs, names = windows.scan(text)
                at = [m.span() for m in WORD.finditer(text)] if runs else []
                n_words.append(n)
                found.append(sorted(names - {None}) + [None] * (None in names))
                hits.append([dict(zip(HIT, (first, last, at[first][0], at[last - 1][1]), strict=True)) for first, last in runs])
            yield pa.RecordBatch.from_arrays([
                *(b[name] for name in kept), pa.array(n_words, pa.int64()), pa.array(found, pa.list_(pa.string())),
                pa.array(hits, pa.list_(pa.struct([(name, pa.int64()) for name in HIT]))),
            ], [*kept, "n_words", "items", "hits"])

    return rows.mapInArrow(run, schema_of(rows, kept, HITS))


def scan_in_parts(rows: DataFrame, benchmark: DataFrame, parts: int) -> DataFrame:
    """`scan_texts` for a benchmark of any size: each part has an automaton of its
    own, one after the other, and what they hit is put together per text."""
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    found = [stored(scan_texts(rows, benchmark.where(part == i)), "benchmark-hits") for i in range(parts)]
    hits = reduce(DataFrame.union, (one.where(F.size("hits") > 0) for one in found))
    # Repeated rows have the same hits, so one of them stands for all.
    together = hits.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("_items"), F.flatten(F.collect_set("hits")).alias("_hits")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            joined = pa.array([joined_hits(hits) for hits in b["_hits"].to_pylist()], b["_hits"].type)
            yield pa.RecordBatch.from_arrays([b["_id"], b["_hash"], b["_items"], joined], b.schema.names)

    together = together.mapInArrow(run, together.schema)
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("text_hash").eqNullSafe(F.col("_hash"))
    nulls_last = F.concat(F.filter("_items", lambda x: x.isNotNull()), F.filter("_items", lambda x: x.isNull()))
    return found[0].join(together, same, "left").select(
        "doc_id", "n_words", F.coalesce(nulls_last, "items").alias("items"), F.coalesce("_hits", "hits").alias("hits")
    )


def find_benchmark(docs: DataFrame, benchmark: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """What every row of `docs` (doc_id, text) shares with `benchmark` (item_id,
    text). A-Z count as a-z; an item of fewer than 13 words is one window; null
    and wordless texts neither hit nor are hit.

    Returns doc_id, n_words, n_hit (words inside a window), items (sorted ids; a
    null id comes last), spans (start and end in code points of the original
    text) and contaminated: a twentieth of the words or more are hit.

    An automaton is sent to every executor and takes at most `part_bytes` of
    text; a larger benchmark is searched for in parts.
    """
    ship_package(docs.sparkSession)
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows, parts = docs.select("doc_id", "text"), -(-size // part_bytes)
    found = scan_in_parts(rows, benchmark, parts) if parts > 1 else scan_texts(rows, benchmark)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, hit: n + hit["last"] - hit["first"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), "items", F.transform("hits", lambda hit: F.struct(hit["start"], hit["end"])).alias("spans")
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` without the documents that hold benchmark passages. A null id
    never matches: such a row is judged by its text alone."""
    marked = docs.select(F.struct(*docs.columns).alias("doc_id"), "text")
    clean = find_benchmark(marked, benchmark).where(~F.col("contaminated"))
    return clean.select("doc_id.*")

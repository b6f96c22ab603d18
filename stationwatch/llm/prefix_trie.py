"""Shared beginnings of conversations, as a prefix trie.

A turn's id is a digest of fixed width, so a conversation is a key of bytes and
keys sort like lists of turns. Spark sorts all keys into ranges. A task reads its
range in batches and puts each batch into an adaptive radix tree; the tree's
byte depths that end a turn are the trie's nodes. What a batch adds to a node
can be summed, as a node counts as new only in the batch where it begins and as
a leaf only where it ends. So a beginning that very many conversations share is
spread over many tasks, and only sums and id lists come together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationwatch.config import shared_dir
from stationwatch.llm.tables import stored, text_or_empty
from stationwatch.session import ship_package

WIDTH = 16  # bytes of a turn's id
PARTS = (
    "node binary, parent binary, depth long, conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends string, place long"
)
NODES = PARTS.replace("ends string, place long", "ends_sha256 string")


class Node:
    """A radix tree node: the bytes up to `end` of `key` lead to it.

    Its branches grow with their number: up to 16 lie in a sorted list, up to 48
    behind a table of places, and beyond that each byte has a place of its own.
    """

    __slots__ = ("key", "end", "row", "ids", "bytes", "nodes")

    def __init__(self, key: bytes, end: int, row: int):
        self.key, self.end, self.row, self.ids = key, end, row, []
        self.bytes, self.nodes = bytearray(), []

    def get(self, byte: int) -> Node | None:
        if len(self.nodes) == 256:
            return self.nodes[byte]
        at = self.bytes[byte] - 1 if len(self.bytes) == 256 else self.bytes.find(byte)
        return self.nodes[at] if at >= 0 else None

    def put(self, byte: int, node: Node) -> None:
        n = len(self.nodes)
        if n == 256:
            self.nodes[byte] = node
        elif len(self.bytes) == 256:
            if self.bytes[byte]:
                self.nodes[self.bytes[byte] - 1] = node
            elif n < 48:
                self.nodes.append(node)
                self.bytes[byte] = n + 1
            else:
                self.nodes = [self.nodes[at - 1] if at else None for at in self.bytes]
                self.nodes[byte] = node
        elif (at := self.bytes.find(byte)) >= 0:
            self.nodes[at] = node
        elif n < 16:
            at = sum(b < byte for b in self.bytes)
            self.bytes.insert(at, byte)
            self.nodes.insert(at, node)
        else:
            table = bytearray(256)
            for place, b in enumerate(self.bytes, 1):
                table[b] = place
            self.bytes = table
            self.put(byte, node)

    def branches(self) -> list[Node]:
        if len(self.nodes) < 256 and len(self.bytes) == 256:
            return [self.nodes[at - 1] for at in self.bytes if at]
        return [node for node in self.nodes if node]


def common_bytes(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differing = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differing.bit_length() + 7) // 8


def radix_tree(keys: list[bytes]) -> Node:
    """The tree over `keys`; `ids` of a node are the places of the keys that end there."""
    root = Node(b"", 0, 0)
    for row, key in enumerate(keys):
        node = root
        while node.end < len(key):
            below = node.get(key[node.end])
            if below is None:
                below = Node(key, len(key), row)
                node.put(key[node.end], below)
            elif (end := common_bytes(key[: below.end], below.key[: below.end])) < below.end:
                # The compressed path parts here.
                inner = Node(below.key, end, below.row)
                inner.put(below.key[end], below)
                node.put(key[node.end], inner)
                below = inner
            node = below
        node.ids.append(row)
    return root


def batch_nodes(keys: list[bytes], ids: list[int], words: list[list[int]], before: int, goes_on: bool) -> list[dict]:
    """What sorted `keys` add to the trie's nodes. The first key shares `before`
    turns with the key ahead of it; `goes_on` says that the key after the last
    one starts with all of it."""
    found = [dict(node=b"", parent=None, depth=0, row=0, saved_tokens=0, rows=[], new=False, up=0)]
    todo = [(radix_tree(keys), 0)]
    while todo:
        node, up = todo.pop()
        for depth in range(found[up]["depth"] + 1, node.end // WIDTH + 1):
            above = found[up]["node"]
            turn = node.key[(depth - 1) * WIDTH : depth * WIDTH]
            new = node.row > 0 or depth > before
            found.append(dict(
                node=hashlib.blake2b(above + turn, digest_size=WIDTH).digest(), parent=above, depth=depth, row=node.row,
                saved_tokens=-words[node.row][depth - 1] if new else 0, rows=[], new=new, up=up,
            ))
            up = len(found) - 1
        found[up]["rows"] += node.ids
        todo += [(below, up) for below in node.branches()]
    for entry in found:
        own = entry["rows"]
        entry |= dict(n_convs=len(own), n_children=0, n_leaves=0, conv_id=min((ids[r] for r in own), default=None), ends=",".join(str(ids[r]) for r in own))
    for i in range(len(found) - 1, -1, -1):
        entry = found[i]
        if entry["rows"] and not entry.get("inner"):
            entry["n_leaves"] = int(not (goes_on and entry["rows"][-1] == len(keys) - 1))
        if entry["depth"]:
            entry["saved_tokens"] += entry["n_convs"] * words[entry["row"]][entry["depth"] - 1]
            above = found[entry["up"]]
            above["inner"] = True
            above["n_children"] += entry["new"]
            for name in ("n_convs", "n_leaves", "saved_tokens"):
                above[name] += entry[name]
            above["conv_id"] = min(x for x in (above["conv_id"], entry["conv_id"]) if x is not None)
    return found


def as_batch(rows: list[dict], ddl: str) -> pa.RecordBatch:
    kinds = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}
    fields = [field.split() for field in ddl.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[name] for r in rows], kinds[kind]) for name, kind in fields], [name for name, _ in fields])


def range_borders(keys: DataFrame) -> dict[int, tuple[int, bool]]:
    """For each partition of the sorted keys: how many turns its first key shares
    with the key ahead, and whether the key after its last one goes on from it."""
    ends = keys.groupBy(F.spark_partition_id().alias("part")).agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    # One row for each partition.
    order = Window.orderBy("part")

    def shared(a: Column, b: Column) -> Column:
        differs = F.array_position(F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y)), True)
        return F.when(differs > 0, differs - 1).otherwise(F.size(a)).cast("int")

    ahead, after = F.lag("last").over(order), F.lead("first").over(order)
    rows = ends.select("part", "first", "last", ahead.alias("ahead"), after.alias("after")).select(
        "part", F.when(F.col("ahead").isNotNull(), shared(F.col("first"), F.col("ahead"))).otherwise(0),
        F.coalesce(F.col("after").isNotNull() & (shared(F.col("last"), F.col("after")) == F.size("last")), F.lit(False)),
    )
    return {part: (before, goes_on) for part, before, goes_on in rows.collect()}


def conversation_keys(conversations: DataFrame) -> DataFrame:
    """One row per conv_id: its turns in order, each with its id and words."""
    role, text = text_or_empty("role"), text_or_empty("text")
    # The role's length keeps role and text apart.
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    turn = F.struct("turn", F.unhex(F.substring(digest, 1, 2 * WIDTH)).alias("id"), words.alias("words"))
    return conversations.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """The prefix trie of `conversations`: conv_id and `turns`, a list of
    (id: 16 bytes, words), as `conversation_keys` makes it.

    Every distinct list of first turns is a node. The root, which has none, is
    there if any conversation is; one without turns ends there. Repeated
    conversations are members like any other; no rows give no nodes.

    Returns per node depth, conv_id (its smallest member), parent_conv_id,
    n_convs, n_children, n_leaves (nodes without children in its subtree),
    saved_tokens (words that sharing its subtree's turns saves) and ends_sha256
    (SHA-256 of the comma-joined ids that end there).
    """
    spark = conversations.sparkSession
    ship_package(spark)
    shared_dir(spark)
    keys = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.transform("turns", lambda t: t["id"]).alias("turns"),
        F.transform("turns", lambda t: t["words"].cast("int")).alias("words"),
    )
    # A checkpoint keeps the order and the partitions, which the borders refer to.
    keys = keys.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id").checkpoint()
    borders = range_borders(keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        before, goes_on = borders.get(part, (0, False))
        held, place = None, part << 33

        def nodes(rows: tuple, before: int, goes_on: bool) -> pa.RecordBatch:
            found = batch_nodes(*rows, before, goes_on)
            return as_batch([entry | {"place": place} for entry in found], PARTS)

        for b in batches:
            if not len(b):
                continue
            rows = [b"".join(turns) for turns in b["turns"].to_pylist()], b["conv_id"].to_pylist(), b["words"].to_pylist()
            if held:
                shared = common_bytes(held[0][-1], rows[0][0])
                yield nodes(held, before, shared == len(held[0][-1]))
                before, place = shared // WIDTH, place + 1
            held = rows
        if held:
            yield nodes(held, before, goes_on)

    parts = keys.mapInArrow(run, PARTS)
    nodes = stored(parts.repartition("node").sortWithinPartitions("node", "place").mapInArrow(merged, NODES), "trie-nodes")
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )


def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the parts of each node, which come one after the other. A long
    list of ids passes through in pieces and is never held whole."""
    node, ids = None, None

    def done() -> dict:
        return node | {"ends_sha256": ids.hexdigest()}

    for b in batches:
        out = []
        for row in b.to_pylist():
            ends = row["ends"].encode()
            if node and node["node"] == row["node"]:
                node["conv_id"] = min(node["conv_id"], row["conv_id"])
                for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    node[name] += row[name]
                ids.update(b"," + ends if ends and node["ends"] else ends)
                node["ends"] = node["ends"] or row["ends"]
                continue
            if node:
                out.append(done())
            node, ids = row, hashlib.sha256(ends)
        yield as_batch(out, NODES)
    if node:
        yield as_batch([done()], NODES)

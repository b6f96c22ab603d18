"""Mixing, sharding and training order: laws and exact round trips."""

import glob
import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationwatch.llm.mixing import coprime, mix_sources, mixed_documents, source_targets, split_blocks
from stationwatch.llm.sharding import load_map, rebalanced, save_map, shard_records
from stationwatch.llm.training_order import END, VOCABULARY, Encoder, permuted, write_training_order

# Invented documents; one source is null, one has no words, one row comes twice.
DOCS = [(i, "w " * (i % 17 + 1), "abc"[i % 3]) for i in range(90)] + [
    (100, None, None), (101, "", "empty"), (None, "some words here", None), (102, "y z", "b"), (102, "y z", "b"), (103, "word " * 20_000, "a"),
]
SCHEMA = "doc_id long, text string, source string"


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(DOCS, SCHEMA).withColumns({n: F.lit(1) for n in ("size", "shard", "target", "slot", "_copy")})


def test_targets_share_what_full_sources_leave():
    assert source_targets([100, 100], [1, 3]) == [50, 150]
    assert source_targets([10, 1000], [2, 1]) == [30, 980]
    assert source_targets([0, 5], [1, 1]) == [0, 5]
    assert source_targets([], []) == [] and source_targets([0], [1]) == [0]


def test_every_shard_gets_an_exact_quota():
    blocks = np.array([1000, 10, 0, 333])
    quotas = split_blocks(blocks, 5, np.random.default_rng(1))
    assert (quotas.sum(axis=1) == blocks).all() and (quotas >= 0).all()
    assert np.ptp(quotas.sum(axis=0)) <= 2


def test_mix_takes_each_target(docs):
    rows = mix_sources(docs).collect()
    assert len(rows) == len(DOCS)
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 3 * r["size"] and sum(c["words"] for c in r.copies) == r.taken
        assert all(0 <= c.shard < 8 for c in r.copies)
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs.repartition(3)).collect()))


def test_mixed_documents_hold_the_words_taken(docs, spark):
    taken = sum(r.taken for r in mix_sources(docs).collect())
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert abs(sum(len(r.text.split()) for r in mixed.collect()) - taken) <= 6  # of the repeated row
    assert mixed_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shards_are_even_and_gapless(docs, spark):
    rows = shard_records(docs.where("doc_id <> 103")).collect()
    loads, places = Counter(), {}
    for r in rows:
        loads[r.shard] += r["size"]
        places.setdefault(r.shard, []).append(r.slot)
    assert max(loads.values()) - min(loads.values()) <= 4
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert shard_records(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_new_shard_only_receives(spark, tmp_path):
    sizes = {slot: slot % 13 + 1 for slot in range(500)}
    eight = rebalanced([slot % 8 for slot in range(500)], sizes, 8)
    nine = rebalanced(eight, sizes, 9)
    moved = [new for old, new in zip(eight, nine, strict=True) if old != new]
    assert moved and moved.count(8) >= len(moved) - 8
    path = str(tmp_path / "map")
    save_map(spark, path, 1, eight)
    save_map(spark, path, 2, nine)
    assert [r.shard for r in load_map(spark, path).orderBy("virtual_slot").collect()] == nine
    assert [r.shard for r in load_map(spark, path, 1).orderBy("virtual_slot").collect()] == eight


def test_a_stored_map_is_edited_and_not_replaced(docs, spark, tmp_path):
    path = str(tmp_path / "maps")
    eight = {r.virtual_slot: r.shard for r in shard_records(docs, maps=path).collect()}
    assert {r.virtual_slot: r.shard for r in shard_records(docs, maps=path).collect()} == eight
    nine = {r.virtual_slot: r.shard for r in shard_records(docs, shards=9, maps=path).collect()}
    assert {nine[slot] for slot in nine if nine[slot] != eight[slot]} <= {8}
    assert {r.shard for r in shard_records(docs, shards=5, maps=path).collect()} <= set(range(5))


def test_mixing_plans_hold_for_very_large_sources():
    rng = np.random.default_rng(1)
    for n in (1, 2, 10**6, 4 * 10**9, 10**13):
        factor = coprime(n, rng)
        assert math.gcd(factor, n) == 1 and (n - 1) * factor < 2**63
    blocks = np.array([10**12, 7, 10**10])
    quotas = split_blocks(blocks, 8, rng)
    assert (quotas.sum(axis=1) == blocks).all() and (quotas >= 0).all() and np.ptp(quotas.sum(axis=0)) <= 3


@pytest.mark.parametrize("n", [1, 2, 3, 5, 64, 1000, 4097])
def test_permutation_uses_every_slot_once(n):
    slots = permuted(np.arange(n), n, key=9)
    assert sorted(slots) == list(range(n))
    assert n < 64 or (slots != permuted(np.arange(n), n, key=10)).any()


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


@pytest.mark.parametrize("text", ["a b", " a  b ", "a\n b", "a \n b", "a\n \nb", "\n", " ", "it's naïve 😀\t x", "x   y", "a  b", "end "])
def test_encoder_agrees_with_the_tokenizer(ranks, text):
    encoder = Encoder(ranks)
    assert encoder.encode(text) == encoder.whole(text)


def test_shards_read_back_as_the_documents(docs, spark, ranks, tmp_path):
    path, length = str(tmp_path / "shards"), 64
    source = docs.repartition(3, "doc_id")
    stable = str(tmp_path / "docs")
    source.write.parquet(stable)
    rows = write_training_order(spark.read.parquet(stable), path, length=length, shard_bytes=20_000).collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows)))
    files = {int(os.path.basename(f).split("-")[1]): f for f in glob.glob(path + "/part-*")}
    plain, found = Encoder(ranks).plain, Counter()
    for r in rows:
        with open(files[r.shard], "rb") as file:
            file.seek(r.byte_offset)
            ids = np.frombuffer(file.read(2 * length), "<u2")
        assert len(ids) == length and (ids[r.n_tokens :] == END).all()
        found.update(ids[: r.n_tokens].tolist())
    expected = Counter()
    for _, text, _ in DOCS:
        expected.update([*plain.encode_ordinary(text or ""), END])
    assert found == expected
    assert {d for r in rows for d in r.doc_ids} == {d for d, *_ in DOCS}
    assert write_training_order(spark.createDataFrame([], SCHEMA), str(tmp_path / "none")).count() == 0

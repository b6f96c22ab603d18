"""The corpus queries and the pipeline over small tables with odd rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from stationwatch.llm import queries
from stationwatch.llm.pii import personal_spans

BENCHMARK = "Which of these invented rivers flows through the old city of glass and into the sea"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Texts, addresses and labels made up for the test: good texts of made-up words,
    shouted poor ones, copies, a benchmark passage, and rows that are null, empty or long."""
    rng, parts = random.Random(6), ["ta", "ri", "mo", "len", "sku", "ver", "pon", "di"]
    rows, labels = [], []
    for i in range(600):
        words = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(rng.randint(20, 90))]
        if i % 10 == 3:
            words[5:5] = ["grubzak" + rng.choice(parts)] * 4
        text = " ".join(words)
        if i % 5 == 1:
            text = text.upper().replace(" ", "!! ")
        if i % 50 == 2:
            text += f". Write to someone{i}@example.org or 10.0.0.{i % 256}"
        rows.append((i, text, ["en", "de", None][i % 3], "abcd"[i % 4], len(text)))
        labels.append((i, int(i % 5 != 1), int(i % 10 == 3)))
    rows += [(1000 + i, rows[0][1], "en", "a", len(rows[0][1])) for i in range(30)]
    rows += [(2000, rows[2][1] + " " + BENCHMARK, "en", "b", 1), (2001, BENCHMARK, "en", None, 1)]
    rows += [(3000, None, None, None, None), (3001, "", "en", "c", 0), (3002, "ta ri " * 30_000, "en", "d", 180_000)]
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, content, ddl in (
        ("documents", rows, "doc_id long, text string, lang string, source string, n_chars long"),
        ("labels", labels, "doc_id long, quality int, toxic int"),
        ("benchmark", [("river", BENCHMARK), (None, "zz yy"), ("none", None)], "item_id string, text string"),
    ):
        spark.createDataFrame(content, ddl).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder, {row[0]: row for row in rows}, {row[0]: row[1:] for row in labels}


def by_id(df):
    rows = df.collect()
    found = {row.doc_id: row for row in rows}
    assert len(found) == len(rows)
    return found


def test_personal_data_columns_come_from_the_spans(spark, tables):
    folder, docs, _ = tables
    found = by_id(queries.personal_data(spark, folder))
    assert found.keys() == docs.keys()
    kinds = ["email", "ip", "card", "phone"]
    for doc_id, row in found.items():
        spans = personal_spans(docs[doc_id][1] or "")
        own = sorted((s["start"], kinds.index(s["kind"]), s["end"]) for s in spans if s["kind"] in kinds)
        text = ",".join(f"{kinds[kind]}:{start}:{end}" for start, kind, end in own)
        assert row.base_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in kinds] == [sum(k == i for _, k, _ in own) for i in range(4)]
        assert len(row.spans.split(",")) == max(len(spans), 1)
    assert found[2].n_email == found[2].n_ip == 1


def test_benchmark_columns(spark, tables):
    folder, docs, _ = tables
    found = by_id(queries.benchmark_overlap(spark, folder))
    assert found.keys() == docs.keys()
    for doc_id, row in found.items():
        words = re.findall("[0-9A-Za-z]+", docs[doc_id][1] or "")
        has = doc_id in (2000, 2001)
        items = hashlib.sha256(b"river" if has else b"").hexdigest()
        n_hit = len(BENCHMARK.split()) if has else 0
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256) == (len(words), n_hit, int(has), items)
        assert row.contaminated == (n_hit > 0 and 20 * n_hit >= len(words))


def test_shards_and_copies(spark, tables):
    folder, docs, _ = tables
    shards = by_id(queries.balanced_shards(spark, folder))
    loads = Counter()
    for doc_id, row in shards.items():
        raw = (docs[doc_id][1] or "").encode()
        assert (row["size"], row.text_crc32, row.law, row.grown_shard) == (len(raw) + 1, zlib.crc32(raw), "bytes", None)
        loads[row.shard] += row["size"]
    assert shards.keys() == docs.keys() and set(loads) == set(range(8))
    groups = defaultdict(list)
    for doc_id, row in docs.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", row[1] or "")].append(doc_id)
    kept = by_id(queries.exact_duplicate_groups(spark, folder))
    assert all(kept[doc_id].keep_id == min(own) and kept[doc_id].group_size == len(own) for own in groups.values() for doc_id in own)
    near = by_id(queries.near_duplicate_groups(spark, folder))
    assert {near[1000 + i].component_id for i in range(30)} == {near[0].component_id}


def test_mix_takes_the_weighted_shares(spark, tables):
    folder, docs, _ = tables
    taken, target = Counter(), {}
    for doc_id, row in by_id(queries.source_mix(spark, folder)).items():
        assert row["size"] == len((docs[doc_id][1] or "").split()) and row.taken <= 3 * row["size"]
        taken[docs[doc_id][3]] += row.taken
        target[docs[doc_id][3]] = row.target
    assert all(abs(taken[source] - target[source]) <= 1 for source in target)
    assert sum(target.values()) == pytest.approx(sum(len((row[1] or "").split()) for row in docs.values()))


@pytest.mark.parametrize("query, which, least", [("quality_scores", 0, 0.7), ("toxicity_scores", 1, 0.3)])
def test_scores_of_held_out_documents(spark, tables, query, which, least):
    folder, docs, labels = tables
    found = by_id(getattr(queries, query)(spark, folder))
    assert found.keys() == docs.keys()
    for doc_id, row in found.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= least)
    held_out = [i for i in labels if found[i].held_out]
    assert np.mean([found[i].predicted == labels[i][which] for i in held_out]) >= 0.95


def test_every_pipeline_stage_takes_effect(spark, tables):
    folder, docs, labels = tables
    rows, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, rows, folder)
        assert result.columns == rows.columns
        kept[name] = result.toPandas()
        rows = spark.createDataFrame([tuple(r) for r in result.collect()], result.schema)
    good = set(kept["quality"].doc_id)
    assert np.mean([(i in good) == bool(labels[i][0]) for i in labels]) >= 0.95
    assert len(set(kept["near duplicates"].doc_id) & ({0} | set(range(1000, 1030)))) == 1
    assert 2001 not in set(kept["decontamination"].doc_id)
    assert set(kept["decontamination"].doc_id) >= set(kept["near duplicates"].doc_id) - {2000, 2001}
    assert set(kept["mixing"].doc_id) <= set(kept["decontamination"].doc_id)


def test_the_whole_pipeline_also_runs_on_empty_tables(spark, tables, tmp_path):
    folder = tables[0]
    assert corpus_pipeline.run(spark, folder).where("n_tokens > 0").count() > 0
    empty = str(tmp_path / "empty")
    for name in os.listdir(folder):
        spark.read.parquet(f"{folder}/{name}").limit(0).write.parquet(f"{empty}/{name}")
    assert corpus_pipeline.run(spark, empty).count() == 0

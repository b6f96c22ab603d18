"""Conversation tries, phrases and vector search, against brute force."""

import hashlib
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stationwatch.llm.collocations import Summary, collocations, phrase_runs
from stationwatch.llm.prefix_trie import conversation_keys, prefix_trie, radix_tree
from stationwatch.llm.queries import branched_conversations
from stationwatch.llm.toxicity import compared, expression_ratios, word_counts
from stationwatch.llm.vector_search import nearest_vectors
from stationwatch.session import ship_package

TURNS = "conv_id long, turn int, role string, text string"


def with_clashing_names(df):
    """Adds columns whose names also occur inside the operators."""
    return df.withColumns({name: F.lit("own") for name in ("row", "node", "bucket", "phrase", "words", "score", "n", "rank", "turns")})


def expected_trie(turns):
    """turns: conv_id to its list of (role, text)."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, own in sorted(turns.items()):
        for depth in range(len(own) + 1):
            members[tuple(own[:depth])].append(conv_id)
        ends[tuple(own)].append(conv_id)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, own in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(own) - 1) * words
    return Counter(
        (own[0], len(path), members[path[:-1]][0] if path else None, len(own), children[path], leaves[path], saved[path],
         hashlib.sha256(",".join(map(str, ends[path])).encode()).hexdigest())
        for path, own in members.items()
    )


def test_trie_of_conversations_that_share_starts(spark):
    rng = random.Random(1)
    # Invented turns, made up for the test.
    said = [("user", "How are you"), ("assistant", "Fine  thanks"), ("user", ""), ("", "How are you"), ("userH", "ow are you")]
    turns = {i: [said[0]] * (i % 3 > 0) + [rng.choice(said) for _ in range(rng.randrange(4))] for i in range(400)}
    turns = {i: own for i, own in turns.items() if own}
    turns |= {1000 + i: [said[0]] for i in range(300)} | {2000: [said[0]] * 120}
    rows = [(i, None if at == 0 else at, role or None, text or None) for i, own in turns.items() for at, (role, text) in enumerate(own)]
    rng.shuffle(rows)
    df = with_clashing_names(spark.createDataFrame(rows, TURNS)).repartition(6)
    assert Counter(map(tuple, prefix_trie(conversation_keys(df)).collect())) == expected_trie(turns)
    assert prefix_trie(conversation_keys(df.limit(0))).count() == 0


def test_branched_conversations_start_with_another_ones_turns(spark):
    rows = [(i, at, "user", f"{i} {at}") for i in (20, 21, 22, 23, 24, 41) for at in range(5)]
    own = conversation_keys(spark.createDataFrame(rows, TURNS))
    turns = dict(own.select("conv_id", "turns").collect())
    for conv_id, found in branched_conversations(own).collect():
        h = zlib.crc32(str(conv_id).encode()) % 4
        assert found == turns.get(conv_id - conv_id % 20, [])[:h] + turns[conv_id][h:]


def test_radix_tree_nodes_grow_with_their_branches():
    keys = sorted(bytes([a, b]) for a in range(256) for b in range(a % 60))
    root = radix_tree(keys)
    assert [node.key[0] for node in root.branches()] == sorted({key[0] for key in keys})
    assert [(node.ids, keys[node.ids[0]]) for node in root.get(59).branches()] == [([keys.index(bytes([59, b]))], bytes([59, b])) for b in range(59)]


def test_summaries_keep_every_frequent_code():
    rng = np.random.default_rng(2)
    codes = rng.zipf(1.2, 60_000) % 50_000
    summary = Summary(2 * len(codes) // 30 + 1)
    for part in np.array_split(codes, 40):
        summary.add(*(x.astype("<u4") for x in np.unique(part, return_counts=True)))
    found, counts = np.unique(codes, return_counts=True)
    kept = set(summary.frequent(30).tolist())
    assert set(found[counts >= 30].tolist()) <= kept and summary.error <= 15 and len(kept) < len(found) / 10


def test_phrases_match_a_plain_count(spark):
    rng = random.Random(3)
    # Invented texts of few words, so that phrases repeat and contain one another.
    rows = [(rng.choice(["en", "fr", None]), rng.choice([" ", "\t ", ", ", "\n"]).join(rng.choices(["New", "York", "é", "city", "of"], [5, 5, 2, 1, 1], k=40))) for _ in range(300)]
    rows += [("en", None), ("en", ""), ("xx", "..."), ("en", "new york city hall " * 3000)] + 40 * [("fr", "a b c d e")]
    count, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", (text or "").lower()):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            count.update((lang, tuple(words[i : i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))
    found = {key: a for key, a in count.items() if len(key[1]) > 1 and a >= 30}
    inside = {
        (lang, words[i : i + n]) for (lang, words), a in found.items() for n in range(2, len(words)) for i in range(len(words) - n + 1)
        if 100 * a >= 80 * count[lang, words[i : i + n]]
    }
    best = defaultdict(list)
    for (lang, words), a in found.items():
        if (lang, words) not in inside:
            score, k = min((2_000_000 * a // (count[lang, words[:k]] + count[lang, words[k:]]), k) for k in range(1, len(words)))
            best[lang].append((-score, -a, " ".join(words).encode(), count[lang, words[:k]], count[lang, words[k:]]))
    expected = [
        (lang, rank, phrase.decode(), -a, l, r, total[lang], -score)
        for lang, own in best.items() for rank, (score, a, phrase, l, r) in enumerate(sorted(own)[:25], 1)
    ]
    df = with_clashing_names(spark.createDataFrame(rows, "lang string, text string")).repartition(5)
    assert sorted(map(tuple, collocations(df, top=25).collect())) == sorted(expected)
    assert collocations(df.limit(0)).count() == 0


@pytest.mark.parametrize("spread", [1.0, 1e17])
def test_nearest_vectors_match_all_products(spark, spread):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(600, 10)) * spread).tolist()
    vectors[50:90] = [vectors[50]] * 40
    vectors[100:110] = [[1.0]] * 5 + [[]] * 5
    rows = list(enumerate(vectors)) + [(600, None), (650, [None] * 10), (700, [float("nan")] * 10), (750, [float("inf")] + [0.0] * 9), (None, vectors[0]), (0, vectors[0])]
    whole = [(i, [int(np.floor(256 * x)) for x in own]) for i, own in rows if i is not None and own is not None and all(x is not None and np.isfinite(x) for x in own)]
    expected = []
    for at, (i, a) in enumerate(whole):
        if i % 50 == 0:
            scores = [(-max(min(sum(x * y for x, y in zip(a, b)), 2**63 - 1), -(2**63)), j) for other, (j, b) in enumerate(whole) if other != at]
            expected += [(i, rank, j, -score) for rank, (score, j) in enumerate(sorted(scores)[:5], 1)]
    df = with_clashing_names(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).repartition(4)
    assert sorted(map(tuple, nearest_vectors(df, F.col("vec_id") % 50 == 0).collect())) == sorted(expected)


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0, 4.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest_vectors(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 11 * 256 * 256)]
    assert nearest_vectors(df.where("vec_id = 0"), F.lit(True)).count() == 0
    assert nearest_vectors(df.limit(0), F.lit(True)).count() == 0


def test_workers_get_long_texts_in_small_batches(spark):
    ship_package(spark)
    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))
    sizes = texts.mapInArrow(lambda batches: (pa.RecordBatch.from_arrays([pa.array([b.nbytes])], ["n"]) for b in batches), "n long").collect()
    assert sum(r.n for r in sizes) > 30_000_000 and max(r.n for r in sizes) < 10_000_000


def test_the_step_that_lists_words_and_pairs_is_compiled(spark, capsys):
    docs = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string")
    telling = spark.createDataFrame([("two", 5.0)], "word string, ratio double")
    expressions = spark.createDataFrame([(1, 1.0)], "key long, ratio double")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = compared(docs, telling, expressions)
        found.explain()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    steps = [line for line in capsys.readouterr().out.splitlines() if "Generate explode(concat" in line]
    assert steps and all("*(" in step for step in steps)
    assert {(r.doc_id, r.low > 0) for r in found.collect()} == {(1, True), (2, False)}


def test_counting_phrases_takes_little_memory():
    random.seed(3)
    texts = [" ".join(f"w{random.randrange(10**5)}" for _ in range(20_000)) for _ in range(100)]
    batches = [pa.RecordBatch.from_arrays([pa.array(["en"]), pa.array([text.encode()])], ["lang", "text"]) for text in texts]
    count = phrase_runs(SimpleNamespace(mapInArrow=lambda run, schema: run), 64)
    tracemalloc.start()
    mass = sum(sum(b["mass"].to_pylist()) for b in count(iter(batches)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # Texts that are counted together are parted by a full stop.
    assert mass == 100 * sum(20_000 - k for k in range(4))
    assert peak < 130_000_000


def test_expressions_of_a_very_long_text_are_found_in_time(spark):
    # Made-up texts: only toxic ones say "take that".
    rows = [(1, [f"w{i}" for i in range(80_000)]), *[(1, ["take", "that"])] * 40, *[(0, ["take", "it", "is", "that"])] * 400]
    texts = spark.createDataFrame(rows, "label int, words array<string>")
    began = time.monotonic()
    found = expression_ratios(texts, word_counts(texts)).select("key").collect()
    assert time.monotonic() - began < 30
    assert found == spark.range(1).select(F.xxhash64(F.lit("take"), F.lit("that")).alias("key")).collect()

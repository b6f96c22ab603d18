"""Exact and near duplicates and repeated passages, against brute force."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from stationwatch.llm.components import component_roots
from stationwatch.llm.exact_dedup import exact_duplicates, merge_runs
from stationwatch.llm.line_dedup import remove_repeated_lines
from stationwatch.llm.simhash import fingerprint, near_duplicates, near_links, without_near_duplicates

# Invented texts: nulls, blanks, copies, repeated rows and a long one.
ODD = [
    (1, "The cat sat on the mat"), (2, "The  cat sat\non the mat "), (3, None), (4, ""), (5, " \t\n"),
    (6, "one"), (7, "ONE"), (8, "two words"), (None, "The cat sat on the mat"), (9, "x"), (9, "x"),
    (10, "word " * 30_000), (11, "naïve café – “quotes” 😀 text"),
]
SCHEMA = "doc_id long, text string"


@pytest.fixture
def odd(spark):
    # Columns whose names also occur inside the operators.
    return spark.createDataFrame(ODD, SCHEMA).withColumns({n: F.lit("own") for n in ("digest", "fingerprint", "row_id", "a", "text_hash")})


def test_exact_duplicates_match_a_plain_grouping(odd):
    groups = defaultdict(list)
    for doc_id, text in ODD:
        bare = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups[hashlib.sha256(bare.encode()).hexdigest()].append((-len(text or ""), doc_id is None, doc_id or 0))
    expected = Counter()
    for digest, rows in groups.items():
        for _, no_id, doc_id in rows:
            expected[None if no_id else doc_id, min(rows)[2], len(rows), digest] += 1
    rows = exact_duplicates(odd.repartition(5)).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == expected
    assert sum(r.kept for r in rows) == len(groups)


def test_runs_of_many_partitions_merge_into_one(spark):
    rows = spark.range(1000).select(
        (F.col("id") % 7).cast("string").alias("digest"), F.lit(1).alias("n_bytes"), F.lit(0).alias("check"),
        F.lit(3).alias("n_chars"), F.col("id").alias("doc_id"), (F.col("id") % 100 * 2**33).alias("row_id"),
    )
    merged = {r.digest: (r.group_size, r.best.doc_id) for r in merge_runs(rows).collect()}
    assert merged == {str(k): (len(range(k, 1000, 7)), k) for k in range(7)}


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [text for _, text in ODD if len(text or "") < 1000])
def test_fingerprint_bits_are_majorities(text):
    assert fingerprint(text) == plain_fingerprint(text)


def linked_groups(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_trie_join_finds_all_pairs_within_two_bits(spark):
    rng = np.random.default_rng(1)
    prints = {int(x) for x in rng.integers(-(2**63), 2**63, 60)} | {0, -1, -(2**63)}
    for base in list(prints)[:20]:
        for _ in range(12):
            near = base
            for bit in rng.integers(0, 64, rng.integers(1, 5)):
                near ^= 1 << int(bit)
            near &= 2**64 - 1
            prints.add(near - 2**64 if near >> 63 else near)
    close = [(a, b) for a, b in combinations(prints, 2) if ((a ^ b) & 2**64 - 1).bit_count() <= 2]
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    found = [tuple(r) for r in near_links(table).collect()]
    assert all(((a ^ b) & 2**64 - 1).bit_count() for a, b in found)
    assert linked_groups(prints, found) == linked_groups(prints, close)
    roots = dict(tuple(r) for r in component_roots(table.sparkSession.createDataFrame(found, "a long, b long")).collect())
    assert {n: roots.get(n, n) for n in prints} == linked_groups(prints, close)


def test_near_duplicates_of_odd_texts(odd, spark):
    found = {(r.doc_id, r.component_id) for r in near_duplicates(odd).collect()}
    assert {(1, 1), (2, 1), (None, 1), (3, 3), (4, 3), (5, 3), (6, 6), (7, 6), (9, 9)} <= found
    kept = without_near_duplicates(odd)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 6, 8, 9, 10, 11]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {tuple(r) for r in component_roots(chain).collect()} == {(n, 0) for n in range(1, 300)}


def test_repeated_passages_go_and_the_rest_stays(spark):
    # An invented passage of sixty words, and one of many short lines.
    passage = " ".join(f"word{i}" for i in range(60))
    lines = "\n".join(f"short line {i}" for i in range(40))
    texts = [
        (1, f"first\n{passage}\nend"), (2, f"{passage}\n\n> second\n"), (3, f"other\nstart\n{passage}"),
        (4, f"top\n{lines}\nbottom"), (5, f"else\nmore\n{lines}\nlast"), (6, "first"), (7, "first"), (8, None), (9, ""), (10, "\n\n"),
    ]
    found = {r.doc_id: r for r in remove_repeated_lines(spark.createDataFrame(texts, SCHEMA)).collect()}
    assert found[1].text == texts[0][1]
    assert found[2].text == "\n> second\n"
    assert found[3].text == "other\nstart"
    assert found[4].text == texts[3][1]
    assert found[5].text == "else\nmore\nlast"
    assert [found[i].text for i in (6, 7, 8, 9, 10)] == ["first", "first", None, "", "\n\n"]
    assert remove_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_repeated_passage_goes_from_its_first_line_to_its_last(spark):
    passage = "\n".join(f"line {i} of the passage" for i in range(12))
    texts = [(1, f"own start\n{passage}\nown end")] + [(i, f"start {i}\nmore {i}\n{passage}\nend {i}") for i in range(2, 40)]
    found = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(texts, SCHEMA)).collect()}
    assert found.pop(1) == texts[0][1]
    assert found == {i: f"start {i}\nmore {i}\nend {i}" for i in range(2, 40)}


@pytest.mark.parametrize("n_lines", [2, 4, 8, 60])
def test_passages_of_few_or_short_lines_go_whole(spark, n_lines):
    texts, expected = [], {}
    for k in range(20):
        words = [f"w{k}x{i}" if n_lines < 60 else f"{chr(97 + k)}{i % 9}" for i in range(60)]
        passage = "\n".join(" ".join(words[i :: n_lines]) for i in range(n_lines))
        texts += [(2 * k, f"own {k}\n{passage}\nend {k}"), (2 * k + 1, f"more\nother {k}\n{passage}\n\nlast {k}")]
        expected |= {2 * k: (texts[-2][1], 0), 2 * k + 1: (f"more\nother {k}\n\nlast {k}", 1)}
    found = remove_repeated_lines(spark.createDataFrame(texts, SCHEMA)).collect()
    assert {r.doc_id: (r.text, r.removed_chunks) for r in found} == expected


def test_long_lines_after_many_short_ones(spark):
    long = "word " * 1_600_000
    texts = [(1, "\n" * 199 + long), (2, "own\n" + long + "\nend"), (3, long[:-2] + "\nend")]
    df = spark.createDataFrame([(i, "", "") for i, _ in texts], "doc_id long, before string, after string")
    # Built by Spark, as rows of this size don't fit into a task's description.
    word = F.repeat(F.lit("word "), 1_600_000)
    text = F.when(F.col("doc_id") == 1, F.concat(F.repeat(F.lit("\n"), 199), word)).when(F.col("doc_id") == 2, F.concat(F.lit("own\n"), word, F.lit("\nend")))
    text = text.otherwise(F.concat(F.expr("left(repeat('word ', 1600000), 7999998)"), F.lit("\nend")))
    found = {r.doc_id: r.text for r in remove_repeated_lines(df.select("doc_id", text.alias("text"))).collect()}
    assert found == {1: texts[0][1], 2: "own\nend", 3: texts[2][1]}


def test_every_line_stays_somewhere(spark):
    # Few different lines, so that repeats overlap and follow each other in one text.
    rng = random.Random(3)
    texts = [(i, "\n".join(rng.choice("abcde") for _ in range(rng.randrange(1, 60)))) for i in range(60)]
    texts += [(100, "a\n" * 50), (101, "a\nb\n" * 50), (102, "a\nb\n" * 50 + "z")]
    kept = {r.doc_id: r.text.split("\n") for r in remove_repeated_lines(spark.createDataFrame(texts, SCHEMA)).collect()}
    assert {line for own in kept.values() for line in own} == {line for _, text in texts for line in text.split("\n")}
    for i, text in texts:
        lines = iter(text.split("\n"))
        assert all(line in lines for line in kept[i] if line)  # the order stays

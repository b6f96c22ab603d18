"""Personal data, benchmark passages and the two classifiers."""

import random
import re

import pytest
from pyspark.sql import functions as F

from stationwatch.llm.decontamination import find_benchmark, without_contaminated
from stationwatch.llm.pii import find_personal_data, luhn, mod97, personal_spans
from stationwatch.llm.quality import WordCodes, features, ngrams, score_quality, vocabulary
from stationwatch.llm.toxicity import EDGE, score_toxicity, telling_words

SCHEMA = "doc_id long, text string"


def spans(text):
    return [(s["kind"], text[s["start"] : s["end"]]) for s in personal_spans(text)]


def test_checksums():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod97("GB82WEST12345698765432") and not mod97("GB82WEST12345698765433")


# Made-up addresses and well-known test numbers.
@pytest.mark.parametrize("text, expected", [
    ("write a.b+c@ex-ample.co.uk.", [("email", "a.b+c@ex-ample.co.uk")]),
    ("a@b@c.de a@b.c_d@e.fg", [("email", "b@c.de"), ("email", "a@b.c"), ("email", "_d@e.fg")]),
    ("from 10.0.255.1.7 not 10.0.256.1", [("ip", "10.0.255.1")]),
    ("card 4111-1111 1111-1111 x", [("card", "4111-1111 1111-1111")]),
    ("4111 1111 1111 1112", []),
    ("call +49 (30) 123-456-78.", [("phone", "+49 (30) 123-456-78")]),
    ("IBAN GB82 WEST 1234 5698 7654 32", [("iban", "GB82 WEST 1234 5698 7654 32")]),
    ("IBAN DE89 3704 0044 0532 0130 00 BIC COBADEFF", [("iban", "DE89 3704 0044 0532 0130 00")]),
    ("pay DE89 3704 0044 0532 0130 00 I think", [("iban", "DE89 3704 0044 0532 0130 00")]),
    ("REF AB12 DE89370400440532013000 GB82 WEST 1234 5698 7654 32 OK", [("iban", "DE89370400440532013000"), ("iban", "GB82 WEST 1234 5698 7654 32")]),
    ("SSN 123-45-6789", [("ssn", "123-45-6789")]),
    ("part 123-45-6789", []),
])
def test_spans(text, expected):
    assert spans(text) == expected


def test_base_patterns_agree_with_plain_searches():
    rng, pieces = random.Random(2), ["a", "@", ".", "b-c", "1", "23", "256", " ", "-", "+", "(", "_", "é", "4111111111111111"]
    digits = lambda s: re.sub("[^0-9]", "", s)
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) < 256 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 25)))
        found = personal_spans(text)
        for kind, (pattern, valid) in checks.items():
            expected = [m.span() for m in re.finditer(pattern, text) if valid(m[0])]
            assert [(s["start"], s["end"]) for s in found if s["kind"] == kind] == expected, text


def test_personal_data_of_odd_rows(spark):
    # A run of letters without an @ must not take quadratic time.
    rows = [(1, None), (2, ""), (None, "a@b.cd"), (3, "a" * 300_000), (3, "1" * 300_000), (4, "x a@b.cd")]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("spans", F.lit(1))
    assert sorted(len(r.spans) for r in find_personal_data(table).collect()) == [0, 0, 0, 0, 1, 1]


def test_benchmark_windows(spark):
    # Invented items: one long, one short, one without words.
    long, short = " ".join(f"Q{i}" for i in range(20)), "only four words here"
    bench = spark.createDataFrame([("a", long), ("b", short), ("c", "..."), ("d", None), ("e", short)], "item_id string, text string")
    rows = [
        (1, f"é, {long[:-4]}! tail"), (2, " ".join(f"q{i}" for i in range(12))), (3, "Well: ONLY  four, words-here."),
        (4, None), (5, ""), (6, "word " * 500 + short), (6, "word " * 500 + short), (None, short),
    ]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("items", F.lit("own"))
    found = {r.doc_id: r for r in find_benchmark(docs, bench).collect()}
    assert (found[1].n_words, found[1].n_hit, found[1]["items"], found[1].contaminated) == (21, 19, ["a"], True)
    assert rows[0][1][slice(*found[1].spans[0])] == long[:-4]
    assert (found[2].n_hit, found[4].n_words, found[5].contaminated) == (0, 0, False)
    assert (found[3].n_hit, found[3]["items"]) == (4, ["b", "e"])
    assert (found[6].n_hit, found[6].contaminated) == (4, False)
    kept = without_contaminated(docs, bench)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 4, 5, 6, 6]
    assert find_benchmark(docs, bench.limit(0)).where("n_hit > 0").count() == 0


def test_a_benchmark_in_parts_hits_the_same_words(spark):
    rng = random.Random(5)
    word = lambda: rng.choice("abc")
    # Invented items and texts of so few words that windows of several items overlap.
    bench = [(str(i), " ".join(word() for _ in range(rng.randrange(1, 16)))) for i in range(25)] + [(None, "z z"), ("9", None), ("8", "!")]
    rows = [(i, " ".join(word() for _ in range(rng.randrange(40)))) for i in range(60)] + [(1, "Z, z b"), (1, "Z, z b"), (None, "z z"), (70, None)]
    docs, items = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(bench, "item_id string, text string")
    whole, parts = (find_benchmark(docs, items, part_bytes=n).collect() for n in (1 << 20, 60))
    assert sorted(map(str, whole)) == sorted(map(str, parts))

    expected = []
    for doc_id, text in rows:
        words, hit, names = re.findall("[a-z]+", (text or "").lower()), set(), set()
        for item, own in bench:
            own = re.findall("[a-z]+", own or "")
            for window in {tuple(own[i : i + 13]) for i in range(max(len(own) - 12, 1))} - {()}:
                for at in range(len(words) - len(window) + 1):
                    if tuple(words[at : at + len(window)]) == window:
                        hit.update(range(at, at + len(window)))
                        names.add(item)
        expected.append((doc_id, len(words), len(hit), sorted(names - {None}) + [None] * (None in names), len(hit) > 0 and 20 * len(hit) >= len(words)))
    assert sorted(map(str, expected)) == sorted(str((r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated)) for r in whole)


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented texts. Every other tenth is "toxic" by made-up insults with
    changing ends, and every fifth is poor: shouted or full of signs."""
    rng = random.Random(4)
    parts = ["ta", "ri", "mo", "len", "sku", "ver", "pon", "di"]
    docs, toxic, good = [], [], []
    for i in range(1500):
        words = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(rng.randint(20, 200))]
        if i % 10 == 0:
            for _ in range(len(words) // 15 + 1):
                words[rng.randrange(len(words))] = "grubzak" + rng.choice(parts)
        text = " ".join(words)
        if i % 5 == 1:
            text = text.upper().replace(" ", "!! ") if i % 2 else text.replace(" ", "### ")
        docs.append((i, text))
        toxic.append((i, int(i % 10 == 0)))
        good.append((i, int(i % 5 != 1)))
    docs += [(5000, None), (5001, ""), (5001, ""), (None, "ta ri"), (5002, "ta " * 50_000)]
    frame = spark.createDataFrame(docs, SCHEMA).withColumn("label", F.lit("own")).repartition(4)
    return frame, toxic, good


@pytest.mark.parametrize("score, which, least", [(score_toxicity, 1, 0.3), (score_quality, 2, 0.7)])
def test_held_out_accuracy(spark, labelled, score, which, least):
    docs, truth = labelled[0], dict(labelled[which])
    known = [(i, y) for i, y in truth.items() if i % 4] + [(None, 1), (7, None), (3, truth[3])]
    rows = score(docs, spark.createDataFrame(known, "doc_id long, label int")).collect()
    assert len(rows) == 1505 and all(0 <= r.score <= 1 for r in rows)
    held_out = [r for r in rows if r.doc_id in truth and r.doc_id % 4 == 0]
    right = sum((r.score >= least) == truth[r.doc_id] for r in held_out)
    assert right >= 0.97 * len(held_out)


def test_ordinary_words_that_only_toxic_texts_put_together(spark):
    # Invented texts: all use both words, but only "toxic" ones side by side.
    rng, rows = random.Random(1), []
    for i in range(1600):
        words = [f"word{rng.randrange(300)}" for _ in range(rng.randint(30, 100))]
        words[5:5], words[20:20] = (["word7", "word9"], ["word7", "word9"]) if i % 8 == 0 else (["word9", "word7"], ["word7"])
        rows.append((i, " ".join(words)))
    known = [(i, int(i % 8 == 0)) for i in range(1600) if i % 5]
    found = score_toxicity(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(known, "doc_id long, label int")).where("doc_id % 5 = 0").collect()
    caught = [r.score >= 0.3 for r in found if r.doc_id % 8 == 0]
    alarms = [r.score >= 0.3 for r in found if r.doc_id % 8]
    assert sum(caught) >= 0.9 * len(caught) and sum(alarms) <= 0.03 * len(alarms)


def test_each_letter_sequence_keeps_its_own_ratio(spark):
    # So many made-up sequences that a table of a few million slots would mix them.
    others = spark.range(3_000_000).select(F.concat(F.lit("#"), "id").alias("seen"), F.lit(-9.0).alias("ratio"))
    own = [(f"{EDGE}{chr(0x4E00 + i)}", 3.0 + i) for i in range(200)]
    # What a first letter and a second one after it fall back on.
    starts = [(3 * EDGE, 0.0), *((seen + 2 * EDGE, 0.0) for seen, _ in own), (f"{EDGE}q{2 * EDGE}", 5.0)]
    docs = spark.createDataFrame([(1, " ".join(seen[1] for seen, _ in own)), (2, "x q")], SCHEMA)
    found = telling_words(docs, others.union(spark.createDataFrame(own + starts, "seen string, ratio double"))).collect()
    assert {r.word: r.ratio for r in found} == {seen[1]: ratio for seen, ratio in own} | {"q": 5.0}


@pytest.mark.parametrize("score", [score_toxicity, score_quality])
def test_without_labels_or_documents(spark, labelled, score):
    none = spark.createDataFrame([], "doc_id long, label int")
    assert {r.score for r in score(labelled[0].limit(20), none).collect()} == {0.5}
    assert score(spark.createDataFrame([], SCHEMA), none).count() == 0


def test_every_known_ngram_has_a_place_of_its_own(spark):
    texts = [f"word{i} word{i + 1}" for i in range(30_000)] + ["once", None, ""]
    known, codes = vocabulary(spark.createDataFrame([(t,) for t in texts], "text string")), WordCodes()
    assert (known[:-1] < known[1:]).all()
    # A single word has its own n-gram and that of its shape, which all these words share.
    shape = set(ngrams("word5", codes)) & set(ngrams("word6", codes))
    own = {g for i in range(1, 30_000) for g in ngrams(f"word{i}", codes)} - shape
    assert len(shape) == 1 and len(own) == 29_999 and own <= set(known)
    assert not set(ngrams("once", codes)) <= set(known)  # only one text has it
    assert features(None, codes, known).size == features("word5", codes, known[:0]).size == 0

"""Text quality by support vectors on naive Bayes features.

A text is the set of its n-grams: its words, and runs of up to three word
shapes (case, digits, punctuation, "same as the word before"). Each n-gram
weighs as much as the log ratio of its counts in good and poor texts, and a
linear model with hinge loss is fitted on top by dual coordinate descent.

The model knows the n-grams that several of its training texts have. Each has a
ratio of its own, from all labelled texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwatch.llm.labelled import bounded_sample, fit_logistic, known_labels, to_join
from stationwatch.llm.tables import schema_of, stored
from stationwatch.session import ship_package

TRAINING_ROWS = 10_000
MOST_NGRAMS = 8_000_000  # the most frequent ones; some 100 MB with their weights
PASSES = 10
COST = 1.0
KEPT_WORDS = 500_000
RUNS = (("[a-z]+", "a"), ("[A-Z]+", "A"), ("[0-9]+", "0"), (r"[^\W\d_A-Za-z]+", "a"), (r"([^\w\s])\1+", r"\1"))
RUNS = tuple((re.compile(pattern), to) for pattern, to in RUNS)
REPEATED = np.uint64(0x5EED)
MIX = np.uint64(0x9E3779B97F4A7C15)


def shape(word: str) -> str:
    """A word's form: letters and digits by class, runs shortened to one sign."""
    if word.islower() and word.isalpha():
        return "a"
    for pattern, to in RUNS:
        word = pattern.sub(to, word)
    return word[:8]


class WordCodes(dict):
    """A word's hash in the upper half of a code, its shape's in the lower."""

    def __missing__(self, word: str) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = code = (
            xxhash.xxh32_intdigest(word.lower().encode("utf-8", "surrogatepass")) << 32
            | xxhash.xxh32_intdigest(shape(word).encode("utf-8", "surrogatepass"))
        )
        return code


def ngrams(text: str | None, codes: WordCodes) -> np.ndarray:
    """The hashes of a text's distinct n-grams, in order."""
    words = (text or "").split()
    if not words:
        return np.zeros(0, np.int64)
    code = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    word, form = code >> np.uint64(32), code & np.uint64(0xFFFFFFFF)
    form[1:][word[1:] == word[:-1]] = REPEATED
    two = form[:-1] * MIX + form[1:]
    three = two[:-1] * MIX + form[2:]
    grams = np.concatenate([word * MIX + np.uint64(1), form * MIX + np.uint64(2), two * MIX + np.uint64(3), three * MIX + np.uint64(4)])
    return np.unique(((grams ^ grams >> np.uint64(29)) * MIX).view(np.int64))


def vocabulary(rows: DataFrame) -> np.ndarray:
    """The n-grams that at least two of `rows` (text) have, in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for b in batches:
            found = [ngrams(text.as_py(), codes) for text in b["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([*found, np.zeros(0, np.int64)]))], ["ngram"])

    texts = rows.mapInArrow(run, "ngram long").groupBy("ngram").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return np.sort(texts.orderBy(F.desc("n"), "ngram").limit(MOST_NGRAMS).select("ngram").toArrow()["ngram"].to_numpy())


def features(text: str | None, codes: WordCodes, known: np.ndarray) -> np.ndarray:
    """The places in `known` of the n-grams that a text has, in order."""
    found = ngrams(text, codes)
    if not len(known):
        return np.zeros(0, np.int32)
    at = np.minimum(np.searchsorted(known, found), len(known) - 1)
    return at[known[at] == found].astype(np.int32)


def count_features(docs: DataFrame, known: Broadcast) -> DataFrame:
    """How many good and poor texts have each feature; docs has text and label."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts = WordCodes(), np.zeros((2, len(known.value)), np.int64)
        for b in batches:
            for text, label in zip(b["text"], b["label"], strict=True):
                counts[label.as_py(), features(text.as_py(), codes, known.value)] += 1
        slots = np.flatnonzero(counts.any(axis=0))
        for i in range(0, len(slots), 50_000):
            part = slots[i : i + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(counts[0, part]), pa.array(counts[1, part])], ["slot", "poor", "good"])

    counted = docs.mapInArrow(run, "slot long, poor long, good long")
    return counted.groupBy("slot").agg(F.sum("poor").alias("poor"), F.sum("good").alias("good"))


def log_ratios(docs: DataFrame, known: Broadcast) -> np.ndarray:
    counts = count_features(docs, known).toArrow()
    both = np.ones((2, len(known.value)))
    for row, name in enumerate(("poor", "good")):
        both[row, counts["slot"].to_numpy()] += counts[name].to_numpy()
    return (np.log(both[1] / both[1].sum()) - np.log(both[0] / both[0].sum())).astype(np.float32)


def dual_descent(rows: list[np.ndarray], ratios: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights, a constant last, of the squared hinge loss. Each step solves for
    one text's dual variable; rare classes count as much as common ones."""
    weights = np.zeros(len(ratios) + 1)
    rows = [np.r_[r, len(ratios)] for r in rows]
    values = [np.r_[v / max(np.linalg.norm(v), 1e-9), 1.0] for v in (ratios[r[:-1]] for r in rows)]
    cost = np.where(y > 0, len(y) / max((y > 0).sum(), 1), len(y) / max((y < 0).sum(), 1)) * COST / 2
    dual, rng = np.zeros(len(y)), np.random.default_rng(3)
    for _ in range(PASSES):
        for i in rng.permutation(len(y)):
            r, v = rows[i], values[i]
            slope = y[i] * (weights[r] @ v) - 1 + dual[i] / (2 * cost[i])
            new = max(dual[i] - slope / (v @ v + 1 / (2 * cost[i])), 0.0)
            weights[r] += (new - dual[i]) * y[i] * v
            dual[i] = new
    return weights


def margin(slots: np.ndarray, ratios: np.ndarray, weights: np.ndarray) -> float:
    v = ratios[slots]
    return float(weights[slots] @ v / max(np.linalg.norm(v), 1e-9) + weights[-1])


def score_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS, keep: str = "doc_id") -> DataFrame:
    """`keep` (a column of `docs`) and `score`, the probability that a text is good, for every row of
    `docs` (doc_id, text), learnt from `labels` (doc_id, label).

    The linear model is fitted on at most `training_rows` labelled documents, in one
    task, a fifth of which turn margins into probabilities. The counts of their
    n-grams cover all labelled documents. Null and empty texts get the score of a
    text that says nothing; repeated rows get equal scores. Without labels all
    scores are 0.5.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select("doc_id", "text")
    known = known_labels(labels)
    sample = stored(texts.join(F.broadcast(bounded_sample(known, training_rows)), "doc_id").select("text", "label"), "training-texts")
    words = spark.sparkContext.broadcast(vocabulary(sample))
    ratios = spark.sparkContext.broadcast(log_ratios(texts.join(to_join(known), "doc_id").select("text", "label"), words))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for b in batches:
            slots = pa.array([features(t.as_py(), codes, words.value) for t in b["text"]], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([b["label"], slots], ["label", "slots"])

    def fitted(group: pd.DataFrame) -> pd.DataFrame:
        y, rows = group["label"].to_numpy() * 2.0 - 1, group["slots"].tolist()
        aside = np.arange(len(y)) % 5 == 0
        weights = dual_descent([r for r, out in zip(rows, aside, strict=True) if not out], ratios.value, y[~aside])
        margins = np.array([margin(r, ratios.value, weights) for r, out in zip(rows, aside, strict=True) if out])
        slope, constant = fit_logistic(margins[:, None], (y[aside] > 0).astype(float))
        used = np.flatnonzero(weights)
        return pd.DataFrame({"slot": np.r_[used, -1, -2], "weight": np.r_[weights[used], slope, constant]})

    rows = sample.mapInArrow(listed, "label int, slots array<int>")
    model = rows.groupBy().applyInPandas(fitted, "slot long, weight double").toArrow()
    slots, values = model["slot"].to_numpy(), model["weight"].to_numpy()
    weights = np.zeros(len(words.value) + 1)
    weights[slots[slots >= 0]] = values[slots >= 0]
    slope, constant = (float(values[slots == s].sum()) for s in (-1, -2))
    sent = spark.sparkContext.broadcast(weights.astype(np.float32))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for b in batches:
            margins = [margin(features(t.as_py(), codes, words.value), ratios.value, sent.value) for t in b["text"]]
            yield pa.RecordBatch.from_arrays([b[keep], pa.array(margins, pa.float64())], [keep, "margin"])

    rows = docs.select(keep, "text")
    found = rows.mapInArrow(scored, schema_of(rows, [keep], "margin double"))
    z = F.greatest(F.lit(-30.0), F.least(F.lit(30.0), slope * F.col("margin") + constant))
    return found.select(keep, (1 / (1 + F.exp(-z))).alias("score"))

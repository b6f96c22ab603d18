"""Toxicity by two Kneser-Ney models, one of toxic and one of ordinary text.

The models spell words: each letter depends on up to six before it. A class has
its own counts; where they are few, both classes fall back on one model with the
counts of all text, and that one on shorter sequences, by how many letters they
follow. A rare but harmless word is therefore equally likely under both, while a
rare form of a known insult is not.

The counts say how many different labelled texts use a word. A document's score
compares its log-likelihoods per word. A difference in spelling counts only beyond
a margin, as the small ones of many ordinary words would drown the few that matter.

A second pair of models sees sequences of words: each word depends on the one
before it. An expression that too few toxic texts use falls back on its last word,
which the letter models judge. So harmless words that only toxic texts put together
count as well, and expressions typical of ordinary text count against it.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationwatch.llm.labelled import bounded_sample, fit_logistic, known_labels, to_join
from stationwatch.llm.tables import stored, text_or_empty

ORDER = 7
DISCOUNT = 0.75
CLASS_DISCOUNT = 5.0  # texts: so many may share a word by chance
CALIBRATION_ROWS = 20_000
MARGINS = (2.0, 4.0)
FEATURES = ("low", "high", "pairs")
STEADY = 8  # words added to each length, so that one word can't decide
EDGE = "\n"  # no word holds one
# A log ratio counts if it is so many standard errors from zero.
STANDARD_ERRORS = 3.0
# Telling words are sent to the texts in parts of at most so many bytes.
SENT_BYTES = 32 << 20
ROW_BYTES = 48


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), "")


def labelled_words(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Label and words of each different labelled text: label, words."""
    text_hash = F.xxhash64("text").alias("text_hash")
    labels = docs.select("doc_id", text_hash).join(to_join(labels), "doc_id").groupBy("text_hash", "label").agg(F.min("doc_id").alias("doc_id"))
    texts = docs.select("doc_id", "text").join(to_join(stored(labels, "labelled-texts")), "doc_id")
    return texts.select("label", words_of(F.col("text")).alias("words"))


def word_counts(texts: DataFrame) -> DataFrame:
    """How many toxic and ordinary texts use each word."""
    return texts.select("label", F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(
        F.sum("label").alias("toxic"), F.sum(F.lit(1) - F.col("label")).alias("ordinary")
    )


def pair_keys() -> Column:
    """A hash for each two neighbours in `words`."""
    return F.transform(F.slice("words", 2, F.size("words")), lambda word, i: F.xxhash64(F.get("words", i), word))


def expression_ratios(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """For pairs of neighbouring words, by `key`, the log of the last one's probability
    after the first in toxic text over that in ordinary text, less the same for the
    last word by itself. Pairs that at most CLASS_DISCOUNT toxic texts use, and
    differences that may be chance, have no evidence."""
    n = texts.agg(F.sum("label").alias("toxic"), F.sum(F.lit(1) - F.col("label")).alias("ordinary")).first()
    n_toxic, n_ordinary = (float(max(n[name] or 0, 1)) for name in ("toxic", "ordinary"))

    def log_ratio(toxic_of: Column, ordinary_of: Column) -> Column:
        """Shares of the texts that have what comes before; both fall back on the shared share."""
        shared = (F.col("toxic") + F.col("ordinary")) / (toxic_of + ordinary_of)
        share = lambda count, of: (F.greatest(F.lit(0.0), count - CLASS_DISCOUNT) + CLASS_DISCOUNT * shared) / F.greatest(of, F.lit(CLASS_DISCOUNT))
        return F.log(share(F.col("toxic"), toxic_of) / share(F.col("ordinary"), ordinary_of))

    error = F.sqrt(1 / F.col("toxic") + 1 / (F.col("ordinary") + 1))
    beyond_chance = lambda ratio: F.when(F.abs(ratio) > STANDARD_ERRORS * error, ratio).otherwise(0.0).alias("ratio")
    words = stored(counts.where(F.col("toxic") > CLASS_DISCOUNT).select(
        F.xxhash64("word").alias("key"), "toxic", "ordinary", beyond_chance(log_ratio(F.lit(n_toxic), F.lit(n_ordinary)))
    ), "word-ratios")

    # Pairs as strings: finding the different ones among structs takes time by the square of a text's length.
    pairs = F.transform(F.slice("words", 2, F.size("words")), lambda word, i: F.concat(F.get("words", i), F.lit(" "), word))
    toxic = texts.where("label = 1").select(F.explode(F.array_distinct(pairs)).alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("toxic"))
    before, last = (F.substring_index("pair", " ", n) for n in (1, -1))
    toxic = toxic.where(F.col("toxic") > CLASS_DISCOUNT).select(
        F.xxhash64(before, last).alias("key"), F.xxhash64(before).alias("before"), F.xxhash64(last).alias("last"), "toxic"
    )
    toxic = stored(toxic, "toxic-pairs")
    ordinary = texts.where("label = 0").select(pair_keys().alias("keys")).select(F.explode(F.array_distinct("keys")).alias("key")).join(to_join(toxic.select("key")), "key")
    ordinary = ordinary.groupBy("key").agg(F.count(F.lit(1)).alias("ordinary"))
    before = words.select(F.col("key").alias("before"), F.col("toxic").alias("toxic_before"), F.col("ordinary").alias("ordinary_before"))
    last = words.select(F.col("key").alias("last"), F.col("ratio").alias("last_ratio"))
    pairs = toxic.join(ordinary, "key", "left").withColumn("ordinary", F.coalesce("ordinary", F.lit(0))).join(before, "before").join(last, "last")
    pairs = pairs.select("key", beyond_chance(log_ratio(F.col("toxic_before"), F.col("ordinary_before")) - F.col("last_ratio")))
    return pairs.where("ratio != 0")


def smoothed(count: Column, kinds: Column, total: Column, before: Column) -> Column:
    """Kneser-Ney: a discounted share, and what the discounts free by `before`."""
    return (F.greatest(F.lit(0.0), count - DISCOUNT) + DISCOUNT * kinds * before) / total


def letter_sequences(words: DataFrame) -> DataFrame:
    """A row for each letter of every `word`, and for its end: `seen` has it with up to
    six letters before it, `history` has only those. Other columns stay."""
    spelled = words.withColumn("spelled", F.concat(F.lit(EDGE), "word", F.lit(EDGE)))
    letters = spelled.select("*", F.explode(F.sequence(F.lit(2), F.length("spelled"))).alias("i"))
    start, length = F.greatest(F.lit(1), F.col("i") - (ORDER - 1)), F.least("i", F.lit(ORDER))
    return letters.select(
        *words.columns, F.substring("spelled", start, length).alias("seen"), F.substring("spelled", start, length - 1).alias("history")
    )


def sequence_ratios(words: DataFrame) -> DataFrame:
    """For each sequence seen, as `seen`, the log of its last letter's
    probability in toxic text over that in ordinary text. An entry that ends in
    two line ends holds the same for all letters never seen after a history."""
    grams = stored(
        letter_sequences(words).groupBy("seen").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")),
        "letter-sequences",
    )
    history = F.expr("substring(seen, 1, length(seen) - 1)")
    shorter = F.expr("substring(seen, 2)")

    suffixes = grams.select(F.explode(F.transform(
        F.sequence(F.lit(2), F.length("seen")), lambda n: F.right("seen", n)
    )).alias("seen")).distinct()
    follows = stored(suffixes.groupBy(shorter.alias("seen")).agg(F.count(F.lit(1)).alias("n")), "continuations")
    letters = max(follows.where(F.length("seen") == 1).count(), 1)
    lower = None
    for length in range(1, ORDER):
        level = follows.where(F.length("seen") == length).withColumn("history", history)
        sums = level.groupBy("history").agg(F.sum("n").alias("all"), F.count(F.lit(1)).alias("kinds"))
        level = level.join(sums, "history").withColumn("shorter", shorter)
        if lower is None:
            level = level.withColumn("before", F.lit(1.0 / letters))
        else:
            level = level.join(lower.select(F.col("seen").alias("shorter"), F.col("p").alias("before")), "shorter")
        level = level.select("seen", smoothed(*map(F.col, ("n", "kinds", "all", "before"))).alias("p"))
        level = stored(level, "shared-model")
        shared = level if lower is None else shared.union(level)
        lower = level

    def of_class(name: str) -> list[Column]:
        return [F.sum(name).alias(f"{name}_all"), F.sum(F.least(F.col(name), F.lit(CLASS_DISCOUNT))).alias(f"{name}_freed")]

    full = grams.withColumn("history", history).withColumn("shorter", shorter)
    sums = full.groupBy("history").agg(*of_class("toxic"), *of_class("ordinary"), F.count(F.lit(1)).alias("kinds"))
    # After a history that toxic text never has, both classes are alike.
    sums = sums.where("toxic_all > 0")
    full = full.join(sums, "history").join(shared.select(F.col("seen").alias("shorter"), "p"), "shorter")
    full = full.withColumn("p", smoothed(F.col("toxic") + F.col("ordinary"), F.col("kinds"), F.col("toxic_all") + F.col("ordinary_all"), F.col("p")))

    def likelihood(name: str) -> Column:
        own = F.greatest(F.lit(0.0), F.col(name) - CLASS_DISCOUNT) + F.col(f"{name}_freed") * F.col("p")
        return F.when(F.col(f"{name}_all") > 0, own / F.col(f"{name}_all")).otherwise(F.col("p"))

    def left_over(name: str) -> Column:
        return F.when(F.col(f"{name}_all") > 0, F.col(f"{name}_freed") / F.col(f"{name}_all")).otherwise(1.0)

    seen = full.select("seen", F.log(likelihood("toxic") / likelihood("ordinary")).alias("ratio"))
    unseen = sums.select(F.concat("history", F.lit(2 * EDGE)).alias("seen"), F.log(left_over("toxic") / left_over("ordinary")).alias("ratio"))
    return seen.union(unseen)


def telling_words(docs: DataFrame, ratios: DataFrame) -> DataFrame:
    """The words of `docs` whose log ratio exceeds the lower margin: word, ratio."""
    words = docs.select(words_of(F.col("text")).alias("words"))
    words = stored(words.select(F.explode(F.array_distinct("words")).alias("word")).distinct(), "words")
    ratios = stored(ratios, "sequence-ratios")
    left_over = F.col("seen").endswith(2 * EDGE)
    unseen = ratios.where(left_over).select(F.expr("substring(seen, 1, length(seen) - 2)").alias("history"), F.col("ratio").alias("left_over"))
    # A history without an entry is alike in both classes, and so is all that follows it.
    rated = letter_sequences(words).join(to_join(unseen), "history").join(to_join(ratios.where(~left_over)), "seen", "left")
    return rated.groupBy("word").agg(F.sum(F.coalesce("ratio", "left_over")).alias("ratio")).where(F.col("ratio") > min(MARGINS))


def compared(docs: DataFrame, telling: DataFrame, expressions: DataFrame) -> DataFrame:
    """For every row of `docs`, doc_id and, per word, how far its words exceed each
    margin in favour of toxic text, `low` and `high`, and by how much its expressions
    are likelier there than their words, `pairs`."""
    over = [F.greatest(F.col("ratio") - margin, F.lit(0.0)).alias(name) for name, margin in zip(("low", "high"), MARGINS)]
    spelling = telling.select(F.xxhash64("word").alias("key"), *over, F.lit(0.0).alias("pairs"))
    added = expressions.select("key", F.lit(0.0).alias("low"), F.lit(0.0).alias("high"), F.col("ratio").alias("pairs"))
    evidence = spelling.union(added).groupBy("key").agg(*(F.sum(name).alias(name) for name in ("low", "high", "pairs")))
    # A mark that no word equals stands for the row itself, so that rows without a telling word stay.
    mark = F.xxhash64(F.lit(EDGE))
    row = telling.sparkSession.range(1).select(mark.alias("key"), *(F.lit(0.0).alias(name) for name in ("low", "high", "pairs")))
    evidence = stored(evidence.union(row), "evidence")
    parts = -(-evidence.count() * ROW_BYTES // SENT_BYTES)
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of(text_or_empty()).alias("words"))
    # Spark compiles the step that makes a row of each key only if it need not compute the keys as well.
    hashed = F.concat(F.transform("words", lambda word: F.xxhash64(word)), pair_keys()).alias("keys")
    keys = texts.select("doc_id", "text_hash", F.size("words").alias("n"), hashed)
    keys = keys.select("doc_id", "text_hash", "n", F.explode(F.concat("keys", F.array(mark))).alias("key"))
    # The evidence goes to the texts, so that only sums per text are shuffled.
    part = F.pmod(F.col("key"), F.lit(parts))
    hits = [keys.join(F.broadcast(evidence.where(part == i)), "key") for i in range(parts)]
    found = reduce(DataFrame.union, hits).groupBy("doc_id", "text_hash", "n").agg(
        *(F.sum(name).alias(name) for name in FEATURES), F.count_if(F.col("key") == mark).cast("int").alias("copies")
    )
    per_word = [(F.col(name) / F.col("copies") / (F.col("n") + STEADY)).alias(name) for name in FEATURES]
    return found.select("doc_id", *per_word, F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy")


def score_toxicity(docs: DataFrame, labels: DataFrame, calibration_rows: int = CALIBRATION_ROWS) -> DataFrame:
    """doc_id and `score`, the probability that a text is toxic, for every row
    of `docs` (doc_id, text), learnt from `labels` (doc_id, label).

    A fifth of the labelled documents is kept out of the counts; of these, at
    most `calibration_rows` turn ratios into probabilities. Null and empty texts
    get the score of a text that says nothing; repeated rows get equal scores.
    Without labels all scores are 0.5.
    """
    known = known_labels(labels)
    aside = F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(5)) == 0
    texts = labelled_words(docs, known.where(~aside))
    counts = stored(word_counts(texts), "word-counts")
    found = stored(compared(docs, telling_words(docs, sequence_ratios(counts)), expression_ratios(texts, counts)), "compared-texts")
    sample = F.broadcast(bounded_sample(known.where(aside), calibration_rows))
    fit = found.join(sample, "doc_id").select("label", *FEATURES).toArrow()
    x = np.column_stack([fit[name].to_numpy() for name in FEATURES])
    *weights, constant = map(float, fit_logistic(x, fit["label"].to_numpy().astype(float)))
    z = sum((w * F.col(name) for w, name in zip(weights, FEATURES)), F.lit(constant))
    z = F.greatest(F.lit(-30.0), F.least(F.lit(30.0), z))
    return found.select("doc_id", (1 / (1 + F.exp(-z))).alias("score"))

"""Removing passages that repeat across documents, by content-defined chunks.

From each line on, the shortest stretch of whole lines that is long enough to be
a passage is a chunk, and so is the shortest one back from each line. Where a
chunk ends depends on its own text only, so a passage has the same chunks
wherever it stands, and together they cover it from its first line to its last.
Chunks are equal if their SHA-256 digests are; the lines of all but the first go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationwatch.llm.tables import stored, text_or_empty

# A passage has so many bytes (some 40 words), or so many words if they are very short.
LEAST_BYTES = 200
LEAST_WORDS = 50
LONG_LINE = 65_536
KEY = ["doc_id", "text_hash"]


def with_key(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text").withColumn("text_hash", F.xxhash64("text"))


def shortest_passages(text: Column) -> Column:
    """For each line, the shortest passage that starts with it, or an empty text."""
    found = lambda least: F.regexp_extract_all(text, F.lit(rf"(?dms)^(?=({least}.*?$)|)"), F.lit(1))
    # White space and words are bounded, so that a long run isn't searched again from each line.
    words = rf"(?:\s{{0,{LEAST_BYTES}}}+\S{{1,{LEAST_BYTES}}}+){{{LEAST_WORDS}}}"
    return F.zip_with(
        found(f".{{{LEAST_BYTES}}}"), found(words), lambda a, b: F.when(F.length(b).between(1, LEAST_BYTES - 1), b).otherwise(a)
    )


def with_short_lines(text: Column) -> Column:
    """The text with a digest in place of each very long line, as a line is
    copied for every chunk that reaches it. The digest is long enough for a passage."""
    shortened = F.transform(F.split(text, "\n"), lambda line: F.when(
        F.length(line) > LONG_LINE, F.repeat(F.sha2(line.cast("binary"), 256), -(-LEAST_BYTES // 64))
    ).otherwise(line))
    return F.when(F.length(text) > LONG_LINE, F.array_join(shortened, "\n")).otherwise(text)


def line_chunks(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash, the chunk's first and last line, `at` and `last`, and its digest."""
    # One character a byte, so that lengths are in bytes.
    text = with_short_lines(F.decode(text_or_empty().cast("binary"), "ISO-8859-1"))
    breaks = lambda chunk: F.regexp_count(chunk, F.lit("\n"))
    on = F.transform(shortest_passages(text), lambda chunk, i: F.struct(i.alias("at"), (i + breaks(chunk)).alias("last"), chunk.alias("chunk")))
    back = F.transform(shortest_passages(F.reverse(text)), lambda chunk, i: F.struct(
        (F.col("breaks") - i - breaks(chunk)).alias("at"), (F.col("breaks") - i).alias("last"), chunk.alias("chunk")
    ))
    rows = with_key(docs).withColumn("breaks", breaks(text)).select(*KEY, on.alias("on"), back.alias("back"))
    some = lambda c: c["chunk"] != ""
    # Most chunks are found in both directions and are needed once.
    chunks = F.concat(F.filter("on", some), F.filter("back", lambda c: some(c) & (c["last"] != F.get("on", c["at"])["last"])))
    return rows.select(*KEY, F.inline(chunks)).select(*KEY, "at", "last", F.unhex(F.sha2("chunk", 256)).alias("digest"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The chunks to remove: doc_id, text_hash, `at` and `last`. A chunk that
    overlaps its first occurrence, as in a run of equal lines, stays."""
    chunks = stored(line_chunks(docs), "line-chunks")
    doc = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    # Stored, so that the join deals both sides anew and Spark can split a passage that very many documents have.
    first = stored(
        chunks.groupBy("digest").agg(F.min(F.struct(doc.alias("doc"), "at", "last")).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select("digest", "first"),
        "first-chunks",
    )
    return chunks.join(first, "digest").where((doc != F.col("first.doc")) | (F.col("at") > F.col("first.last"))).select(*KEY, "at", "last")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Every row of `docs` (doc_id, text) without the passages that an earlier
    document, or an earlier place in the same one, already has.

    Documents come in order of doc_id, a null id last. A null text stays null;
    fully repeated rows count as one document and are treated alike. Returns
    doc_id, text and removed_chunks, the number of separate stretches removed.
    """
    before = Window.partitionBy(*KEY).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.max("last").over(before) + 1, F.lit(0))
    # What stays are the gaps between the removed lines, and the lines after the last of them.
    cuts = repeated_lines(docs).withColumn("start", start).groupBy(*KEY).agg(
        F.sort_array(F.collect_list(F.when(F.col("at") > F.col("start"), F.struct("start", (F.col("at") - F.col("start")).alias("n"))))).alias("gaps"),
        F.min("at").alias("first_cut"), (F.max("last") + 1).alias("rest"),
    )
    cuts = cuts.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "gaps", "first_cut", "rest")
    rows = with_key(docs).join(
        cuts, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left"
    )

    def kept(lines: Column) -> Column:
        part = lambda start, n: F.array_join(F.slice(lines, start + 1, n), "\n")
        after = F.size(lines) - F.col("rest")
        gaps = F.transform("gaps", lambda gap: part(gap["start"], gap["n"]))
        return F.array_join(F.concat(gaps, F.array(F.when(after > 0, part(F.col("rest"), after)))), "\n")

    # Through an array of one, so that the text is split once and not for each gap.
    text = F.transform(F.array(F.split("text", "\n")), kept)[0]
    return rows.select(
        "doc_id",
        F.when(F.col("gaps").isNull(), F.col("text")).otherwise(text).alias("text"),
        F.when(F.col("gaps").isNull(), 0).otherwise(F.size("gaps") + (F.col("first_cut") == 0).cast("int")).alias("removed_chunks"),
    )

"""Reading large CSV files in parallel although quoted fields hold line breaks.

A line break ends a record only outside quotes, so whoever starts in the middle
of a file must know if it starts inside a quoted field. That is so if an odd
number of quotes comes before. Spark first counts the quotes of each block of
each file; the sums carried forward say how each block starts. Then every task
joins the lines of its own blocks into records, and only the few records that
reach across a border between blocks are put together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationwatch.session import ship_package

BLOCK = ["file", "start"]
# A piece is a part of a record that reaches across a border; `opens` marks its first one.
PIECES = "record string, file string, start long, piece int, opens boolean"


def csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line with its block and if it has an odd number of quotes."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        (F.regexp_count("value", F.lit('"')) % 2 == 1).alias("odd"),
    )


def block_starts(lines: DataFrame) -> dict[tuple[str, int], bool] | None:
    """For each block, whether it starts inside a quoted field. None if every
    line of every file is a record and ends in a plain line feed."""
    blocks = lines.groupBy(*BLOCK).agg(
        (F.count_if("odd") % 2).alias("odd"), F.bool_or(F.col("odd") | F.col("value").endswith("\r")).alias("split")
    )
    # One row for each block of a file.
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    found = blocks.select(*BLOCK, "split", (F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2 == 1).alias("inside")).collect()
    return {(r.file, r.start): r.inside for r in found} if any(r.split for r in found) else None


def csv_records(lines: DataFrame, inside: dict[tuple[str, int], bool]) -> DataFrame:
    """The text of each record but the header of each file, as `record`. A field
    that is never closed takes in the rest of its file."""
    ship_package(lines.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, quoted, continued, header = None, [], False, False, False

        def done(piece: int | None) -> tuple:
            return "\n".join(held).removesuffix("\r"), *block, piece, not continued

        for b in batches:
            found = []
            for value, file, start, odd in zip(*(b[name].to_pylist() for name in ("value", *BLOCK, "odd")), strict=True):
                if (file, start) != block:
                    if held:
                        found.append(done(1))
                    block, held = (file, start), []
                    quoted = continued = inside[block]
                    header = start == 0
                held.append(value)
                quoted ^= odd
                if not quoted:
                    if not header:
                        found.append(done(0 if continued else None))
                    held, continued, header = [], False, False
            yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in found], schema)
        if held:
            yield pa.RecordBatch.from_pylist([dict(zip(names, done(1), strict=True))], schema)

    names = ["record", *BLOCK, "piece", "opens"]
    schema = pa.schema(list(zip(names, [pa.string(), pa.string(), pa.int64(), pa.int32(), pa.bool_()], strict=True)))
    found = lines.mapInArrow(run, PIECES)
    order = Window.partitionBy("file").orderBy("start", "piece")
    # Two pieces a block at most.
    pieces = found.where("piece is not null").withColumn("n", F.sum(F.col("opens").cast("int")).over(order))
    joined = pieces.groupBy("file", "n").agg(F.sort_array(F.collect_list(F.struct("start", "piece", "record"))).alias("parts"))
    return found.where("piece is null").select("record").union(joined.select(F.array_join("parts.record", "\n")))

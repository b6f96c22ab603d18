"""From raw documents to token shards, a stage at a time.

Each stage takes the session, the documents that the stage before kept and the
folder of the other tables. Run them all with `run(spark, folder)`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwatch.config import new_work_path
from stationwatch.llm.decontamination import without_contaminated
from stationwatch.llm.mixing import mixed_documents
from stationwatch.llm.quality import score_quality
from stationwatch.llm.queries import GOOD_FROM, training_labels
from stationwatch.llm.simhash import without_near_duplicates
from stationwatch.llm.tables import read_table
from stationwatch.llm.training_order import training_order


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text")
    return score_quality(rows, training_labels(spark, sf_dir, "quality"), keep="row").where(
        F.col("score") >= GOOD_FROM
    ).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources in their target proportions, shuffled."""
    return mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in training order."""
    return training_order(docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("training order", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over `documents`; each one's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

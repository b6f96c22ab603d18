"""Reading tables and keeping intermediate results where every executor sees them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationwatch.config import new_work_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, label: str, **options: str) -> DataFrame:
    """The rows written once to the session's shared folder and read back.

    Later steps then start from the files: nothing above is computed twice, and
    a lost executor costs only the tasks it was running. `options` are the
    Parquet writer's.
    """
    path = new_work_path(df.sparkSession, label)
    df.write.parquet(path, **options)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def schema_of(df: DataFrame, kept: list[str], added: str) -> StructType:
    """The columns `kept` of `df`, then those of a DDL string."""
    return StructType([*(df.schema[name] for name in kept), *StructType.fromDDL(added)])

"""Reading corpus tables and keeping intermediate ones in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.session import scratch_path


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet below the shared checkpoint folder and read again.

    Later steps then start from files that any executor can read, instead of computing ``df`` again.
    """
    path = scratch_path(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, job: str) -> DataFrame:
    """The rows of ``docs`` as (row, doc), saved so that every row keeps its number.

    ``doc`` is a struct of all columns, so columns of any name can be carried along and given back
    with ``select("doc.*")``.
    """
    return saved(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), job)


def without_rows(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of ``numbered`` rows, without those whose ``row`` is in ``dropped``."""
    return rows.join(dropped.select("row"), "row", "left_anti").select("doc.*")

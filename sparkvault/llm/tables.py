"""Reading the corpus tables and writing intermediate results to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkvault.session import new_run_dir


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    The files cut the lineage: a lost executor costs a re-read, never a second
    run of the work behind ``df``.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Tables that cut a job's lineage, in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marthouse.session import shared_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared folder and read back.

    Later steps read finished files, so a lost executor costs its running tasks only.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")

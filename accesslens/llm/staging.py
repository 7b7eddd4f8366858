"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from accesslens.session import scratch_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps reuse the rows instead of computing them again, and a lost
    executor costs only a new read.
    """
    path = f"{scratch_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def extended(df: DataFrame, keep: list[str], more: str) -> StructType:
    """The fields ``keep`` of ``df``, followed by those of the DDL text ``more``."""
    return StructType([*df.select(*keep).schema.fields, *StructType.fromDDL(more).fields])

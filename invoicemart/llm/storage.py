"""Inputs and intermediate tables of the text operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder that holds one ``<name>.parquet`` per table."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run under the cluster's shared ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that its lineage ends there."""
    path = shared_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rows_with_keys(docs: DataFrame, keys: dict[str, Column], kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``keys`` occur in ``kept``; NULL keys match each other.

    ``keys`` maps each column of ``kept`` to an expression over ``docs``. The columns of
    ``docs`` may have any names, also those of ``kept``.
    """
    packed = docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row"), *(
        expression.alias(f"row_{name}") for name, expression in keys.items()
    ))
    same = [F.col(f"row_{name}").eqNullSafe(F.col(f"kept_{name}")) for name in keys]
    wanted = kept.select(*(F.col(name).alias(f"kept_{name}") for name in keys))
    return packed.join(wanted, same, "left_semi").select("row.*")

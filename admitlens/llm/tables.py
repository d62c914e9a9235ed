"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Columns that tell rows apart by id and text, also where ids are null or repeated
KEY = ["_key", "_check"]


def row_key(id_col: str, text: Column) -> list[Column]:
    """The columns of ``KEY`` for a row; equal rows share them, and get equal results."""
    return [F.xxhash64(F.col(id_col), text).alias("_key"), F.crc32(text.cast("binary")).alias("_check")]


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path under ``spark.checkpoint.dir``; a local session without that setting gets a temporary folder."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder")
        folder = tempfile.mkdtemp(prefix="corpus-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write rows that several later steps read, so that a lost executor costs no recomputation."""
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_bucketed(df: DataFrame, name: str, *keys: str) -> DataFrame:
    """Write rows dealt by key, so that later joins on it move only their other side."""
    spark = df.sparkSession
    path = shared_path(spark, name)
    table = path.rpartition("/")[2].replace("-", "_")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(n, *keys).write.format("parquet").option("compression", "zstd")
     .option("path", path).bucketBy(n, *keys).saveAsTable(table))
    return spark.table(table)

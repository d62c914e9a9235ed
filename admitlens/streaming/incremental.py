"""Restartable ingestion and normalization as Structured Streaming jobs.

Both run with ``trigger(availableNow=True)``: each start processes what has
arrived since the last checkpoint and stops, so a scheduler can run them
like batch jobs while the checkpoint keeps exactly-once progress across
stops, restarts and lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from admitlens.operators import scraped as S
from admitlens.sources.tables import CUTOFF_FILE_SCHEMA, CUTOFF_TEXT_COLUMNS


def ingest_cutoff_files(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint: str,
                        files_per_batch: int = 1) -> None:
    """Append newly arrived yearly CSV files to the raw table, each file exactly once.

    The file source remembers completed files in the checkpoint and the
    file sink commits through its own log, so a restart neither rereads
    finished files nor duplicates rows.
    """
    stream = (spark.readStream.schema(CUTOFF_FILE_SCHEMA).option("header", True)
              .option("maxFilesPerTrigger", files_per_batch).csv(landing_dir)
              .select(F.col("_metadata.file_name").alias("source_file"),
                      F.col("_metadata.file_path").alias("source_path"), *CUTOFF_TEXT_COLUMNS))
    q = (stream.writeStream.format("parquet").option("path", table_dir)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def file_row_counts(spark: SparkSession, table_dir: str, key: str = "source_file") -> DataFrame:
    """Rows ingested per source file (or per ``source_path``)."""
    return spark.read.parquet(table_dir).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))


def normalize_new_cutoffs(spark: SparkSession, source_dir: str, source_schema: StructType,
                          universities: DataFrame, table_dir: str, checkpoint: str,
                          files_per_batch: int = 1) -> None:
    """Normalize each newly seen fingerprint once, across runs and replayed batches.

    Keys (year, university code, fingerprint) that were seen stay in the stream's
    state store with their first row, without an end, so a batch costs as much as its own rows,
    whatever the table holds. Of the rows of a batch with a new key the first counts. Each batch
    is one folder of the table; a replayed batch writes it anew. Table and checkpoint belong together: it is an
    error if only the table exists.
    """
    from admitlens.operators.warehouse import path_exists
    if path_exists(spark, table_dir) and not path_exists(spark, checkpoint):
        raise ValueError(f"{table_dir} was written with another checkpoint than {checkpoint}")

    def process(batch: DataFrame, batch_id: int) -> None:
        # Read twice below, but two tasks can't hold the same part of the state store
        rows = batch.withColumn("crawled_at", F.timestamp_micros("_crawled_us").cast("timestamp_ntz")).persist()
        try:
            rows.count()
            out = S.normalize_cutoffs(rows, universities).join(
                rows.select("cutoff_raw_id", "university_code_raw", "record_fingerprint"), "cutoff_raw_id")
            out.write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}")
        finally:
            rows.unpersist()

    keys = ["year", "university_code_raw", "record_fingerprint"]
    fingerprint = S.fingerprint(*map(F.col, ["year", "university_code_raw", "major_name_raw", "subject_combination_raw", "cutoff_score_raw"]))
    needed = ["cutoff_raw_id", "university_raw_id", "year", "university_code_raw", "major_name_raw", "subject_combination_raw",
              "cutoff_score_raw", "note_raw", "education_level_raw", "source_url"]
    rows = (spark.readStream.schema(source_schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
            .select(*needed, fingerprint.alias("record_fingerprint"), F.unix_micros(F.col("crawled_at").cast("timestamp")).alias("_crawled_us")))
    # All rows of a batch, also of a replayed one, have the same current time; a key is new if its first row has it
    order = [part for c in ("_crawled_us", "cutoff_raw_id") for part in (F.col(c).isNull().alias(f"_no_{c}"), F.col(c))]
    row = F.struct("_arrived", *order, *(c for c in rows.columns if c not in (*keys, "_crawled_us", "cutoff_raw_id")))
    first = (rows.withColumn("_arrived", F.current_timestamp()).groupBy(*keys).agg(F.min(row).alias("first"))
             .filter(F.col("first._arrived") == F.current_timestamp())
             .select(*keys, *(F.col("first")[c].alias(c) for c in rows.columns if c not in keys)))
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider, None)
    # Keys on local disk and in the checkpoint, not in memory
    spark.conf.set(provider, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        (first.writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start().awaitTermination())
    finally:
        spark.conf.unset(provider) if before is None else spark.conf.set(provider, before)

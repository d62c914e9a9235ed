"""Spark session defaults for the library's jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "admitlens",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC time.

    Adaptive query execution coalesces small shuffle partitions, splits
    skewed join partitions and turns joins into broadcast joins only when the
    runtime size of a side is under ``spark.sql.autoBroadcastJoinThreshold``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write there, so that a lost
    executor never loses the only copy. The setting must come from the
    cluster configuration; it is an error when it is missing.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder")
    spark.sparkContext.setCheckpointDir(path)
    return path


def materialize(df):
    """Compute ``df`` once for several consumers.

    With a checkpoint folder configured (``spark.checkpoint.dir``, a shared
    folder on a cluster) this is a reliable checkpoint: the rows are written
    there and later stages read them back, so lineage is cut and a lost
    executor costs no recomputation. Without one, the rows are persisted to
    memory and local disk instead.
    """
    from pyspark import StorageLevel

    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            sc.setCheckpointDir(path)
    if sc.getCheckpointDir() is not None:
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)

"""Star schema: dimensions, the admission fact, constraint checks and idempotent loads.

Surrogate keys are 64-bit hashes of the natural keys, so dimensions and
facts are built in parallel without a sequence; :func:`check_constraints`
verifies uniqueness. Loads append only rows whose natural key is absent
(nulls compare equal), so replaying a batch adds nothing.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from admitlens.functions import rules
from admitlens.functions.joins import join_null_safe
from admitlens.operators.reports import period_label

FACT_COLUMNS = ["admission_key", "school_key", "major_key", "year_key", "subject_group_key",
                "school_name", "major_name", "subject_group", "year", "admission_score", "quota",
                "delta_score", "delta_score_pct", "admission_method", "competition_level",
                "score_trend"]

NATURAL_KEYS = {
    "dim_school": ["school_code", "school_name"],
    "dim_major": ["major_name"],
    "dim_year": ["year"],
    "dim_subject_group": ["group_code"],
    "dim_region": ["region_code"],
    "fact_admission": ["school_name", "major_name", "subject_group", "year"],
}


def surrogate(*cols: str) -> Column:
    return F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in cols])


def seeded_years(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(y,) for y in rules.SEEDED_YEARS], "year int") \
        .select("year", period_label(F.col("year")).alias("period_label"))


def seeded_groups(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(code, " - ".join(subjects), *subjects) for code, subjects in rules.SEEDED_GROUPS.items()],
                                 "group_code string, group_name string, subject_1 string, "
                                 "subject_2 string, subject_3 string")


def build_star_schema(report: DataFrame) -> dict[str, DataFrame]:
    """Five dimensions and the fact table from admission report rows, which need their ``ingest_id``.

    A major has the code of its first row.
    """
    spark = report.sparkSession
    region = spark.createDataFrame(rules.REGIONS, "region_code string, region_name string, area string")
    school = (report.groupBy("school_code", "school_name")
              .agg(F.min(F.struct("school_type", "province", "region_code")).alias("m"))
              .select(surrogate("school_code", "school_name").alias("school_key"), "school_code",
                      "school_name", F.coalesce("m.school_type", F.lit("Công lập")).alias("school_type"),
                      F.col("m.province").alias("province"),
                      F.coalesce("m.region_code", F.lit("UK")).alias("region_code")))
    major = (report.filter(F.col("major_name").isNotNull()).groupBy("major_name")
             .agg(F.min(F.struct("ingest_id", "major_code")).getField("major_code").alias("major_code"),
                  F.min("major_group").alias("major_group"))
             .select(surrogate("major_name").alias("major_key"), "major_name",
                     F.coalesce("major_code", F.lit("")).alias("major_code"),
                     F.coalesce("major_group", F.lit(rules.OTHER_GROUP)).alias("major_group")))
    years = (report.select("year").distinct().select("year", period_label(F.col("year")).alias("period_label"))
             .unionByName(seeded_years(spark)).distinct()
             .select(F.col("year").cast("long").alias("year_key"), "year", "period_label"))
    seeds = seeded_groups(spark)
    data_groups = (report.select(F.col("subject_group").alias("group_code"))
                   .filter(F.col("group_code").isNotNull()).distinct()
                   .join(seeds.select("group_code"), "group_code", "left_anti")
                   .select("group_code", F.col("group_code").alias("group_name"),
                           F.lit("").alias("subject_1"), F.lit("").alias("subject_2"),
                           F.lit("").alias("subject_3")))
    groups = seeds.unionByName(data_groups).select(
        surrogate("group_code").alias("subject_group_key"), "*")
    fact = report.select(
        surrogate("school_name", "major_name", "subject_group", "year").alias("admission_key"),
        surrogate("school_code", "school_name").alias("school_key"),
        F.when(F.col("major_name").isNotNull(), surrogate("major_name")).alias("major_key"),
        F.col("year").cast("long").alias("year_key"),
        F.when(F.col("subject_group").isNotNull(), surrogate("subject_group")).alias("subject_group_key"),
        *FACT_COLUMNS[5:])
    return {"dim_region": region, "dim_school": school, "dim_major": major, "dim_year": years,
            "dim_subject_group": groups, "fact_admission": fact}


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of the warehouse's unique, not-null, foreign-key and allowed-value rules.

    Each table is read once. Its rows give one tagged key for each rule that concerns them, and all
    rules are counted in one aggregate by rule and key.
    """
    def row(rule: str, key: Column, use: Column | int = 0, have: int = 0, bad: Column | None = None) -> Column:
        flag = F.lit(False) if bad is None else F.coalesce(bad, F.lit(False))
        use = F.lit(use) if isinstance(use, int) else use.cast("int")
        return F.struct(F.lit(rule).alias("rule"), key.cast("long").alias("key"), use.alias("use"), F.lit(have).alias("have"),
                        flag.cast("int").alias("bad"))

    def fails(rule: str, bad: Column) -> Column:
        return row(rule, F.lit(0), bad=bad)

    def outside(rule: str, column: str, allowed: list[str]) -> Column:
        return fails(rule, F.col(column).isNotNull() & ~F.col(column).isin(*allowed))

    dims = [("fact_school_fk", "school_key", "dim_school", "school_key_unique", F.col("school_key")),
            ("fact_major_fk", "major_key", "dim_major", "major_name_unique", F.xxhash64("major_name")),
            ("fact_year_fk", "year_key", "dim_year", "year_unique", F.col("year")),
            ("fact_group_fk", "subject_group_key", "dim_subject_group", "group_code_unique", F.xxhash64("group_code"))]
    missing = F.col("school_key").isNull() | F.col("year_key").isNull() | F.col("subject_group_key").isNull()
    checks = {"fact_admission": [
        fails("fact_score_range", ~F.col("admission_score").between(0, 30)), fails("fact_keys_not_null", missing),
        outside("competition_level_enum", "competition_level", rules.COMPETITION_LEVELS),
        outside("score_trend_enum", "score_trend", rules.TRENDS),
        *(row(fk, F.col(key), use=F.col(key).isNotNull()) for fk, key, *_ in dims)]}
    for fk, key, table, unique, value in dims:
        checks[table] = [row(fk, F.col(key), have=1), row(unique, value, have=1)]
    checks["dim_school"].append(outside("school_type_enum", "school_type", rules.SCHOOL_TYPES))

    rows = reduce(DataFrame.union, (tables[name].select(F.inline(F.array(*rows))) for name, rows in checks.items()))
    keys = rows.groupBy("rule", "key").agg(*(F.sum(c).alias(c) for c in ("use", "have", "bad")))
    count = (F.when(F.col("rule").endswith("_fk"), F.when(F.col("have") == 0, F.col("use")).otherwise(0))
             .when(F.col("rule").endswith("_unique"), F.col("have") - 1).otherwise(F.col("bad")))
    found = keys.groupBy("rule").agg(F.sum(count).alias("violations"))
    names = ["fact_score_range", "fact_keys_not_null", *(d[0] for d in dims), *(d[3] for d in dims), "competition_level_enum",
             "score_trend_enum", "school_type_enum"]
    return (rows.sparkSession.createDataFrame([(n,) for n in names], "rule string").join(found, "rule", "left")
            .select("rule", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for job outputs: spark.checkpoint.dir, else the SQL warehouse folder."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")


def new_run_dir(spark: SparkSession, job: str) -> str:
    return f"{shared_dir(spark).rstrip('/')}/admitlens/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if path_exists(spark, path) else None


def stage_missing(new: DataFrame, path: str, keys: list[str], staged: str) -> int:
    """Write rows of ``new`` whose natural key is absent from the table at ``path`` to ``staged``; return how many."""
    existing = _read_or_none(new.sparkSession, path)
    rows = new.dropDuplicates(keys) if existing is None else \
        join_null_safe(new.dropDuplicates(keys), existing.select(*keys), keys, "left_anti")
    obs = Observation(f"loaded_{uuid.uuid4().hex}")
    rows.observe(obs, F.count(F.lit(1)).alias("n")).write.parquet(staged)
    return int(obs.get["n"])


def publish_staged(spark: SparkSession, path: str) -> None:
    """Move the files of complete loads into the warehouse's tables, dimensions first.

    A load is complete once its folder is marked ``_ready``. If the moves break off, the next call makes up for the
    rest; files have unique names, so none is added twice.
    """
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(f"{path}/_loads")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for load in fs.listStatus(folder) if fs.exists(folder) else []:
        load = load.getPath()
        done = jvm.org.apache.hadoop.fs.Path(load, "_done")
        if fs.exists(done) or not fs.exists(jvm.org.apache.hadoop.fs.Path(load, "_ready")):
            continue
        for name in NATURAL_KEYS:
            staged, table = (jvm.org.apache.hadoop.fs.Path(base, name) for base in (load, jvm.org.apache.hadoop.fs.Path(path)))
            if fs.exists(staged):
                fs.mkdirs(table)
                for file in fs.listStatus(staged):
                    if file.getPath().getName().startswith("part-"):
                        fs.rename(file.getPath(), jvm.org.apache.hadoop.fs.Path(table, file.getPath().getName()))
                spark.catalog.refreshByPath(f"{path}/{name}")
        fs.create(done).close()


def load_tables(spark: SparkSession, tables: dict[str, DataFrame], path: str) -> dict[str, int]:
    """Append the new rows of all tables together: none shows before all of them are written."""
    publish_staged(spark, path)
    load = f"{path}/_loads/{uuid.uuid4().hex}"
    loaded = {name: stage_missing(df, f"{path}/{name}", NATURAL_KEYS[name], f"{load}/{name}") for name, df in tables.items()}
    ready = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{load}/_ready")
    ready.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(ready).close()
    publish_staged(spark, path)
    return loaded


def seed_warehouse(spark: SparkSession, path: str) -> None:
    """Create the warehouse with its seeded years, subject groups and regions."""
    seeds = {"dim_year": seeded_years(spark).select(F.col("year").cast("long").alias("year_key"), "year",
                                                    "period_label"),
             "dim_subject_group": seeded_groups(spark).select(surrogate("group_code").alias("subject_group_key"), "*"),
             "dim_region": spark.createDataFrame(rules.REGIONS, "region_code string, region_name string, area string")}
    load_tables(spark, seeds, path)


def load_warehouse(spark: SparkSession, tables: dict[str, DataFrame], path: str) -> dict[str, int]:
    """Append dimensions and facts; rows whose natural key exists are skipped, never updated.

    A load that breaks off leaves the warehouse as it was. Regions are fixed and come with :func:`seed_warehouse`.
    """
    order = ["dim_school", "dim_major", "dim_year", "dim_subject_group", "fact_admission"]
    return load_tables(spark, {name: tables[name] for name in order}, path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str, mode: str = "overwrite",
                   partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the table read back from ``path``."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    spark.catalog.refreshByPath(path)
    return spark.read.parquet(path)


def append_new(spark: SparkSession, rows: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Append rows whose ``keys`` are not yet stored at ``path``; return the rows appended."""
    if path_exists(spark, path):
        rows = join_null_safe(rows, spark.read.parquet(path).select(*keys), keys, "left_anti")
    marker = f"_batch_{uuid.uuid4().hex}"
    tagged = rows.withColumn("_batch", F.lit(marker))
    tagged.write.mode("append").parquet(path)
    spark.catalog.refreshByPath(path)
    return spark.read.parquet(path).filter(F.col("_batch") == marker).drop("_batch")


def denormalize(tables: dict[str, DataFrame]) -> DataFrame:
    """The admission report rebuilt from the star schema: the fact left-joined to its dimensions.

    Dimension sizes are whatever the warehouse holds, so join strategies are
    left to adaptive execution, which broadcasts them when they are small.
    """
    f = tables["fact_admission"]
    school = tables["dim_school"].select("school_key", "school_code", "school_type", "province", "region_code")
    major = tables["dim_major"].select("major_key", "major_code", "major_group")
    year = tables["dim_year"].select("year_key", "period_label")
    group = tables["dim_subject_group"].select("subject_group_key", "group_name")
    region = tables["dim_region"].select("region_code", "region_name")
    out = (f.join(school, "school_key", "left").join(major, "major_key", "left")
           .join(year, "year_key", "left").join(group, "subject_group_key", "left")
           .join(region, "region_code", "left"))
    # A fact without a major has no major row; its group is the catch-all, as in the dimension.
    return out.withColumn("major_group", F.coalesce("major_group", F.lit(rules.OTHER_GROUP)))

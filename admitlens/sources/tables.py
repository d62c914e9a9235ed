"""Readers for the input tables and for raw cutoff files.

Parquet inputs carry their own types; the readers only name the folder and
project the columns a job needs, so the scan reads nothing else. Raw text
files are read with declared all-text schemas, never inferred.
"""

from __future__ import annotations

import csv
import functools
import hashlib
import os
import re
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CUTOFF_TEXT_COLUMNS = ["school_code", "school_name", "major_code", "major_name", "subject_group",
                       "admission_score", "quota", "admission_method", "year", "source_url",
                       "crawled_at"]

CUTOFF_FILE_SCHEMA = StructType([StructField(c, StringType(), True) for c in CUTOFF_TEXT_COLUMNS])

# Exam files: year column and the eight combination totals, as text.
EXAM_FILE_COLUMNS = ["Nam", "KhoiA", "KhoiA1", "KhoiA02", "KhoiB", "KhoiC", "KhoiC01", "KhoiD",
                     "KhoiD07"]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def input_version(spark: SparkSession, path: str) -> str:
    """A name for the present state of a table's files: it changes with their paths, sizes or times."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(root, True)
    files = []
    while found.hasNext():
        file = found.next()
        files.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return hashlib.sha256(repr(sorted(files)).encode()).hexdigest()[:32]


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """One input table of the folder, optionally projected to ``columns``."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def read_cutoff_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw cutoff lines: ingest order, file, line and the eleven text columns."""
    return read_table(spark, data_dir, "cutoff_rows",
                      ["ingest_id", "source_file", "line_no", *CUTOFF_TEXT_COLUMNS])


_FILE_YEAR = r"admission_(\d{4})\.csv$"


def _csv_files(spark: SparkSession, path: str) -> list[str]:
    """CSV files in a folder (or the folders and files of a glob), at any depth; hidden ones are left out."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = []
    for status in fs.globStatus(root) or []:
        found = fs.listFiles(status.getPath(), True)
        while found.hasNext():
            file = found.next().getPath()
            if file.getName().lower().endswith(".csv") and not file.getName().startswith(("_", ".")):
                files.append(file.toString())
    return files


def _header(spark: SparkSession, file: str) -> tuple[tuple[str, ...], str | None]:
    """Column names in a file's first line, or what is wrong with the file."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(file)
    try:
        stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(path)
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        try:
            line = reader.readLine() or ""
        finally:
            reader.close()
    except Py4JJavaError as error:
        return (), str(error.java_exception)
    names = tuple(name.strip().lower() for name in next(csv.reader([line.lstrip("\ufeff")]), []))
    return names, None if set(names) & set(CUTOFF_TEXT_COLUMNS) else "no known column in the first line"


def read_cutoff_files(spark: SparkSession, path: str, years: list[int] | None = None,
                      report_path: str | None = None) -> DataFrame:
    """Yearly cutoff CSV files (UTF-8, header, optional BOM) as raw cutoff lines.

    The first line of each file is read beforehand, several files at a time, to
    group files by header. Each layout is one CSV scan with a declared all-text
    schema, and the scans are unioned by column name: column order doesn't
    matter, missing columns are null and unknown ones are ignored. Of files with
    a year in their name only those of ``years`` are read. Files that can't be
    opened or lack a header are skipped, and listed as JSON lines under
    ``report_path``. It is an error if no file is left.

    ``ingest_id`` orders the lines by file path and place in the file. Quoted
    text may hold line breaks, so one task reads a file from start to end.
    """
    files = [f for f in _csv_files(spark, path)
             if years is None or not (y := re.search(_FILE_YEAR, f)) or int(y[1]) in years]
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(functools.partial(_header, spark), files))
    damaged = [(file, error) for file, (_, error) in zip(files, headers) if error]
    if report_path:
        spark.createDataFrame(damaged, "path string, error string").write.mode("overwrite").json(report_path)
    layouts: dict[tuple[str, ...], list[str]] = {}
    for file, (names, error) in zip(files, headers):
        if not error:
            layouts.setdefault(names, []).append(file)
    if not layouts:
        raise FileNotFoundError(f"no readable CSV files under {path}")
    place = F.struct(F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))).alias("file"),
                     F.monotonically_increasing_id().alias("row"))
    parts = []
    for names, group in layouts.items():
        # Only the first column of a name counts; the others get names of their own.
        schema = StructType([StructField(c if c and c not in names[:i] else f"_c{i}", StringType())
                             for i, c in enumerate(names)])
        df = (spark.read.schema(schema).option("header", True).option("escape", '"').option("multiLine", True)
              .option("encoding", "UTF-8").csv(group))
        parts.append(df.select(place.alias("ingest_id"), F.col("_metadata.file_name").alias("source_file"), *[
            F.col(c) if c in names else F.lit(None).cast("string").alias(c) for c in CUTOFF_TEXT_COLUMNS]))
    return functools.reduce(DataFrame.unionByName, parts)


def file_year(source_file_col) -> F.Column:
    """Admission year from a file name such as ``admission_2024.csv``; null when undated."""
    y = F.regexp_extract(source_file_col, _FILE_YEAR, 1)
    return F.when(y == "", F.lit(None).cast("int")).otherwise(y.cast("int"))


def select_years(raw: DataFrame, years: list[int] | None) -> DataFrame:
    """Keep files whose name carries one of ``years``; files without a year always load."""
    if years is None:
        return raw
    y = file_year(F.col("source_file"))
    return raw.filter(y.isNull() | y.isin([int(v) for v in years]))


def read_exam_files(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated exam result files keeping the year and the eight totals.

    Returns ``nam`` and the ``khoi_*`` columns with the same meaning as the
    exam_results table; a two-digit year gets 2000 added downstream.
    """
    schema = StructType([StructField(c, StringType(), True) for c in EXAM_FILE_COLUMNS])
    df = spark.read.schema(schema).option("header", True).csv(path)
    names = dict(zip(EXAM_FILE_COLUMNS[1:], ["khoi_a", "khoi_a1", "khoi_a02", "khoi_b", "khoi_c",
                                             "khoi_c01", "khoi_d", "khoi_d07"]))
    return df.select(F.col("Nam").alias("nam"),
                     *[F.expr(f"try_cast({k} AS DOUBLE)").alias(v) for k, v in names.items()])


def read_optional(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet") -> DataFrame:
    """An optional input: the table at ``path``, or a typed empty table when nothing is there.

    Required inputs should use :func:`read_table`, which fails loudly instead.
    """
    from admitlens.operators.warehouse import path_exists
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema)
    return reader.option("header", True).csv(path) if fmt == "csv" else reader.format(fmt).load(path)


def write_raw_cutoffs(raw: DataFrame, path: str) -> None:
    """Write raw cutoff lines in the fixed text layout, one folder per admission year.

    Missing columns are added as nulls; rewriting a year replaces only that
    year's folder (dynamic partition overwrite).
    """
    cols = [F.col(c).cast("string") if c in raw.columns else F.lit(None).cast("string").alias(c)
            for c in CUTOFF_TEXT_COLUMNS]
    out = raw.select(*cols).withColumn("year", F.regexp_replace(F.trim(F.col("year")), r"\.0$", ""))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year")
     .option("header", True).csv(path))


def read_warehouse(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The star schema's tables under ``path`` by name."""
    names = ["dim_region", "dim_school", "dim_major", "dim_year", "dim_subject_group", "fact_admission"]
    return {n: spark.read.parquet(f"{path.rstrip('/')}/{n}") for n in names}

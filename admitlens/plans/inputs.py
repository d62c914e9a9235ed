"""Shared inputs of the jobs: clean, processed and report rows of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from admitlens.operators.cleaning import clean_cutoffs, clean_school_directory
from admitlens.operators.features import add_features
from admitlens.operators.reports import admission_report
from admitlens.operators.warehouse import new_run_dir, path_exists
from admitlens.session import materialize
from admitlens.sources.tables import input_version, read_cutoff_rows, read_table, select_years, table_path


def clean_rows(spark: SparkSession, data_dir: str, years: list[int] | None = None,
               keep_order: bool = False) -> DataFrame:
    return clean_cutoffs(select_years(read_cutoff_rows(spark, data_dir), years), keep_order)


_saved: dict[tuple[str, str], str] = {}


def processed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed rows, written by year once per application and input.

    Every report reads that table, so its scan is pruned to the years and columns
    that the report needs. The clean rows feed three branches (series deltas,
    school-year means, year ranks) and are materialized for them.
    """
    key = (spark.sparkContext.applicationId, input_version(spark, table_path(data_dir, "cutoff_rows")))
    if key not in _saved or not path_exists(spark, f"{_saved[key]}/_SUCCESS"):
        path = new_run_dir(spark, "processed")
        clean = materialize(clean_rows(spark, data_dir, keep_order=True))
        add_features(clean).write.partitionBy("year").parquet(path)
        _saved[key] = path
    return spark.read.parquet(_saved[key])


def directory_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_school_directory(read_table(spark, data_dir, "school_directory"))


def report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return admission_report(processed_rows(spark, data_dir), directory_rows(spark, data_dir))

"""Cutoffs of the yearly files beside those that were scraped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitlens.functions import rules
from admitlens.functions.text import strip_nfc

KEYS = ["school_code", "major_name", "subject_group", "year"]


def _highest(rows: DataFrame, score: str) -> DataFrame:
    """The highest score per programme and year; rows that lack a part of the key or the score drop out."""
    major: Column = F.regexp_replace(F.lower(strip_nfc(F.col("major_name"))), r"(?U)\s+", " ")
    rows = rows.select(F.upper(F.trim("school_code")).alias("school_code"), major.alias("major_name"), "subject_group",
                       "year", F.round(F.col(score).cast("decimal(20,6)"), 2).cast("decimal(5,2)").alias("score"))
    known = (F.col("school_code") != "") & (F.col("major_name") != "") & (F.col("subject_group") != rules.UNKNOWN_GROUP)
    return rows.filter(known).dropna().groupBy(*KEYS).agg(F.max("score").alias("score"))


def reconcile_sources(clean: DataFrame, normalized: DataFrame) -> DataFrame:
    """Both sources' highest score per programme and year, their difference and how they compare."""
    crawl = normalized.filter("score_scale = '30'").select(
        F.col("university_code").alias("school_code"), "major_name", "year", "cutoff_score",
        F.explode("subject_combinations").alias("subject_group"))
    both = _highest(clean, "admission_score").withColumnRenamed("score", "file_score").join(
        _highest(crawl, "cutoff_score").withColumnRenamed("score", "crawl_score"), KEYS, "full")
    difference = F.col("crawl_score") - F.col("file_score")
    status = (F.when(F.col("crawl_score").isNull(), "only_files").when(F.col("file_score").isNull(), "only_crawl")
              .when(difference == 0, "same").otherwise("differs"))
    return both.select(*KEYS, "file_score", "crawl_score", difference.cast("decimal(5,2)").alias("difference"),
                       status.alias("status"))

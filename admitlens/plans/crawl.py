"""Runnable jobs over the scraped tables, crawl bookkeeping and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlens.operators import quality as Q
from admitlens.operators import scraped as S
from admitlens.operators.cleaning import prefer_source, standardize_scraped
from admitlens.plans.inputs import clean_rows, processed_rows
from admitlens.sources.tables import read_cutoff_rows, read_table


def _cut(spark, d):
    return read_table(spark, d, "scraped_cutoffs")


def _uni(spark, d):
    return read_table(spark, d, "scraped_universities")


def normalized_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.normalize_cutoffs(_cut(spark, data_dir), _uni(spark, data_dir))


def run_split_code_and_name(spark, d):
    return S.split_code_and_name(_uni(spark, d), _cut(spark, d))


def run_infer_score_scales(spark, d):
    return S.infer_score_scales(_cut(spark, d))


def run_extract_subject_groups(spark, d):
    return S.extract_subject_groups(_cut(spark, d))


def run_classify_methods(spark, d):
    return S.classify_methods(_cut(spark, d))


def run_classify_programmes(spark, d):
    return S.classify_programmes(_cut(spark, d))


def run_normalize_scraped_cutoffs(spark: SparkSession, d: str, table_path: str | None = None) -> DataFrame:
    """Append newly normalized rows (ids not yet stored) to the normalized table; return them."""
    from admitlens.operators.warehouse import new_run_dir, path_exists
    path = table_path or new_run_dir(spark, "cutoffs_normalized")
    existing = spark.read.parquet(path) if path_exists(spark, path) else None
    rows = S.normalize_cutoffs(_cut(spark, d), _uni(spark, d), existing=existing)
    from admitlens.operators.warehouse import append_new
    return append_new(spark, rows, path, ["cutoff_raw_id"])


def run_dedupe_by_fingerprint(spark: SparkSession, d: str, store_path: str | None = None) -> DataFrame:
    """Append rows with unseen fingerprints to the raw store; return the rows appended."""
    from admitlens.operators.warehouse import append_new, new_run_dir
    path = store_path or new_run_dir(spark, "cutoffs_raw")
    keys = ["year", "university_code_raw", "record_fingerprint"]
    return append_new(spark, S.dedupe_by_fingerprint(_cut(spark, d)), path, keys)


def run_usable_scraped_records(spark, d):
    return S.usable_records(_cut(spark, d))


def run_filter_province_universities(spark, d):
    return S.filter_province(_uni(spark, d))


def run_export_normalized(spark: SparkSession, d: str, path: str | None = None, fmt: str = "csv") -> DataFrame:
    """Write the export (CSV with a header, or JSON lines) and return it as read back."""
    from admitlens.operators.warehouse import new_run_dir
    path = path or new_run_dir(spark, "export")
    S.write_export(S.export_rows(normalized_rows(spark, d)), path, fmt)
    spark.catalog.refreshByPath(path)
    return S.read_export(spark, path, fmt).orderBy(
        F.desc_nulls_last("year"), F.asc_nulls_last("university_code"), F.asc_nulls_last("major_name"))


def run_reconcile_sources(spark, d):
    from admitlens.operators.reconcile import reconcile_sources
    return reconcile_sources(clean_rows(spark, d), normalized_rows(spark, d))


def run_score_anomalies(spark, d):
    return S.score_anomalies(normalized_rows(spark, d))


def run_standardize_scraped(spark, d):
    return standardize_scraped(read_cutoff_rows(spark, d))


def run_prefer_source(spark, d):
    return prefer_source(read_cutoff_rows(spark, d))


def run_stage_report(spark, d):
    return Q.stage_report(_uni(spark, d), _cut(spark, d), normalized_rows(spark, d))


def run_run_summary(spark, d):
    return Q.run_summary(read_table(spark, d, "crawl_runs"), read_table(spark, d, "source_pages"))


def run_quality_gate(spark, d):
    return Q.quality_gate(read_table(spark, d, "source_pages"))


def run_page_health(spark, d):
    return Q.page_health(read_table(spark, d, "source_pages"), _cut(spark, d))


def run_stale_pages(spark, d):
    return Q.stale_pages(read_table(spark, d, "source_pages"))


def run_assign_major_codes(spark, d):
    return Q.assign_major_codes(clean_rows(spark, d, keep_order=True))


def run_validate_cutoffs(spark, d):
    return Q.validate(processed_rows(spark, d))


def run_dataset_profile(spark, d):
    return Q.dataset_profile(processed_rows(spark, d))


def run_build_school_directory(spark, d):
    from admitlens.operators.directory import build_school_directory
    return build_school_directory(clean_rows(spark, d, keep_order=True), read_table(spark, d, "directory_rules"))


def run_merge_school_sources(spark: SparkSession, d: str, path: str | None = None) -> DataFrame:
    """Write the register of schools from all sources and return it as written."""
    from admitlens.operators.directory import merge_school_sources
    from admitlens.operators.warehouse import new_run_dir, write_and_read
    merged = merge_school_sources(read_table(spark, d, "school_directory"), _uni(spark, d), read_cutoff_rows(spark, d),
                                  read_table(spark, d, "directory_rules"))
    return write_and_read(spark, merged, path or new_run_dir(spark, "school_register"))

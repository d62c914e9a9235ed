"""Runnable report jobs: each takes a session and a data folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from admitlens.operators import reports as R
from admitlens.operators.cleaning import cleaning_report
from admitlens.operators.features import FEATURE_COLUMNS, major_groups
from admitlens.plans.inputs import clean_rows, directory_rows, processed_rows, report_rows
from admitlens.sources.tables import read_cutoff_rows
from admitlens.operators.cleaning import CLEAN_COLUMNS


def run_clean_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_rows(spark, data_dir).select(*CLEAN_COLUMNS)


def run_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning_report(read_cutoff_rows(spark, data_dir))


def run_major_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return major_groups(clean_rows(spark, data_dir))


def run_cutoff_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return processed_rows(spark, data_dir).select(*FEATURE_COLUMNS)


def run_school_directory_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory_rows(spark, data_dir)


def run_admission_report(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the denormalized report table and return it as read back."""
    from admitlens.operators.warehouse import new_run_dir, write_and_read
    path = out_path or new_run_dir(spark, "admission_main")
    return write_and_read(spark, report_rows(spark, data_dir).select(*R.REPORT_COLUMNS), path)


def run_yearly_summary(spark, data_dir):
    return R.yearly_summary(report_rows(spark, data_dir))


def run_top_rising_majors(spark, data_dir):
    return R.top_rising_majors(report_rows(spark, data_dir))


def run_top_falling_majors(spark, data_dir):
    return R.top_falling_majors(report_rows(spark, data_dir))


def run_major_group_trend(spark, data_dir):
    return R.major_group_trend(report_rows(spark, data_dir))


def run_competition_share(spark, data_dir):
    return R.competition_share(report_rows(spark, data_dir))


def run_region_trend(spark, data_dir):
    return R.region_trend(report_rows(spark, data_dir))


def run_top_schools_recent(spark, data_dir):
    return R.top_schools_recent(report_rows(spark, data_dir))


def run_school_yearly(spark, data_dir):
    return R.school_yearly(report_rows(spark, data_dir))


def run_stable_schools(spark, data_dir):
    return R.stable_schools(report_rows(spark, data_dir))


def run_school_type_comparison(spark, data_dir):
    return R.school_type_comparison(report_rows(spark, data_dir))


def run_region_competition(spark, data_dir):
    return R.region_competition(report_rows(spark, data_dir))


def run_school_quota_vs_score(spark, data_dir):
    return R.school_quota_vs_score(report_rows(spark, data_dir))


def run_top_majors_latest(spark, data_dir):
    return R.top_majors_latest(report_rows(spark, data_dir))


def run_major_group_yearly(spark, data_dir):
    return R.major_group_yearly(report_rows(spark, data_dir))


def run_most_offered_majors(spark, data_dir):
    return R.most_offered_majors(report_rows(spark, data_dir))


def run_subject_groups_by_major_group(spark, data_dir):
    return R.subject_groups_by_major_group(report_rows(spark, data_dir))


def run_largest_quota_majors(spark, data_dir):
    return R.largest_quota_majors(report_rows(spark, data_dir))


def run_major_group_heatmap(spark, data_dir):
    return R.major_group_heatmap(report_rows(spark, data_dir))


def run_school_year_matrix(spark, data_dir):
    return R.school_year_matrix(processed_rows(spark, data_dir))


def run_yearly_stats(spark, data_dir):
    return R.yearly_stats(report_rows(spark, data_dir))


def run_school_stats(spark, data_dir):
    return R.school_stats(report_rows(spark, data_dir))


def run_major_stats(spark, data_dir):
    return R.major_stats(report_rows(spark, data_dir))


def run_top_schools_report(spark, data_dir):
    return R.top_schools_report(report_rows(spark, data_dir))


def run_kpi_cube(spark, data_dir):
    return R.kpi_cube(report_rows(spark, data_dir))


def run_yoy_change(spark, data_dir):
    return R.yoy_change(report_rows(spark, data_dir))


def run_school_measures(spark, data_dir):
    return R.school_measures(report_rows(spark, data_dir))


def run_major_measures(spark, data_dir):
    return R.major_measures(report_rows(spark, data_dir))


def run_score_rank(spark, data_dir):
    return R.score_rank(report_rows(spark, data_dir))


def run_year_average(spark, data_dir):
    return R.year_average(report_rows(spark, data_dir))

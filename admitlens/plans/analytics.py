"""Runnable forecasting, recommendation, exam and exploratory jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlens.operators import exams as X
from admitlens.operators import explore as E
from admitlens.operators import forecast as T
from admitlens.operators import learned as L
from admitlens.operators import recommend as Rec
from admitlens.plans.inputs import processed_rows, report_rows
from admitlens.session import materialize
from admitlens.sources.tables import read_table

# Patterns a user might look up; the last is not a valid expression and matches by equality.
DEFAULT_FORECAST_REQUESTS = [("đại học", "công nghệ thông tin"), ("Học viện", "Kế toán"),
                             ("^Trường", "Luật"), ("(unclosed", "Y khoa")]


def run_forecast_cutoffs(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Forecast every long-enough series, write the forecast table and return it as read back."""
    from admitlens.operators.warehouse import new_run_dir, write_and_read
    path = out_path or new_run_dir(spark, "forecasts")
    return write_and_read(spark, T.forecast_all(processed_rows(spark, data_dir)), path)


def run_backtest_forecasts(spark, data_dir):
    return T.backtest(processed_rows(spark, data_dir))


def run_forecast_matching(spark, data_dir, requests=None):
    return T.forecast_matching(spark, processed_rows(spark, data_dir),
                               requests or DEFAULT_FORECAST_REQUESTS)


def run_forecast_long_series(spark, data_dir):
    return T.forecast_long_series(processed_rows(spark, data_dir))


def run_forecast_movers(spark, data_dir):
    return T.forecast_movers(T.forecast_all(processed_rows(spark, data_dir)))


def run_forecast_vs_actual(spark, data_dir):
    report = report_rows(spark, data_dir)
    return T.forecast_vs_actual(T.forecast_all(report), report)


def run_learn_cutoffs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Learn from all years but the newest and predict that; save the model, the predictions and their mean error."""
    from admitlens.operators.warehouse import new_run_dir, write_and_read
    out_dir = out_dir or new_run_dir(spark, "learned_cutoffs")
    history = materialize(L.with_history(processed_rows(spark, data_dir)))
    year = history.agg(F.max("year")).first()[0]
    model = L.fit_changes(history, year)
    if model:
        model.write().overwrite().save(f"{out_dir}/model")
    predictions = write_and_read(spark, L.predict_cutoffs(history, model, year), f"{out_dir}/predictions")
    L.prediction_errors(predictions).write.mode("overwrite").json(f"{out_dir}/errors")
    return predictions


def run_student_totals(spark, data_dir):
    return Rec.student_totals(read_table(spark, data_dir, "applicants"))


def run_recommend_cohort(spark, data_dir):
    return Rec.recommend_cohort(report_rows(spark, data_dir), read_table(spark, data_dir, "applicants"))


def run_recommend_programmes(spark: SparkSession, data_dir: str, scores=(8.0, 8.5, 8.0),
                             subject_group: str = "A00", priority_area: str = "KV2",
                             priority_object: str | None = None, major_group: str | None = None,
                             region: str | None = None, school_type: str | None = None,
                             top_n: int = 20, include_risky: bool = True,
                             reference_year: int | None = None) -> DataFrame:
    """Recommendations for one applicant, with the school's cluster and the series forecast."""
    from admitlens.plans.mining import clusters
    report = report_rows(spark, data_dir)
    app = Rec.one_applicant(spark, scores, subject_group, priority_area, priority_object,
                            major_group, region, school_type, include_risky, reference_year)
    recs = Rec.recommend_cohort(report, app, top_n).drop("applicant_id")
    return Rec.enrich(recs, clusters(spark, data_dir), T.forecast_all(report))


def run_exam_stats(spark, data_dir):
    return X.exam_stats(read_table(spark, data_dir, "exam_results"))


def run_exam_total_quantiles(spark, data_dir):
    return X.exam_total_quantiles(read_table(spark, data_dir, "exam_results"))


def run_subject_group_catalog(spark, data_dir):
    return X.subject_group_catalog(processed_rows(spark, data_dir))


def run_exam_vs_cutoff(spark, data_dir):
    return X.exam_vs_cutoff(X.exam_stats(read_table(spark, data_dir, "exam_results")),
                            processed_rows(spark, data_dir))


def run_exam_vs_cutoff_by_year(spark, data_dir, year: int | None = None):
    return X.exam_vs_cutoff_by_year(X.exam_stats(read_table(spark, data_dir, "exam_results")),
                                    processed_rows(spark, data_dir), year)


def run_subject_score_spectrum(spark, data_dir):
    return X.subject_score_spectrum(read_table(spark, data_dir, "exam_results"))


def run_cutoff_selectivity(spark, data_dir):
    return X.cutoff_selectivity(read_table(spark, data_dir, "exam_results"), processed_rows(spark, data_dir))


def run_programmes_by_group(spark, data_dir):
    return X.programmes_by_group(processed_rows(spark, data_dir))


def run_year_overview(spark, data_dir):
    return E.year_overview(processed_rows(spark, data_dir))


def run_describe_scores(spark, data_dir):
    return E.describe(processed_rows(spark, data_dir))


def run_score_histogram(spark, data_dir):
    return E.histogram(processed_rows(spark, data_dir))


def run_score_density(spark, data_dir):
    return E.density(report_rows(spark, data_dir))


def run_value_shares(spark, data_dir):
    return E.value_shares(processed_rows(spark, data_dir))


def run_yearly_mean_band(spark, data_dir):
    return E.yearly_mean_band(processed_rows(spark, data_dir))


def run_group_profile(spark, data_dir):
    return E.group_profile(report_rows(spark, data_dir))


def run_box_stats(spark, data_dir):
    return E.box_stats(processed_rows(spark, data_dir))


def run_top_schools_latest(spark, data_dir):
    return E.top_schools_latest(processed_rows(spark, data_dir))


def run_score_correlations(spark, data_dir):
    return E.correlations(processed_rows(spark, data_dir))


def run_top_group_profile(spark, data_dir):
    return E.top_group_profile(processed_rows(spark, data_dir))


def run_volatile_schools(spark, data_dir):
    return E.volatile_schools(processed_rows(spark, data_dir))


def run_compare_regions(spark, data_dir):
    return E.compare_regions(report_rows(spark, data_dir))


def run_qq_table(spark, data_dir):
    return E.qq_table(processed_rows(spark, data_dir))

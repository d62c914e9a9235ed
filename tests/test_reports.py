import pytest

import admitlens.operators.reports_sql as RS
import admitlens.plans.reports as P
from tests.helpers import duck, same_rows

NAMES = ["school_directory_clean", "admission_report", "yearly_summary", "top_rising_majors",
         "top_falling_majors", "major_group_trend", "competition_share", "region_trend",
         "top_schools_recent", "school_yearly", "stable_schools", "school_type_comparison",
         "region_competition", "school_quota_vs_score", "top_majors_latest", "major_group_yearly",
         "most_offered_majors", "subject_groups_by_major_group", "largest_quota_majors",
         "major_group_heatmap", "yearly_stats", "school_stats", "major_stats", "top_schools_report",
         "school_measures", "kpi_cube", "year_average"]


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_duckdb_sql(spark, sf001, name):
    got = getattr(P, f"run_{name}")(spark, sf001).collect()
    assert same_rows(got, duck(sf001, getattr(RS, f"{name.upper()}_SQL")))


def test_ordered_report_keeps_order(spark, sf001):
    got = [tuple(r) for r in P.run_top_schools_report(spark, sf001).collect()]
    want = duck(sf001, RS.TOP_SCHOOLS_REPORT_SQL)
    assert [g[0] for g in got] == [w[0] for w in want]

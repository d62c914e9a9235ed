"""DuckDB SQL stating what the report jobs return, over the same tables.

Built on the cleaning and feature statements in
:mod:`admitlens.operators.cutoffs_sql`; tests compare each Spark report
with its statement here.
"""

from __future__ import annotations

from admitlens.operators.cutoffs_sql import PROCESSED_CUTOFFS_SQL, half_away

_WS = r"[\s\p{Z}]"


def _tidy(c: str) -> str:
    return f"nullif(nullif(regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g'), 'nan'), '') AS {c}"


SCHOOL_DIRECTORY_CLEAN_SQL = f"""
WITH t AS (
  SELECT {_tidy('school_code')}, {_tidy('school_name')}, {_tidy('province')}, {_tidy('school_type')},
         website, phone, email, established_year, {_tidy('region')}, line_no
  FROM school_directory)
SELECT school_code, school_name, province, school_type, website, phone, email, established_year,
       region, line_no
FROM t WHERE school_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY school_name ORDER BY line_no) = 1
"""

REPORT_ROWS_SQL = f"""
WITH p AS ({PROCESSED_CUTOFFS_SQL}),
d AS ({SCHOOL_DIRECTORY_CLEAN_SQL}),
bc AS (SELECT school_code, arg_min({{'school_type': school_type, 'province': province, 'region': region}}, line_no) AS m
       FROM d WHERE school_code IS NOT NULL GROUP BY school_code),
bn AS (SELECT school_name, arg_min({{'school_type': school_type, 'province': province, 'region': region}}, line_no) AS m
       FROM d GROUP BY school_name),
j AS (SELECT p.*, coalesce(bc.m, bn.m) AS m FROM p
      LEFT JOIN bc ON p.school_code = bc.school_code
      LEFT JOIN bn ON p.school_name = bn.school_name)
SELECT * EXCLUDE (m), m.school_type AS school_type, m.province AS province,
  CASE WHEN contains(lower(m.region), 'bắc') THEN 'B' WHEN contains(lower(m.region), 'trung') THEN 'T'
       WHEN contains(lower(m.region), 'nam') THEN 'N' ELSE 'UK' END AS region_code,
  CASE WHEN year <= 2022 THEN 'Giai đoạn COVID (2020-2022)' ELSE 'Giai đoạn Hậu COVID (2023-2025)' END
    AS period_label
FROM j
"""

ADMISSION_REPORT_SQL = f"""
SELECT school_code, school_name, major_name, subject_group, year, admission_score, quota, major_group,
       competition_level, delta_score, score_trend, school_type, province, region_code, period_label
FROM ({REPORT_ROWS_SQL})
"""


def _mean(col: str = "admission_score") -> str:
    return (f"CAST({half_away(f'sum(CAST({col} * 100 AS BIGINT))', f'count({col})')} AS DOUBLE) / 100")


def _on_report(select: str) -> str:
    return f"WITH r AS ({REPORT_ROWS_SQL})\n{select}"


_STD = "round(stddev_samp(CAST(admission_score AS DOUBLE)), 2)"
_MIN = "CAST(min(admission_score) AS DOUBLE)"
_MAX = "CAST(max(admission_score) AS DOUBLE)"

YEARLY_SUMMARY_SQL = _on_report(f"""
SELECT year, period_label, count(DISTINCT school_name) AS n_schools, count(DISTINCT major_name) AS n_majors,
       count(*) AS n_rows, {_mean()} AS avg_score, {_MIN} AS min_score, {_MAX} AS max_score, {_STD} AS std_score
FROM r GROUP BY year, period_label ORDER BY year""")

_CHANGE = """
SELECT major_name, CAST(lo AS DOUBLE) AS score_start, CAST(hi AS DOUBLE) AS score_end, CAST(hi - lo AS DOUBLE) AS rise
FROM (SELECT major_name, min(CASE WHEN year = 2020 THEN admission_score END) AS lo,
             max(CASE WHEN year = 2025 THEN admission_score END) AS hi
      FROM r WHERE major_name IS NOT NULL AND year IN (2020, 2025) GROUP BY major_name)
WHERE lo IS NOT NULL AND hi IS NOT NULL"""

TOP_RISING_MAJORS_SQL = _on_report(_CHANGE + " ORDER BY rise DESC, major_name LIMIT 10")
TOP_FALLING_MAJORS_SQL = _on_report(_CHANGE + " ORDER BY rise ASC, major_name LIMIT 10")

MAJOR_GROUP_TREND_SQL = _on_report(f"""
SELECT major_group, year, {_mean()} AS avg_score, count(*) AS n_rows FROM r
WHERE major_group IS NOT NULL GROUP BY major_group, year""")

COMPETITION_SHARE_SQL = _on_report(f"""
SELECT year, competition_level, n_rows,
       CAST({half_away('n_rows * 1000', 'sum(n_rows) OVER (PARTITION BY year)')} AS DOUBLE) / 10 AS pct
FROM (SELECT year, competition_level, count(*) AS n_rows FROM r WHERE competition_level IS NOT NULL
      GROUP BY year, competition_level)""")

REGION_TREND_SQL = _on_report(f"""
SELECT region_code, year, {_mean()} AS avg_score, {_mean('delta_score')} AS avg_delta
FROM r GROUP BY region_code, year""")

TOP_SCHOOLS_RECENT_SQL = _on_report(f"""
SELECT school_name, school_type, province, {_mean()} AS avg_score, {_MIN} AS min_score, {_MAX} AS max_score,
       {_STD} AS std_score, count(DISTINCT major_name) AS n_majors
FROM r WHERE year >= 2023 GROUP BY school_name, school_type, province
ORDER BY avg_score DESC, school_name NULLS LAST, school_type NULLS LAST, province NULLS LAST LIMIT 20""")

SCHOOL_YEARLY_SQL = _on_report(f"""
SELECT school_name, year, {_mean()} AS avg_score, count(*) AS n_rows FROM r GROUP BY school_name, year""")

STABLE_SCHOOLS_SQL = _on_report(f"""
SELECT school_name, count(DISTINCT year) AS n_years, {_mean()} AS avg_score,
       round(stddev_samp(CAST(admission_score AS DOUBLE)), 3) AS std_score
FROM r GROUP BY school_name HAVING count(DISTINCT year) >= 4
ORDER BY std_score NULLS LAST, school_name NULLS LAST LIMIT 15""")

SCHOOL_TYPE_COMPARISON_SQL = _on_report(f"""
SELECT school_type, year, count(DISTINCT school_name) AS n_schools, {_mean()} AS avg_score,
       {_MIN} AS min_score, {_MAX} AS max_score
FROM r WHERE school_type IS NOT NULL GROUP BY school_type, year""")

REGION_COMPETITION_SQL = _on_report(f"""
SELECT region_code, competition_level, count(*) AS n_rows, {_mean()} AS avg_score
FROM r WHERE competition_level IS NOT NULL GROUP BY region_code, competition_level""")

SCHOOL_QUOTA_VS_SCORE_SQL = _on_report(f"""
SELECT school_name, year, CAST(sum(quota) AS BIGINT) AS total_quota, {_mean()} AS avg_score
FROM r WHERE quota IS NOT NULL GROUP BY school_name, year""")

TOP_MAJORS_LATEST_SQL = _on_report(f"""
SELECT major_name, year, count(DISTINCT school_name) AS n_schools, {_mean()} AS avg_score,
       {_MAX} AS max_score, {_MIN} AS min_score
FROM r WHERE year = (SELECT max(year) FROM r) AND major_name IS NOT NULL GROUP BY major_name, year
ORDER BY avg_score DESC, major_name LIMIT 20""")

MAJOR_GROUP_YEARLY_SQL = _on_report(f"""
SELECT major_group, year, count(DISTINCT major_name) AS n_majors, count(DISTINCT school_name) AS n_schools,
       {_mean()} AS avg_score, {_MAX} AS max_score, {_MIN} AS min_score
FROM r WHERE major_group IS NOT NULL AND major_group <> 'Khác' GROUP BY major_group, year""")

MOST_OFFERED_MAJORS_SQL = _on_report(f"""
SELECT major_name, count(DISTINCT school_name) AS n_schools, {_mean()} AS avg_score
FROM r WHERE major_name IS NOT NULL GROUP BY major_name ORDER BY n_schools DESC, major_name LIMIT 20""")

SUBJECT_GROUPS_BY_MAJOR_GROUP_SQL = _on_report(f"""
SELECT major_group, subject_group, count(*) AS n_rows, {_mean()} AS avg_score
FROM r WHERE major_group IS NOT NULL AND subject_group IS NOT NULL GROUP BY major_group, subject_group""")

LARGEST_QUOTA_MAJORS_SQL = _on_report("""
SELECT major_name, year, CAST(sum(quota) AS BIGINT) AS total_quota, count(DISTINCT school_name) AS n_schools
FROM r WHERE quota IS NOT NULL GROUP BY major_name, year
ORDER BY year, total_quota DESC, major_name NULLS LAST LIMIT 30""")

MAJOR_GROUP_HEATMAP_SQL = _on_report(", ".join(
    ["SELECT major_group"] +
    [f"CAST({half_away(f'sum(CASE WHEN year = {y} THEN CAST(admission_score * 100 AS BIGINT) END)', f'count(CASE WHEN year = {y} THEN admission_score END)')} AS DOUBLE) / 100 AS y{y}"
     for y in range(2018, 2026)]) + " FROM r WHERE major_group IS NOT NULL AND major_group <> 'Khác' GROUP BY major_group")

YEARLY_STATS_SQL = _on_report(f"""
SELECT year, count(DISTINCT school_name) AS n_schools, count(DISTINCT major_name) AS n_majors, count(*) AS n_rows,
       {_mean()} AS avg_score, {_MIN} AS min_score, {_MAX} AS max_score, {_STD} AS std_score
FROM r WHERE major_name IS NOT NULL GROUP BY year""")

SCHOOL_STATS_SQL = _on_report(f"""
SELECT school_name, school_type, province, year, {_mean()} AS avg_score, {_MIN} AS min_score, {_MAX} AS max_score,
       CAST(sum(quota) AS BIGINT) AS total_quota, count(*) AS num_majors
FROM r GROUP BY school_name, school_type, province, year""")

MAJOR_STATS_SQL = _on_report(f"""
SELECT major_name, major_group, year, count(DISTINCT school_name) AS n_schools, {_mean()} AS avg_score,
       {_MAX} AS max_score, {_MIN} AS min_score, {_mean('delta_score')} AS avg_delta
FROM r GROUP BY major_name, major_group, year""")

TOP_SCHOOLS_REPORT_SQL = _on_report(f"""
SELECT school_name, school_type, province, region_code, {_mean()} AS avg_score, {_MAX} AS max_score,
       count(*) AS n_rows
FROM r GROUP BY school_name, school_type, province, region_code
ORDER BY avg_score DESC, school_name NULLS LAST, school_type NULLS LAST, province NULLS LAST, region_code NULLS LAST""")

SCHOOL_MEASURES_SQL = _on_report(f"""
SELECT school_name, {_mean()} AS avg_score, count(DISTINCT major_name) AS n_majors,
       CAST(sum(quota) AS BIGINT) AS total_quota
FROM r GROUP BY school_name""")

KPI_CUBE_SQL = _on_report(f"""
SELECT year, region_code, school_type, major_group,
       CAST(grouping(year, region_code, school_type, major_group) AS INTEGER) AS rolled,
       count(*) AS n_rows, count(DISTINCT school_name) AS n_schools, count(DISTINCT major_name) AS n_majors,
       {_mean()} AS avg_score, {_MAX} AS max_score, {_MIN} AS min_score, {_mean('delta_score')} AS avg_delta
FROM r GROUP BY CUBE (year, region_code, school_type, major_group)""")

YEAR_AVERAGE_SQL = _on_report(f"""
SELECT s.*, y.year_avg FROM
  (SELECT year, region_code, school_type, major_group, {_mean()} AS avg_score, count(*) AS n_rows
   FROM r GROUP BY year, region_code, school_type, major_group) s
LEFT JOIN (SELECT year, {_mean()} AS year_avg FROM r GROUP BY year) y ON s.year = y.year""")

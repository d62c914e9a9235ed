"""DuckDB SQL stating what the exam, exploration, forecast and ranking jobs return.

Tests compare each Spark job with its statement here, over the same tables.
"""

from __future__ import annotations

from admitlens.functions import rules
from admitlens.operators.cutoffs_sql import (CLEAN_CUTOFFS_SQL, PARSED_CUTOFFS_SQL, PROCESSED_CUTOFFS_SQL,
                                             half_away)
from admitlens.operators.reports_sql import REPORT_ROWS_SQL


def _mean(col: str = "admission_score") -> str:
    return f"CAST({half_away(f'sum(CAST({col} * 100 AS BIGINT))', f'count({col})')} AS DOUBLE) / 100"


def _on_processed(select: str) -> str:
    return f"WITH p AS ({PROCESSED_CUTOFFS_SQL})\n{select}"


def _on_report(select: str) -> str:
    return f"WITH r AS ({REPORT_ROWS_SQL})\n{select}"


_EXAM_LONG = " UNION ALL ".join(
    f"SELECT TRY_CAST(split_part(nam, '-', 1) AS INTEGER) + 2000 AS year, '{code}' AS subject_group, "
    f"{col} AS total FROM exam_results WHERE {col} IS NOT NULL"
    for col, code in rules.EXAM_TOTAL_COLUMNS)

EXAM_STATS_SQL = f"""
SELECT subject_group, year, count(*) AS count,
       CAST({half_away('sum(CAST(round(total * 100) AS BIGINT))', 'count(*)')} AS DOUBLE) / 100 AS mean,
       min(total) AS min, max(total) AS max
FROM ({_EXAM_LONG}) GROUP BY subject_group, year"""

_SUBJECTS = ", ".join(
    f"('{code}', [{', '.join(repr(s) for s in subs)}])" for code, subs in rules.SUBJECT_GROUP_SUBJECTS.items())

SUBJECT_GROUP_CATALOG_SQL = _on_processed(f"""
SELECT c.subject_group, c.n_rows, coalesce(l.subjects, CAST([] AS VARCHAR[])) AS subjects
FROM (SELECT subject_group, count(*) AS n_rows FROM p WHERE subject_group IS NOT NULL GROUP BY subject_group) c
LEFT JOIN (VALUES {_SUBJECTS}) l(code, subjects) ON c.subject_group = l.code
ORDER BY n_rows DESC, subject_group""")

EXAM_VS_CUTOFF_SQL = f"""
WITH p AS ({PROCESSED_CUTOFFS_SQL}), s AS ({EXAM_STATS_SQL}),
e AS (SELECT subject_group, sum(count) AS exam_count,
             CAST({half_away('sum(count * CAST(round(mean * 100) AS BIGINT))', 'sum(count)')} AS DOUBLE) / 100 AS exam_mean,
             min(min) AS exam_min, max(max) AS exam_max FROM s GROUP BY subject_group),
c AS (SELECT subject_group, {_mean()} AS cutoff_mean, CAST(min(admission_score) AS DOUBLE) AS cutoff_min,
             CAST(max(admission_score) AS DOUBLE) AS cutoff_max, count(DISTINCT major_name) AS n_majors
      FROM p WHERE subject_group IS NOT NULL GROUP BY subject_group)
SELECT coalesce(e.subject_group, c.subject_group) AS subject_group, CAST(exam_count AS BIGINT) AS exam_count,
       exam_mean, exam_min, exam_max, cutoff_mean, cutoff_min, cutoff_max, coalesce(n_majors, 0) AS n_majors
FROM e FULL OUTER JOIN c ON e.subject_group = c.subject_group"""

YEAR_OVERVIEW_SQL = _on_processed("""
SELECT year, count(*) AS n_rows, count(DISTINCT school_name) AS n_schools, count(DISTINCT major_name) AS n_majors,
       count(DISTINCT subject_group) AS n_subject_groups, CAST(avg(admission_score) AS DOUBLE) AS avg_score,
       CAST(sum(quota) AS BIGINT) AS total_quota
FROM p GROUP BY year""")

VALUE_SHARES_SQL = _on_processed(" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS n_rows, "
    f"CAST({half_away('count(*) * 10000', '(SELECT count(*) FROM p)')} AS DOUBLE) / 100 AS pct FROM p GROUP BY {c}"
    for c in ["competition_level", "score_trend", "subject_group"]))

STUDENT_TOTALS_SQL = f"""
SELECT applicant_id,
  CASE WHEN score_1 IS NULL OR score_2 IS NULL OR score_3 IS NULL THEN NULL ELSE
  CAST(least(CAST(round(score_1 * 100) AS BIGINT) + CAST(round(score_2 * 100) AS BIGINT)
             + CAST(round(score_3 * 100) AS BIGINT), 3000)
       + CASE upper(trim(priority_area)) WHEN 'KV1' THEN 75 WHEN 'KV2-NT' THEN 50 WHEN 'KV2' THEN 25 ELSE 0 END
       + CASE upper(trim(priority_object)) WHEN 'UT1' THEN 200 WHEN 'UT2' THEN 100 ELSE 0 END AS DOUBLE) / 100
  END AS total
FROM applicants"""

SCORE_RANK_SQL = _on_report(f"""
SELECT entity_type, entity, avg_score,
       CAST(rank() OVER (PARTITION BY entity_type ORDER BY avg_score DESC) AS INTEGER) AS rank
FROM (SELECT 'school' AS entity_type, school_name AS entity, {_mean()} AS avg_score FROM r GROUP BY school_name
      UNION ALL
      SELECT 'major', major_name, {_mean()} FROM r WHERE major_name IS NOT NULL GROUP BY major_name)""")

MAJOR_MEASURES_SQL = _on_report(f"""
SELECT m.major_name, m.major_group, g.group_avg, m.n_schools
FROM (SELECT major_name, major_group, count(DISTINCT school_name) AS n_schools FROM r
      WHERE major_name IS NOT NULL GROUP BY major_name, major_group) m
LEFT JOIN (SELECT major_group, {_mean()} AS group_avg FROM r GROUP BY major_group) g
  ON m.major_group IS NOT DISTINCT FROM g.major_group""")

YOY_CHANGE_SQL = _on_report(f"""
, a AS (SELECT major_group, year, CAST(sum(CAST(admission_score * 100 AS BIGINT)) AS HUGEINT) AS s,
                  CAST(count(admission_score) AS HUGEINT) AS n
           FROM r WHERE major_group IS NOT NULL GROUP BY major_group, year)
SELECT a.major_group, a.year, CAST({half_away('a.s', 'a.n')} AS DOUBLE) / 100 AS avg_score,
       CAST({half_away('b.s', 'b.n')} AS DOUBLE) / 100 AS prev_avg,
       CASE WHEN b.s IS NOT NULL THEN CAST({half_away('a.s * b.n - b.s * a.n', 'a.n * b.n')} AS DOUBLE) / 100 END AS change,
       CASE WHEN b.s IS NULL THEN NULL WHEN b.s = 0 THEN 0.0
            ELSE CAST({half_away('(a.s * b.n - b.s * a.n) * 10000', 'b.s * a.n')} AS DOUBLE) / 100 END AS change_pct
FROM a LEFT JOIN a b ON a.major_group = b.major_group AND b.year = a.year - 1""".replace("\n, a AS", ", a AS", 1))

SCHOOL_YEAR_MATRIX_SQL = _on_processed(", ".join(
    ["SELECT school_name"] +
    [f"CAST({half_away(f'sum(CASE WHEN year = {y} THEN CAST(admission_score * 100 AS BIGINT) END)', f'count(CASE WHEN year = {y} THEN admission_score END)')} AS DOUBLE) / 100 AS y{y}"
     for y in range(2018, 2026)]) + " FROM p GROUP BY school_name")

TOP_SCHOOLS_LATEST_SQL = _on_processed("""
SELECT school_name, year, CAST(avg(admission_score) AS DOUBLE) AS avg_score, count(*) AS n_rows
FROM p WHERE year = (SELECT max(year) FROM p) GROUP BY school_name, year
ORDER BY avg_score DESC, school_name LIMIT 10""")

VOLATILE_SCHOOLS_SQL = _on_processed("""
SELECT school_name, count(*) AS n_rows, stddev_samp(CAST(admission_score AS DOUBLE)) AS std_score
FROM p GROUP BY school_name HAVING count(*) >= 2 ORDER BY std_score DESC, school_name LIMIT 10""")

DESCRIBE_SCORES_SQL = _on_processed(" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS std, CAST(min({c}) AS DOUBLE) AS min, "
    f"quantile_cont(CAST({c} AS DOUBLE), 0.25) AS q25, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS q50, "
    f"quantile_cont(CAST({c} AS DOUBLE), 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM p"
    for c in ["admission_score", "delta_score"]))

TOP_GROUP_PROFILE_SQL = _on_processed("""
SELECT subject_group, count(*) AS count, avg(CAST(admission_score AS DOUBLE)) AS mean,
       quantile_cont(CAST(admission_score AS DOUBLE), 0.5) AS median, stddev_samp(CAST(admission_score AS DOUBLE)) AS std
FROM p WHERE subject_group IN (SELECT subject_group FROM p WHERE subject_group IS NOT NULL GROUP BY subject_group
                               ORDER BY count(*) DESC, subject_group LIMIT 5)
GROUP BY subject_group""")

SCHOOL_FEATURES_SQL = _on_processed(f"""
SELECT school_name, {_mean()} AS avg_score, CAST(max(admission_score) AS DOUBLE) AS max_score,
       CAST(min(admission_score) AS DOUBLE) AS min_score,
       coalesce(round(stddev_samp(CAST(admission_score AS DOUBLE)), 2), 0.0) AS std_score,
       count(DISTINCT major_name) AS n_majors, coalesce({_mean('delta_score')}, 0.0) AS avg_delta,
       CAST(coalesce(sum(quota), 0) AS BIGINT) AS total_quota
FROM p WHERE school_name IS NOT NULL GROUP BY school_name""")

MAJOR_FEATURES_SQL = _on_processed(f"""
SELECT major_name, {_mean()} AS avg_score, count(DISTINCT school_name) AS n_schools,
       coalesce({_mean('delta_score')}, 0.0) AS avg_delta,
       coalesce(round(var_samp(CAST(admission_score AS DOUBLE)), 2), 0.0) AS score_var
FROM p WHERE major_name IS NOT NULL GROUP BY major_name""")

PROGRAMMES_BY_GROUP_SQL = _on_processed(f"""
, y AS (SELECT * FROM p WHERE year = (SELECT max(year) FROM p)),
t AS (SELECT subject_group, count(*) AS group_rows, {_mean()} AS group_avg FROM y GROUP BY subject_group),
k AS (SELECT *, row_number() OVER (PARTITION BY subject_group ORDER BY admission_score DESC, school_name, major_name) AS rank
      FROM y QUALIFY rank <= 50),
s AS (SELECT school_name, major_name, subject_group, {_mean()} AS series_avg FROM p GROUP BY ALL)
SELECT k.subject_group, CAST(k.rank AS INTEGER) AS rank, k.school_name, k.major_name,
       CAST(k.admission_score AS DOUBLE) AS cutoff, s.series_avg, t.group_rows, t.group_avg
FROM k JOIN t ON k.subject_group = t.subject_group
LEFT JOIN s ON k.school_name IS NOT DISTINCT FROM s.school_name AND k.major_name IS NOT DISTINCT FROM s.major_name
          AND k.subject_group IS NOT DISTINCT FROM s.subject_group""".replace("\n, y AS", ", y AS", 1))

_SUMS = """
SELECT school_name, major_name, subject_group, CAST(count(*) AS HUGEINT) AS n,
       CAST(sum(year) AS HUGEINT) AS sx, CAST(sum(CAST(admission_score * 100 AS BIGINT)) AS HUGEINT) AS sy,
       CAST(sum(CAST(year AS HUGEINT) * year) AS HUGEINT) AS sxx,
       CAST(sum(CAST(year AS HUGEINT) * CAST(admission_score * 100 AS BIGINT)) AS HUGEINT) AS sxy,
       CAST(sum(CAST(admission_score * 100 AS HUGEINT) * CAST(admission_score * 100 AS BIGINT)) AS HUGEINT) AS syy,
       arg_max(year, year) AS last_year, CAST(arg_max(admission_score * 100, year) AS HUGEINT) AS last_h
FROM p WHERE school_name IS NOT NULL AND major_name IS NOT NULL AND subject_group IS NOT NULL
GROUP BY school_name, major_name, subject_group"""

FORECAST_CUTOFFS_SQL = _on_processed(f"""
, s AS ({_SUMS}),
l AS (SELECT *, n * sxx - sx * sx AS A, n * sxy - sx * sy AS B, n * syy - sy * sy AS C FROM s WHERE n >= 3),
f AS (SELECT *, sy * A + B * (n * 2026 - sx) AS pnum, n * A AS pden,
             CAST(A * C - B * B AS DOUBLE) / CAST(A * n * n AS DOUBLE) AS var FROM l)
SELECT school_name, major_name, subject_group, last_year AS last_known_year,
       CAST(last_h AS DOUBLE) / 100 AS last_known_score, 2026 AS forecast_year,
       least(greatest(CAST({half_away('pnum', 'pden')} AS DOUBLE) / 100, 0.0), 30.0) AS predicted_score,
       CASE WHEN A * C - B * B > 0 THEN round(CAST(pnum AS DOUBLE) / CAST(pden AS DOUBLE) / 100 - 1.96 * sqrt(var) / 100, 2) END AS lower_bound,
       CASE WHEN A * C - B * B > 0 THEN round(CAST(pnum AS DOUBLE) / CAST(pden AS DOUBLE) / 100 + 1.96 * sqrt(var) / 100, 2) END AS upper_bound,
       'LinearRegression' AS model_used,
       CASE WHEN pnum - last_h * pden > 0 THEN 'Tăng' WHEN pnum - last_h * pden < 0 THEN 'Giảm' ELSE 'Ổn định' END AS trend,
       CAST({half_away('pnum - last_h * pden', 'pden')} AS DOUBLE) / 100 AS delta_forecast,
       CAST(n AS INTEGER) AS n_years_data
FROM f""".replace("\n, s AS", ", s AS", 1))

TRANSACTIONS_SQL = _on_report("""
SELECT school_name, major_name, subject_group, year, items FROM (
  SELECT school_name, major_name, subject_group, year, list_filter([
    CASE WHEN major_group IS NOT NULL AND major_group <> 'Khác' THEN 'Ngành:' || major_group END,
    CASE WHEN subject_group IS NOT NULL AND subject_group <> 'Không xác định' THEN 'TH:' || subject_group END,
    CASE WHEN competition_level IS NOT NULL THEN 'Cạnh tranh:' || competition_level END,
    CASE WHEN score_trend IS NOT NULL AND score_trend <> 'Không xác định' THEN 'Xu hướng:' || score_trend END,
    CASE WHEN school_type IS NOT NULL THEN 'Loại:' || school_type END], lambda x: x IS NOT NULL) AS items
  FROM r) WHERE len(items) >= 2""")

MAJOR_GROUPS_SQL = f"""
WITH c AS ({CLEAN_CUTOFFS_SQL})
SELECT DISTINCT major_name, {" ".join(["CASE"] + [f"WHEN contains(lower(major_name), '{kw}') THEN '{label}'" for kw, label in rules.flatten(rules.MAJOR_GROUP_KEYWORDS)] + ["ELSE 'Khác' END"])} AS major_group
FROM c WHERE major_name IS NOT NULL"""

CLEANING_REPORT_SQL = f"""
WITH s AS (
  SELECT ingest_id, school_name, major_name, subject_group, year, score_value,
         school_name IS NULL OR score_value IS NULL OR year IS NULL AS missing
  FROM ({PARSED_CUTOFFS_SQL})),
f AS (SELECT *, row_number() OVER (PARTITION BY school_name, major_name, coalesce(subject_group, 'Không xác định'), year
                                   ORDER BY ingest_id) AS rn
      FROM s WHERE NOT missing)
SELECT (SELECT count(*) FROM s) AS rows_in, (SELECT count(*) FROM s WHERE missing) AS missing_required,
       (SELECT count(*) FROM f WHERE rn > 1) AS duplicates,
       (SELECT count(*) FROM f WHERE rn = 1 AND NOT (score_value BETWEEN 0 AND 30 AND year BETWEEN 2000 AND 2030)) AS out_of_range,
       (SELECT count(*) FROM f WHERE rn = 1 AND score_value BETWEEN 0 AND 30 AND year BETWEEN 2000 AND 2030) AS rows_out,
       CASE WHEN (SELECT count(*) FROM s) > 0 THEN CAST({half_away(
           '(SELECT count(*) FROM f WHERE rn = 1 AND score_value BETWEEN 0 AND 30 AND year BETWEEN 2000 AND 2030) * 10000',
           '(SELECT count(*) FROM s)')} AS DOUBLE) / 100 END AS retained_pct"""

ASSIGN_MAJOR_CODES_SQL = f"""
WITH c AS ({CLEAN_CUTOFFS_SQL.replace('SELECT school_code, school_name, major_code', 'SELECT ingest_id, school_code, school_name, major_code', 1)})
SELECT major_name,
  CASE WHEN major_name IS NULL THEN '' ELSE '7' || lpad(CAST(CAST(('0x' || substr(md5(lower(regexp_replace(major_name, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'))), 1, 6)) AS BIGINT) % 1000000 AS VARCHAR), 6, '0') END AS hashed_code,
  coalesce(arg_min(major_code, ingest_id) FILTER (WHERE major_code IS NOT NULL),
           CASE WHEN major_name IS NULL THEN '' ELSE '7' || lpad(CAST(CAST(('0x' || substr(md5(lower(regexp_replace(major_name, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'))), 1, 6)) AS BIGINT) % 1000000 AS VARCHAR), 6, '0') END) AS major_code
FROM c GROUP BY major_name"""

FORECAST_MOVERS_SQL = f"""
WITH f AS ({FORECAST_CUTOFFS_SQL})
SELECT * FROM (SELECT 'rise' AS direction, school_name, major_name, subject_group, last_known_score, predicted_score,
                      delta_forecast FROM f ORDER BY delta_forecast DESC, school_name, major_name, subject_group LIMIT 20)
UNION ALL
SELECT * FROM (SELECT 'fall', school_name, major_name, subject_group, last_known_score, predicted_score,
                      delta_forecast FROM f ORDER BY delta_forecast ASC, school_name, major_name, subject_group LIMIT 20)"""

FORECAST_VS_ACTUAL_SQL = f"""
WITH f AS ({FORECAST_CUTOFFS_SQL}), r AS ({REPORT_ROWS_SQL}),
m AS (SELECT school_name, major_name, subject_group, {_mean()} AS avg_score FROM r GROUP BY ALL)
SELECT f.school_name, f.major_name, f.subject_group, m.avg_score, f.predicted_score,
       round(f.predicted_score - m.avg_score, 2) AS diff,
       CASE WHEN round(f.predicted_score - m.avg_score, 2) > 0.5 THEN 'Tăng'
            WHEN round(f.predicted_score - m.avg_score, 2) < -0.5 THEN 'Giảm' ELSE 'Ổn định' END AS direction
FROM f JOIN m USING (school_name, major_name, subject_group)"""

YEARLY_MEAN_BAND_SQL = _on_processed("""
SELECT scope, year, count(x) AS n, avg(x) AS mean,
       CASE WHEN count(x) >= 2 THEN avg(x) - 1.96 * stddev_samp(x) / sqrt(count(x)) END AS lower,
       CASE WHEN count(x) >= 2 THEN avg(x) + 1.96 * stddev_samp(x) / sqrt(count(x)) END AS upper
FROM (SELECT 'all' AS scope, year, CAST(admission_score AS DOUBLE) AS x FROM p
      UNION ALL SELECT major_group, year, CAST(admission_score AS DOUBLE) FROM p WHERE major_group IS NOT NULL)
GROUP BY scope, year""")

GROUP_PROFILE_SQL = _on_report(" UNION ALL ".join(
    f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS value, count(*) AS count, avg(CAST(admission_score AS DOUBLE)) AS mean, "
    f"quantile_cont(CAST(admission_score AS DOUBLE), 0.5) AS median, stddev_samp(CAST(admission_score AS DOUBLE)) AS std, "
    f"CAST(min(admission_score) AS DOUBLE) AS min, CAST(max(admission_score) AS DOUBLE) AS max FROM r WHERE {d} IS NOT NULL GROUP BY {d}"
    for d in ["period_label", "school_type", "major_group"]))

BOX_STATS_SQL = _on_processed(f"""
, l AS ({" UNION ALL ".join(f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS value, CAST(admission_score AS DOUBLE) AS x FROM p WHERE {d} IS NOT NULL" for d in ["year", "major_group", "subject_group"])}),
q AS (SELECT dimension, value, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM l GROUP BY ALL),
w AS (SELECT q.*, min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
             max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
      FROM q JOIN l USING (dimension, value) GROUP BY ALL)
SELECT w.*, (SELECT count(*) FROM l WHERE l.dimension = w.dimension AND l.value = w.value
             AND (l.x < w.lower_whisker OR l.x > w.upper_whisker)) AS n_outliers FROM w""".replace("\n, l AS", ", l AS", 1))

SCORE_CORRELATIONS_SQL = _on_processed(" UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n_pairs, "
    f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 "
    f"AND var_pop(CAST({a} AS DOUBLE)) FILTER (WHERE {b} IS NOT NULL) > 0 AND var_pop(CAST({b} AS DOUBLE)) FILTER (WHERE {a} IS NOT NULL) > 0 "
    f"THEN corr(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) END AS r FROM p"
    for a, b in [("quota", "admission_score"), ("quota", "delta_score"), ("admission_score", "delta_score")]))


def _hist(col: str, bins: int) -> str:
    h = f"CAST({col} * 100 AS BIGINT)"
    return f"""
SELECT '{col}' AS column_name, CAST(b.bin AS INTEGER) AS bin,
       CASE WHEN mx = mn THEN mn / 100.0 - 0.5 ELSE mn / 100.0 END
         + b.bin * CASE WHEN mx = mn THEN 1.0 / {bins} ELSE (mx - mn) / 100.0 / {bins} END AS lower,
       CASE WHEN mx = mn THEN mn / 100.0 - 0.5 ELSE mn / 100.0 END
         + (b.bin + 1) * CASE WHEN mx = mn THEN 1.0 / {bins} ELSE (mx - mn) / 100.0 / {bins} END AS upper,
       coalesce(c.cnt, 0) AS count
FROM (SELECT min({h}) AS mn, max({h}) AS mx FROM p WHERE {col} IS NOT NULL) g
CROSS JOIN range({bins}) b(bin)
LEFT JOIN (SELECT CASE WHEN g2.mx = g2.mn THEN {bins // 2}
                       ELSE least(({h} - g2.mn) * {bins} // (g2.mx - g2.mn), {bins - 1}) END AS bin, count(*) AS cnt
           FROM p, (SELECT min({h}) AS mn, max({h}) AS mx FROM p WHERE {col} IS NOT NULL) g2
           WHERE {col} IS NOT NULL GROUP BY 1) c ON c.bin = b.bin
WHERE g.mn IS NOT NULL"""


SCORE_HISTOGRAM_SQL = _on_processed(_hist("admission_score", 30) + " UNION ALL " + _hist("delta_score", 25))

COMPARE_REGIONS_SQL = _on_report("""
, g AS (SELECT region_code, count(admission_score) AS n, avg(CAST(admission_score AS DOUBLE)) AS m,
               var_samp(CAST(admission_score AS DOUBLE)) AS v FROM r GROUP BY region_code HAVING count(admission_score) >= 2),
t AS (SELECT count(*) AS k, sum(n) AS nn, sum(n * m) / sum(n) AS gm FROM g),
a AS (SELECT t.k, t.nn, sum(g.n * (g.m - t.gm) ^ 2) AS ssb, sum((g.n - 1) * g.v) AS ssw FROM g, t GROUP BY t.k, t.nn)
SELECT 'welch_t' AS test, x.region_code AS group_a, y.region_code AS group_b,
       CASE WHEN x.v / x.n + y.v / y.n > 0 THEN (x.m - y.m) / sqrt(x.v / x.n + y.v / y.n) END AS statistic,
       CAST(NULL AS DOUBLE) AS df1,
       CASE WHEN x.v / x.n + y.v / y.n > 0 THEN (x.v / x.n + y.v / y.n) ^ 2
            / ((x.v / x.n) ^ 2 / (x.n - 1) + (y.v / y.n) ^ 2 / (y.n - 1)) END AS df2
FROM g x JOIN g y ON x.region_code < y.region_code
UNION ALL
SELECT 'anova_f', NULL, NULL,
       CASE WHEN k >= 2 AND ssw > 0 THEN (ssb / (k - 1)) / (ssw / (nn - k)) END,
       CASE WHEN k >= 2 AND ssw > 0 THEN CAST(k - 1 AS DOUBLE) END,
       CASE WHEN k >= 2 AND ssw > 0 THEN CAST(nn - k AS DOUBLE) END
FROM (SELECT * FROM a UNION ALL SELECT 0, 0, NULL, NULL WHERE NOT EXISTS (SELECT 1 FROM a))""".replace("\n, g AS", ", g AS", 1))

BACKTEST_FORECASTS_SQL = _on_processed("""
, s AS (SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY school_name, major_name, subject_group) AS n
        FROM p WHERE school_name IS NOT NULL AND major_name IS NOT NULL AND subject_group IS NOT NULL
        WINDOW w AS (PARTITION BY school_name, major_name, subject_group ORDER BY year)),
k AS (SELECT * FROM s WHERE n >= 4),
tr AS (SELECT school_name, major_name, subject_group, CAST(count(*) AS HUGEINT) AS c, CAST(sum(year) AS HUGEINT) AS sx,
              CAST(sum(CAST(admission_score * 100 AS BIGINT)) AS HUGEINT) AS sy,
              CAST(sum(CAST(year AS HUGEINT) * year) AS HUGEINT) AS sxx,
              CAST(sum(CAST(year AS HUGEINT) * CAST(admission_score * 100 AS BIGINT)) AS HUGEINT) AS sxy
       FROM k WHERE rn <= greatest(1, floor(n * 0.8)) GROUP BY ALL),
te AS (SELECT school_name, major_name, subject_group, year AS ty, CAST(admission_score AS DOUBLE) AS actual FROM k WHERE rn = n),
f AS (SELECT te.*, tr.*, tr.c * tr.sxx - tr.sx * tr.sx AS A, tr.c * tr.sxy - tr.sx * tr.sy AS B FROM tr JOIN te USING (school_name, major_name, subject_group)),
e AS (SELECT CASE WHEN A = 0 THEN CAST(sy AS DOUBLE) / CAST(c AS DOUBLE)
                  ELSE CAST(sy * A + B * (c * ty - sx) AS DOUBLE) / CAST(c * A AS DOUBLE) END / 100 - actual AS err, actual FROM f)
SELECT count(*) AS n_series, round(avg(abs(err)), 3) AS mae, round(sqrt(avg(err * err)), 3) AS rmse,
       round(avg(CASE WHEN actual <> 0 THEN abs(err) / actual * 100 END), 2) AS mape FROM e""".replace("\n, s AS", ", s AS", 1))

ETL_CUTOFFS_SQL = _on_processed("""
SELECT school_name, major_name, subject_group, year, admission_score, major_group, competition_level, delta_score,
       delta_score_pct, score_trend, avg_score_school, rank_in_year FROM p""")

SCORE_DENSITY_SQL = _on_report("""
, s AS (SELECT 'all' AS scope, CAST(admission_score AS DOUBLE) AS x FROM r WHERE admission_score IS NOT NULL
        UNION ALL SELECT school_type, CAST(admission_score AS DOUBLE) FROM r
        WHERE school_type IS NOT NULL AND admission_score IS NOT NULL),
p AS (SELECT scope, count(*) AS n, stddev_samp(x) AS sd, min(x) AS mn, max(x) AS mx FROM s GROUP BY scope
      HAVING count(*) >= 2 AND stddev_samp(x) > 0),
h AS (SELECT *, sd * pow(n, -0.2) AS h FROM p),
g AS (SELECT scope, n, h, i AS point, mn - 3 * h + i * ((mx + 3 * h) - (mn - 3 * h)) / 199 AS gx
      FROM h, range(200) t(i)),
c AS (SELECT scope, x, count(*) AS c FROM s GROUP BY scope, x)
SELECT g.scope, CAST(g.point AS INTEGER) AS point, g.gx AS x,
       sum(c.c * exp(-0.5 * pow((g.gx - c.x) / g.h, 2))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN c ON g.scope = c.scope GROUP BY g.scope, g.point, g.gx, g.n, g.h""".replace("\n, s AS", ", s AS", 1))


def _normal_quantiles() -> str:
    from statistics import NormalDist
    return ", ".join(f"({k}, {NormalDist().inv_cdf(k / 100)!r})" for k in range(1, 100))


QQ_TABLE_SQL = _on_processed(f"""
, v AS (SELECT CAST(admission_score AS DOUBLE) AS x FROM p WHERE admission_score IS NOT NULL),
m AS (SELECT count(*) AS n, avg(x) AS mean, stddev_samp(x) AS sd,
             quantile_cont(x, [{", ".join(str(k / 100) for k in range(1, 100))}]) AS qs FROM v)
SELECT CAST(z.k AS INTEGER) AS k, z.k / 100.0 AS p, m.qs[z.k] AS sample_q,
       z.z AS normal_z, m.mean + m.sd * z.z AS theoretical_q
FROM (VALUES {_normal_quantiles()}) z(k, z), m WHERE m.n >= 2""".replace("\n, v AS", ", v AS", 1))

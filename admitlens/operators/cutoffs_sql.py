"""DuckDB SQL stating what the cutoff cleaning and feature jobs return.

Tests run these statements over the same tables (registered as views under
their own names) and compare them with the Spark jobs. They are a second,
independent statement of the rules, not the implementation.
"""

from __future__ import annotations

from admitlens.functions import rules

_WS = r"[\s\p{Z}]"


def _clean_txt(c: str) -> str:
    stripped = f"nfc_normalize(regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g'))"
    return (f"CASE WHEN {c} IS NULL OR {c} IN ('nan', 'None', '') THEN NULL "
            f"ELSE nullif({stripped}, '') END")


def _word(word: str, repl: str, x: str) -> str:
    return (f"regexp_replace({x}, '(^|[^\\p{{L}}\\p{{N}}_]){word}([^\\p{{L}}\\p{{N}}_]|$)', "
            f"'\\1{repl}\\2', 'g')")


def _collapse(x: str) -> str:
    return f"trim(regexp_replace({x}, '{_WS}+', ' ', 'g'))"


def _school(x: str) -> str:
    x = _word("ĐH", "Đại học", x)
    x = _word("HV", "Học viện", x)
    x = _word("TP HCM", "TP.HCM", x)
    x = _word("TP Hồ Chí Minh", "TP.HCM", x)
    return _collapse(x)


def _major_group(x: str) -> str:
    whens = " ".join(f"WHEN contains(lower({x}), '{kw}') THEN '{label}'"
                     for kw, label in rules.flatten(rules.MAJOR_GROUP_KEYWORDS))
    return f"CASE {whens} ELSE 'Khác' END"


def half_away(num: str, den: str) -> str:
    """Integer num / den rounded half away from zero (DuckDB)."""
    return (f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL ELSE "
            f"(CASE WHEN ({num}) < 0 THEN -1 ELSE 1 END) * (CASE WHEN ({den}) < 0 THEN -1 ELSE 1 END) * "
            f"((2 * abs({num}) + abs({den})) // (2 * abs({den}))) END)")


_MAJOR_PREFIX = "regexp_replace(major_name, '^[0-9]{7}" + _WS + "*[-–]" + _WS + "*', '')"

PARSED_CUTOFFS_SQL = f"""
WITH s1 AS (
  SELECT ingest_id,
    {_clean_txt('school_code')} AS school_code,
    {_clean_txt('school_name')} AS school_name,
    {_clean_txt('major_code')} AS major_code,
    {_clean_txt('major_name')} AS major_name,
    {_clean_txt('subject_group')} AS subject_group,
    {_clean_txt('admission_method')} AS admission_method,
    admission_score, quota, year, source_url, crawled_at
  FROM cutoff_rows
), s2 AS (
  SELECT ingest_id, school_code,
    {_school('school_name')} AS school_name,
    major_code,
    {_collapse(_MAJOR_PREFIX)} AS major_name,
    CASE WHEN subject_group IS NULL THEN NULL
         WHEN regexp_matches(regexp_replace(upper(subject_group), '{_WS}', '', 'g'), '^[A-Z][0-9][0-9]')
         THEN substr(regexp_replace(upper(subject_group), '{_WS}', '', 'g'), 1, 3)
         ELSE regexp_replace(upper(subject_group), '{_WS}', '', 'g') END AS subject_group,
    TRY_CAST(replace(admission_score, ',', '.') AS DECIMAL(20,6)) AS score_value,
    TRY_CAST(replace(replace(quota, '.', ''), ',', '') AS INTEGER) AS quota,
    admission_method,
    CASE WHEN TRY_CAST(year AS DECIMAL(20,6)) = floor(TRY_CAST(year AS DECIMAL(20,6)))
         THEN CAST(TRY_CAST(year AS DECIMAL(20,6)) AS INTEGER) END AS year,
    source_url, crawled_at
  FROM s1
)
SELECT * FROM s2
"""

CLEAN_CUTOFFS_SQL = f"""
WITH s2 AS ({PARSED_CUTOFFS_SQL}), s3 AS (
  SELECT * REPLACE (coalesce(subject_group, 'Không xác định') AS subject_group,
                    coalesce(admission_method, 'Xét điểm thi THPT') AS admission_method)
  FROM s2 WHERE school_name IS NOT NULL AND score_value IS NOT NULL AND year IS NOT NULL
), s4 AS (
  SELECT * FROM s3
  QUALIFY row_number() OVER (PARTITION BY school_name, major_name, subject_group, year
                             ORDER BY ingest_id) = 1
)
SELECT school_code, school_name, major_code, major_name, subject_group,
       CAST(score_value AS DECIMAL(5,2)) AS admission_score, quota, admission_method, year,
       source_url, crawled_at
FROM s4 WHERE score_value BETWEEN 0 AND 30 AND year BETWEEN 2000 AND 2030
"""

PROCESSED_CUTOFFS_SQL = f"""
WITH clean AS ({CLEAN_CUTOFFS_SQL}),
d AS (
  SELECT *,
    CASE WHEN school_name IS NOT NULL AND major_name IS NOT NULL AND subject_group IS NOT NULL
         THEN lag(admission_score) OVER (PARTITION BY school_name, major_name, subject_group
                                         ORDER BY year) END AS prev_score,
    sum(CAST(admission_score * 100 AS BIGINT)) OVER (PARTITION BY school_name, year) AS s_sum,
    count(*) OVER (PARTITION BY school_name, year) AS s_n,
    rank() OVER (PARTITION BY year ORDER BY admission_score DESC) AS rank_in_year
  FROM clean
)
SELECT school_code, school_name, major_code, major_name, subject_group, admission_score, quota,
  admission_method, year, source_url, crawled_at,
  {_major_group('major_name')} AS major_group,
  CASE WHEN admission_score >= 25 THEN 'Rất cao' WHEN admission_score >= 22 THEN 'Cao'
       WHEN admission_score >= 18 THEN 'Trung bình' WHEN admission_score IS NOT NULL THEN 'Thấp' END
    AS competition_level,
  CAST(admission_score - prev_score AS DECIMAL(5,2)) AS delta_score,
  CASE WHEN prev_score <> 0 THEN CAST(CAST({half_away(
      "CAST((admission_score - prev_score) * 100 AS BIGINT) * 10000",
      "CAST(prev_score * 100 AS BIGINT)")} AS DECIMAL(12,0)) / 100 AS DECIMAL(7,2)) END
    AS delta_score_pct,
  CASE WHEN prev_score IS NULL THEN 'Không xác định'
       WHEN admission_score - prev_score >= 0.5 THEN 'Tăng'
       WHEN admission_score - prev_score <= -0.5 THEN 'Giảm' ELSE 'Ổn định' END AS score_trend,
  CAST(CAST({half_away('s_sum', 's_n')} AS DECIMAL(12,0)) / 100 AS DECIMAL(5,2)) AS avg_score_school,
  CAST(rank_in_year AS INTEGER) AS rank_in_year
FROM d
"""

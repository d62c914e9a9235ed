"""DuckDB SQL stating what the scraped-data, crawl and page-registry jobs return.

Tests compare each Spark job with its statement here, over the same tables.
"""

from __future__ import annotations

from admitlens.functions import rules
from admitlens.operators.cutoffs_sql import PROCESSED_CUTOFFS_SQL, half_away

_WS = r"[\s\p{Z}]"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _split(x: str, code: str, part: str) -> str:
    t = _trim(f"replace(replace({x}, '–', '-'), '—', '-')")
    pat = f"^({code})\\s*-\\s*(.+)$"
    if part == "code":
        return f"CASE WHEN regexp_matches({t}, '{pat}') THEN upper(regexp_extract({t}, '{pat}', 1)) END"
    return f"CASE WHEN regexp_matches({t}, '{pat}') THEN {_trim(f'regexp_extract({t}, {chr(39)}{pat}{chr(39)}, 2)')} ELSE {t} END"


_UCODE, _MCODE = "[a-zA-Z0-9]{2,6}", "[a-zA-Z0-9_]{4,15}"
_NOVIEW = "replace(major_name_raw, ' (Xem)', '')"

SPLIT_CODE_AND_NAME_SQL = f"""
SELECT kind, raw,
  CASE WHEN kind = 'university' THEN {_split('raw', _UCODE, 'code')} ELSE {_split('raw', _MCODE, 'code')} END AS code,
  CASE WHEN kind = 'university' THEN {_split('raw', _UCODE, 'name')} ELSE {_split('raw', _MCODE, 'name')} END AS name
FROM (SELECT DISTINCT 'university' AS kind, university_name_raw AS raw FROM scraped_universities
      UNION SELECT DISTINCT 'major', {_NOVIEW} FROM scraped_cutoffs)"""

def _val(x: str) -> str:
    digits = f"regexp_replace(replace({x}, ',', '.'), '[^0-9.]', '', 'g')"
    return (f"CASE WHEN regexp_full_match({digits}, '([0-9]+[.]?[0-9]*|[.][0-9]+)') "
            f"THEN TRY_CAST({digits} AS DECIMAL(10,4)) END")


def _scale(v: str) -> str:
    whens = " ".join(f"WHEN {v} > 0 AND {v} <= {s} THEN '{s}'" for s in [30, 40, 100, 150, 1200, 1500])
    return f"CASE {whens} ELSE 'unknown' END"


INFER_SCORE_SCALES_SQL = f"""
SELECT raw, v AS score, {_scale('v')} AS scale
FROM (SELECT raw, {_val('raw')} AS v
      FROM (SELECT DISTINCT cutoff_score_raw AS raw FROM scraped_cutoffs))"""

_GROUPS = ("list_sort(list_distinct(list_filter(string_split_regex(upper(coalesce(x, '')), "
           "'[^\\p{L}\\p{N}_]+'), lambda t: regexp_full_match(t, '[A-Z][0-9]{2}'))))")

EXTRACT_SUBJECT_GROUPS_SQL = f"""
SELECT raw, {_GROUPS.replace('(x,', '(raw,')} AS subject_groups
FROM (SELECT DISTINCT subject_combination_raw AS raw FROM scraped_cutoffs)"""


def _text(c: str) -> str:
    return f"lower(trim(regexp_replace(nfc_normalize(coalesce({c}, '')), '{_WS}+', ' ', 'g')))"


_KW_TEXT = f"{_text('major_name_raw')} || ' | ' || {_text('subject_combination_raw')} || ' | ' || {_text('note_raw')}"


def _first(pairs, want: str, default: str) -> str:
    whens = " ".join(f"WHEN contains(t, '{kw}') THEN '{kw if want == 'keyword' else label}'" for kw, label in pairs)
    return f"CASE {whens} ELSE {default} END"


_METHODS = [rules.METHOD_SPECIAL] + rules.flatten(rules.METHOD_KEYWORDS)

CLASSIFY_METHODS_SQL = f"""
SELECT cutoff_raw_id, {_first(_METHODS, 'label', "'unknown'")} AS admission_method,
       CASE WHEN {_first(_METHODS, 'label', "'unknown'")} = 'unknown' THEN 0.0 ELSE 1.0 END AS confidence,
       {_first(_METHODS, 'keyword', "''")} AS matched_rule
FROM (SELECT cutoff_raw_id, {_KW_TEXT} AS t FROM scraped_cutoffs)"""

CLASSIFY_PROGRAMMES_SQL = f"""
SELECT cutoff_raw_id, {_first(rules.flatten(rules.PROGRAMME_KEYWORDS), 'label', 'NULL')} AS program_type
FROM (SELECT cutoff_raw_id, {_KW_TEXT} AS t FROM scraped_cutoffs)"""

_FP = ("md5(concat_ws('|', coalesce(CAST(year AS VARCHAR), ''), coalesce(university_code_raw, ''), "
       "coalesce(major_name_raw, ''), coalesce(subject_combination_raw, ''), coalesce(cutoff_score_raw, '')))")

DEDUPE_BY_FINGERPRINT_SQL = f"""
SELECT arg_min(cutoff_raw_id, (crawled_at, cutoff_raw_id)) AS cutoff_raw_id, year, university_code_raw, fp AS record_fingerprint
FROM (SELECT *, {_FP} AS fp FROM scraped_cutoffs) GROUP BY year, university_code_raw, fp"""

USABLE_SCRAPED_RECORDS_SQL = f"""
SELECT cutoff_raw_id, major_name_raw, cutoff_score_raw, subject_combination_raw, note_raw FROM scraped_cutoffs
WHERE coalesce({_trim('major_name_raw')}, '') <> ''
  AND (coalesce({_trim('cutoff_score_raw')}, '') <> '' OR coalesce({_trim('subject_combination_raw')}, '') <> ''
       OR coalesce({_trim('note_raw')}, '') <> '')"""

FILTER_PROVINCE_UNIVERSITIES_SQL = """
SELECT university_raw_id, year, university_name_raw, university_code_raw, province_raw
FROM scraped_universities WHERE lower(province_raw) = lower('Hà Nội')"""

NORMALIZE_SCRAPED_CUTOFFS_SQL = f"""
SELECT c.cutoff_raw_id, c.year,
  coalesce({_split('u.university_name_raw', _UCODE, 'code')}, upper(u.university_code_raw)) AS university_code,
  substr({_split('u.university_name_raw', _UCODE, 'name')}, 1, 255) AS university_name,
  u.province_raw AS province,
  {_split(_NOVIEW.replace('major_name_raw', 'c.major_name_raw'), _MCODE, 'code')} AS major_code,
  {_split(_NOVIEW.replace('major_name_raw', 'c.major_name_raw'), _MCODE, 'name')} AS major_name,
  {_val('c.cutoff_score_raw')} AS cutoff_score,
  {_scale(_val('c.cutoff_score_raw'))} AS score_scale,
  lower({_trim('c.education_level_raw')}) AS education_level,
  (SELECT {_first(_METHODS, 'label', "'unknown'")} FROM (SELECT {_KW_TEXT.replace('major_name_raw', 'c.major_name_raw').replace('subject_combination_raw', 'c.subject_combination_raw').replace('note_raw', 'c.note_raw')} AS t)) AS admission_method,
  {_GROUPS.replace('(x,', '(c.subject_combination_raw,')} AS subject_combinations,
  c.source_url, c.crawled_at
FROM scraped_cutoffs c JOIN scraped_universities u ON c.university_raw_id = u.university_raw_id"""

SCORE_ANOMALIES_SQL = f"""
SELECT cutoff_raw_id, year, university_code, major_name, cutoff_score,
       CASE WHEN cutoff_score > 29.5 THEN 'too_high' ELSE 'too_low' END AS flag
FROM ({NORMALIZE_SCRAPED_CUTOFFS_SQL}) WHERE score_scale = '30' AND (cutoff_score > 29.5 OR cutoff_score < 13)"""

STAGE_REPORT_SQL = f"""
SELECT 'universities_raw' AS stage, year, count(*) AS n_rows, CAST(NULL AS BIGINT) AS n_no_score,
       CAST(NULL AS DOUBLE) AS pct_no_score FROM scraped_universities GROUP BY year
UNION ALL SELECT 'cutoffs_raw', year, count(*), NULL, NULL FROM scraped_cutoffs GROUP BY year
UNION ALL SELECT 'cutoffs_normalized', year, count(*), count(*) FILTER (WHERE cutoff_score IS NULL),
       coalesce(CAST({half_away('count(*) FILTER (WHERE cutoff_score IS NULL) * 10000', 'count(*)')} AS DOUBLE) / 100, 0.0)
FROM ({NORMALIZE_SCRAPED_CUTOFFS_SQL}) GROUP BY year"""

RUN_SUMMARY_SQL = """
SELECT r.crawl_run_id, r.status, r.started_at, r.finished_at,
       CAST(floor((epoch_us(r.finished_at) - epoch_us(r.started_at)) / 1000000) AS BIGINT) AS duration_seconds,
       coalesce(p.pages, 0) AS pages, coalesce(p.error_pages, 0) AS error_pages, r.total_failed
FROM crawl_runs r LEFT JOIN (SELECT crawl_run_id, count(*) AS pages,
    count(*) FILTER (WHERE status IN ('failed', 'schema_error')) AS error_pages FROM source_pages GROUP BY crawl_run_id) p
  ON r.crawl_run_id = p.crawl_run_id"""

QUALITY_GATE_SQL = """
WITH p AS (SELECT *, status = 'schema_error' AS e,
             row_number() OVER (PARTITION BY crawl_run_id ORDER BY requested_at, source_page_id)
             - row_number() OVER (PARTITION BY crawl_run_id, status = 'schema_error' ORDER BY requested_at, source_page_id) AS g
           FROM source_pages WHERE status <> 'skipped'),
s AS (SELECT crawl_run_id, max(n) AS streak FROM (SELECT crawl_run_id, g, count(*) AS n FROM p WHERE e GROUP BY ALL) GROUP BY ALL),
r AS (SELECT crawl_run_id, count(*) AS pages,
             count(*) FILTER (WHERE status = 'failed') / count(*) AS http_failure_rate,
             count(*) FILTER (WHERE status = 'schema_error') / count(*) AS parse_failure_rate,
             count(*) FILTER (WHERE status = 'empty') / count(*) AS empty_rate FROM p GROUP BY ALL)
SELECT r.*, CAST(coalesce(s.streak, 0) AS INTEGER) AS max_schema_streak,
       http_failure_rate <= 0.02 AND parse_failure_rate <= 0.02 AND empty_rate <= 0.05 AND coalesce(s.streak, 0) < 3 AS passed
FROM r LEFT JOIN s ON r.crawl_run_id = s.crawl_run_id"""

PAGE_HEALTH_SQL = """
SELECT p.source_page_id, p.crawl_run_id, p.status, coalesce(c.n, 0) AS rows_extracted,
  CASE WHEN p.status IN ('failed', 'schema_error') THEN 'failed'
       WHEN p.status IN ('parsed', 'empty') AND coalesce(c.n, 0) = 0 THEN 'warning' ELSE 'ok' END AS health
FROM source_pages p LEFT JOIN (SELECT source_page_id, count(*) AS n FROM scraped_cutoffs GROUP BY ALL) c
  ON p.source_page_id = c.source_page_id"""

STALE_PAGES_SQL = """
SELECT source_page_id, canonical_url, year, requested_at, e AS expires_at FROM (
  SELECT *, requested_at + to_days(CASE WHEN year <= 2023 THEN 365 WHEN year = 2024 THEN 180 ELSE 30 END) AS e
  FROM source_pages WHERE requested_at IS NOT NULL) WHERE e < TIMESTAMP '2026-01-01 00:00:00'"""

VALIDATE_CUTOFFS_SQL = f"""
WITH p AS ({PROCESSED_CUTOFFS_SQL}),
a AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE school_name IS NULL) AS ns, count(*) FILTER (WHERE admission_score IS NULL) AS nsc,
  count(*) FILTER (WHERE year IS NULL) AS ny, count(*) FILTER (WHERE NOT admission_score BETWEEN 0 AND 30) AS oor,
  count(*) FILTER (WHERE year IS NULL OR NOT year BETWEEN 2015 AND 2030) AS yi,
  count(*) FILTER (WHERE quota IS NOT NULL AND NOT quota BETWEEN 1 AND 50000) AS qo,
  count(*) FILTER (WHERE length(school_name) < 5) AS sn FROM p)
SELECT 'empty_table' AS check, CASE WHEN n = 0 THEN 'error' ELSE 'ok' END AS severity, CASE WHEN n = 0 THEN 1 ELSE 0 END AS failing_rows FROM a
UNION ALL SELECT 'null_school_name', CASE WHEN ns > n * 0.1 THEN 'error' WHEN ns > 0 THEN 'warning' ELSE 'ok' END, ns FROM a
UNION ALL SELECT 'null_admission_score', CASE WHEN nsc > n * 0.1 THEN 'error' WHEN nsc > 0 THEN 'warning' ELSE 'ok' END, nsc FROM a
UNION ALL SELECT 'null_year', CASE WHEN ny > n * 0.1 THEN 'error' WHEN ny > 0 THEN 'warning' ELSE 'ok' END, ny FROM a
UNION ALL SELECT 'score_out_of_range', CASE WHEN oor > 0 THEN 'error' ELSE 'ok' END, oor FROM a
UNION ALL SELECT 'year_invalid', CASE WHEN yi > 0 THEN 'warning' ELSE 'ok' END, yi FROM a
UNION ALL SELECT 'quota_out_of_range', CASE WHEN qo > 0 THEN 'warning' ELSE 'ok' END, qo FROM a
UNION ALL SELECT 'short_school_name', CASE WHEN sn > 0 THEN 'warning' ELSE 'ok' END, sn FROM a
UNION ALL SELECT 'missing_column', 'ok', 0 FROM a"""

REGISTER_PAGES_SQL = """
SELECT page_id, url, md5(url) AS url_hash, sha256(html) AS content_sha256, year, fetched_at FROM fetched_pages
WHERE regexp_matches(html, '(?is)^\\s*<(!doctype|html)')
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at, page_id) = 1"""

ARCHIVE_PAGES_SQL = """
SELECT year, sha256(html) AS content_sha256, page_id, url, fetched_at FROM fetched_pages
WHERE html IS NOT NULL AND html <> ''
QUALIFY row_number() OVER (PARTITION BY year, sha256(html) ORDER BY fetched_at, page_id) = 1"""

PREFER_SOURCE_SQL = """
WITH r AS (SELECT ingest_id, trim(year) AS year,
             lower(regexp_extract(source_url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]+)', 1)) AS source_host
           FROM cutoff_rows WHERE year IS NOT NULL)
SELECT ingest_id, year, source_host FROM r WHERE source_host = 'diemchuan.example'"""

EXPORT_NORMALIZED_SQL = f"""
SELECT year, nullif(university_code, '') AS university_code, nullif(university_name, '') AS university_name,
       CASE WHEN province IS NULL OR {_trim('province')} = '' THEN 'Hà Nội' ELSE province END AS province,
       nullif(major_code, '') AS major_code, nullif(major_name, '') AS major_name,
       nullif(CAST(cutoff_score AS VARCHAR), '') AS cutoff_score, nullif(score_scale, '') AS score_scale,
       nullif(array_to_string(subject_combinations, ', '), '') AS subject_combinations,
       nullif(admission_method, '') AS admission_method, nullif(education_level, '') AS education_level,
       nullif(source_url, '') AS source_url
FROM ({NORMALIZE_SCRAPED_CUTOFFS_SQL})
ORDER BY year DESC NULLS LAST, university_code NULLS LAST, major_name NULLS LAST"""

EXTRACT_SCHOOL_LINKS_SQL = """
WITH a AS (
  SELECT f.page_id, f.fetched_at, m.pos, m.href, m.txt FROM fetched_pages f,
  LATERAL (SELECT unnest(range(len(regexp_extract_all(f.html, '<a\\s[^>]*href=[''"]([^''"]*)[''"][^>]*>(.*?)</a>', 1)))) AS pos,
                  unnest(regexp_extract_all(f.html, '<a\\s[^>]*href=[''"]([^''"]*)[''"][^>]*>(.*?)</a>', 1)) AS href,
                  unnest(regexp_extract_all(f.html, '<a\\s[^>]*href=[''"]([^''"]*)[''"][^>]*>(.*?)</a>', 2)) AS txt) m
  WHERE f.html IS NOT NULL),
l AS (SELECT upper(regexp_extract(href, '^(?:https?://[^/?#]*)?(/diem-chuan/[^?#]*-([A-Za-z0-9]+)[.]html)(?:[?#].*)?$', 2)) AS school_code,
             nullif(trim(regexp_replace(nfc_normalize(txt), '\\s+', ' ', 'g')), '') AS school_name,
             'https://diemchuan.example' || regexp_extract(href, '^(?:https?://[^/?#]*)?(/diem-chuan/[^?#]*-([A-Za-z0-9]+)[.]html)(?:[?#].*)?$', 1) AS url,
             fetched_at, page_id, pos
      FROM a WHERE regexp_matches(href, '^(?:https?://[^/?#]*)?(/diem-chuan/[^?#]*-([A-Za-z0-9]+)[.]html)(?:[?#].*)?$'))
SELECT school_code, arg_min(school_name, (school_name IS NULL, fetched_at, page_id, pos)) AS school_name,
       arg_min(url, (school_name IS NULL, fetched_at, page_id, pos)) AS url
FROM l GROUP BY school_code"""

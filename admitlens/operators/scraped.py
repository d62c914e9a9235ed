"""Normalization of scraped universities and cutoff rows.

Everything is a column expression over the scraped tables: code/name
splitting, score scale inference, subject-group extraction and keyword
classification. The only shuffles are the university join, the
fingerprint deduplication (a hash aggregate keyed by the fingerprint) and
anti joins against rows already stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitlens.functions import rules
from admitlens.functions.text import collapse_ws, nfc, trim_unicode

UNIVERSITY_CODE = r"[a-zA-Z0-9]{2,6}"
MAJOR_CODE = r"[a-zA-Z0-9_]{4,15}"
SCALES = [30, 40, 100, 150, 1200, 1500]


def unify_dashes(c: Column) -> Column:
    return F.translate(c, "–—", "--")


def split_code(c: Column, code_pattern: str) -> tuple[Column, Column]:
    """(CODE upper-cased, trimmed name) for 'CODE - name' text; else (null, trimmed text)."""
    t = trim_unicode(unify_dashes(c))
    pat = rf"^({code_pattern})\s*-\s*(.+)$"
    hit = t.rlike(pat)
    code = F.when(hit, F.upper(F.regexp_extract(t, pat, 1)))
    name = F.when(hit, trim_unicode(F.regexp_extract(t, pat, 2))).otherwise(t)
    return code, name


def without_view_link(c: Column) -> Column:
    return F.replace(c, F.lit(" (Xem)"), F.lit(""))


def split_code_and_name(universities: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Distinct university and major texts split into (code, name), per kind."""
    u = universities.select(F.lit("university").alias("kind"), F.col("university_name_raw").alias("raw"))
    m = cutoffs.select(F.lit("major").alias("kind"), without_view_link(F.col("major_name_raw")).alias("raw"))
    both = u.unionByName(m).distinct()
    uc, un = split_code(F.col("raw"), UNIVERSITY_CODE)
    mc, mn = split_code(F.col("raw"), MAJOR_CODE)
    is_u = F.col("kind") == "university"
    return both.select("kind", "raw", F.when(is_u, uc).otherwise(mc).alias("code"),
                       F.when(is_u, un).otherwise(mn).alias("name"))


def score_and_scale(raw: Column) -> tuple[Column, Column]:
    """Score on any scale (DECIMAL(10,4)) and the smallest standard scale that holds it."""
    digits = F.regexp_replace(F.replace(raw, F.lit(","), F.lit(".")), r"[^0-9.]", "")
    v = F.when(digits.rlike(r"^(\d+\.?\d*|\.\d+)$"), digits.try_cast("decimal(10,4)"))
    scale = F.lit("unknown")
    for s in reversed(SCALES):
        scale = F.when((v > 0) & (v <= s), F.lit(str(s))).otherwise(scale)
    return v, F.when(v.isNull(), F.lit("unknown")).otherwise(scale)


def infer_score_scales(cutoffs: DataFrame) -> DataFrame:
    d = cutoffs.select(F.col("cutoff_score_raw").alias("raw")).distinct()
    v, s = score_and_scale(F.col("raw"))
    return d.select("raw", v.alias("score"), s.alias("scale"))


def subject_groups(raw: Column) -> Column:
    """Sorted distinct whole-word codes (letter + two digits) in the upper-cased text."""
    found = F.regexp_extract_all(F.upper(F.coalesce(raw, F.lit(""))), F.lit(r"(?U)\b([A-Z]\d{2})\b"), 1)
    return F.array_sort(F.array_distinct(found))


def extract_subject_groups(cutoffs: DataFrame) -> DataFrame:
    d = cutoffs.select(F.col("subject_combination_raw").alias("raw")).distinct()
    return d.select("raw", subject_groups(F.col("raw")).alias("subject_groups"))


def keyword_text(*cols: str) -> Column:
    """Lower-cased, NFC, white-space-collapsed parts joined by ' | ' (nulls as empty)."""
    parts = [F.lower(collapse_ws(nfc(F.coalesce(F.col(c), F.lit(""))))) for c in cols]
    return F.concat_ws(" | ", *parts)


def method_columns(text: Column) -> tuple[Column, Column, Column]:
    special_kw, special_label = rules.METHOD_SPECIAL
    flat = [(special_kw, special_label)] + rules.flatten(rules.METHOD_KEYWORDS)
    method = rules.first_keyword(text, flat, "unknown")
    keyword = rules.first_keyword(text, flat, "", want="keyword")
    return method, F.when(method == "unknown", 0.0).otherwise(1.0), keyword


def classify_methods(cutoffs: DataFrame) -> DataFrame:
    t = keyword_text("major_name_raw", "subject_combination_raw", "note_raw")
    m, c, k = method_columns(t)
    return cutoffs.select("cutoff_raw_id", m.alias("admission_method"), c.alias("confidence"),
                          k.alias("matched_rule"))


def classify_programmes(cutoffs: DataFrame) -> DataFrame:
    t = keyword_text("major_name_raw", "subject_combination_raw", "note_raw")
    return cutoffs.select("cutoff_raw_id", rules.first_keyword(
        t, rules.flatten(rules.PROGRAMME_KEYWORDS), None).cast("string").alias("program_type"))


def fingerprint(year: Column, code: Column, major: Column, groups: Column, score: Column) -> Column:
    """MD5 of the five parts joined by '|', nulls as empty (the note is not part of it)."""
    parts = [F.coalesce(c.cast("string"), F.lit("")) for c in (year, code, major, groups, score)]
    return F.md5(F.concat_ws("|", *parts))


def dedupe_by_fingerprint(cutoffs: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """First row (crawled_at, then id) per (year, university code, fingerprint) not already stored."""
    fp = fingerprint(F.col("year"), F.col("university_code_raw"), F.col("major_name_raw"),
                     F.col("subject_combination_raw"), F.col("cutoff_score_raw"))
    keyed = cutoffs.select("cutoff_raw_id", "year", "university_code_raw", "crawled_at",
                           fp.alias("record_fingerprint"))
    keys = ["year", "university_code_raw", "record_fingerprint"]
    first = (keyed.groupBy(*keys).agg(F.min(F.struct("crawled_at", "cutoff_raw_id")).alias("f"))
             .select(F.col("f.cutoff_raw_id").alias("cutoff_raw_id"), *keys))
    if existing is not None:
        from admitlens.functions.joins import join_null_safe
        first = join_null_safe(first, existing.select(*keys), keys, "left_anti")
    return first


def usable_records(cutoffs: DataFrame) -> DataFrame:
    def filled(c: str) -> Column:
        return F.col(c).isNotNull() & (trim_unicode(F.col(c)) != "")
    keep = filled("major_name_raw") & (filled("cutoff_score_raw") | filled("subject_combination_raw")
                                       | filled("note_raw"))
    return cutoffs.filter(keep).select("cutoff_raw_id", "major_name_raw", "cutoff_score_raw",
                                       "subject_combination_raw", "note_raw")


def filter_province(universities: DataFrame, province: str = "Hà Nội") -> DataFrame:
    return (universities.filter(F.lower(F.col("province_raw")) == province.lower())
            .select("university_raw_id", "year", "university_name_raw", "university_code_raw",
                    "province_raw"))


NORMALIZED_COLUMNS = ["cutoff_raw_id", "year", "university_code", "university_name", "province",
                      "major_code", "major_name", "cutoff_score", "score_scale", "education_level",
                      "admission_method", "subject_combinations", "source_url", "crawled_at"]


def normalize_cutoffs(cutoffs: DataFrame, universities: DataFrame, years: list[int] | None = None,
                      existing: DataFrame | None = None) -> DataFrame:
    """Raw cutoffs joined to their listing, as typed normalized rows; stored ids are skipped."""
    u = universities.select("university_raw_id", F.col("university_name_raw").alias("u_name"),
                            F.col("university_code_raw").alias("u_code"),
                            F.col("province_raw").alias("u_province"))
    c = cutoffs
    if years is not None:
        c = c.filter(F.col("year").isin(years))
    if existing is not None:
        c = c.join(existing.select("cutoff_raw_id"), "cutoff_raw_id", "left_anti")
    j = c.join(u, "university_raw_id")
    ucode, uname = split_code(F.col("u_name"), UNIVERSITY_CODE)
    mcode, mname = split_code(without_view_link(F.col("major_name_raw")), MAJOR_CODE)
    score, scale = score_and_scale(F.col("cutoff_score_raw"))
    method, _, _ = method_columns(keyword_text("major_name_raw", "subject_combination_raw", "note_raw"))
    return j.select(
        "cutoff_raw_id", "year",
        F.coalesce(ucode, F.upper(F.col("u_code"))).alias("university_code"),
        F.substring(uname, 1, 255).alias("university_name"),
        F.col("u_province").alias("province"),
        mcode.alias("major_code"), mname.alias("major_name"),
        score.alias("cutoff_score"), scale.alias("score_scale"),
        F.lower(trim_unicode(F.col("education_level_raw"))).alias("education_level"),
        method.alias("admission_method"),
        subject_groups(F.col("subject_combination_raw")).alias("subject_combinations"),
        "source_url", F.col("crawled_at").cast("timestamp_ntz").alias("crawled_at"))


EXPORT_COLUMNS = ["year", "university_code", "university_name", "province", "major_code",
                  "major_name", "cutoff_score", "score_scale", "subject_combinations",
                  "admission_method", "education_level", "source_url"]


def export_rows(normalized: DataFrame) -> DataFrame:
    """The twelve export columns, newest year first, then university code and major name.

    Empty text is exported as null, because a CSV file cannot tell the two
    apart; the rows returned are exactly what the written file reads back as.
    """
    prov = F.when(F.col("province").isNull() | (trim_unicode(F.col("province")) == ""), F.lit("Hà Nội")) \
        .otherwise(F.col("province"))
    cols = [F.col("year"), F.col("university_code"), F.col("university_name"), prov.alias("province"),
            F.col("major_code"), F.col("major_name"), F.col("cutoff_score").cast("string").alias("cutoff_score"),
            F.col("score_scale"), F.array_join("subject_combinations", ", ").alias("subject_combinations"),
            F.col("admission_method"), F.col("education_level"), F.col("source_url")]
    out = normalized.select(*cols)
    out = out.select("year", *[F.nullif(F.col(c), F.lit("")).alias(c) for c in EXPORT_COLUMNS[1:]])
    return out.orderBy(F.desc_nulls_last("year"), F.asc_nulls_last("university_code"),
                       F.asc_nulls_last("major_name"))


def write_export(rows: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write export rows as CSV with a header or as JSON lines (ordered output, one file per task)."""
    if fmt == "csv":
        (rows.write.mode("overwrite").option("header", True)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    elif fmt == "json":
        rows.write.mode("overwrite").json(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")


def read_export(spark, path: str, fmt: str = "csv") -> DataFrame:
    schema = ("year int, university_code string, university_name string, province string, "
              "major_code string, major_name string, cutoff_score string, score_scale string, "
              "subject_combinations string, admission_method string, education_level string, "
              "source_url string")
    if fmt == "csv":
        return (spark.read.schema(schema).option("header", True)
                .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return spark.read.schema(schema).json(path)


def score_anomalies(normalized: DataFrame, high: float = 29.5, low: float = 13.0) -> DataFrame:
    s = normalized.filter(F.col("score_scale") == "30")
    flag = F.when(F.col("cutoff_score") > high, "too_high").when(F.col("cutoff_score") < low, "too_low")
    return (s.select("cutoff_raw_id", "year", "university_code", "major_name", "cutoff_score",
                     flag.alias("flag")).filter(F.col("flag").isNotNull()))

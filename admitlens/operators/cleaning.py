"""Cleaning of raw cutoff lines and of the school directory.

``clean_cutoffs`` runs the batch cleaning chain in a fixed order: text
normalization, school/major/group canonical forms, number parsing, required
fields, first row per series and year, then the range filter. The first row
is chosen by an explicit ingest order (never an arbitrary survivor), and the
range filter runs after deduplication, so an invalid first line still evicts
a valid repeat, as the source files intend.

Deduplication is a hash aggregate (``min`` of a struct led by the ingest
order) rather than a window: partial aggregation collapses a hot key on the
map side, so one huge series cannot pin a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitlens.functions import rules
from admitlens.functions.numeric import ratio_half_away
from admitlens.functions.text import clean_text, collapse_ws, squash_ws, strip_nfc, trim_unicode

SERIES_KEYS = ["school_name", "major_name", "subject_group"]
SERIES_YEAR_KEYS = SERIES_KEYS + ["year"]
TEXT_COLUMNS = ["school_code", "school_name", "major_code", "major_name", "subject_group",
                "admission_method"]
CLEAN_COLUMNS = ["school_code", "school_name", "major_code", "major_name", "subject_group",
                 "admission_score", "quota", "admission_method", "year", "source_url", "crawled_at"]


def canonical_school_name(c: Column) -> Column:
    """Expand 'ĐH' and 'HV' (whole words, case-sensitive), unify 'TP.HCM', collapse spaces."""
    c = F.regexp_replace(c, r"(?U)\bĐH\b", "Đại học")
    c = F.regexp_replace(c, r"(?U)\bHV\b", "Học viện")
    c = F.regexp_replace(c, r"(?U)\bTP HCM\b", "TP.HCM")
    c = F.regexp_replace(c, r"(?U)\bTP Hồ Chí Minh\b", "TP.HCM")
    return collapse_ws(c)


def strip_major_code(c: Column) -> Column:
    """Remove a leading seven-digit code and its hyphen or en dash; collapse spaces."""
    return collapse_ws(F.regexp_replace(c, r"(?U)^\d{7}\s*[-–]\s*", ""))


def canonical_subject_group(c: Column) -> Column:
    """Upper case without spaces; a leading letter + two digits if present, else the whole text."""
    u = squash_ws(F.upper(c))
    head = F.regexp_extract(u, r"(?U)^([A-Z]\d{2})", 1)
    return F.when(c.isNull(), c).when(head != "", head).otherwise(u)


def parse_score(c: Column) -> Column:
    """Score text with a decimal comma to a wide decimal; unparsable gives null."""
    return F.regexp_replace(c, ",", ".").try_cast("decimal(20,6)")


def parse_quota(c: Column) -> Column:
    """Quota text without thousand separators to an integer; unparsable gives null."""
    return F.translate(c, ".,", "").try_cast("int")


def parse_year(c: Column) -> Column:
    """Year text to an integer when it is an integral number, else null."""
    d = c.try_cast("decimal(20,6)")
    return F.when(d == F.floor(d), d.cast("int"))


def parse_raw(raw: DataFrame) -> DataFrame:
    """Steps 1-5: text clean-up, canonical names and groups, typed numbers.

    Keeps ``ingest_id`` for ordering; adds ``score_value`` (wide decimal) so
    the range filter can see values that a two-place decimal would round.
    """
    cols = {c: clean_text(F.col(c)) for c in TEXT_COLUMNS}
    df = raw.select(
        "ingest_id",
        *[cols[c].alias(c) if c in cols else F.col(c) for c in CLEAN_COLUMNS],
    )
    return df.select(
        "ingest_id",
        "school_code",
        canonical_school_name(F.col("school_name")).alias("school_name"),
        "major_code",
        strip_major_code(F.col("major_name")).alias("major_name"),
        canonical_subject_group(F.col("subject_group")).alias("subject_group"),
        parse_score(F.col("admission_score")).alias("score_value"),
        parse_quota(F.col("quota")).alias("quota"),
        "admission_method",
        parse_year(F.col("year")).alias("year"),
        "source_url",
        "crawled_at",
    )


def _missing_raw() -> Column:
    """Step 6's test on raw text, in the JVM: the name is a null token or blank, or score or year do not parse.

    Stripping, NFC and the name rewrites never turn a non-blank name blank,
    so this equals the test on parsed rows and lets Python see only kept rows.
    """
    name = F.col("school_name")
    return (name.isNull() | name.isin(*("nan", "None", "")) | (trim_unicode(name) == "")
            | parse_score(F.col("admission_score")).isNull() | parse_year(F.col("year")).isNull())


def _missing(df: DataFrame) -> Column:
    """Rows lacking school, score or year after parsing."""
    return F.col("school_name").isNull() | F.col("score_value").isNull() | F.col("year").isNull()


def _in_range(score: Column, year: Column) -> Column:
    return score.between(0, 30) & year.between(2000, 2030)


def _fill_defaults(df: DataFrame) -> DataFrame:
    return (df.withColumn("subject_group", F.coalesce("subject_group", F.lit(rules.UNKNOWN_GROUP)))
              .withColumn("admission_method",
                          F.coalesce("admission_method", F.lit(rules.DEFAULT_METHOD))))


def clean_cutoffs(raw: DataFrame, keep_order: bool = False) -> DataFrame:
    """Raw cutoff lines to clean, typed rows, unique on series and year.

    ``raw`` needs ``ingest_id`` (any orderable column giving file order) and
    the eleven text columns. With ``keep_order`` the ``ingest_id`` of each kept
    row is returned too.
    """
    parsed = _fill_defaults(parse_raw(raw.filter(~_missing_raw())))
    rest = [c for c in parsed.columns if c not in SERIES_YEAR_KEYS and c != "ingest_id"]
    first = (parsed.groupBy(*SERIES_YEAR_KEYS)
             .agg(F.min(F.struct("ingest_id", *rest)).alias("r"))
             .select(*SERIES_YEAR_KEYS, "r.*"))
    kept = first.filter(_in_range(F.col("score_value"), F.col("year")))
    out = kept.withColumn("admission_score", F.col("score_value").cast("decimal(5,2)"))
    cols = (["ingest_id"] if keep_order else []) + CLEAN_COLUMNS
    return out.select(*cols)


def cleaning_report(raw: DataFrame) -> DataFrame:
    """Rows in, rows dropped at each cleaning stage, rows kept and percent retained.

    One aggregate per series and year (the same shuffle as the cleaning
    itself), then a one-row total; rows_in always equals the sum of the
    stages.
    """
    parsed = _fill_defaults(parse_raw(raw))
    missing = _missing(parsed)
    grouped = (parsed.withColumn("is_missing", missing)
               .groupBy("is_missing", *SERIES_YEAR_KEYS)
               .agg(F.count(F.lit(1)).alias("n"),
                    F.min(F.struct("ingest_id",
                                   _in_range(F.col("score_value"), F.col("year")).alias("ok")))
                    .alias("first")))
    totals = grouped.agg(
        F.sum("n").alias("rows_in"),
        F.sum(F.when(F.col("is_missing"), F.col("n")).otherwise(0)).alias("missing_required"),
        F.sum(F.when(~F.col("is_missing"), F.col("n") - 1).otherwise(0)).alias("duplicates"),
        F.sum(F.when(~F.col("is_missing") & ~F.col("first.ok"), 1).otherwise(0)).alias("out_of_range"),
        F.sum(F.when(~F.col("is_missing") & F.col("first.ok"), 1).otherwise(0)).alias("rows_out"),
    )
    return totals.select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ["rows_in", "missing_required", "duplicates", "out_of_range", "rows_out"]]
    ).withColumn("retained_pct",
                 ratio_half_away("rows_out * 100", "rows_in", 2))


def clean_school_directory(directory: DataFrame) -> DataFrame:
    """Trim five text columns, 'nan' and '' to null, first row (lowest line_no) per school name.

    A 'CODE-' prefix is kept, so a prefixed and an unprefixed name are two
    schools here; the report join falls back from code to name for that
    reason.
    """
    text_cols = ["school_code", "school_name", "province", "school_type", "region"]

    def tidy(c: str) -> Column:
        t = trim_unicode(F.col(c))
        return F.when(t.isin("nan", ""), F.lit(None).cast("string")).otherwise(t).alias(c)

    cols = ["school_code", "school_name", "province", "school_type", "website", "phone", "email",
            "established_year", "region", "line_no"]
    df = directory.select(*[tidy(c) if c in text_cols else F.col(c) for c in cols])
    rest = [c for c in cols if c not in ("school_name", "line_no")]
    return (df.filter(F.col("school_name").isNotNull())
            .groupBy("school_name")
            .agg(F.min(F.struct("line_no", *rest)).alias("r"))
            .select("school_name", "r.*")
            .select(*cols))


def scraped_text(c: Column) -> Column:
    """NFC text with single spaces; missing text is empty."""
    return F.coalesce(collapse_ws(strip_nfc(c)), F.lit(""))


def scraped_school(c: Column) -> Column:
    """School name with its usual abbreviations written out."""
    name = scraped_text(c)
    for pattern, repl in [(r"(?iU)\bĐH\b", "Đại học"), (r"(?iU)\bTrường ĐH\b", "Trường Đại học"),
                          (r"(?iU)\bHV\b", "Học viện"), (r"(?iU)\bCĐ\b", "Cao đẳng"),
                          (r"(?iU)\bTP\.?HCM\b", "TP.HCM"), (r"(?iU)\bTP Hồ Chí Minh\b", "TP.HCM")]:
        name = F.regexp_replace(name, pattern, repl)
    return trim_unicode(name)


def scraped_major(c: Column) -> Column:
    """Major name without a leading seven-digit code."""
    return trim_unicode(F.regexp_replace(scraped_text(c), r"(?U)^\d{7}\s*[-–]\s*", ""))


def scraped_group(c: Column) -> Column:
    """The leading subject-group code, else the text in upper case without spaces."""
    g = F.upper(squash_ws(scraped_text(c)))
    head = F.regexp_extract(g, r"(?U)^([A-Z]\d{2})", 1)
    return F.when(head != "", head).otherwise(g)


def scraped_score(c: Column) -> Column:
    """The first number from 0 to 30 that the text gives; null for placeholders and negative numbers."""
    s = trim_unicode(c)
    num = F.regexp_extract(F.regexp_replace(s, ",", "."), r"\d+\.?\d*", 0)
    value = F.when(num == "", None).otherwise(num.try_cast("double"))
    return (F.when(s.isNull() | F.upper(s).isin("N/A", "KHÔNG XÉT", "-", "") | s.startswith("-"),
                   F.lit(None).cast("double"))
            .when(value.between(0, 30), value))


def scraped_quota(c: Column) -> Column:
    """The first number below 100,000, with dots between thousands."""
    q = trim_unicode(c)
    digits = F.regexp_extract(F.regexp_replace(q, r"\.", ""), r"\d+", 0)
    qv = F.when(digits == "", None).otherwise(digits.try_cast("bigint"))
    return (F.when(q.isNull() | q.isin("N/A", "-", ""), F.lit(None).cast("int"))
            .when((qv > 0) & (qv < 100000), qv.cast("int")))


def standardize_scraped(raw: DataFrame) -> DataFrame:
    """The lenient scrape-time rules for text, score and quota, one row per input row."""
    return raw.select("ingest_id", scraped_school(F.col("school_name")).alias("school_name"),
                      scraped_major(F.col("major_name")).alias("major_name"),
                      scraped_group(F.col("subject_group")).alias("subject_group"),
                      scraped_score(F.col("admission_score")).alias("admission_score"),
                      scraped_quota(F.col("quota")).alias("quota"))


def source_host(url: Column) -> Column:
    """Lower-cased host of a URL."""
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]+)", 1))


def prefer_source(raw: DataFrame, priorities: list[str] | None = None) -> DataFrame:
    """Per year, every row of the first listed source host that has rows for that year.

    Priority per year is a small aggregate (years x hosts), joined back; rows
    of unlisted hosts and rows without a year are dropped.
    """
    priorities = priorities or ["diemchuan.example"]
    rank = F.array_position(F.array(*[F.lit(h.lower()) for h in priorities]), source_host(F.col("source_url")))
    rows = (raw.select("ingest_id", trim_unicode(F.col("year")).alias("year"),
                       source_host(F.col("source_url")).alias("source_host"),
                       rank.alias("priority"))
            .filter(F.col("year").isNotNull() & (F.col("priority") > 0)))
    best = rows.groupBy("year").agg(F.min("priority").alias("priority"))
    return rows.join(best, ["year", "priority"], "left_semi").select("ingest_id", "year", "source_host")

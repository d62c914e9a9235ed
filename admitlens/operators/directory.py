"""School directories: one register from several sources, and what keyword rules tell about a school.

Rules are a table with ``rule_no``, ``kind`` (province, school_type or region), ``keyword`` and ``value``. A keyword
counts where it stands in the text as whole words, whatever the case; of several, the lowest ``rule_no`` decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitlens.functions.rules import DEFAULT_SCHOOL_TYPE
from admitlens.functions.text import collapse_ws, strip_nfc
from admitlens.operators.scraped import UNIVERSITY_CODE, split_code

DEFAULT_PROVINCE = "Hà Nội"


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"(?U)[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")


def apply_rules(rows: DataFrame, rules: DataFrame, kind: str, text_col: str, value_col: str) -> DataFrame:
    """Add ``value_col``: what the rules of a kind give for the text, or null.

    Each distinct text is cut into its runs of words, as long as the longest keyword at
    most, and these are joined with the keywords; rows are never compared with rules.
    """
    rules = rules.filter((F.col("kind") == kind) & F.col("value").isNotNull()).select(
        "rule_no", "value", F.lower(strip_nfc("keyword")).alias("_keyword"))
    rules = rules.withColumn("_run", F.array_join(_words(F.col("_keyword")), " ")).filter("_run <> ''")
    longest = rules.agg(F.max(F.size(F.split("_run", " ")))).first()[0] or 0
    texts = rows.select(F.col(text_col).alias("_text")).filter("_text is not null").distinct().withColumn("_w", _words(F.col("_text")))
    runs = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(max(longest, 1))), lambda n: F.transform(
        F.filter(F.sequence(F.lit(1), F.greatest(F.size("_w"), F.lit(1))), lambda i: i + n - 1 <= F.size("_w")),
        lambda i: F.array_join(F.slice("_w", i, n), " "))))
    found = (texts.select("_text", F.explode(F.array_distinct(runs)).alias("_run")).join(rules, "_run")
             .filter(F.lower("_text").contains(F.col("_keyword")))
             .groupBy("_text").agg(F.min_by("value", "rule_no").alias(value_col)))
    return rows.join(found, F.col(text_col) == F.col("_text"), "left").drop("_text")


def _known(text: Column) -> Column:
    """NFC text with single spaces; blank text, 'nan' and 'None' are null."""
    clean = collapse_ws(strip_nfc(text))
    return F.when(~clean.isin("", "nan", "None"), clean)


def _school_name(text: Column) -> Column:
    return _known(F.regexp_replace(_known(text), r"^[A-Z0-9]+-", ""))


def describe_schools(schools: DataFrame, rules: DataFrame) -> DataFrame:
    """Fill in missing provinces and types by the rules for school names, and add regions by those for provinces.

    ``rule_province`` and ``rule_type`` keep what the rules say. Where they say nothing either, a
    school counts as public and in Hà Nội.
    """
    schools = apply_rules(schools, rules, "province", "school_name", "rule_province")
    schools = apply_rules(schools, rules, "school_type", "school_name", "rule_type").withColumns({
        "province": F.coalesce("province", "rule_province", F.lit(DEFAULT_PROVINCE)),
        "school_type": F.coalesce("school_type", "rule_type", F.lit(DEFAULT_SCHOOL_TYPE))})
    return apply_rules(schools, rules, "region", "province", "region").select(
        "school_code", "school_name", "province", "school_type", "region", "rule_province", "rule_type")


def merge_school_sources(directory: DataFrame, universities: DataFrame, cutoffs: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per school code in any source; each field is the first one known.

    The information file comes first, by line; then the crawled listings, newest year first; then the cutoff
    lines in ingest order. Each field is the least of its kind, so no school's lines are gathered.
    """
    nothing = F.lit(None).cast("string")
    code, name = split_code(F.col("university_name_raw"), UNIVERSITY_CODE)

    def source(rows: DataFrame, order: list[Column], code: Column, name: Column, province: Column, kind: Column) -> DataFrame:
        return rows.select(F.struct(*(c.alias(f"o{i}") for i, c in enumerate(order))).alias("order"), F.upper(_known(code)).alias("school_code"),
                           _school_name(name).alias("school_name"), _known(province).alias("province"), _known(kind).alias("school_type"))

    no_id = F.lit("")
    rows = source(directory, [F.lit(1), F.col("line_no").cast("long"), no_id], F.col("school_code"), F.col("school_name"), F.col("province"), F.col("school_type"))
    rows = rows.union(source(universities, [F.lit(2), -F.col("year").cast("long"), F.col("university_raw_id")],
                             F.coalesce(_known(code), "university_code_raw"), name, F.col("province_raw"), nothing))
    rows = rows.union(source(cutoffs, [F.lit(3), F.col("ingest_id").cast("long"), no_id], F.col("school_code"), F.col("school_name"), nothing, nothing))
    fields = ["school_name", "province", "school_type"]
    merged = rows.filter("school_code is not null").groupBy("school_code").agg(
        *(F.min(F.when(F.col(f).isNotNull(), F.struct("order", f)))[f].alias(f) for f in fields))
    return describe_schools(merged, rules)


def build_school_directory(clean_ordered: DataFrame, rules: DataFrame) -> DataFrame:
    """A directory from cutoff rows alone: the first name of each school code, described by the rules."""
    first = (clean_ordered.filter(F.col("school_code").isNotNull())
             .groupBy("school_code").agg(F.min(F.struct("ingest_id", "school_name")).alias("f")))
    unknown = F.lit(None).cast("string")
    schools = first.select("school_code", _school_name(F.col("f.school_name")).alias("school_name"), unknown.alias("province"),
                           unknown.alias("school_type"))
    return describe_schools(schools, rules).drop("rule_province", "rule_type")

"""Cutoffs and schools from the pages of a site with national tables, school pages and school cards.

All functions take the elements that :func:`~admitlens.operators.pages.explode_pages`
found and the pages themselves (``page_id``, ``url``, ``year``). Pages are small
files with many elements, so Spark takes elements for far smaller than they are;
joins ask for a merge, or it would send all cells to the driver and every task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlens.functions import rules
from admitlens.operators.cleaning import (scraped_group, scraped_major, scraped_quota, scraped_school, scraped_score,
                                          scraped_text)

#: What the header of a national table means: the first field one of whose words it contains
NATIONAL_HEADERS: list[tuple[str, list[str]]] = [
    ("school_code", ["mã trường"]), ("major_code", ["mã ngành"]), ("school_name", ["trường"]), ("major_name", ["ngành"]),
    ("subject_group", ["tổ hợp", "khối"]), ("admission_score", ["điểm"]), ("quota", ["chỉ tiêu"]),
    ("admission_method", ["phương thức"])]

#: The same for the tables of a school page
SECTION_HEADERS: list[tuple[str, list[str]]] = [
    ("major_name", ["ngành"]), ("subject_group", ["tổ hợp", "khối"]), ("admission_score", ["điểm", "chuẩn"]),
    ("major_code", ["mã"]), ("quota", ["tiêu"])]

GROUP = r"([A-D]\d{2})"
NUMBER = r"(\d+(?:[.,]\d+)?)"
SCHOOL_PAGE_CODE = r"^(?:[a-zA-Z]+://[^/]*)?/diem-chuan/.*-([^-/]+)\.html$"

CUTOFF_FILE_SCHEMA = ("school_code string, school_name string, major_code string, major_name string, subject_group string, "
                      "admission_score double, quota int, admission_method string, year int, source_url string, "
                      "crawled_at timestamp_ntz")


def _filled(c: Column) -> Column:
    return F.when(c != "", c)


def _number(c: Column) -> Column:
    return F.regexp_replace(F.regexp_extract(c, NUMBER, 1), ",", ".").try_cast("double")


def _page_code(url: Column) -> Column:
    return _filled(F.regexp_extract(F.regexp_replace(url, r"[?#].*$", ""), SCHOOL_PAGE_CODE, 1))


def _field_rows(elements: DataFrame, headers: list[tuple[str, list[str]]], leftmost: bool) -> DataFrame:
    """The texts of each later table row by field; ``last`` is the row's last column, ``reach`` the last one with a field."""
    cells = elements.filter("element = 'cell'")
    pick = F.min if leftmost else F.max
    means = rules.first_keyword(F.lower("text"), rules.flatten(headers))
    fields = [f for f, _ in headers]
    heads = (cells.filter("row_index = 0").withColumn("means", means).groupBy("page_id", "table_index")
             .agg(*(pick(F.when(F.col("means") == f, F.col("col_index"))).alias(f"at_{f}") for f in fields)))
    return (cells.filter("row_index > 0").join(heads.hint("merge"), ["page_id", "table_index"]).groupBy("page_id", "table_index", "row_index").agg(
        *(F.max(F.when(F.col("col_index") == F.col(f"at_{f}"), F.col("text"))).alias(f) for f in fields),
        *(F.first(f"at_{f}").alias(f"at_{f}") for f in fields), F.max("col_index").alias("last"))
        .withColumn("reach", F.greatest(*(f"at_{f}" for f in fields))))


def national_lines(elements: DataFrame, pages: DataFrame) -> DataFrame:
    """Lines of every table with columns for school and score, in any order, with their place on the page.

    Each field is read from the leftmost column that means it. A line needs a school and a score from 0 to 30.
    """
    rows = _field_rows(elements, NATIONAL_HEADERS, leftmost=True).filter("at_school_name is not null and at_admission_score is not null")
    url_year = F.regexp_extract("url", r"(20\d{2})", 1).try_cast("int")
    return rows.join(pages.select("page_id", "url", F.coalesce("year", url_year).alias("year")).hint("merge"), "page_id").select(
        "page_id", "table_index", "row_index", _filled(scraped_text(F.col("school_code"))).alias("school_code"),
        _filled(scraped_school(F.col("school_name"))).alias("school_name"), _filled(scraped_text(F.col("major_code"))).alias("major_code"),
        _filled(scraped_major(F.col("major_name"))).alias("major_name"), _filled(scraped_group(F.col("subject_group"))).alias("subject_group"),
        scraped_score(F.col("admission_score")).alias("admission_score"), scraped_quota(F.col("quota")).alias("quota"),
        F.coalesce(_filled(scraped_text(F.col("admission_method"))), F.lit(rules.DEFAULT_METHOD)).alias("admission_method"),
        "year", F.col("url").alias("source_url")).filter("school_name is not null and admission_score is not null")


def extract_cutoff_tables(elements: DataFrame, pages: DataFrame) -> DataFrame:
    """Cutoff rows of every table with columns for school and score, in any order."""
    return national_lines(elements, pages).drop("table_index", "row_index")


def extract_positional_cutoffs(elements: DataFrame, pages: DataFrame, default_year: int = 2025,
                               default_group: str = "A00") -> DataFrame:
    """Each page's first table read by position: major, groups and score; one row per subject group.

    Scores lie from 10 to 30; rows that point to a look-up page are adverts. The year is that of the page's first h3
    about exam cutoffs.
    """
    cells = F.array_sort(F.collect_list(F.when(F.col("tag") == "td", F.struct("col_index", F.coalesce("text", F.lit("")).alias("t")))))
    rows = (elements.filter("element = 'cell' and table_index = 0 and row_index > 0").groupBy("page_id", "row_index")
            .agg(cells.alias("c")).filter(F.size("c") >= 3))
    year = F.regexp_extract("text", r"Điểm chuẩn.*Điểm thi THPT.*năm (\d{4})", 1).try_cast("int")
    years = (elements.filter("element = 'heading' and tag = 'h3'").select("page_id", "position", year.alias("y"))
             .filter("y is not null").groupBy("page_id").agg(F.min_by("y", "position").alias("year")))
    groups = F.regexp_extract_all(F.col("c")[1]["t"], F.lit(GROUP), 1)
    rows = rows.select("page_id", F.col("c")[0]["t"].alias("major_name"), _number(F.col("c")[2]["t"]).alias("admission_score"),
                       F.explode(F.when(F.size(groups) > 0, groups).otherwise(F.array(F.lit(default_group)))).alias("subject_group"))
    rows = rows.filter((F.col("major_name") != "") & ~F.lower("major_name").contains("tra cứu") & F.col("admission_score").between(10, 30))
    return rows.join(pages.select("page_id", "url").hint("merge"), "page_id").join(years.hint("merge"), "page_id", "left").select(
        "page_id", _page_code(F.col("url")).alias("school_code"), "major_name", "subject_group", "admission_score",
        F.coalesce("year", F.lit(default_year)).alias("year"), F.col("url").alias("source_url"))


def section_lines(elements: DataFrame, pages: DataFrame) -> DataFrame:
    """Lines of the tables that follow a heading about a year's cutoffs, with their place on the page.

    Each field is read from the rightmost column that means it; a line reaches all of them, names a major and has
    a score from 10 to 30. The school is the page's first h1, its code stands in the URL.
    """
    rows = _field_rows(elements, SECTION_HEADERS, leftmost=False).filter(
        "at_major_name is not null and at_admission_score is not null and last >= reach")
    years = elements.filter("element = 'section'").select("page_id", "table_index", F.col("text").cast("int").alias("year"))
    names = (elements.filter("element = 'heading' and tag = 'h1'").groupBy("page_id").agg(F.min_by("text", "position").alias("school_name")))
    group = _filled(F.regexp_extract(F.coalesce("subject_group", F.lit("")), GROUP, 1))
    rows = (rows.join(years.hint("merge"), ["page_id", "table_index"]).join(pages.select("page_id", "url").hint("merge"), "page_id")
            .join(names.hint("merge"), "page_id", "left")).select(
        "page_id", "table_index", "row_index", _page_code(F.col("url")).alias("school_code"), "school_name",
        _filled(F.regexp_replace("major_code", r"\D", "")).alias("major_code"), "major_name",
        F.coalesce(group, F.lit("A00")).alias("subject_group"), _number(F.col("admission_score")).alias("admission_score"),
        F.regexp_extract("quota", r"(\d+)", 1).try_cast("int").alias("quota"), "year", F.col("url").alias("source_url"))
    return rows.filter(F.col("major_name").isNotNull() & ~F.lower("major_name").contains("tra cứu tại") & F.col("admission_score").between(10, 30))


def extract_yearly_sections(elements: DataFrame, pages: DataFrame) -> DataFrame:
    """Cutoffs of each year section of the school pages."""
    return section_lines(elements, pages).drop("table_index", "row_index", "source_url")


def extract_school_cards(elements: DataFrame) -> DataFrame:
    """Schools from class-tagged cards, with region and type; cards without a name are left out."""
    def has(*names: str) -> Column:
        return F.arrays_overlap(F.split(F.coalesce("css_class", F.lit("")), r"\s+"), F.array(*map(F.lit, names)))

    def first(hit: Column) -> Column:
        return F.min_by(F.when(hit, F.coalesce("text", F.lit(""))), F.when(hit, F.col("position")))

    cards = elements.filter("element = 'card' and parent_table is not null").groupBy("page_id", F.col("parent_table").alias("card")).agg(
        F.max(has("school-item", "truong-item") | (has("school") & (F.col("tag") == "article"))).alias("is_card"),
        first(F.col("tag").isin("h2", "h3") | has("school-name", "name")).alias("name"),
        first(has("school-code", "ma-truong")).alias("code"), first(has("province", "tinh-thanh", "dia-chi")).alias("place"))
    name, province = _filled(scraped_school(F.col("name"))), _filled(scraped_text(F.col("place")))
    cards = cards.filter("is_card").select("page_id", _filled(scraped_text(F.col("code"))).alias("school_code"), name.alias("school_name"),
                                           province.alias("province")).filter("school_name is not null")
    here, region = F.lower("province"), F.lit(None).cast("string")
    for area, places in reversed(rules.CARD_REGIONS.items()):
        region = F.when(reduce(Column.__or__, (here.contains(p.lower()) | F.lit(p.lower()).contains(here) for p in places)), area).otherwise(region)
    kind = rules.first_keyword(F.lower("school_name"), rules.flatten(rules.CARD_SCHOOL_TYPES), rules.DEFAULT_SCHOOL_TYPE)
    return cards.select("*", region.alias("region"), kind.alias("school_type"))


def crawl_site_to_files(spark: SparkSession, elements: DataFrame, pages: DataFrame, out_dir: str,
                        years: tuple[int, ...] = (2020, 2021, 2022, 2023, 2024, 2025)) -> DataFrame:
    """Write the site's cutoffs by year, its schools and the rows per year under ``out_dir``; return the cutoffs read back.

    A programme is a school (by code, else by name), major, subject group and year. Of its lines the one from the page
    fetched last stays, there the uppermost. ``year_report`` also lists years without any line. The files only depend
    on the pages, so running again changes nothing.
    """
    national = national_lines(elements, pages)
    lines = national.unionByName(section_lines(elements, pages), allowMissingColumns=True).filter(F.col("year").isin(*years))
    lines = lines.join(pages.select("page_id", F.col("fetched_at").alias("crawled_at")).hint("merge"), "page_id").withColumn(
        "admission_method", F.coalesce("admission_method", F.lit(rules.DEFAULT_METHOD)))
    columns = [c.split()[0] for c in CUTOFF_FILE_SCHEMA.split(", ")]
    school = F.struct(F.upper("school_code").alias("code"), F.when(F.col("school_code").isNull(), F.col("school_name")).alias("name"))
    newest = F.struct("crawled_at", "page_id", -F.col("table_index"), -F.col("row_index"))
    kept = (lines.groupBy(school.alias("school"), "major_name", "subject_group", "year")
            .agg(F.max_by(F.struct(*(c for c in columns if c not in ("major_name", "subject_group", "year"))), newest).alias("l"))
            .select("l.*", "major_name", "subject_group", "year").select(columns))
    stamp = {"header": True, "escape": '"', "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    (kept.write.mode("overwrite").partitionBy("year").options(**stamp).csv(f"{out_dir}/cutoffs"))
    schools = extract_school_cards(elements)
    schools.groupBy(F.coalesce("school_code", "school_name").alias("school")).agg(
        F.max_by(F.struct("school_code", "school_name", "province", "region", "school_type"), "page_id").alias("s")).select("s.*").write.mode(
        "overwrite").options(**stamp).csv(f"{out_dir}/schools")
    written = spark.read.schema(CUTOFF_FILE_SCHEMA).options(**stamp).csv(f"{out_dir}/cutoffs").select(columns)
    report = (spark.createDataFrame([(y,) for y in years], "year int").join(written.groupBy("year").count(), "year", "left")
              .select("year", F.coalesce("count", F.lit(0)).alias("rows")))
    report.write.mode("overwrite").json(f"{out_dir}/year_report")
    return written

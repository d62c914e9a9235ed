"""Runnable jobs over fetched pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlens.operators import pages as Pg
from admitlens.operators import scraped as S
from admitlens.operators import site_pages as Sp
from admitlens.session import materialize
from admitlens.sources.tables import read_table


def _pages(spark, d):
    return read_table(spark, d, "fetched_pages")


def registered_elements(spark: SparkSession, data_dir: str, table: str = "fetched_pages") -> DataFrame:
    """Elements of the first fetch of every page; pages are parsed once and the elements written."""
    pages = read_table(spark, data_dir, table)
    reg = Pg.register_pages(pages)
    return materialize(Pg.explode_pages(pages.join(reg.select("page_id"), "page_id", "left_semi")))


def run_register_pages(spark: SparkSession, d: str, registry_path: str | None = None) -> DataFrame:
    """Append unseen URLs to the page registry (a Parquet table) and return the rows appended."""
    from admitlens.operators.warehouse import append_new, new_run_dir
    path = registry_path or new_run_dir(spark, "page_registry")
    return append_new(spark, Pg.register_pages(_pages(spark, d)), path, ["url"])


def run_archive_pages(spark: SparkSession, d: str, archive_path: str | None = None) -> DataFrame:
    """Append unseen bodies to the year-partitioned archive and return the rows archived."""
    from admitlens.operators.warehouse import new_run_dir, path_exists
    path = archive_path or new_run_dir(spark, "page_archive")
    existing = spark.read.parquet(path) if path_exists(spark, path) else None
    new = Pg.archive_pages(_pages(spark, d), path, existing)
    return new


def run_canonicalize_links(spark, d):
    return Pg.canonicalize_links(_pages(spark, d))


def run_explode_pages(spark, d):
    return registered_elements(spark, d).filter("element <> 'section'")


def run_extract_school_links(spark, d):
    pages = _pages(spark, d)
    return Pg.extract_school_links(Pg.explode_pages(pages), pages)


def run_pagination_frontier(spark, d):
    pages = _pages(spark, d)
    return Pg.pagination_frontier(Pg.explode_pages(pages), pages)


def run_detect_tables(spark, d):
    return Pg.detect_tables(registered_elements(spark, d), spark)


def run_extract_cutoff_details(spark, d):
    el = registered_elements(spark, d)
    return Pg.extract_cutoff_details(el, Pg.detect_tables(el, spark))


def run_crawl_pages_to_cutoffs(spark: SparkSession, d: str) -> DataFrame:
    """Whole scrape job: register, parse, extract raw cutoffs, fingerprint-dedupe, normalize and export."""
    pages = _pages(spark, d)
    reg = Pg.register_pages(pages)
    el = materialize(Pg.explode_pages(pages.join(reg.select("page_id"), "page_id", "left_semi")))
    raw = Pg.extract_cutoff_details(el, Pg.detect_tables(el, spark))
    heads = el.filter((F.col("element") == "heading") & (F.col("tag") == "h1")) \
        .groupBy("page_id").agg(F.min_by("text", "position").alias("university_name_raw"))
    code = F.upper(F.regexp_extract(F.col("url"), r"-([A-Za-z0-9]+)\.html", 1))
    meta = reg.select("page_id", "year", F.col("url").alias("source_url"),
                      F.when(code != "", code).alias("university_code_raw"),
                      F.col("fetched_at").alias("crawled_at")).join(heads, "page_id", "left")
    rows = raw.join(meta, "page_id").withColumn(
        "cutoff_raw_id", F.concat_ws("-", F.col("page_id").cast("string"), F.col("source_row").cast("string")))
    kept = S.dedupe_by_fingerprint(rows.withColumn("university_code_raw", F.col("university_code_raw")))
    rows = rows.join(kept.select("cutoff_raw_id"), "cutoff_raw_id", "left_semi")
    unis = meta.select(F.col("page_id").cast("string").alias("university_raw_id"), "university_name_raw",
                       "university_code_raw", F.lit(None).cast("string").alias("province_raw"))
    cut = rows.withColumn("university_raw_id", F.col("page_id").cast("string"))
    return S.export_rows(S.normalize_cutoffs(cut, unis))


RAW_STORE_COLUMNS = ["record_fingerprint", "year", "university_code", "major_name_raw", "subject_combination_raw",
                     "cutoff_score_raw", "source_url"]


def scrape_and_store(spark: SparkSession, pages: DataFrame, out_dir: str, export_format: str = "csv") -> DataFrame:
    """Read the cutoff lines of newly fetched school pages into the raw store under ``out_dir``; return the store.

    The store has one row per fingerprint (year, school, major, groups and
    score): the first by fetch time, page and line. Beside it the folder holds the
    archived page bodies, the normalized lines, their export, the pages whose
    layout isn't understood (of this run) and the page registry. URLs enter the
    registry last, so that a run that broke off is made up for by the next one;
    running again adds nothing.
    """
    from admitlens.operators.warehouse import append_new, path_exists, write_and_read
    registry, archive = f"{out_dir}/page_registry", f"{out_dir}/page_archive"
    known = spark.read.parquet(registry) if path_exists(spark, registry) else None
    new = materialize(Pg.register_pages(pages, known))
    Pg.archive_pages(pages, archive, spark.read.parquet(archive) if path_exists(spark, archive) else None)

    detail = pages.join(new.select("page_id"), "page_id", "left_semi").filter(Pg.is_detail_url(F.col("url")))
    elements = materialize(Pg.explode_pages(detail.filter("http_status = 200")))
    status = Pg.detail_page_status(detail, elements)
    status.filter("status = 'schema_error'").write.mode("overwrite").json(f"{out_dir}/unknown_layouts")

    names = (elements.filter((F.col("element") == "heading") & (F.col("tag") == "h1")).groupBy("page_id")
             .agg(F.min_by("text", "position").alias("university_name_raw")))
    meta = new.select("page_id", "year", F.col("url").alias("source_url"), "fetched_at",
                      F.upper(F.regexp_extract("url", r"-([A-Za-z0-9]+)\.html", 1)).alias("university_code"))
    lines = Pg.read_cutoff_lines(elements).join(meta, "page_id").join(names, "page_id", "left").select(
        S.fingerprint(*map(F.col, ["year", "university_code", "major", "groups", "score"])).alias("record_fingerprint"),
        F.struct("fetched_at", "page_id", "row_index", "year", "university_code", F.col("major").alias("major_name_raw"),
                 F.col("groups").alias("subject_combination_raw"), F.col("score").alias("cutoff_score_raw"),
                 "source_url", F.col("note").alias("note_raw"), F.col("level").alias("education_level_raw"),
                 "university_name_raw").alias("line"))
    first = lines.groupBy("record_fingerprint").agg(F.min("line").alias("line")).select("record_fingerprint", "line.*")
    append_new(spark, first, f"{out_dir}/raw_cutoffs", ["record_fingerprint"])
    store = spark.read.parquet(f"{out_dir}/raw_cutoffs")

    schools = store.groupBy(F.col("university_code").alias("university_raw_id")).agg(
        F.min_by("university_name_raw", F.struct("fetched_at", "page_id")).alias("university_name_raw"))
    normalized = S.normalize_cutoffs(
        store.withColumns({"cutoff_raw_id": F.col("record_fingerprint"), "university_raw_id": F.col("university_code"),
                           "crawled_at": F.col("fetched_at")}),
        schools.withColumns({"university_code_raw": F.col("university_raw_id"), "province_raw": F.lit(None).cast("string")}))
    normalized = write_and_read(spark, normalized, f"{out_dir}/normalized_cutoffs")
    S.write_export(S.export_rows(normalized), f"{out_dir}/export", export_format)
    append_new(spark, new, registry, ["url"])
    return store.select(*RAW_STORE_COLUMNS)


def run_scrape_and_store(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    from admitlens.operators.warehouse import new_run_dir
    return scrape_and_store(spark, _pages(spark, d), out_dir or new_run_dir(spark, "scrape"))


def run_extract_school_index(spark, d):
    el = registered_elements(spark, d)
    path = F.regexp_replace(Pg.canonical_url(F.col("url")), r"^[a-z]+://[^/]*", "")
    listings = Pg.register_pages(_pages(spark, d)).filter(path.rlike(r"^/diem-chuan-dai-hoc-nam-\d{4}(-page\d+)?$"))
    return Pg.extract_school_index(el, Pg.detect_tables(el, spark), listings)


def run_detail_page_status(spark, d):
    return Pg.detail_page_status(_pages(spark, d))


def _site_pages(spark: SparkSession, d: str) -> tuple[DataFrame, DataFrame]:
    """Elements of all pages of the second site that were delivered, and the pages; each is parsed once."""
    pages = read_table(spark, d, "site_pages").filter("http_status = 200")
    return materialize(Pg.explode_pages(pages)), pages


def run_extract_positional_cutoffs(spark, d):
    return Sp.extract_positional_cutoffs(*_site_pages(spark, d))


def run_extract_yearly_sections(spark, d):
    return Sp.extract_yearly_sections(*_site_pages(spark, d))


def run_extract_cutoff_tables(spark, d):
    return Sp.extract_cutoff_tables(*_site_pages(spark, d))


def run_extract_school_cards(spark, d):
    return Sp.extract_school_cards(_site_pages(spark, d)[0])


def run_crawl_site_to_files(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    from admitlens.operators.warehouse import new_run_dir
    return Sp.crawl_site_to_files(spark, *_site_pages(spark, d), out_dir or new_run_dir(spark, "site"))

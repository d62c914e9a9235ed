"""Fetched HTML pages: registry, archive, canonical links and element extraction.

Pages are parsed exactly once, by :func:`explode_pages` (a ``mapInArrow``
over the standard library's ``html.parser``): it turns each page
into rows for table cells, links, headings and class-tagged card fields.
Everything downstream is relational over those rows.
"""

from __future__ import annotations

import functools
import html as htmllib
import re
import unicodedata
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from admitlens.functions.text import nfc

BASE_URL = "https://diemchuan.example"
SITE_HOST = "diemchuan.example"


# -- registry and archive ---------------------------------------------------------

def is_document(html: Column) -> Column:
    """Body starts (after white space) with a doctype or an <html> tag."""
    return F.coalesce(html.rlike(r"(?is)^\s*<(!doctype|html)"), F.lit(False))


def register_pages(pages: DataFrame, registry: DataFrame | None = None) -> DataFrame:
    """First qualifying fetch per URL (earliest fetch, then lowest id) with URL and content hashes.

    Hashes are computed where the pages are read, so the per-URL aggregate
    shuffles fixed-size rows, never the HTML bodies.
    """
    q = pages.filter(is_document(F.col("html"))).select(
        "url", F.struct(F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"), "page_id", "year",
                        F.sha2(F.col("html"), 256).alias("content_sha256")).alias("r"))
    out = q.groupBy("url").agg(F.min("r").alias("r")).select(
        F.col("r.page_id").alias("page_id"), "url", F.md5(F.col("url")).alias("url_hash"),
        "r.content_sha256", "r.year", "r.fetched_at")
    if registry is not None:
        out = out.join(registry.select("url"), "url", "left_anti")
    return out.select("page_id", "url", "url_hash", "content_sha256", "year", "fetched_at")


def archive_rows(pages: DataFrame, archive: DataFrame | None = None) -> DataFrame:
    """One row per (year, content hash): the earliest fetch; bodies already archived are skipped."""
    q = pages.filter(F.col("html").isNotNull() & (F.col("html") != "")) \
        .select("page_id", "url", "year", F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
                F.sha2(F.col("html"), 256).alias("content_sha256"))
    first = (q.groupBy("year", "content_sha256")
             .agg(F.min(F.struct("fetched_at", "page_id", "url")).alias("f"))
             .select("year", "content_sha256", "f.page_id", "f.url", "f.fetched_at"))
    if archive is not None:
        from admitlens.functions.joins import join_null_safe
        first = join_null_safe(first, archive.select("year", "content_sha256"),
                               ["year", "content_sha256"], "left_anti")
    return first


def archive_pages(pages: DataFrame, path: str, existing: DataFrame | None = None) -> DataFrame:
    """Append unseen bodies (with their HTML) to a Parquet archive partitioned by year; return the new rows."""
    new = archive_rows(pages, existing)
    bodies = new.join(pages.select("page_id", "html"), "page_id")
    bodies.write.mode("append").partitionBy("year").parquet(path)
    return new


# -- links ------------------------------------------------------------------------

_URL = r"^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)([^?#]*)(\?[^#]*)?(#.*)?$"


def _encode(c: Column) -> Column:
    """Percent-encoding with '%20' for spaces, '~' kept and '*' encoded."""
    e = F.url_encode(c)
    return F.replace(F.replace(F.replace(e, F.lit("+"), F.lit("%20")), F.lit("%7E"), F.lit("~")),
                     F.lit("*"), F.lit("%2A"))


def canonical_url(url: Column, base: str = BASE_URL) -> Column:
    """https scheme, lower-case host, no fragment, no trailing '-page0', no utm_* keys, sorted query."""
    u = F.when(url.startswith("/") & ~url.startswith("//"), F.concat(F.lit(base), url)).otherwise(url)
    host = F.regexp_extract(u, _URL, 2)
    path = F.regexp_replace(F.regexp_extract(u, _URL, 3), r"-page0$", "")
    query = F.regexp_replace(F.regexp_extract(u, _URL, 4), r"^\?", "")
    parts = F.filter(F.split(query, "&"), lambda p: p != "")
    kv = F.transform(parts, lambda p: F.struct(
        F.coalesce(F.try_url_decode(F.substring_index(p, "=", 1)), F.substring_index(p, "=", 1)).alias("k"),
        F.when(p.contains("="), F.coalesce(F.try_url_decode(F.regexp_extract(p, "^[^=]*=(.*)$", 1)),
                                           F.regexp_extract(p, "^[^=]*=(.*)$", 1)))
        .otherwise(F.lit("")).alias("v")))
    kv = F.array_sort(F.filter(kv, lambda s: ~s["k"].startswith("utm_")))
    q = F.array_join(F.transform(kv, lambda s: F.concat(_encode(s["k"]), F.lit("="), _encode(s["v"]))), "&")
    out = F.concat(F.lit("https://"), F.lower(host), path,
                   F.when(F.size(kv) > 0, F.concat(F.lit("?"), q)).otherwise(F.lit("")))
    return F.when(u.rlike(_URL) & (host != ""), out).otherwise(url)


def canonicalize_links(pages: DataFrame) -> DataFrame:
    urls = pages.select("url").distinct()
    return urls.select("url", canonical_url(F.col("url")).alias("canonical_url"))


def url_host(c: Column) -> Column:
    return F.lower(F.regexp_extract(c, _URL, 2))


# -- parsing ------------------------------------------------------------------------

ELEMENT_SCHEMA = StructType([
    StructField("page_id", LongType()), StructField("element", StringType()),
    StructField("position", IntegerType()), StructField("table_index", IntegerType()),
    StructField("parent_table", IntegerType()), StructField("row_index", IntegerType()),
    StructField("col_index", IntegerType()), StructField("tag", StringType()),
    StructField("css_class", StringType()), StructField("text", StringType()),
    StructField("href", StringType()), StructField("text_without_view", StringType()),
    StructField("error", StringType())])

#: Elements that a task holds before it hands them on, beside those of one page
BATCH_ELEMENTS = 5000

_ARROW_TYPES = {LongType(): pa.int64(), IntegerType(): pa.int32(), StringType(): pa.string()}
_ELEMENTS = pa.schema([(f.name, _ARROW_TYPES[f.dataType]) for f in ELEMENT_SCHEMA])


def _element_parser():
    """Build the per-batch page parser (defined here so tasks receive it by value)."""

    def _clean(s: str) -> str | None:
        s = unicodedata.normalize("NFC", htmllib.unescape(s))
        s = re.sub(r"\s+", " ", s).strip()
        return s or None


    class _PageParser(HTMLParser):
        """Collects cells, links, headings and class-tagged fields with their positions."""

        VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
        HEADINGS = {"h1", "h2", "h3", "h4"}
        SECTIONS = {"h2", "h3", "h4", "div", "p"}
        SECTION_YEAR = re.compile(r"Điểm chuẩn.*(202[0-5])")
        CARD = re.compile(r"(?:^|[\s_-])(?:card|item|school|truong)(?:\s|$)")

        def __init__(self):
            super().__init__(convert_charrefs=True)
            self.rows: list[dict] = []
            self.pos = 0
            self.tables: list[dict] = []
            self.n_tables = self.n_cards = 0
            self.cell = None
            self.link = None
            self.heading = None
            self.open: list[dict] = []
            self.text: list[str] = []
            self.sections: list[str] = []

        def _emit(self, **kw):
            self.pos += kw["element"] != "section"
            self.rows.append({"position": self.pos, **kw})

        def handle_starttag(self, tag, attrs):
            a = dict(attrs)
            if tag == "table":
                parent = self.tables[-1]["index"] if self.tables else None
                self.tables.append({"index": self.n_tables, "row": -1, "col": -1, "parent": parent})
                self.n_tables += 1
            elif tag == "tr" and self.tables:
                self._close_cell()
                t = self.tables[-1]
                t["row"] += 1
                t["col"] = -1
            elif tag in ("td", "th") and self.tables:
                self._close_cell()
                t = self.tables[-1]
                t["col"] += 1
                self.cell = {"tag": tag, "parts": [], "view": [], "href": None, "t": t}
            elif tag == "a":
                self._close_link()
                self.link = {"href": a.get("href"), "parts": [], "cell": self.cell}
            elif tag in self.HEADINGS:
                self.heading = {"tag": tag, "parts": []}
            if tag not in self.VOID:
                self._open(tag, a.get("class"))

        def _open(self, tag, css_class):
            """Keep track of open elements; the outermost one that is classed as a card numbers those inside it."""
            if self.open and self.open[-1]["tag"] == tag and tag in ("li", "p"):
                self._close(len(self.open) - 1)
            siblings = self.open[-1]["sections"] if self.open else self.sections
            if tag == "table":
                for year in siblings:
                    self._emit(element="section", table_index=self.tables[-1]["index"], text=year)
            if tag in ("table", "h2", "h3"):
                siblings.clear()
            card = self.open[-1]["card"] if self.open else None
            told = css_class if tag not in ("table", "tr", "td", "th") else None
            keep = bool(told) or (card is not None and tag in self.HEADINGS)
            if card is None and told and self.CARD.search(told.lower()):
                card = self.n_cards
                self.n_cards += 1
            self.open.append({"tag": tag, "class": told, "card": card, "parts": [] if keep else None,
                              "from": len(self.text), "sections": []})

        def _close(self, depth):
            """End the open elements from this depth on, the innermost first."""
            while len(self.open) > depth:
                e = self.open.pop()
                if e["tag"] in self.SECTIONS:
                    year = self.SECTION_YEAR.search(_clean("".join(self.text[e["from"]:])) or "")
                    if year:
                        (self.open[-1]["sections"] if self.open else self.sections).append(year[1])
                if e["parts"] is not None:
                    self._emit(element="card", tag=e["tag"], css_class=e["class"], parent_table=e["card"],
                               text=_clean("".join(e["parts"])))

        def _close_link(self):
            """A link ends at its end tag, at the next link, with its cell or with the page."""
            if self.link is not None:
                link, self.link = self.link, None
                text = _clean("".join(link["parts"]))
                if self.cell is not None and link["cell"] is self.cell and (text or "").lower() not in ("xem", "(xem)"):
                    self.cell["view"] += link["parts"]
                self._emit(element="link", tag="a", text=text, href=link["href"],
                           table_index=self.tables[-1]["index"] if self.tables else None)
                if self.cell is not None and self.cell["href"] is None:
                    self.cell["href"] = link["href"]

        def _close_cell(self):
            if self.cell is not None:
                if self.link is not None and self.link["cell"] is self.cell:
                    self._close_link()
                c, t = self.cell, self.cell["t"]
                text = _clean("".join(c["parts"]))
                view = _clean("".join(c["view"]))
                self._emit(element="cell", table_index=t["index"], parent_table=t["parent"],
                           row_index=t["row"], col_index=t["col"], tag=c["tag"], text=text,
                           href=c["href"], text_without_view=view)
                self.cell = None

        def handle_endtag(self, tag):
            if tag in ("td", "th"):
                self._close_cell()
            elif tag == "table" and self.tables:
                self._close_cell()
                self.tables.pop()
            elif tag == "a":
                self._close_link()
            elif self.heading is not None and tag == self.heading["tag"]:
                self._emit(element="heading", tag=tag, text=_clean("".join(self.heading["parts"])))
                self.heading = None
            depth = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i]["tag"] == tag), None)
            if depth is not None:
                self._close(depth)

        def handle_data(self, data):
            self.text.append(data)
            if self.cell is not None:
                self.cell["parts"].append(data)
                if self.link is None or self.link["cell"] is not self.cell:
                    self.cell["view"].append(data)
            if self.link is not None:
                self.link["parts"].append(data)
            if self.heading is not None:
                self.heading["parts"].append(data)
            for e in self.open:
                if e["parts"] is not None:
                    e["parts"].append(data)

        def close(self):
            super().close()
            self._close_cell()
            self._close_link()
            self._close(0)


    def _parse_batches(batches):
        out = []
        for batch in batches:
            for pid, body in zip(batch.column("page_id"), batch.column("html")):
                body = body.as_py()
                if body is None:
                    continue
                p = _PageParser()
                try:
                    p.feed(body)
                    p.close()
                    rows = p.rows
                except Exception as e:  # a broken page gives an error row, not a failed task
                    rows = [dict(element="error", position=0, error=str(e))]
                pid = pid.as_py()
                for r in rows:
                    r["page_id"] = pid
                    out.append(r)
                    if len(out) == BATCH_ELEMENTS:
                        yield pa.RecordBatch.from_pylist(out, _ELEMENTS)
                        out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, _ELEMENTS)

    return _parse_batches


def explode_pages(pages: DataFrame) -> DataFrame:
    """One row per table cell, link, heading or card field of each page, in document order.

    A row of kind ``section`` gives the year of a heading whose next sibling table is ``table_index``.
    Pages are dealt out first: they compress so well that one task may read many thousands from a file.
    """
    return pages.select("page_id", "html").repartition("page_id").mapInArrow(_element_parser(), ELEMENT_SCHEMA)


def extract_school_links(elements: DataFrame, pages: DataFrame) -> DataFrame:
    """School detail links '/diem-chuan/<slug>-<CODE>.html': code, name and absolute URL, first named per code."""
    pat = r"^(?:https?://[^/?#]*)?(/diem-chuan/[^?#]*-([A-Za-z0-9]+)\.html)(?:[?#].*)?$"
    links = (elements.filter((F.col("element") == "link") & F.col("href").rlike(pat))
             .join(pages.select("page_id", "fetched_at"), "page_id")
             .select(F.upper(F.regexp_extract("href", pat, 2)).alias("school_code"),
                     F.col("text").alias("school_name"),
                     F.concat(F.lit(BASE_URL), F.regexp_extract("href", pat, 1)).alias("url"),
                     "fetched_at", "page_id", "position"))
    order = F.struct(F.col("school_name").isNull().alias("unnamed"), "fetched_at", "page_id", "position")
    first = links.groupBy("school_code").agg(F.min(F.struct(order.alias("o"), "school_name", "url")).alias("f"))
    return first.select("school_code", "f.school_name", "f.url")


def pagination_frontier(elements: DataFrame, pages: DataFrame) -> DataFrame:
    """Canonical '-page' links on the site that were never fetched: the next pages to crawl."""
    links = (elements.filter((F.col("element") == "link") & F.col("href").isNotNull())
             .select(canonical_url(F.col("href")).alias("canonical_url")))
    links = links.filter(F.col("canonical_url").contains("-page")
                         & (url_host(F.col("canonical_url")) == SITE_HOST)).distinct()
    fetched = pages.select(canonical_url(F.col("url")).alias("canonical_url"))
    return links.join(fetched, "canonical_url", "left_anti")


# -- tables -------------------------------------------------------------------------

# Header aliases per field (lower-case); a header matches a field by equality or containment.
FIELD_ALIASES: list[tuple[str, list[str]]] = [
    ("ordinal", ["stt", "#", "tt"]),
    ("university", ["tên trường", "trường", "trường đại học"]),
    ("university_code", ["mã trường"]),
    ("province", ["tỉnh/thành phố", "tỉnh", "thành phố"]),
    ("major", ["tên ngành", "ngành học", "chuyên ngành", "ngành"]),
    ("major_code", ["mã ngành", "mã xét tuyển"]),
    ("score", ["điểm chuẩn", "điểm"]),
    ("subject_combination", ["tổ hợp môn", "tổ hợp", "khối thi", "khối"]),
    ("note", ["ghi chú"]),
    ("education_level", ["hệ", "bậc"]),
]
INDEX_FIELDS = ["ordinal", "university", "university_code", "province"]
DETAIL_FIELDS = ["ordinal", "major", "score", "subject_combination", "note", "major_code"]


def detect_tables(elements: DataFrame, spark) -> DataFrame:
    """Map each table's first-row headers to fields; keep each page's first best-scoring table.

    An exact alias wins over containment; among containments the longest
    alias wins. Score = matched fields ÷ expected fields of the better
    page kind (school listing or cutoff detail).
    """
    alias = spark.createDataFrame([(f, a, len(a)) for f, al in FIELD_ALIASES for a in al],
                                  "field string, alias string, alias_len int")
    heads = (elements.filter((F.col("element") == "cell") & (F.col("row_index") == 0))
             .select("page_id", "table_index", "col_index", F.lower(F.col("text")).alias("h")))
    # The alias table is a fixed parameter list: broadcast.
    m = heads.join(F.broadcast(alias), F.col("h").contains(F.col("alias")))
    m = m.withColumn("rank", F.struct((F.col("h") == F.col("alias")).alias("exact"), "alias_len"))
    best = (m.groupBy("page_id", "table_index", "col_index").agg(F.max_by("field", "rank").alias("field")))
    per_field = best.groupBy("page_id", "table_index", "field").agg(F.min("col_index").alias("col_index"))
    tables = per_field.groupBy("page_id", "table_index").agg(
        F.map_from_entries(F.collect_list(F.struct("field", "col_index"))).alias("columns"))
    idx = sum(F.when(F.array_contains(F.map_keys("columns"), f), 1).otherwise(0) for f in INDEX_FIELDS) / len(INDEX_FIELDS)
    det = sum(F.when(F.array_contains(F.map_keys("columns"), f), 1).otherwise(0) for f in DETAIL_FIELDS[:4]) / 4
    tables = tables.select("page_id", "table_index", "columns",
                           F.when(idx >= det, "school_index").otherwise("cutoff_detail").alias("kind"),
                           F.greatest(idx, det).alias("score"))
    w = Window.partitionBy("page_id").orderBy(F.desc("score"), "table_index")
    return tables.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def extract_cutoff_details(elements: DataFrame, tables: DataFrame, min_score: float = 0.66) -> DataFrame:
    """Cutoff rows as text from each page's detected detail table, plus a status per page."""
    t = tables.filter((F.col("kind") == "cutoff_detail") & (F.col("score") >= min_score)
                      & F.array_contains(F.map_keys("columns"), "major"))
    cells = (elements.filter((F.col("element") == "cell") & (F.col("row_index") > 0))
             .join(t.select("page_id", "table_index", "columns").hint("merge"), ["page_id", "table_index"]))

    def field(name: str, col: str = "text") -> Column:
        return F.max(F.when(F.col("col_index") == F.col("columns")[name], F.col(col)))

    rows = cells.groupBy("page_id", "table_index", "row_index").agg(
        field("ordinal").alias("source_row_stt"), field("major", "text_without_view").alias("major_name_raw"),
        field("score").alias("cutoff_score_raw"), field("education_level").alias("education_level_raw"),
        field("subject_combination").alias("subject_combination_raw"), field("note").alias("note_raw"),
        field("major", "href").alias("major_detail_url"))
    return rows.filter(F.col("major_name_raw").isNotNull()).select(
        "page_id", F.col("row_index").alias("source_row"),
        F.col("source_row_stt").try_cast("int").alias("source_row_stt"), "major_name_raw",
        "cutoff_score_raw", "education_level_raw", "subject_combination_raw", "note_raw",
        "major_detail_url")


def _table_rows(elements: DataFrame, tables: DataFrame, fields: list[str]) -> DataFrame:
    """Data rows of the chosen tables, one column per detected field (cell text), plus the first link."""
    cells = (elements.filter((F.col("element") == "cell") & (F.col("row_index") > 0))
             .join(tables.select("page_id", "table_index", "columns").hint("merge"), ["page_id", "table_index"]))
    aggs = [F.max(F.when(F.col("col_index") == F.col("columns")[f], F.col("text"))).alias(f) for f in fields]
    aggs += [F.max(F.when(F.col("col_index") == F.col("columns")["university"], F.col("href"))).alias("href"),
             F.count(F.lit(1)).alias("n_cells")]
    return cells.groupBy("page_id", "table_index", "row_index").agg(*aggs)


def extract_school_index(elements: DataFrame, tables: DataFrame, listings: DataFrame,
                         min_score: float = 0.75) -> DataFrame:
    """Listing rows (ordinal, name, code, province, detail URL) and a status row per listing page.

    Header rows, rows of fewer than two cells and nameless rows are skipped;
    a page of ``listings`` (their ids) without a usable table gets status 'schema_error'.
    """
    ok = tables.filter((F.col("kind") == "school_index") & (F.col("score") >= min_score)
                       & F.array_contains(F.map_keys("columns"), "university"))
    rows = _table_rows(elements, ok, ["ordinal", "university", "university_code", "province"])
    rows = rows.filter((F.col("n_cells") >= 2) & F.col("university").isNotNull()
                       & ~F.lower(F.col("university")).isin("tên trường", "trường"))
    out = rows.select("page_id", F.col("ordinal").try_cast("int").alias("source_stt"),
                      F.col("university").alias("university_name_raw"),
                      F.col("university_code").alias("university_code_raw"),
                      F.col("province").alias("province_raw"),
                      F.when(F.col("href").startswith("/"), F.concat(F.lit(BASE_URL), F.col("href")))
                      .otherwise(F.col("href")).alias("detail_url"),
                      F.lit("parsed").alias("status"))
    bad = listings.select("page_id").distinct().join(out.select("page_id"), "page_id", "left_anti")
    errors = bad.select("page_id", F.lit(None).cast("int").alias("source_stt"),
                        *[F.lit(None).cast("string").alias(c) for c in
                          ["university_name_raw", "university_code_raw", "province_raw", "detail_url"]],
                        F.lit("schema_error").alias("status"))
    return out.unionByName(errors)


#: Words that tell what a column of a school page's table holds.
DETAIL_WORDS = {"ordinal": ["stt", "số thứ tự"], "major": ["ngành"], "score": ["điểm"], "level": ["hệ", "loại hình"],
                "groups": ["khối", "tổ hợp"], "note": ["ghi chú", "chú thích"]}

#: Usual names of the columns that make up a cutoff line.
LINE_COLUMNS = {"major": ["ngành", "tên ngành", "ngành/chương trình"],
                "score": ["điểm", "điểm chuẩn", "điểm trúng tuyển"],
                "groups": ["khối", "khối thi", "tổ hợp", "tổ hợp xét tuyển"],
                "note": ["ghi chú", "chú thích"], "level": ["hệ", "loại hình"]}


def is_detail_url(url: Column) -> Column:
    """Whether a URL leads to a school's cutoff page."""
    return F.regexp_replace(url, r"[?#].*$", "").rlike(r"^(?:[a-zA-Z]+://[^/]*)?/diem-chuan/.*-[A-Za-z0-9]+\.html$")


def _any_word(text: Column, words: list[str]) -> Column:
    return F.coalesce(functools.reduce(Column.__or__, (text.contains(w) for w in words)), F.lit(False))


def _best_detail_tables(cells: DataFrame) -> DataFrame:
    """Each page's first table with the most fields: n fields, its index, whether one is the major, and its lines."""
    head, text = F.col("row_index") == 0, F.lower("text")
    has = {f: F.max(F.when(head, _any_word(text, words))) for f, words in DETAIL_WORDS.items()}
    tables = cells.groupBy("page_id", "table_index").agg(
        *(h.alias(f) for f, h in has.items()),
        F.min(F.when(head & _any_word(text, DETAIL_WORDS["major"]), F.col("col_index"))).alias("at"),
        F.collect_list(F.when((F.col("row_index") > 0) & F.col("text_without_view").isNotNull(), F.col("col_index"))).alias("filled"))
    n_fields = functools.reduce(Column.__add__, (F.coalesce(F.col(f).cast("int"), F.lit(0)) for f in DETAIL_WORDS))
    lines = F.size(F.filter("filled", lambda c: c == F.col("at"))).cast("long")
    return tables.groupBy("page_id").agg(F.max(F.struct(
        n_fields.alias("n"), (-F.col("table_index")).alias("first"), F.coalesce("major", F.lit(False)).alias("major"),
        lines.alias("lines"))).alias("t"))


#: "đang cập nhật" with its accents composed or not, or with others: only such places are composed and compared
_UPDATING = r"(?iu)đang c[aâạậ]\p{M}*p nh[aâạậ]\p{M}*t\p{M}*"


def detail_page_status(pages: DataFrame, elements: DataFrame | None = None) -> DataFrame:
    """Whether each fetched school page was parsed, is empty, has an unknown layout or failed, and its cutoff lines.

    A table's fields are told by words in its first row. The best table is the
    first with the most fields; with four or more, the major among them, the page
    counts as parsed, or as empty if no later row of the table names a major.
    ``elements`` are those of the pages, if they are parsed already.
    """
    pages = pages.filter(is_detail_url(F.col("url")))
    elements = explode_pages(pages) if elements is None else elements
    best = _best_detail_tables(elements.filter(F.col("element") == "cell"))
    document = F.lower(F.substring(F.regexp_replace("html", r"^\s+", ""), 1, 14))
    ok = (F.col("http_status") == 200) & (document.startswith("<!doctype html") | document.startswith("<html"))
    usable = F.coalesce((F.col("t.n") >= 4) & F.col("t.major"), F.lit(False))
    told = F.regexp_extract_all(F.regexp_replace("html", r"(?s)<script.*?</script>|<[^>]*>", " "), F.lit(_UPDATING), F.lit(0))
    updating = F.lower(nfc(F.array_join(F.array_distinct(told), "\n"))).contains("đang cập nhật")
    status = (F.when(~F.coalesce(ok, F.lit(False)), "failed").when(usable & (F.col("t.lines") > 0), "parsed")
              .when(usable | updating, "empty").otherwise("schema_error"))
    return (pages.join(best, "page_id", "left").withColumn("status", status)
            .select("page_id", "url", "status", F.when(F.col("status") == "parsed", F.col("t.lines"))
                    .otherwise(F.lit(0)).cast("long").alias("n_lines")))


def read_cutoff_lines(elements: DataFrame) -> DataFrame:
    """Cutoff lines, as text, of the best table of each school page that has one.

    A field is read from the first column with one of its usual names, else from
    the one whose name holds the longest of them, the rightmost on ties. A line
    needs a major, and a score, subject groups or a note.
    """
    cells = elements.filter(F.col("element") == "cell")
    best = (_best_detail_tables(cells).filter((F.col("t.n") >= 4) & F.col("t.major"))
            .select("page_id", (-F.col("t.first")).alias("table_index")))
    cells = cells.join(best, ["page_id", "table_index"], "left_semi")
    text, at = F.lower("text"), F.col("col_index")

    def column(names: list[str]) -> Column:
        longest = F.greatest(F.lit(0), *(F.when(text.contains(n), len(n)).otherwise(0) for n in names))
        equal = text.isin(names)
        rank = F.struct(equal.alias("equal"), F.when(~equal, longest).alias("length"), F.when(equal, -at).otherwise(at).alias("at"))
        return F.abs(F.max(F.when(longest > 0, rank))["at"])

    heads = cells.filter("row_index = 0").groupBy("page_id").agg(
        *(column(names).alias(f"_{field}") for field, names in LINE_COLUMNS.items()))
    lines = cells.filter("row_index > 0").join(heads.hint("merge"), "page_id").groupBy("page_id", "row_index").agg(*(
        F.max(F.when(at == F.col(f"_{field}"), F.col("text_without_view" if field == "major" else "text"))).alias(field)
        for field in LINE_COLUMNS))
    return lines.filter(F.col("major").isNotNull() & F.coalesce("score", "groups", "note").isNotNull())

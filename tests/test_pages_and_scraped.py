import unicodedata

import pyarrow as pa
from pyspark.sql import functions as F

from admitlens.operators import pages as Pg
from admitlens.operators import scraped as S


def test_canonical_urls(spark):
    df = spark.createDataFrame([("/diem-chuan-dai-hoc-nam-2024-page0",),
                                ("https://DIEMCHUAN.EXAMPLE/x-page1?utm_source=a&b=2&a=x y#top",),
                                ("mailto:someone",)], "url string")
    got = [r[0] for r in df.select(Pg.canonical_url(F.col("url"))).collect()]
    assert got == ["https://diemchuan.example/diem-chuan-dai-hoc-nam-2024",
                   "https://diemchuan.example/x-page1?a=x%20y&b=2", "mailto:someone"]
    again = spark.createDataFrame([(g,) for g in got], "url string")
    assert [r[0] for r in again.select(Pg.canonical_url(F.col("url"))).collect()] == got


def test_details_keep_links_without_end_tags(spark):
    # Made up for the test: the score stands first, the link in the major's cell is never closed.
    html = ("<table><thead><tr><td>Điểm trúng tuyển và điểm</td><td>Khối</td><td>Ngành</td><td>TT</td></tr></thead>"
            "<tr><td>19,25</td><td>H00; V01</td><td>Thiết kế nội thất <a href='/nganh/noi-that'>Xem</td><td>7</td></tr>"
            "<tr><td>18</td><td>V00</td><td></td><td>8</td></tr></table>")
    el = Pg.explode_pages(_pages(spark, [(5, html)]))
    rows = Pg.extract_cutoff_details(el, Pg.detect_tables(el, spark)).collect()
    assert [(r.source_row_stt, r.major_name_raw, r.cutoff_score_raw, r.subject_combination_raw, r.major_detail_url)
            for r in rows] == [(7, "Thiết kế nội thất", "19,25", "H00; V01", "/nganh/noi-that")]


def test_every_anchor_is_a_link(spark):
    # Made up for the test: two of three anchors are never closed.
    html = "<p><a href='/a-page1'>một <a href='/b-page2'>hai</a> và <a href='/c-page3'>ba"
    links = Pg.explode_pages(_pages(spark, [(1, html)])).filter("element = 'link'").orderBy("position")
    assert [(r.href, r.text) for r in links.collect()] == [("/a-page1", "một"), ("/b-page2", "hai"), ("/c-page3", "ba")]


def test_page_status(spark):
    # Made up for the test: a page per status, and one that isn't a school page.
    table = "<table><tr><td>STT</td><td>Ngành</td><td>Khối</td><td>Điểm</td></tr>{}</table>"
    rows = [("x-AB1.html?t=1", 200, "<html>" + table.format("<tr><td>1</td><td>Dược</td></tr><tr><td>2</td><td></td></tr>")),
            ("x-AB2.html", 200, " <!DOCTYPE html>" + table.format("")), ("x-AB3.html", 200, "<html>Đang cập nhật"),
            ("x-AB4.html", 200, "<html><table><tr><td>Điểm</td></tr></table>"), ("x-AB5.html", 404, "<html>"),
            ("x-AB6.html", 200, None), ("danh-sach", 200, "<html>")]
    pages = spark.createDataFrame([(i, f"https://diemchuan.example/diem-chuan/{u}", s, h) for i, (u, s, h) in enumerate(rows)],
                                  "page_id long, url string, http_status int, html string")
    got = {r.page_id: (r.status, r.n_lines) for r in Pg.detail_page_status(pages).collect()}
    assert got == {0: ("parsed", 1), 1: ("empty", 0), 2: ("empty", 0), 3: ("schema_error", 0), 4: ("failed", 0), 5: ("failed", 0)}


def test_score_scales_groups_methods(spark):
    df = spark.createDataFrame([("1", "28,5", "a00;d01", "Xét điểm thi THPT"),
                                ("2", "85.5", "Khối A00 và D01", "học bạ"),
                                ("3", "950", None, "ĐGNL ĐHQGHN"),
                                ("4", "Đang cập nhật", "A00", None)],
                               "cutoff_raw_id string, cutoff_score_raw string, subject_combination_raw string, note_raw string")
    v, s = S.score_and_scale(F.col("cutoff_score_raw"))
    got = df.select("cutoff_raw_id", v.cast("double").alias("v"), s.alias("s"),
                    S.subject_groups(F.col("subject_combination_raw")).alias("g")).orderBy("cutoff_raw_id").collect()
    assert [(r.v, r.s) for r in got] == [(28.5, "30"), (85.5, "100"), (950.0, "1200"), (None, "unknown")]
    assert got[0].g == ["A00", "D01"] and got[1].g == ["A00", "D01"] and got[2].g == []
    m = {r.cutoff_raw_id: r.admission_method for r in
         S.classify_methods(df.withColumn("major_name_raw", F.lit("X"))).collect()}
    assert m == {"1": "thpt_exam", "2": "transcript", "3": "dgnl_dhqg", "4": "unknown"}


def test_code_split(spark):
    df = spark.createDataFrame([("QHI – Đại học Công nghệ",), ("Đại học X",), (None,)], "t string")
    c, n = S.split_code(F.col("t"), S.UNIVERSITY_CODE)
    got = [tuple(r) for r in df.select(c, n).collect()]
    assert got == [("QHI", "Đại học Công nghệ"), (None, "Đại học X"), (None, None)]


def _pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, html string")


def test_listings_without_a_table_are_flagged(spark):
    # Made up for the test: one listing with its columns reversed, one without a table or heading, and another page.
    listing = ("<table><tr><td>Tỉnh</td><td>Mã trường</td><td>Trường</td><td>#</td></tr><tr><td>Cà Mau</td><td>zz9</td>"
               "<td><a href='/diem-chuan/rung-ngap-man-ZZ9.html'>Đại học Rừng Ngập Mặn</a></td><td>31</td></tr></table>")
    el = Pg.explode_pages(_pages(spark, [(1, listing), (2, "<p>Sắp có</p>"), (3, "<h1>Giới thiệu</h1>")]))
    out = Pg.extract_school_index(el, Pg.detect_tables(el, spark), spark.createDataFrame([(1,), (2,)], "page_id long"))
    assert sorted(tuple(r) for r in out.collect()) == [
        (1, 31, "Đại học Rừng Ngập Mặn", "zz9", "Cà Mau",
         "https://diemchuan.example/diem-chuan/rung-ngap-man-ZZ9.html", "parsed"),
        (2, None, None, None, None, None, "schema_error")]


def test_pagination_links(spark):
    html = ("<a href='/diem-chuan-dai-hoc-nam-2024-page1'>2</a>"
            "<a href='https://diemchuan.example/diem-chuan-dai-hoc-nam-2024-page2?utm_source=x'>3</a>"
            "<a href='https://other.example/x-page3'>x</a>")
    pages = spark.createDataFrame([(1, "https://diemchuan.example/diem-chuan-dai-hoc-nam-2024", html)],
                                  "page_id long, url string, html string")
    got = sorted(r[0] for r in Pg.pagination_frontier(Pg.explode_pages(pages), pages).collect())
    assert got == ["https://diemchuan.example/diem-chuan-dai-hoc-nam-2024-page1",
                   "https://diemchuan.example/diem-chuan-dai-hoc-nam-2024-page2"]


def test_broken_markup_does_not_fail(spark):
    # Made-up broken markup: unclosed cells, a nested table and a script holding table text.
    html = ("<script>var t='<table><tr><td>x';</script><table><tr><th>Ngành</th><th>Điểm chuẩn</th>"
            "<tr><td>Luật<td>25,5<td><table><tr><td>inner</td></tr></table></table>")
    el = Pg.explode_pages(_pages(spark, [(1, html), (2, None), (3, "")]))
    cells = [r.text for r in el.filter("element = 'cell'").orderBy("position").collect()]
    assert "Luật" in cells and "25,5" in cells and "inner" in cells and "x" not in cells


def test_register_and_archive_are_idempotent(spark):
    from pyspark.sql import functions as F
    # Made-up fetches: two of one URL, a fragment and an error body.
    rows = [(1, "u1", 2024, "2025-01-02 00:00:00", "<!DOCTYPE html><html>a</html>"),
            (2, "u1", 2024, "2025-01-01 00:00:00", "  <html>b</html>"),
            (3, "u2", 2024, "2025-01-01 00:00:00", "<div>fragment</div>"),
            (4, "u3", None, "2025-01-01 00:00:00", '{"error": 500}')]
    pages = spark.createDataFrame(rows, "page_id long, url string, year int, fetched_at string, html string") \
        .withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))
    reg = Pg.register_pages(pages)
    assert [r.page_id for r in reg.collect()] == [2]
    assert Pg.register_pages(pages, reg).count() == 0
    arch = Pg.archive_rows(pages)
    assert arch.count() == 4 and Pg.archive_rows(pages, arch).count() == 0


def test_new_lines_are_stored_once(spark, tmp_path):
    from datetime import datetime

    from admitlens.plans.pages import scrape_and_store
    # Made up for the test: header names equal to, or holding, the usual ones; links to details; repeated lines.
    table = ("<html><h1>Trường Thử</h1><table><tr><th>STT<th>Mã ngành<th>Tên ngành đào tạo<th>Điểm sàn<th>Điểm<th>Tổ hợp<th>Ghi chú</tr>"
             "<tr><td>1<td>71<td>Luật <a href='/x'>(XEM)</a><td>15<td>20<td>A00<td></tr>"
             "<tr><td>2<td>72<td>Y  khoa<td>15<td><td><td></tr><tr><td>3<td>73<td><td>15<td>21<td>B00<td></tr>{}</table>")
    more = "<tr><td>4<td>74<td>Dược<td>15<td>22<td>B00<td></tr>"
    base = "https://diemchuan.example/diem-chuan/"
    rows = [(1, f"{base}truong-thu-TTH.html", 2024, 1, 200, table.format("")),
            (2, f"{base}truong-thu-TTH.html?b=2", 2024, 2, 200, table.format(more)),
            (3, f"{base}truong-khac-TKH.html", 2024, 3, 200, "<html><table><tr><td>a</table>"),
            (4, f"{base}truong-loi-TLI.html", 2024, 4, 500, table.format("")), (5, f"{base}danh-sach", 2024, 5, 200, table.format(""))]
    pages = spark.createDataFrame([(i, u, y, datetime(2024, 8, d), s, h) for i, u, y, d, s, h in rows],
                                  "page_id long, url string, year int, fetched_at timestamp, http_status int, html string")
    out, first = str(tmp_path / "out"), f"{base}truong-thu-TTH.html"
    law = (2024, "TTH", "Luật", "A00", "20", first)
    both = {law, (2024, "TTH", "Dược", "B00", "22", f"{first}?b=2")}
    for given, want in [(pages.filter("page_id = 1"), {law}), (pages, both), (pages, both)]:
        got = scrape_and_store(spark, given, out).collect()
        assert len(got) == len(want) and {tuple(r)[1:] for r in got} == want
    assert spark.read.option("header", True).csv(f"{out}/export").count() == 2


def test_elements_are_handed_on_in_small_batches():
    page = "<table>" + "<tr><td>a</td><td>b</td></tr>" * 700 + "</table>"
    pages = pa.RecordBatch.from_pydict({"page_id": list(range(10)), "html": [page, None] * 5})
    sizes = [batch.num_rows for batch in Pg._element_parser()(iter([pages]))]
    assert sum(sizes) == 7000 and max(sizes) <= Pg.BATCH_ELEMENTS


def test_pages_being_updated_are_told_in_any_composition(spark):
    words = ["Đang cập nhật", "ĐANG CẬP NHẬT", "đang ca\u0302\u0323p nha\u0323\u0302t", "đang <b>cập</b> nhật", "đang cập nhật\u0323", "đang cap nhật"]
    rows = [(i, "/diem-chuan/sao-bien-SBX.html", 200, f"<html>{w}</html>") for i, w in enumerate(words)]
    pages = spark.createDataFrame(rows, "page_id long, url string, http_status int, html string")
    got = {r.page_id: r.status for r in Pg.detail_page_status(pages).collect()}
    plain = [unicodedata.normalize("NFC", w).lower() for w in words]
    assert got == {i: "empty" if "đang cập nhật" in w else "schema_error" for i, w in enumerate(plain[:3])} | {
        3: "schema_error", 4: "schema_error", 5: "schema_error"}

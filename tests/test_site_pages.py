"""National tables, school pages, school cards and the job over all of them. All pages here are made up for the tests."""

import json
import os
from datetime import datetime

from admitlens.operators import site_pages as Sp
from admitlens.operators.pages import explode_pages

BASE = "https://truonghoc.example"


def _site(spark, *rows):
    pages = spark.createDataFrame([(i, BASE + url, year, datetime(2025, 1, day, 1, 2, 3, 456789), html) for i, (url, year, day, html) in enumerate(rows)],
                                  "page_id long, url string, year int, fetched_at timestamp_ntz, html string")
    return explode_pages(pages), pages


def _table(*rows):
    return "<table>" + "".join("<tr>" + "".join(f"<td>{c}</td>" for c in row) + "</tr>" for row in rows) + "</table>"


def test_names_are_names_in_any_column_order(spark):
    head = ["Mã trường", "Mã ngành", "Tên trường", "Tên ngành", "Khối", "Điểm chuẩn", "Chỉ tiêu", "Phương thức", "Trường cũ", "Điểm sàn"]
    line = ["sgx", "7110", "ĐH  Sao Biển", "7110999 - Hải dương", "a 01, B00", "Từ 21,5", "1.050", "Học bạ", "Khác", "11"]
    order = [6, 3, 0, 5, 2, 7, 1, 4, 8, 9]
    plain = ["sgx", "", "HV Núi Đá", "", "", "18", "n/a", " "]
    tables = (_table(head, line) + _table([head[k] for k in order], [line[k] for k in order], ["x"] * 10)
              + _table(["Trường", "Quota"], ["A", "3"]) + _table(head[:8], plain, ["sgx", "", "", "", "", "18"], [*plain[:5], "-3"], [*plain[:5], "31"]))
    rows = [tuple(r)[1:] for r in Sp.extract_cutoff_tables(*_site(spark, ("/diem-chuan-2023.html", None, 1, tables))).collect()]
    url = f"{BASE}/diem-chuan-2023.html"
    full = ("sgx", "Đại học Sao Biển", "7110", "Hải dương", "A01", 21.5, 1050, "Học bạ", 2023, url)
    assert sorted(rows, key=repr) == sorted([full, full, ("sgx", "Học viện Núi Đá", None, None, None, 18.0, None, "Xét điểm thi THPT", 2023, url)], key=repr)


def test_first_table_is_read_by_position(spark):
    first = _table(["Điểm", "Ngành", "Gì đó"], ["Hóa  dầu", "B00;A02, H01", "20,75 điểm"], ["Báo chí", "không", "16"], ["Tra cứu điểm", "A00", "20"],
                   ["Luật", "C00", "9"], ["Luật", "C00"], ["", "C00", "20"])
    headings = "<h3>Học bạ năm 2019</h3><h3>Điểm chuẩn theo Điểm thi THPT năm 2021</h3><h3>Điểm chuẩn Điểm thi THPT năm 2022</h3>"
    site = _site(spark, ("/diem-chuan/sao-bien-SBX.html?x=1-A.html", 2020, 1, headings + first + _table(["a"], ["b", "A00", "20"])),
                 ("/khac.html", 2020, 1, _table(["a"], ["Luật", "C00 C00", "20"])))
    got = [tuple(r)[:6] for r in Sp.extract_positional_cutoffs(*site, default_year=1999).collect()]
    assert sorted(got, key=repr) == sorted([
        (0, "SBX", "Hóa dầu", "B00", 20.75, 2021), (0, "SBX", "Hóa dầu", "A02", 20.75, 2021), (0, "SBX", "Báo chí", "A00", 16.0, 2021),
        (1, None, "Luật", "C00", 20.0, 1999), (1, None, "Luật", "C00", 20.0, 1999)], key=repr)


def test_headings_go_with_their_next_sibling_table(spark):
    def table(major, *more):
        return _table(["Mã số", "Tên ngành", "Khối", "Điểm chuẩn", "Chỉ tiêu"], ["71-10", major, "H01 D07 A00", "19.5", "40 chỗ"], *more)

    html = ("<h1>Trường  Sao Biển</h1><div><p>Điểm chuẩn 2019, 2021 và 2020</p></div><ul></ul>"
            + table("Một", ["7", "Thiếu cột", "A00", "20"], ["7", "Tra cứu tại đây", "A00", "20", "1"], ["", "Hai", "-", "30,0", ""])
            + table("Không có tiêu đề") + "<h4>Điểm chuẩn 2022</h4><h3>Học bạ</h3>" + table("Bị ngắt")
            + "<h2>Điểm chuẩn năm 2023</h2><div>" + table("Không cùng cấp") + "</div><p>x</p>" + table("Ba"))
    rows = Sp.extract_yearly_sections(*_site(spark, ("/diem-chuan/sao-bien-SBX.html", 2020, 1, html))).collect()
    name = "Trường Sao Biển"
    assert sorted((tuple(r)[1:] for r in rows), key=repr) == sorted([
        ("SBX", name, "7110", "Một", "D07", 19.5, 40, 2020), ("SBX", name, None, "Hai", "A00", 30.0, None, 2020),
        ("SBX", name, "7110", "Ba", "D07", 19.5, 40, 2023)], key=repr)


def test_school_cards(spark):
    html = ("<div class='school-items'><div class='school-item'><img class='logo'><h3>ĐH Dân lập Sông Trà</h3><div><span class='school-code'>STX</span>"
            "</div><br class='x'><p class='dia-chi'>Tỉnh Quảng Ngãi</p></div><li class='hot truong-item'><b class='name'>RMIT Mũi Né</b>"
            "<b class='name'>Tên khác</b><i class='tinh-thanh'>Cà Mau</i><li class='hot truong-item'><b class='ma-truong'>NON</b></li></div>"
            "<article class='school'><h2>Trường Huế</h2><p class='province'>huế</p></article><div class='school'><h2>Không phải thẻ</h2></div>")
    rows = Sp.extract_school_cards(_site(spark, ("/truong-dai-hoc", None, 1, html))[0]).collect()
    assert sorted((tuple(r)[1:] for r in rows), key=repr) == sorted([
        ("STX", "Đại học Dân lập Sông Trà", "Tỉnh Quảng Ngãi", "Trung", "Tư thục"), (None, "RMIT Mũi Né", "Cà Mau", None, "Nước ngoài"),
        (None, "Trường Huế", "huế", "Trung", "Công lập")], key=repr)


def test_later_fetches_correct_lines_but_drop_none(spark, tmp_path):
    def school(*lines):
        return "<h1>Trường Sao</h1><h2>Điểm chuẩn 2021</h2>" + _table(["Ngành", "Khối", "Điểm"], *lines)

    national = _table(["Tên trường", "Mã trường", "Ngành", "Khối", "Điểm"], ["ĐH Sao", "sbx", "Luật", "C00", "21"], ["Vô danh", "", "Luật", "C00", "15"],
                      ["Vô danh", "", "Luật", "C00", "16"])
    site = _site(spark, ("/diem-chuan/sao-SBX.html", 2021, 1, school(["Luật", "C00", "20"], ["Dược", "B00", "24"])),
                 ("/diem-chuan/sao-SBX.html", 2021, 3, school(["Luật", "C00", "22"])), ("/diem-chuan-2021.html", 2021, 2, national),
                 ("/diem-chuan-1999.html", 1999, 2, national))
    out = str(tmp_path / "site")
    for _ in range(2):
        rows = Sp.crawl_site_to_files(spark, *site, out, years=(2020, 2021)).collect()
        got = [(r.school_code, r.school_name, r.major_name, r.admission_score, r.year, r.crawled_at.day, r.crawled_at.microsecond) for r in rows]
        assert sorted(got, key=repr) == sorted([
            ("SBX", "Trường Sao", "Luật", 22.0, 2021, 3, 456789), ("SBX", "Trường Sao", "Dược", 24.0, 2021, 1, 456789),
            (None, "Vô danh", "Luật", 15.0, 2021, 2, 456789)], key=repr)
    report = [json.loads(line) for f in os.listdir(f"{out}/year_report") if f.endswith(".json") for line in open(f"{out}/year_report/{f}")]
    assert sorted((r["year"], r["rows"]) for r in report) == [(2020, 0), (2021, 3)]


def test_elements_stay_where_they_are(spark):
    """Joins never send a table made of elements to every task, however small Spark takes it for."""
    elements, pages = _site(spark, ("/diem-chuan-2023.html", None, 1, _table(["Trường", "Điểm"], ["Sao Biển", "20"])))
    for rows in (Sp.extract_cutoff_tables(elements, pages), Sp.extract_yearly_sections(elements, pages), Sp.extract_positional_cutoffs(elements, pages)):
        assert "BroadcastExchange" not in rows._jdf.queryExecution().executedPlan().toString()


def test_pages_of_one_file_are_parsed_by_many_tasks(spark):
    elements, _ = _site(spark, ("/diem-chuan-2023.html", None, 1, _table(["Trường", "Điểm"], ["Sao Biển", "20"])))
    assert "Exchange hashpartitioning(page_id" in elements._jdf.queryExecution().executedPlan().toString()

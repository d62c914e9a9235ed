"""School directories and keyword rules. Schools and rules here are made up for the tests."""

from admitlens.operators.directory import apply_rules, build_school_directory, merge_school_sources

RULES = [(5, "province", "thái bình", "Thái Bình"), (2, "province", "thái bình dương", "Khánh Hòa"), (7, "province", "huế", "Thừa Thiên Huế"),
         (9, "province", "đại học", "Hà Nội"), (3, "school_type", "dân lập", "Tư thục"), (4, "region", "khánh hòa", "Miền Trung"),
         (1, "region", "hà nội", "Miền Bắc"), (8, "province", "", "Không"), (6, "province", "hòa bình", None)]


def _rules(spark):
    return spark.createDataFrame(RULES, "rule_no long, kind string, keyword string, value string")


def test_whole_words_and_the_lowest_rule_decide(spark):
    names = ["Đại học Thái Bình Dương", "Đại học Thái Bình", "Cao đẳng Thuế", "Trường HUẾ.", "Đại học Hòa Bình", "Cao đẳng Thái-Bình", "", None]
    rows = spark.createDataFrame([(n,) for n in [*names, names[0]]], "name string")
    got = sorted(((r.name, r.found) for r in apply_rules(rows, _rules(spark), "province", "name", "found").collect()), key=repr)
    want = ["Khánh Hòa", "Thái Bình", None, "Thừa Thiên Huế", "Hà Nội", None, None, None]
    assert got == sorted([*zip(names, want), (names[0], "Khánh Hòa")], key=repr)
    assert apply_rules(rows, _rules(spark).limit(0), "province", "name", "found").filter("found is not null").count() == 0


def test_sources_are_merged_in_order(spark):
    directory = spark.createDataFrame([("tbd ", "nan", " ", "Tư thục", 2), ("TBD", "TBD-Trường  Thái Bình Dương", None, "Công lập", 3),
                                       (None, "Không mã", None, None, 4)],
                                      "school_code string, school_name string, province string, school_type string, line_no int")
    universities = spark.createDataFrame([("b", 2023, "TBD - Tên cũ", None, "Cà Mau"), ("a", 2024, "TBD – Tên mới", None, "None"),
                                          ("c", 2024, "Dân lập Sao", "sao", None)],
                                         "university_raw_id string, year int, university_name_raw string, university_code_raw string, province_raw string")
    cutoffs = spark.createDataFrame([(2, "SAO", "Khác"), (3, "MOI", None), (1, "nan", "Khác")], "ingest_id long, school_code string, school_name string")
    got = {tuple(r) for r in merge_school_sources(directory, universities, cutoffs, _rules(spark)).collect()}
    assert got == {("TBD", "Trường Thái Bình Dương", "Cà Mau", "Tư thục", None, "Khánh Hòa", None),
                   ("SAO", "Dân lập Sao", "Hà Nội", "Tư thục", "Miền Bắc", None, "Tư thục"),
                   ("MOI", None, "Hà Nội", "Công lập", "Miền Bắc", None, None)}


def test_directory_from_cutoffs_alone(spark):
    rows = spark.createDataFrame([(2, "AAA", "Khác"), (1, "AAA", "AAA-Đại học Thái Bình Dương"), (3, None, "x")], "ingest_id long, school_code string, school_name string")
    assert [tuple(r) for r in build_school_directory(rows, _rules(spark)).collect()] == [
        ("AAA", "Đại học Thái Bình Dương", "Khánh Hòa", "Công lập", "Miền Trung")]

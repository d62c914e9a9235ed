"""Exam spectra, selectivity and source comparison against plain Python over whole tables."""
from admitlens.operators.reconcile import reconcile_sources


def _year(nam):
    return 2000 + int(nam.split("-")[0])


def test_sources_are_compared_programme_by_programme(spark):
    # Made up for the test: equal, differing and one-sided programmes, repeated rows and rows without a key.
    files = spark.createDataFrame(
        [(" ab1 ", "Luật  Biển", "C00", 2024, 20.0), ("AB1", "luật biển", "C00", 2024, 19.0), ("AB1", "Toán", "A00", 2024, 21.0),
         ("AB1", "Toán", "A00", 2023, 21.0), (None, "Toán", "A00", 2024, 21.0), ("AB1", "Toán", "Không xác định", 2024, 9.0)],
        "school_code string, major_name string, subject_group string, year int, admission_score double")
    crawl = spark.createDataFrame(
        [("AB1", "LUẬT BIỂN", ["C00", "D01"], 2024, 20.004, "30"), ("ab1", "Toán", ["A00"], 2024, 22.5, "30"),
         ("AB1", "Toán", ["A00"], 2024, 800.0, "1200"), ("AB1", "Toán", [], 2022, 20.0, "30")],
        "university_code string, major_name string, subject_combinations array<string>, year int, cutoff_score double, score_scale string")
    got = {(r.major_name, r.subject_group, r.year): (r.status, r.difference and float(r.difference))
           for r in reconcile_sources(files, crawl).collect()}
    assert got == {("luật biển", "C00", 2024): ("same", 0), ("luật biển", "D01", 2024): ("only_crawl", None),
                   ("toán", "A00", 2024): ("differs", 1.5), ("toán", "A00", 2023): ("only_files", None)}

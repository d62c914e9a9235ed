from pyspark.sql import functions as F

from admitlens.operators.features import add_features, major_group

CLEAN = ("school_code string, school_name string, major_code string, major_name string, subject_group string, "
         "admission_score decimal(5,2), quota int, admission_method string, year int, source_url string, "
         "crawled_at string")


def test_feature_values(spark):
    # Made up for the test. Percentages are the change over the score of the year before.
    from decimal import Decimal as D
    series = {"Trường Sông": ("Điều dưỡng", "B00", {2021: "20.00", 2022: "21.50"}),
              "Trường Núi": ("Ngôn ngữ Nga", "D02", {2021: "24.00", 2022: "18.00"}),
              "Trường Biển": ("Thú y", "B00", {2022: "18.10"})}
    rows = [(None, school, None, major, group, D(score), None, "m", year, None, None)
            for school, (major, group, scores) in series.items() for year, score in scores.items()]
    f = {(r.school_name, r.year): r for r in add_features(spark.createDataFrame(rows, CLEAN)).collect()}
    got = {k: (r.delta_score and float(r.delta_score), r.delta_score_pct and float(r.delta_score_pct), r.score_trend,
               r.major_group, r.rank_in_year) for k, r in f.items()}
    health, arts, farm = "Y - Dược", "Nghệ thuật - Nhân văn", "Nông - Lâm - Ngư"
    assert got == {("Trường Sông", 2021): (None, None, "Không xác định", health, 2),
                   ("Trường Sông", 2022): (1.5, 7.5, "Tăng", health, 1),
                   ("Trường Núi", 2021): (None, None, "Không xác định", arts, 1),
                   ("Trường Núi", 2022): (-6.0, -25.0, "Giảm", arts, 3),
                   ("Trường Biển", 2022): (None, None, "Không xác định", farm, 2)}


def test_major_group_default(spark):
    df = spark.createDataFrame([("Logistics",), (None,)], "m string")
    assert [r[0] for r in df.select(major_group(F.col("m"))).collect()] == ["Khác", "Khác"]


def _report(spark, rows):
    schema = ("school_name string, major_name string, subject_group string, year int, admission_score decimal(5,2), "
              "major_group string, region_code string, school_type string")
    return spark.createDataFrame(rows, schema)

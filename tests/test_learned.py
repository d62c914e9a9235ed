from pyspark.sql import functions as F
from admitlens.plans.analytics import run_learn_cutoffs


def _rows(spark, newest):
    # Made up for the test: cutoffs rise by half a point a year; the newest year's are set by the caller.
    rows = [(f"Trường {s}", None if s % 5 == 0 else "Luật", "A00", y, newest if y == 2024 else 15 + s % 9 + (y - 2018) / 2)
            for s in range(60) for y in range(2018, 2025)] + [("Trường mới", "Luật", "A00", 2024, 20.0)]
    return spark.createDataFrame(rows, "school_name string, major_name string, subject_group string, year int, admission_score double")


def test_error_stays_near_that_of_the_previous_score(spark, sf001, tmp_path):
    got = run_learn_cutoffs(spark, sf001, str(tmp_path / "out"))
    assert got.filter(F.col("predicted_score").isNull() | ~F.col("predicted_score").between(0, 30)).count() == 0
    error = spark.read.json(str(tmp_path / "out/errors")).first()
    assert error.n_rows == got.count() and error.mean_error <= 0.1 + 1.25 * error.previous_score_error

"""Streamed normalization across stops and replays. The scraped lines are made up for the test."""

import time

import pytest
from pyspark.sql.streaming import StreamingQueryListener

from admitlens.streaming.incremental import normalize_new_cutoffs

SCHEMA = ("cutoff_raw_id string, university_raw_id string, year int, university_code_raw string, major_name_raw string, subject_combination_raw string, "
          "cutoff_score_raw string, note_raw string, education_level_raw string, source_url string, t string")


def test_each_fingerprint_is_normalized_once(spark, tmp_path):
    source, table, checkpoint = (str(tmp_path / n) for n in ("source", "table", "checkpoint"))
    universities = spark.createDataFrame([("u", "SBX - Đại học Sao Biển", None, "Hà Nội")],
                                         "university_raw_id string, university_name_raw string, university_code_raw string, province_raw string")

    def arrive(*rows):
        frame = spark.createDataFrame([(i, "u", 2024, code, major, "A00", "21,5", None, None, "x", t) for i, code, major, t in rows], SCHEMA)
        frame = frame.selectExpr("* except (t)", "cast(t as timestamp_ntz) crawled_at")
        frame.coalesce(1).write.mode("append").parquet(source)
        normalize_new_cutoffs(spark, source, frame.schema, universities, table, checkpoint)
        got = spark.read.parquet(table).collect()
        assert all(r.university_code == "SBX" and float(r.cutoff_score) == 21.5 for r in got)
        return sorted((r.cutoff_raw_id, str(r.crawled_at)) for r in got)

    first = [("b", "2024-08-01 00:00:00.000123"), ("d", "2024-08-03 00:00:00")]
    assert arrive(("a", None, "Luật", "2024-08-02"), ("b", None, "Luật", "2024-08-01 00:00:00.000123"), ("c", None, "Luật", "2024-08-02"),
                  ("d", "SBX", "Luật", "2024-08-03")) == first
    assert arrive(("e", None, "Luật", "2024-07-01"), ("f", None, "Dược", "2024-07-02")) == [*first, ("f", "2024-07-02 00:00:00")]
    assert arrive(("g", "SBX", "Luật", "2024-07-01")) == [*first, ("f", "2024-07-02 00:00:00")]
    with pytest.raises(ValueError):
        normalize_new_cutoffs(spark, source, universities.schema, universities, table, str(tmp_path / "other"))


def test_new_lines_are_read_once(spark, tmp_path):
    """Two steps of a batch must not both go through the state store: at size one would wait for the other and fail."""
    read = []

    class Rows(StreamingQueryListener):
        def onQueryStarted(self, event):
            pass

        def onQueryProgress(self, event):
            read.append(event.progress.numInputRows)

        def onQueryTerminated(self, event):
            read.append(None)

    universities = spark.createDataFrame([], "university_raw_id string, university_name_raw string, university_code_raw string, province_raw string")
    frame = spark.createDataFrame([(str(i), "u", 2024, "SBX", f"Luật {i}", "A00", "21,5", None, None, "x", "2024-08-01") for i in range(5)], SCHEMA)
    frame = frame.selectExpr("* except (t)", "cast(t as timestamp_ntz) crawled_at")
    frame.coalesce(1).write.parquet(str(tmp_path / "source"))
    listener = Rows()
    spark.streams.addListener(listener)
    try:
        normalize_new_cutoffs(spark, str(tmp_path / "source"), frame.schema, universities, str(tmp_path / "table"), str(tmp_path / "checkpoint"))
        for _ in range(100):
            if None in read:
                break
            time.sleep(0.1)
    finally:
        spark.streams.removeListener(listener)
    assert sum(n for n in read if n) == 5

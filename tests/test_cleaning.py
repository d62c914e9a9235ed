from decimal import Decimal

from admitlens.operators.cleaning import clean_cutoffs, cleaning_report, standardize_scraped
from admitlens.operators.cutoffs_sql import CLEAN_CUTOFFS_SQL, PROCESSED_CUTOFFS_SQL
from admitlens.operators.features import add_features
from admitlens.sources.tables import read_cutoff_rows
from tests.helpers import duck, same_rows

RAW = ("ingest_id long, school_code string, school_name string, major_code string, major_name string, "
       "subject_group string, admission_score string, quota string, admission_method string, year string, "
       "source_url string, crawled_at string")


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW)


def test_clean_matches_duckdb_sql(spark, sf001):
    got = clean_cutoffs(read_cutoff_rows(spark, sf001)).collect()
    assert same_rows(got, duck(sf001, CLEAN_CUTOFFS_SQL))


def test_features_match_duckdb_sql(spark, sf001):
    got = add_features(clean_cutoffs(read_cutoff_rows(spark, sf001))).collect()
    assert same_rows(got, duck(sf001, PROCESSED_CUTOFFS_SQL))


def test_odd_tables_match_duckdb_sql(spark, data_root):
    import os
    odd = os.path.join(data_root, "odd")
    got = add_features(clean_cutoffs(read_cutoff_rows(spark, odd))).collect()
    assert same_rows(got, duck(odd, PROCESSED_CUTOFFS_SQL))


def test_dirty_rows(spark):
    # Made up for the test: each line has other faults, two of them too many to keep it.
    df = raw(spark, [
        (1, "HVT", "HV Thủy lợi Sông Mã  ", None, "7620110 – Khoa học cây trồng", " b00 ", " 17,45 ", "1.050",
         "Học bạ", " 2022", None, None),
        (2, "HVT", "HV Thủy lợi Sông Mã", None, "Chăn nuôi", "B00", "30,01", "40", None, "2022", None, None),
        (3, "HVT", "nan", None, "Chăn nuôi", "B00", "16", "40", None, "2022", None, None),
    ])
    assert [(r.school_name, r.major_name, r.subject_group, r.admission_score, r.quota, r.admission_method, r.year)
            for r in clean_cutoffs(df).collect()] == [
        ("Học viện Thủy lợi Sông Mã", "Khoa học cây trồng", "B00", Decimal("17.45"), 1050, "Học bạ", 2022)]


def test_invalid_first_row_evicts_valid_repeat(spark):
    df = raw(spark, [
        (1, "X", "Trường A", None, "Luật", "C00", "N/A", None, None, "2024", None, None),
        (2, "X", "Trường A", None, "Luật", "C00", "35", None, None, "2024", None, None),
        (3, "X", "Trường A", None, "Luật", "C00", "25", None, None, "2024", None, None),
    ])
    assert clean_cutoffs(df).count() == 0
    rep = cleaning_report(df).first()
    assert (rep.rows_in, rep.missing_required, rep.duplicates, rep.out_of_range, rep.rows_out) == (3, 1, 1, 1, 0)


def test_scrape_time_rules(spark):
    df = spark.createDataFrame(
        [(1, "đh X", "7480201 – Tin học", "A 00", "25,5", "1.200"),
         (2, "HV Y", "Z", "XYZ", "N/A", "999999"),
         (3, "TPHCM", "Z", "a00", "-1", "N/A"),
         (4, "Q", "Z", "A00", "35.0", ""),
         (5, "Q", "Z", "A00", "30.0", None)],
        "ingest_id long, school_name string, major_name string, subject_group string, "
        "admission_score string, quota string")
    r = {x.ingest_id: x for x in standardize_scraped(df).collect()}
    assert r[1].school_name == "Đại học X" and r[1].major_name == "Tin học"
    assert r[1].subject_group == "A00" and r[1].admission_score == 25.5 and r[1].quota == 1200
    assert r[2].school_name == "Học viện Y" and r[2].subject_group == "XYZ"
    assert r[2].admission_score is None and r[2].quota is None
    assert r[3].school_name == "TP.HCM" and r[3].admission_score is None
    assert r[4].admission_score is None and r[5].admission_score == 30.0

from admitlens.operators.cleaning import clean_cutoffs
from admitlens.sources.tables import read_cutoff_files, select_years


def test_yearly_files_with_bom_and_other_column_order(spark, tmp_path):
    d = tmp_path / "raw"
    d.mkdir()
    # Made-up yearly files: one with a byte-order mark, one with its columns in another order.
    (d / "admission_2023.csv").write_bytes(
        "﻿school_code,school_name,major_name,subject_group,admission_score,year\n"
        "A,Trường A,Luật,C00,\"25,5\",2023\nA,Trường A,Luật,C00,26,2023\n".encode("utf-8"))
    (d / "admission_2024.csv").write_text(
        "year,admission_score,school_name,major_name,subject_group,quota\n2024,24.0,Trường B,Y khoa,B00,1.200\n",
        encoding="utf-8")
    (d / "admission_extra.csv").write_text("school_name,admission_score,year\nTrường C,20,2022\n", encoding="utf-8")
    raw = read_cutoff_files(spark, str(d))
    assert raw.count() == 4
    clean = {(r.school_name, r.year): r for r in clean_cutoffs(raw).collect()}
    assert float(clean[("Trường A", 2023)].admission_score) == 25.5  # the first line of the file wins
    assert clean[("Trường B", 2024)].quota == 1200
    only = select_years(raw, [2024]).select("source_file").distinct().collect()
    assert sorted(r.source_file for r in only) == ["admission_2024.csv", "admission_extra.csv"]

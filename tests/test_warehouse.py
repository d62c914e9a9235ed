import pytest
from pyspark.sql import functions as F
from admitlens.operators import warehouse as W
from admitlens.plans.inputs import report_rows


def test_replayed_load_adds_nothing(spark, sf001, tmp_path):
    path = str(tmp_path / "wh")
    W.seed_warehouse(spark, path)
    tables = W.build_star_schema(report_rows(spark, sf001))
    first = W.load_warehouse(spark, tables, path)
    second = W.load_warehouse(spark, tables, path)
    assert all(v == 0 for v in second.values())
    assert first["fact_admission"] == tables["fact_admission"].count()
    assert first["dim_year"] == tables["dim_year"].filter(~F.col("year").between(2020, 2025)).count()
    assert "dim_region" not in first and spark.read.parquet(f"{path}/dim_region").count() == 4


def test_star_schema_constraints_hold(spark, sf001):
    rules = {r.rule: r.violations for r in W.check_constraints(W.build_star_schema(report_rows(spark, sf001))).collect()}
    assert len(rules) == 13 and all(v == 0 for v in rules.values())


def test_raw_writer_and_optional_reader(spark, tmp_path):
    from admitlens.sources.tables import read_optional, write_raw_cutoffs
    raw = spark.createDataFrame([("A", "Trường A", "25,5", "2024.0"), ("B", "Trường B", "20", " 2023")],
                                "school_code string, school_name string, admission_score string, year string")
    write_raw_cutoffs(raw, str(tmp_path / "raw"))
    back = spark.read.option("header", True).csv(str(tmp_path / "raw"))
    assert sorted((r.school_code, str(r.year)) for r in back.collect()) == [("A", "2024"), ("B", "2023")]
    empty = read_optional(spark, str(tmp_path / "missing"), "school_name string, cluster int")
    assert empty.count() == 0 and empty.columns == ["school_name", "cluster"]


def test_a_load_that_breaks_off_shows_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "wh")
    W.seed_warehouse(spark, path)
    years = spark.createDataFrame([(2031, 2031)], "year_key long, year int").withColumn("period_label", F.lit("x"))
    groups = spark.read.parquet(f"{path}/dim_subject_group").limit(1).withColumns({"group_code": F.lit("Z99"), "subject_group_key": F.lit(1).cast("long")})

    def count(name):
        spark.catalog.refreshByPath(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}").count()

    before = count("dim_year"), count("dim_subject_group")
    with pytest.raises(Exception):
        W.load_tables(spark, {"dim_year": years, "dim_subject_group": groups.withColumn("group_name", F.raise_error(F.lit("lost")))}, path)
    assert (count("dim_year"), count("dim_subject_group")) == before
    # Written in full, but stopped before its files were moved: the next load publishes it and adds nothing itself
    with monkeypatch.context() as m:
        m.setattr(W, "publish_staged", lambda *_: None)
        W.load_tables(spark, {"dim_year": years}, path)
    assert count("dim_year") == before[0]
    assert W.load_tables(spark, {"dim_year": years, "dim_subject_group": groups}, path) == {"dim_year": 0, "dim_subject_group": 1}
    assert (count("dim_year"), count("dim_subject_group")) == (before[0] + 1, before[1] + 1)


def test_constraint_violations_are_counted(spark, sf001):
    tables = W.build_star_schema(report_rows(spark, sf001).limit(50))
    fact, schools = tables["fact_admission"], tables["dim_school"]
    one = fact.limit(1).withColumns({"school_key": F.lit(None).cast("long"), "major_key": F.lit(5).cast("long"), "admission_score": F.lit(31).cast("decimal(5,2)"),
                                     "score_trend": F.lit("?"), "competition_level": F.lit(None).cast("string")})
    broken = tables | {"fact_admission": fact.union(one).union(one), "dim_year": tables["dim_year"].union(tables["dim_year"].filter("year = 2020")),
                       "dim_school": schools.withColumn("school_type", F.lit("?"))}
    got = {r.rule: r.violations for r in W.check_constraints(broken).filter("violations > 0").collect()}
    assert got == {"fact_score_range": 2, "fact_keys_not_null": 2 + fact.filter("subject_group_key is null").count(), "fact_major_fk": 2,
                   "year_unique": 1, "score_trend_enum": 2, "school_type_enum": schools.count()}

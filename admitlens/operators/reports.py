"""The denormalized admission report and the aggregate reports over it.

Every report is a grouped aggregate over the report rows. Means are exact:
sums of hundredths over counts, rounded half away from zero with integer
arithmetic. Aggregates are hash aggregates with map-side partial
aggregation, so a school or year holding a large share of rows is combined
before the shuffle. Top-k reports use ``orderBy().limit()``, which Spark
plans as a per-partition top-k followed by a single merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admitlens.functions import rules
from admitlens.functions.numeric import div_half_away, hundredths, mean2, ratio_half_away
from admitlens.operators.features import FEATURE_COLUMNS

REPORT_COLUMNS = ["school_code", "school_name", "major_name", "subject_group", "year",
                  "admission_score", "quota", "major_group", "competition_level", "delta_score",
                  "score_trend", "school_type", "province", "region_code", "period_label"]


def period_label(year: Column) -> Column:
    return F.when(year <= 2022, rules.COVID_LABEL).otherwise(rules.POST_COVID_LABEL)


def region_code(region: Column) -> Column:
    """Region text to B, T, N or UK (case-insensitive 'bắc', 'trung', 'nam')."""
    r = F.lower(region)
    return (F.when(r.contains("bắc"), "B").when(r.contains("trung"), "T")
            .when(r.contains("nam"), "N").otherwise("UK"))


def admission_report(processed: DataFrame, directory: DataFrame) -> DataFrame:
    """Processed rows with school type, province, region code and period label.

    ``directory`` is the cleaned school directory. A row matches the
    directory entry with the lowest line number that has its school code,
    else the one with its school name. Both lookups are aggregates keyed by
    code or name and joined with left outer joins; adaptive execution
    broadcasts them when their runtime size is small. ``ingest_id`` stays where
    it is given.
    """
    order = [c for c in ["ingest_id"] if c in processed.columns]
    info = F.struct("line_no", "school_type", "province", "region")
    by_code = (directory.filter(F.col("school_code").isNotNull())
               .groupBy(F.col("school_code").alias("_code"))
               .agg(F.min(info).alias("_by_code")))
    by_name = (directory.groupBy(F.col("school_name").alias("_name"))
               .agg(F.min(info).alias("_by_name")))
    df = (processed
          .join(by_code, processed["school_code"] == by_code["_code"], "left")
          .join(by_name, processed["school_name"] == by_name["_name"], "left")
          .withColumn("_m", F.coalesce("_by_code", "_by_name")))
    return df.select(
        *order, *FEATURE_COLUMNS,
        F.col("_m.school_type").alias("school_type"),
        F.col("_m.province").alias("province"),
        region_code(F.col("_m.region")).alias("region_code"),
        period_label(F.col("year")).alias("period_label"),
    )


# -- aggregate building blocks ------------------------------------------------

def mean_parts(name: str, col: str = "admission_score") -> list[Column]:
    """Sum of hundredths and count of a two-place column, for :func:`mean_of`."""
    return [F.sum(hundredths(col)).alias(f"_{name}_s"), F.count(col).alias(f"_{name}_n")]


def mean_of(name: str) -> Column:
    return mean2(f"_{name}_s", f"_{name}_n").alias(name)


def score_stats(*, mean: bool = True, lo: bool = False, hi: bool = False, std: bool = False,
                std_places: int = 2) -> list[Column]:
    out = mean_parts("avg_score") if mean else []
    if lo:
        out.append(F.min("admission_score").cast("double").alias("min_score"))
    if hi:
        out.append(F.max("admission_score").cast("double").alias("max_score"))
    if std:
        out.append(F.round(F.stddev_samp(F.col("admission_score").cast("double")), std_places)
                   .alias("std_score"))
    return out


def finish(df: DataFrame, cols: list[str]) -> DataFrame:
    """Turn mean parts into rounded means and select ``cols`` in order."""
    exprs = []
    for c in cols:
        if f"_{c}_s" in df.columns:
            exprs.append(mean_of(c))
        else:
            exprs.append(F.col(c))
    return df.select(*exprs)


def n_distinct(col: str, alias: str) -> Column:
    return F.countDistinct(col).alias(alias)


def n_rows() -> Column:
    return F.count(F.lit(1)).alias("n_rows")


# -- the analytical queries ----------------------------------------------------

def yearly_summary(report: DataFrame) -> DataFrame:
    """Per year: distinct schools and majors, rows, score mean, min, max and std."""
    agg = report.groupBy("year", "period_label").agg(
        n_distinct("school_name", "n_schools"), n_distinct("major_name", "n_majors"), n_rows(),
        *score_stats(lo=True, hi=True, std=True))
    return finish(agg, ["year", "period_label", "n_schools", "n_majors", "n_rows", "avg_score",
                        "min_score", "max_score", "std_score"]).orderBy("year")


def _major_change(report: DataFrame, start: int, end: int) -> DataFrame:
    """Per major present in both years: start-year minimum, end-year maximum and the rise.

    The measure compares the end year's maximum with the start year's
    minimum, which leans towards rises; it is kept as the report defines it.
    """
    s = report.filter(F.col("major_name").isNotNull() & F.col("year").isin(start, end))
    agg = s.groupBy("major_name").agg(
        F.min(F.when(F.col("year") == start, F.col("admission_score"))).alias("lo"),
        F.max(F.when(F.col("year") == end, F.col("admission_score"))).alias("hi"))
    agg = agg.filter(F.col("lo").isNotNull() & F.col("hi").isNotNull())
    return agg.select("major_name", F.col("lo").cast("double").alias("score_start"),
                      F.col("hi").cast("double").alias("score_end"),
                      (F.col("hi") - F.col("lo")).cast("double").alias("rise"))


def top_rising_majors(report: DataFrame, start: int = 2020, end: int = 2025, n: int = 10) -> DataFrame:
    return _major_change(report, start, end).orderBy(F.desc("rise"), "major_name").limit(n)


def top_falling_majors(report: DataFrame, start: int = 2020, end: int = 2025, n: int = 10) -> DataFrame:
    return _major_change(report, start, end).orderBy(F.asc("rise"), "major_name").limit(n)


def major_group_trend(report: DataFrame) -> DataFrame:
    agg = (report.filter(F.col("major_group").isNotNull())
           .groupBy("major_group", "year").agg(*score_stats(), n_rows()))
    return finish(agg, ["major_group", "year", "avg_score", "n_rows"])


def competition_share(report: DataFrame) -> DataFrame:
    """Rows per year and level, and each level's percent of its year (1 dp)."""
    agg = (report.filter(F.col("competition_level").isNotNull())
           .groupBy("year", "competition_level").agg(n_rows()))
    total = F.sum("n_rows").over(Window.partitionBy("year"))
    return (agg.withColumn("_t", total)
            .select("year", "competition_level", "n_rows",
                    ratio_half_away("n_rows * 100", "_t", 1).alias("pct")))


def region_trend(report: DataFrame) -> DataFrame:
    agg = report.groupBy("region_code", "year").agg(
        *score_stats(), *mean_parts("avg_delta", "delta_score"))
    return finish(agg, ["region_code", "year", "avg_score", "avg_delta"])


def top_schools_recent(report: DataFrame, since: int = 2023, n: int = 20) -> DataFrame:
    agg = (report.filter(F.col("year") >= since)
           .groupBy("school_name", "school_type", "province")
           .agg(*score_stats(lo=True, hi=True, std=True), n_distinct("major_name", "n_majors")))
    out = finish(agg, ["school_name", "school_type", "province", "avg_score", "min_score",
                       "max_score", "std_score", "n_majors"])
    return out.orderBy(F.desc("avg_score"), F.asc_nulls_last("school_name"),
                       F.asc_nulls_last("school_type"), F.asc_nulls_last("province")).limit(n)


def school_yearly(report: DataFrame) -> DataFrame:
    agg = report.groupBy("school_name", "year").agg(*score_stats(), n_rows())
    return finish(agg, ["school_name", "year", "avg_score", "n_rows"])


def stable_schools(report: DataFrame, min_years: int = 4, n: int = 15) -> DataFrame:
    agg = (report.groupBy("school_name")
           .agg(F.countDistinct("year").alias("n_years"), *score_stats(std=True, std_places=3))
           .filter(F.col("n_years") >= min_years))
    out = finish(agg, ["school_name", "n_years", "avg_score", "std_score"])
    return out.orderBy(F.asc_nulls_last("std_score"), F.asc_nulls_last("school_name")).limit(n)


def school_type_comparison(report: DataFrame) -> DataFrame:
    agg = (report.filter(F.col("school_type").isNotNull())
           .groupBy("school_type", "year")
           .agg(n_distinct("school_name", "n_schools"), *score_stats(lo=True, hi=True)))
    return finish(agg, ["school_type", "year", "n_schools", "avg_score", "min_score", "max_score"])


def region_competition(report: DataFrame) -> DataFrame:
    agg = (report.filter(F.col("competition_level").isNotNull())
           .groupBy("region_code", "competition_level").agg(n_rows(), *score_stats()))
    return finish(agg, ["region_code", "competition_level", "n_rows", "avg_score"])


def school_quota_vs_score(report: DataFrame) -> DataFrame:
    agg = (report.filter(F.col("quota").isNotNull())
           .groupBy("school_name", "year")
           .agg(F.sum("quota").cast("bigint").alias("total_quota"), *score_stats()))
    return finish(agg, ["school_name", "year", "total_quota", "avg_score"])


def latest_year_rows(df: DataFrame) -> DataFrame:
    """Rows of the greatest year present (a one-row aggregate, broadcast)."""
    latest = df.agg(F.max("year").alias("year"))
    return df.join(F.broadcast(latest), "year", "left_semi")


def top_majors_latest(report: DataFrame, n: int = 20) -> DataFrame:
    agg = (latest_year_rows(report).filter(F.col("major_name").isNotNull())
           .groupBy("major_name", "year")
           .agg(n_distinct("school_name", "n_schools"), *score_stats(lo=True, hi=True)))
    out = finish(agg, ["major_name", "year", "n_schools", "avg_score", "max_score", "min_score"])
    return out.orderBy(F.desc("avg_score"), "major_name").limit(n)


def _named_groups(report: DataFrame) -> DataFrame:
    return report.filter(F.col("major_group").isNotNull() & (F.col("major_group") != rules.OTHER_GROUP))


def major_group_yearly(report: DataFrame) -> DataFrame:
    agg = (_named_groups(report).groupBy("major_group", "year")
           .agg(n_distinct("major_name", "n_majors"), n_distinct("school_name", "n_schools"),
                *score_stats(lo=True, hi=True)))
    return finish(agg, ["major_group", "year", "n_majors", "n_schools", "avg_score", "max_score",
                        "min_score"])


def most_offered_majors(report: DataFrame, n: int = 20) -> DataFrame:
    agg = (report.filter(F.col("major_name").isNotNull()).groupBy("major_name")
           .agg(n_distinct("school_name", "n_schools"), *score_stats()))
    out = finish(agg, ["major_name", "n_schools", "avg_score"])
    return out.orderBy(F.desc("n_schools"), "major_name").limit(n)


def subject_groups_by_major_group(report: DataFrame) -> DataFrame:
    agg = (report.filter(F.col("major_group").isNotNull() & F.col("subject_group").isNotNull())
           .groupBy("major_group", "subject_group").agg(n_rows(), *score_stats()))
    return finish(agg, ["major_group", "subject_group", "n_rows", "avg_score"])


def largest_quota_majors(report: DataFrame, n: int = 30) -> DataFrame:
    """Total quota per major and year under one global limit, earliest year first."""
    agg = (report.filter(F.col("quota").isNotNull()).groupBy("major_name", "year")
           .agg(F.sum("quota").cast("bigint").alias("total_quota"),
                n_distinct("school_name", "n_schools")))
    return (agg.select("major_name", "year", "total_quota", "n_schools")
            .orderBy("year", F.desc("total_quota"), F.asc_nulls_last("major_name")).limit(n))


def _wide_means(df: DataFrame, key: str, years: list[int]) -> DataFrame:
    """Mean score per key and year as columns y<year>, 2 dp; one pivot over listed years only."""
    agg = (df.filter(F.col("year").isin(years)).groupBy(key, "year")
           .agg(*mean_parts("m")).select(key, "year", mean_of("m")))
    keys = df.select(key).distinct()
    wide = agg.groupBy(key).pivot("year", years).agg(F.first("m"))
    wide = keys.join(wide, key, "left")
    return wide.select(key, *[F.col(str(y)).cast("double").alias(f"y{y}") for y in years])


def major_group_heatmap(report: DataFrame, years: list[int] | None = None) -> DataFrame:
    years = years or list(range(2018, 2026))
    return _wide_means(_named_groups(report), "major_group", years)


def school_year_matrix(processed: DataFrame, years: list[int] | None = None) -> DataFrame:
    years = years or list(range(2018, 2026))
    return _wide_means(processed, "school_name", years)


# -- report tables ---------------------------------------------------------------

def yearly_stats(report: DataFrame) -> DataFrame:
    agg = (report.filter(F.col("major_name").isNotNull()).groupBy("year")
           .agg(n_distinct("school_name", "n_schools"), n_distinct("major_name", "n_majors"),
                n_rows(), *score_stats(lo=True, hi=True, std=True)))
    return finish(agg, ["year", "n_schools", "n_majors", "n_rows", "avg_score", "min_score",
                        "max_score", "std_score"])


def school_stats(report: DataFrame) -> DataFrame:
    agg = (report.groupBy("school_name", "school_type", "province", "year")
           .agg(*score_stats(lo=True, hi=True), F.sum("quota").cast("bigint").alias("total_quota"),
                F.count(F.lit(1)).alias("num_majors")))
    return finish(agg, ["school_name", "school_type", "province", "year", "avg_score",
                        "min_score", "max_score", "total_quota", "num_majors"])


def major_stats(report: DataFrame) -> DataFrame:
    agg = (report.groupBy("major_name", "major_group", "year")
           .agg(n_distinct("school_name", "n_schools"), *score_stats(lo=True, hi=True),
                *mean_parts("avg_delta", "delta_score")))
    return finish(agg, ["major_name", "major_group", "year", "n_schools", "avg_score",
                        "max_score", "min_score", "avg_delta"])


def top_schools_report(report: DataFrame) -> DataFrame:
    agg = (report.groupBy("school_name", "school_type", "province", "region_code")
           .agg(*score_stats(hi=True), n_rows()))
    out = finish(agg, ["school_name", "school_type", "province", "region_code", "avg_score",
                       "max_score", "n_rows"])
    return out.orderBy(F.desc("avg_score"), F.asc_nulls_last("school_name"),
                       F.asc_nulls_last("school_type"), F.asc_nulls_last("province"),
                       F.asc_nulls_last("region_code"))


# -- dashboard measures ------------------------------------------------------------

def kpi_cube(report: DataFrame) -> DataFrame:
    """Headline measures for all 16 combinations of the four slicers.

    ``rolled`` is Spark's grouping id: bit 8 year, 4 region, 2 school type,
    1 major group, set when that column is rolled up. Rows are first combined per
    slice, school and major, so that fewer of them are copied to the 16 sets.
    """
    slicers = ["year", "region_code", "school_type", "major_group"]
    parts = report.groupBy(*slicers, "school_name", "major_name").agg(
        n_rows(), *score_stats(lo=True, hi=True), *mean_parts("avg_delta", "delta_score"))
    sums = ["n_rows", *(c for c in parts.columns if c.startswith("_avg_"))]
    agg = parts.cube(*slicers).agg(
        F.grouping_id().cast("int").alias("rolled"), n_distinct("school_name", "n_schools"),
        n_distinct("major_name", "n_majors"), F.min("min_score").alias("min_score"),
        F.max("max_score").alias("max_score"), *(F.sum(c).alias(c) for c in sums))
    return finish(agg, ["year", "region_code", "school_type", "major_group", "rolled", "n_rows",
                        "n_schools", "n_majors", "avg_score", "max_score", "min_score",
                        "avg_delta"])


def yoy_change(report: DataFrame) -> DataFrame:
    """Mean per major group and year beside the same group's mean of the calendar year before.

    Change and percent are computed from the exact (unrounded) means with
    integer arithmetic and rounded once.
    """
    agg = (report.filter(F.col("major_group").isNotNull()).groupBy("major_group", "year")
           .agg(F.sum(hundredths("admission_score")).cast("decimal(38,0)").alias("s"),
                F.count("admission_score").cast("decimal(38,0)").alias("n")))
    prev = agg.select("major_group", (F.col("year") + 1).alias("year"),
                      F.col("s").alias("ps"), F.col("n").alias("pn"))
    j = agg.join(prev, ["major_group", "year"], "left")
    change = div_half_away("(s * pn - ps * n)", "(n * pn)")
    pct = div_half_away("(s * pn - ps * n) * 10000", "(ps * n)")
    return j.select(
        "major_group", "year",
        mean2("s", "n").alias("avg_score"),
        mean2("ps", "pn").alias("prev_avg"),
        F.when(F.col("ps").isNotNull(), change.cast("double") / 100).alias("change"),
        F.when(F.col("ps").isNull(), F.lit(None).cast("double"))
        .when(F.col("ps") == 0, F.lit(0.0))
        .otherwise(pct.cast("double") / 100).alias("change_pct"))


def school_measures(report: DataFrame) -> DataFrame:
    agg = report.groupBy("school_name").agg(
        *score_stats(), n_distinct("major_name", "n_majors"),
        F.sum("quota").cast("bigint").alias("total_quota"))
    return finish(agg, ["school_name", "avg_score", "n_majors", "total_quota"])


def major_measures(report: DataFrame) -> DataFrame:
    """Per major: its group's mean over all rows, and schools offering it."""
    groups = finish(report.groupBy("major_group").agg(*mean_parts("group_avg")),
                    ["major_group", "group_avg"])
    majors = (report.filter(F.col("major_name").isNotNull())
              .groupBy("major_name", "major_group").agg(n_distinct("school_name", "n_schools")))
    return (majors.join(groups, majors["major_group"].eqNullSafe(groups["major_group"]), "left")
            .select("major_name", majors["major_group"], "group_avg", "n_schools"))


def _rank_by_value(df: DataFrame, part: str, value: str, rank_name: str) -> DataFrame:
    """1 + entities of the same ``part`` with a strictly greater ``value``.

    Values are two-place means in [0, 30], so the table of distinct values
    per part has at most 3,001 rows and is broadcast back.
    """
    counts = df.groupBy(part, value).agg(F.count(F.lit(1)).alias("_c"))
    w = (Window.partitionBy(part).orderBy(F.desc(value))
         .rowsBetween(Window.unboundedPreceding, -1))
    ranks = counts.select(part, value, (F.coalesce(F.sum("_c").over(w), F.lit(0)) + 1)
                          .cast("int").alias(rank_name))
    return df.join(F.broadcast(ranks), [part, value], "left")


def score_rank(report: DataFrame) -> DataFrame:
    schools = finish(report.groupBy(F.col("school_name").alias("entity")).agg(*mean_parts("avg_score")),
                     ["entity", "avg_score"]).withColumn("entity_type", F.lit("school"))
    majors = finish(report.filter(F.col("major_name").isNotNull())
                    .groupBy(F.col("major_name").alias("entity")).agg(*mean_parts("avg_score")),
                    ["entity", "avg_score"]).withColumn("entity_type", F.lit("major"))
    both = schools.unionByName(majors)
    return _rank_by_value(both, "entity_type", "avg_score", "rank") \
        .select("entity_type", "entity", "avg_score", "rank")


def year_average(report: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Each slice's mean beside the mean of its whole year, which ignores the other slicers.

    The yearly means are one small aggregate (one row per year) joined back.
    """
    by = by or ["region_code", "school_type", "major_group"]
    years = finish(report.groupBy("year").agg(*mean_parts("year_avg")), ["year", "year_avg"])
    slices = finish(report.groupBy("year", *by).agg(*mean_parts("avg_score"), n_rows()),
                    ["year", *by, "avg_score", "n_rows"])
    return slices.join(years, "year", "left")

"""Derived columns of processed cutoffs.

Major group and competition level are row expressions. The year-over-year
delta is a ``lag`` over each series (a series holds at most one row per
year, so its window partition is small). The school-year mean and the
in-year rank avoid windows over hot keys: the mean is an aggregate joined
back, and the rank comes from counts per (year, score), a table of at most
3,001 scores per year, which is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admitlens.functions import rules
from admitlens.functions.numeric import div_half_away, hundredths, mean2_decimal
from admitlens.operators.cleaning import CLEAN_COLUMNS, SERIES_KEYS

FEATURE_COLUMNS = CLEAN_COLUMNS + ["major_group", "competition_level", "delta_score",
                                   "delta_score_pct", "score_trend", "avg_score_school",
                                   "rank_in_year"]


def major_group(major_name: Column) -> Column:
    """First matching keyword in the lower-cased major name picks a group; else 'Khác'.

    Keyword order matters and is kept: 'Sư phạm Vật lý' is an engineering
    major because 'vật lý' comes before 'sư phạm'.
    """
    return rules.first_keyword(F.lower(major_name), rules.flatten(rules.MAJOR_GROUP_KEYWORDS),
                               rules.OTHER_GROUP)


def major_groups(clean: DataFrame) -> DataFrame:
    """One row per distinct non-null major name with its major group."""
    return (clean.select("major_name").filter(F.col("major_name").isNotNull()).distinct()
            .select("major_name", major_group(F.col("major_name")).alias("major_group")))


def competition_level(score: Column) -> Column:
    """≥ 25 very high, ≥ 22 high, ≥ 18 medium, else low; null stays null."""
    return (F.when(score >= 25, "Rất cao").when(score >= 22, "Cao")
            .when(score >= 18, "Trung bình").when(score.isNotNull(), "Thấp"))


def score_trend(delta: Column, threshold: float = 0.5) -> Column:
    """Delta ≥ threshold up, ≤ -threshold down, null unknown, else stable (exact decimals)."""
    t = F.lit(threshold).cast("decimal(5,2)")
    return (F.when(delta.isNull(), "Không xác định").when(delta >= t, "Tăng")
            .when(delta <= -t, "Giảm").otherwise("Ổn định"))


def add_deltas(df: DataFrame) -> DataFrame:
    """Score minus the previous row of the series by year (even across gaps), and as a percent."""
    w = Window.partitionBy(*SERIES_KEYS).orderBy("year")
    complete = F.col("school_name").isNotNull() & F.col("major_name").isNotNull() \
        & F.col("subject_group").isNotNull()
    prev = F.lag("admission_score").over(w)
    df = df.withColumn("_prev", F.when(complete, prev))
    df = df.withColumn("delta_score",
                       (F.col("admission_score") - F.col("_prev")).cast("decimal(5,2)"))
    pct = div_half_away("CAST(delta_score * 100 AS BIGINT) * 10000",
                        "CAST(_prev * 100 AS BIGINT)")
    return (df.withColumn("delta_score_pct",
                          F.when(F.col("_prev") != 0,
                                 (pct.cast("decimal(12,0)") / 100).cast("decimal(7,2)")))
            .drop("_prev"))


def add_school_average(df: DataFrame) -> DataFrame:
    """Mean score of the school and year on every row, 2 dp half away from zero."""
    avg = (df.groupBy("school_name", "year")
           .agg(F.sum(hundredths("admission_score")).alias("_s"),
                F.count("admission_score").alias("_n"))
           .select("school_name", "year", mean2_decimal("_s", "_n").alias("avg_score_school")))
    return df.join(avg, ["school_name", "year"], "left")


def add_year_rank(df: DataFrame) -> DataFrame:
    """1 + number of rows of the same year with a higher score (ties share, gaps follow)."""
    counts = df.groupBy("year", "admission_score").agg(F.count(F.lit(1)).alias("_c"))
    w = (Window.partitionBy("year").orderBy(F.col("admission_score").desc())
         .rowsBetween(Window.unboundedPreceding, -1))
    ranks = counts.select("year", "admission_score",
                          (F.coalesce(F.sum("_c").over(w), F.lit(0)) + 1).cast("int")
                          .alias("rank_in_year"))
    # At most 3,001 two-place scores in [0, 30] per year: a proven size bound.
    return df.join(F.broadcast(ranks), ["year", "admission_score"], "left")


def add_features(clean: DataFrame) -> DataFrame:
    """All derived columns, one output row per clean row; ``ingest_id`` stays where it is given."""
    order = [c for c in ["ingest_id"] if c in clean.columns]
    df = clean.select(*order, *CLEAN_COLUMNS)
    df = df.withColumn("major_group", major_group(F.col("major_name")))
    df = df.withColumn("competition_level", competition_level(F.col("admission_score")))
    df = add_deltas(df)
    df = df.withColumn("score_trend", score_trend(F.col("delta_score")))
    df = add_school_average(df)
    df = add_year_rank(df)
    return df.select(*order, *FEATURE_COLUMNS)

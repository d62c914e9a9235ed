from pyspark.sql import functions as F

from admitlens.operators.cleaning import clean_cutoffs
from admitlens.operators.features import add_features
from admitlens.operators.reports import admission_report, kpi_cube
from admitlens.operators.cleaning import clean_school_directory
from admitlens.sources.tables import read_cutoff_rows, read_table
from tests.helpers import same_rows


def test_results_do_not_depend_on_partitioning(spark, sf001):
    raw = read_cutoff_rows(spark, sf001)
    shuffled = raw.repartition(7, F.xxhash64("line_no")).sortWithinPartitions(F.rand(5))
    a = add_features(clean_cutoffs(raw)).collect()
    b = add_features(clean_cutoffs(shuffled)).collect()
    assert same_rows(a, b)
    d = clean_school_directory(read_table(spark, sf001, "school_directory"))
    ka = kpi_cube(admission_report(add_features(clean_cutoffs(raw)), d)).collect()
    kb = kpi_cube(admission_report(add_features(clean_cutoffs(shuffled)), d.repartition(3))).collect()
    assert same_rows(ka, kb)


def test_repeated_load_is_a_no_op(spark, sf001):
    from admitlens.operators.scraped import dedupe_by_fingerprint
    cut = read_table(spark, sf001, "scraped_cutoffs")
    first = dedupe_by_fingerprint(cut)
    assert dedupe_by_fingerprint(cut, first).count() == 0
    assert dedupe_by_fingerprint(cut.union(cut)).count() == first.count()


def test_half_away_rounding_matches_decimal(spark):
    from decimal import ROUND_HALF_UP, Decimal

    from hypothesis import given, settings
    from hypothesis import strategies as st

    from admitlens.functions.numeric import div_half_away

    pairs = []

    @settings(max_examples=300, deadline=None)
    @given(st.integers(-10**15, 10**15), st.integers(1, 10**6) | st.integers(-10**6, -1))
    def collect(num, den):
        pairs.append((num, den))

    collect()
    pairs += [(5, 2), (-5, 2), (15, 10), (-15, 10), (1, 3), (2, 3), (0, 7)]
    df = spark.createDataFrame(pairs, "num long, den long")
    got = [r[0] for r in df.select(div_half_away("num", "den")).collect()]
    want = [int((Decimal(n) / Decimal(d)).quantize(Decimal(1), rounding=ROUND_HALF_UP)) for n, d in pairs]
    assert got == want

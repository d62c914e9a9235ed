import contextlib
import io
import re

from admitlens.plans.inputs import report_rows
from admitlens.operators.reports import kpi_cube
from admitlens.plans.reports import run_clean_cutoffs, run_cutoff_features


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue()


def test_python_runs_only_for_nfc_and_filters_reach_the_scan(spark, sf001):
    text = plan(run_clean_cutoffs(spark, sf001)).split("== Physical Plan ==")[1]
    python_nodes = re.findall(r"ArrowEvalPython \[(.*)\], \[", text)
    assert len(python_nodes) == 1 and "strip_nfc" in python_nodes[0]
    assert "BatchEvalPython" not in text
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", text)
    assert pushed and "IsNotNull(admission_score)" in pushed[0] and "IsNotNull(school_name)" in pushed[0]


def test_no_single_partition_step_over_rows(spark, sf001):
    """Windows and aggregates over row-level data are partitioned: nothing funnels rows into one task."""
    for df in (run_cutoff_features(spark, sf001), kpi_cube(report_rows(spark, sf001))):
        physical = plan(df).split("== Physical Plan ==")[1]
        assert "SinglePartition" not in physical

import pytest

import admitlens.operators.crawl_sql as CS
from admitlens.plans import crawl, pages
from tests.helpers import duck, same_rows

NAMES = ["split_code_and_name", "infer_score_scales", "extract_subject_groups", "classify_methods",
         "classify_programmes", "dedupe_by_fingerprint", "usable_scraped_records",
         "filter_province_universities", "normalize_scraped_cutoffs", "score_anomalies", "stage_report",
         "run_summary", "quality_gate", "page_health", "stale_pages", "validate_cutoffs", "register_pages",
         "archive_pages", "prefer_source", "export_normalized", "extract_school_links"]


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_duckdb_sql(spark, sf001, name):
    job = getattr(crawl, f"run_{name}", None) or getattr(pages, f"run_{name}")
    got = job(spark, sf001).collect()
    assert same_rows(got, duck(sf001, getattr(CS, f"{name.upper()}_SQL")))


def test_export_round_trip(spark, sf001, tmp_path):
    from admitlens.operators import scraped as S
    rows = S.export_rows(crawl.normalized_rows(spark, sf001))
    for fmt in ("csv", "json"):
        path = str(tmp_path / fmt)
        S.write_export(rows, path, fmt)
        assert same_rows(S.read_export(spark, path, fmt).collect(), rows.collect())

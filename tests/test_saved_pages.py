import gzip

from admitlens.sources.saved_pages import restore_pages


def test_saved_pages_are_restored_and_damaged_ones_reported(spark, tmp_path):
    # Made up for the test: plain, gzipped, empty and damaged files.
    texts = {(2023, 1): " \n<HTML>é\n\n ", (2023, 2): "<!DOCTYPE html>x", (None, 3): "", (None, 4): "", (2024, 5): "<p>"}
    for (year, page), text in texts.items():
        folder = tmp_path / "in é+ 1%" / (str(year) if year else "unknown")
        folder.mkdir(parents=True, exist_ok=True)
        data = text.encode()
        (folder / f"{page}.html{'' if page % 2 else '.gz'}").write_bytes(data if page % 2 else gzip.compress(data))
    (tmp_path / "in é+ 1%/2024/6.html.gz").write_bytes(gzip.compress(b"<html>" * 99)[:-20])
    (tmp_path / "in é+ 1%/2024/7.html").write_bytes(b"\xff\xfe")
    (tmp_path / "in é+ 1%/2024/notes.html").write_text("<html>")
    (tmp_path / "in é+ 1%/2024/empty.html.gz").write_text("")
    got = restore_pages(spark, str(tmp_path / "in é+ 1%"), str(tmp_path / "damaged")).collect()
    assert {(r.year, r.page_id): r.html for r in got} == texts
    assert {r.page_id for r in got if r.is_html} == {1, 2}
    damaged = spark.read.json(str(tmp_path / "damaged")).collect()
    assert sorted(r.path.rsplit("/", 1)[1] for r in damaged) == ["6.html.gz", "7.html", "empty.html.gz", "notes.html"]

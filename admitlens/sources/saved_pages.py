"""Pages saved as HTML files, plain or gzipped."""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_FILE = r"([^/]+)/(\d+)\.html(\.gz)?$"
_TEXTS = pa.schema([("path", pa.string()), ("html", pa.string()), ("error", pa.string())])


def _text(path: str, data: bytes) -> tuple[str | None, str | None]:
    """The HTML in a file, or what is wrong with it."""
    try:
        return (gzip.decompress(data) if path.endswith(".gz") and data else data).decode("utf-8"), None
    except (OSError, EOFError, UnicodeDecodeError, zlib.error) as error:
        return None, f"{type(error).__name__}: {error}"


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, data in zip(batch.column("path").to_pylist(), batch.column("content")):
            yield pa.RecordBatch.from_pylist([dict(zip(_TEXTS.names, (path, *_text(path, data.as_py()))))], _TEXTS)


def read_saved_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file ``<year>/<page_id>.html`` or ``.html.gz``: path, page_id, year, html and error.

    ``year`` is null for files under ``unknown``. A file that is damaged or not
    UTF-8, or has another name, says why in ``error``; what can't be decoded has
    a null ``html``. Spark lists the files and reads many small ones in one task.
    It leaves out empty files, so those are added from its own list.
    """
    files = spark.read.format("binaryFile").load(f"{folder}/*/*.html*")
    place = F.col("_metadata.file_path").alias("path")
    texts = files.select(place, "content").mapInArrow(_decode, "path string, html string, error string")
    # The list writes file:///a where the metadata column has file:/a.
    listed = spark.createDataFrame([(path.replace(":///", ":/", 1),) for path in files.inputFiles()], "path string")
    empty = listed.join(files.select(place), "path", "left_anti")
    pages = texts.unionByName(empty.select("path", F.lit("").alias("html"), F.lit(None).cast("string").alias("error")))
    page = F.regexp_extract("path", _FILE, 2)
    return pages.select(
        "path", page.try_cast("long").alias("page_id"),
        F.regexp_extract("path", _FILE, 1).try_cast("int").alias("year"), "html",
        F.coalesce("error", F.when(page == "", "not named like a saved page")).alias("error"))


def restore_pages(spark: SparkSession, folder: str, report_path: str) -> DataFrame:
    """The page table rebuilt from saved files; damaged files are skipped and listed under ``report_path``."""
    pages = read_saved_pages(spark, folder)
    pages.filter("error is not null").select("path", "error").write.mode("overwrite").json(report_path)
    start = F.lower(F.substring(F.regexp_replace("html", r"^\s+", ""), 1, 14))
    return pages.filter("error is null").select(
        "page_id", "year", "html", F.sha2(F.col("html").cast("binary"), 256).alias("content_sha256"),
        (start.startswith("<!doctype html") | start.startswith("<html")).alias("is_html"))

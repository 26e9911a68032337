"""Raw crawled pages: the landing-zone table, or a folder of saved HTML files.

A page row is (page_id, url, fetched_at, html).  Pages saved as files are read with Spark's
``binaryFile`` source: the file's modification time stands for the fetch time, and the URL is
rebuilt from the file name, which a crawler writing files names after the page it fetched
(``news_p=1.html`` or ``item_id=123&p=2.html``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.sources.tables import read_table


def read_raw_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw page table of ``data_dir`` with its declared schema."""
    return read_table(spark, data_dir, "raw_pages")


def read_html_folder(spark: SparkSession, folder: str, site_root: str = "https://forum.example/") -> DataFrame:
    """Raw page rows from the ``*.html`` files below ``folder``.

    ``page_id`` is a 64-bit hash of the file path, so reading the same folder twice gives the
    same ids.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.html")
             .option("recursiveFileLookup", "true").load(folder))
    name = F.regexp_extract("path", r"([^/]+)\.html$", 1)
    route = F.regexp_replace(F.regexp_replace(name, r"^([a-z]+)_", "$1?"), "%26", "&")
    return files.select(
        F.xxhash64("path").alias("page_id"),
        F.concat(F.lit(site_root), route).alias("url"),
        F.col("modificationTime").alias("fetched_at"),
        F.decode("content", "UTF-8").alias("html"))

"""Declared schemas of the stored tables and a loader that reads them with those schemas.

The schema is fixed: no inference, no dynamic columns.  Ids are 64-bit (item ids exceed
32 bits), timestamps are UTC instants.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEEDS = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("created", T.TimestampType()),
])

POSTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created", T.TimestampType()),
    T.StructField("link", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("website", T.StringType()),
])

COMMENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("content", T.StringType()),
    T.StructField("created", T.TimestampType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("parent_comment", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("total_word_count", T.IntegerType()),
    T.StructField("username", T.StringType()),
])

FEED_POSTS = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("comment_count", T.IntegerType()),
    T.StructField("feed_rank", T.IntegerType()),
    T.StructField("point_count", T.IntegerType()),
])

FEED_COMMENTS = T.StructType([
    T.StructField("comment_id", T.LongType()),
    T.StructField("feed_id", T.LongType()),
    T.StructField("feed_rank", T.IntegerType()),
])

RAW_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])

SCHEMAS = {
    "feeds": FEEDS,
    "posts": POSTS,
    "comments": COMMENTS,
    "feed_posts": FEED_POSTS,
    "feed_comments": FEED_COMMENTS,
    "raw_pages": RAW_PAGES,
    "stop_words": STOP_WORDS,
}

# The five tables the forum's state lives in (raw pages and stop words are inputs, not state).
STORED_TABLES = ("feeds", "posts", "comments", "feed_posts", "feed_comments")

# Allowed values of posts.type.
POST_TYPES = ("article", "ask", "job", "show")


# A data folder of this form stands for the tables of a catalog database: ``catalog:forum``.
CATALOG = "catalog:"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema, from a folder or by name from a catalog database."""
    if data_dir.startswith(CATALOG):
        return spark.table(f"`{data_dir.removeprefix(CATALOG)}`.`{name}`").select(*SCHEMAS[name].fieldNames())
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass
class ForumTables:
    """The forum's tables as DataFrames, read lazily from ``data_dir``."""

    spark: SparkSession
    data_dir: str

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def feeds(self) -> DataFrame:
        return self._read("feeds")

    @cached_property
    def posts(self) -> DataFrame:
        return self._read("posts")

    @cached_property
    def comments(self) -> DataFrame:
        return self._read("comments")

    @cached_property
    def feed_posts(self) -> DataFrame:
        return self._read("feed_posts")

    @cached_property
    def feed_comments(self) -> DataFrame:
        return self._read("feed_comments")

    @cached_property
    def raw_pages(self) -> DataFrame:
        return self._read("raw_pages")

    @cached_property
    def stop_words(self) -> DataFrame:
        return self._read("stop_words")

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def load_tables(spark: SparkSession, data_dir: str) -> ForumTables:
    return ForumTables(spark, data_dir)

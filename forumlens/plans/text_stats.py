"""Word queries over comments and titles.

Tokens are lower-cased maximal runs of Unicode letters and digits; stop words and
one-character tokens are dropped from word statistics (the bag of words kept at ingest keeps
one-character tokens).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.functions.text import TITLE_NOISE_WORDS
from forumlens.functions.timefmt import utc_date
from forumlens.operators.ranking import top_n_per_group
from forumlens.operators.scope import check_count
from forumlens.operators.words import word_bags, word_entries, word_stats
from forumlens.plans.oracle_sql import SCOPES_CTE
from forumlens.plans.period_stats import comments_by_period, posts_by_period
from forumlens.session import scratch_path
from forumlens.sources.tables import load_tables

# Word statistics drop tokens shorter than this.
MIN_WORD_LENGTH = 2


def _top_words(stats: DataFrame, group: str, n: int) -> DataFrame:
    top = top_n_per_group(stats, [group], [F.col("nentry").desc(), F.col("ndoc").desc(), F.col("word")], n)
    return top.select(group, "position", "word", "ndoc", "nentry")


def comment_words(spark: SparkSession, data_dir: str, n: int = 1, as_of=None) -> DataFrame:
    """Most frequent words in comments with document and occurrence counts, per period."""
    check_count(n)
    t = load_tables(spark, data_dir)
    entries = word_entries(comments_by_period(t, as_of), F.col("content"), ["period"], t.stop_words, MIN_WORD_LENGTH)
    return _top_words(word_stats(entries, ["period"]), "period", n)


def title_words(spark: SparkSession, data_dir: str, n: int = 1, as_of=None) -> DataFrame:
    """Most frequent words in post titles, per period (ask, hn and show are dropped too)."""
    check_count(n)
    t = load_tables(spark, data_dir)
    entries = word_entries(posts_by_period(t, as_of), F.col("title"), ["period"], t.stop_words, MIN_WORD_LENGTH,
                           TITLE_NOISE_WORDS)
    return _top_words(word_stats(entries, ["period"]), "period", n)


def comment_word_stats_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return word_stats(word_entries(t.comments, F.col("content"), [], t.stop_words, MIN_WORD_LENGTH))


def comment_word_stats(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Complete word-frequency table over all comments, written as a table for reuse."""
    path = out_path or scratch_path(spark, "comment_word_stats")
    comment_word_stats_frame(spark, data_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def comment_bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per comment, its words (stop words dropped, short tokens kept) and their counts."""
    t = load_tables(spark, data_dir)
    return word_bags(t.comments, "id", F.col("content"), t.stop_words)


def daily_top_words(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n (default ten) most used comment words of each UTC day."""
    t = load_tables(spark, data_dir)
    days = t.comments.select(utc_date(F.col("created")).alias("day"), "content")
    entries = word_entries(days, F.col("content"), ["day"], t.stop_words, MIN_WORD_LENGTH)
    return _top_words(word_stats(entries, ["day"]), "day", n)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

def _tokens_sql(source: str, extra: str = "") -> str:
    """(group, id, word) rows of kept tokens of ``source`` (columns grp, id, txt)."""
    return f"""toks AS (
    SELECT grp, id, w AS word FROM (
        SELECT grp, id, unnest(regexp_extract_all(lower(txt), '[\\p{{L}}\\p{{N}}]+')) AS w FROM {source})
    WHERE length(w) > 1 AND w NOT IN (SELECT word FROM stop_words) {extra}),
per_doc AS (SELECT grp, id, word, count(*) AS n FROM toks GROUP BY ALL),
stats AS (SELECT grp, word, count(*) AS ndoc, sum(n) AS nentry FROM per_doc GROUP BY ALL)"""


def _top_sql(n: int, grp_name: str) -> str:
    return f"""
SELECT grp AS {grp_name}, CAST(position AS INT) AS position, word, ndoc, CAST(nentry AS BIGINT) AS nentry FROM (
    SELECT *, row_number() OVER (PARTITION BY grp ORDER BY nentry DESC, ndoc DESC, word) AS position FROM stats)
WHERE position <= {n}"""


_COMMENT_DOCS = """docs AS (
    SELECT 'all' AS grp, id, content AS txt FROM comments
    UNION ALL SELECT DISTINCT s.period, c.id, c.content FROM feed_comments o
        JOIN scopes s ON s.feed_id = o.feed_id JOIN comments c ON c.id = o.comment_id)"""

_TITLE_DOCS = """docs AS (
    SELECT 'all' AS grp, id, title AS txt FROM posts
    UNION ALL SELECT DISTINCT s.period, p.id, p.title FROM feed_posts o
        JOIN scopes s ON s.feed_id = o.feed_id JOIN posts p ON p.id = o.post_id)"""

COMMENT_WORDS_SQL = f"WITH {SCOPES_CTE}, {_COMMENT_DOCS}, {_tokens_sql('docs')} {_top_sql(1, 'period')}"

TITLE_WORDS_SQL = (f"WITH {SCOPES_CTE}, {_TITLE_DOCS}, "
                   f"{_tokens_sql('docs', chr(10) + ' AND w NOT IN (' + ', '.join(repr(w) for w in TITLE_NOISE_WORDS) + ')')}"
                   f" {_top_sql(1, 'period')}")

COMMENT_WORD_STATS_SQL = f"""WITH docs AS (SELECT 0 AS grp, id, content AS txt FROM comments), {_tokens_sql('docs')}
SELECT word, ndoc, CAST(nentry AS BIGINT) AS nentry FROM stats"""

DAILY_TOP_WORDS_SQL = f"""WITH docs AS (SELECT CAST(created AT TIME ZONE 'UTC' AS DATE) AS grp, id, content AS txt FROM comments),
{_tokens_sql('docs')} {_top_sql(10, 'day')}"""

COMMENT_BAG_OF_WORDS_SQL = """
WITH toks AS (
    SELECT id, w AS word FROM (
        SELECT id, unnest(regexp_extract_all(lower(content), '[\\p{L}\\p{N}]+')) AS w FROM comments)
    WHERE w NOT IN (SELECT word FROM stop_words)),
per_doc AS (SELECT id, word, CAST(count(*) AS INT) AS n FROM toks GROUP BY ALL),
bags AS (SELECT id, map_from_entries(list((word, n) ORDER BY word)) AS word_counts, CAST(sum(n) AS INT) AS n_tokens
         FROM per_doc GROUP BY id)
SELECT c.id, coalesce(b.word_counts, MAP {}) AS word_counts, coalesce(b.n_tokens, 0) AS n_tokens
FROM comments c LEFT JOIN bags b ON b.id = c.id"""

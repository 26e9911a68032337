"""Streaming jobs against their batch results, with input split into files that arrive in a
shuffled order and a restart half-way."""

import datetime as dt
import os
import random
import tempfile

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import types as T
from forumlens.plans.text_stats import comment_word_stats_frame
from forumlens.sources.tables import  read_table
from forumlens.streaming import jobs
from tests.oracle import assert_same


def land(data_dir, name, parts, shuffle=True, seed=7):
    """Split table ``name`` into ``parts`` files; returns (landing folder, list of chunks)."""
    table = duckdb.sql(f"SELECT * FROM read_parquet('{data_dir}/{name}.parquet')").arrow()
    if hasattr(table, "read_all"):
        table = table.read_all()
    idx = list(range(table.num_rows))
    if shuffle:
        random.Random(seed).shuffle(idx)
    chunks = [table.take(idx[i::parts]) for i in range(parts)]
    root = tempfile.mkdtemp(prefix="landing-")
    os.makedirs(f"{root}/{name}.parquet")
    return root, chunks


def drop(root, name, chunks, start, stop):
    import pyarrow.parquet as pq
    for i in range(start, stop):
        pq.write_table(chunks[i], f"{root}/{name}.parquet/part-{i:03d}.parquet")
        os.utime(f"{root}/{name}.parquet/part-{i:03d}.parquet", (1_000_000 + i, 1_000_000 + i))


@pytest.mark.parametrize("job,sql", [
    ("hourly", jobs.STREAM_HOURLY_POST_STATS_SQL),
    ("day", jobs.STREAM_TRAILING_DAY_STATS_SQL),
    ("week", jobs.STREAM_TRAILING_WEEK_STATS_SQL),
    ("latest", jobs.STREAM_LATEST_POST_VERSION_SQL),
])
def test_observation_streams_with_restart(spark, odd_dir, job, sql):
    root, chunks = land(odd_dir, "feed_posts", 4)
    state = tempfile.mkdtemp(prefix="state-")
    feeds = read_table(spark, odd_dir, "feeds")

    def run():
        if job == "hourly":
            return jobs.run_hourly_post_stats(spark, root, feeds, state, max_files_per_trigger=1)
        if job == "latest":
            return jobs.run_latest_post_version(spark, root, state, max_files_per_trigger=1)
        return jobs.run_trailing_post_stats(spark, root, feeds, state, 24 if job == "day" else 168,
                                            max_files_per_trigger=1)

    drop(root, "feed_posts", chunks, 0, 2)
    run()
    drop(root, "feed_posts", chunks, 2, 4)
    assert_same(run(), odd_dir, sql)


def test_comment_word_counts_stream(spark, sf0001):
    root, chunks = land(sf0001, "comments", 3)
    drop(root, "comments", chunks, 0, 3)
    got = jobs.run_comment_word_counts(spark, root, read_table(spark, sf0001, "stop_words"),
                                       tempfile.mkdtemp(prefix="state-"), max_files_per_trigger=1)
    assert_same(got, sf0001, jobs.STREAM_COMMENT_WORD_COUNTS_SQL)
    total = {r["word"]: r["nentry"] for r in comment_word_stats_frame(spark, sf0001).collect()}
    per_word = {}
    for r in got.collect():
        per_word[r["word"]] = per_word.get(r["word"], 0) + r["nentry"]
    assert per_word == total

"""Search and its text setting, on made-up comments and against scores worked out by hand."""

import math
import re

import pytest

from forumlens.operators.words import word_bags, word_entries, word_stats
from forumlens.plans import search

SCHEMA = "id long, post_id long, username string, content string"
COMMENTS = [(1, 9, "ann", "A naïve café, a café!"), (2, 9, "", "the naive cafe"), (3, 8, "bob", "CAFÉ and naïve-ish naïve"),
            (4, 8, "cy", ""), (5, 8, "cy", None), (6, 7, "di", "café")]


def scores(df):
    return {r["id"]: r["score"] for r in df.collect()}


def test_scores_by_hand(spark):
    comments = spark.createDataFrame(COMMENTS, SCHEMA).repartition(2)
    found = scores(search.ranked_matches(comments, ["café", "naïve"], ignored=["a", "and", "the"]))
    # Kept words: 3, 2, 4, 0, 0 and 1, so 10 / 6 on average; "café" is in three of six comments, "naïve" in two.
    def part(d, f, length):
        return math.log(1 + (6 - d + .5) / (d + .5)) * 2.2 * f / (f + .3 + .9 * length / (10 / 6))
    assert found == pytest.approx({1: part(3, 2, 3) + part(2, 1, 3), 3: part(3, 1, 4) + part(2, 2, 4)})
    assert scores(search.ranked_matches(comments, [])) == {}
    assert scores(search.ranked_matches(comments.limit(0), ["x"])) == {}


def test_setting_decides_what_a_word_is(spark, tmp_path, sf0001):
    spark.createDataFrame(COMMENTS, SCHEMA).selectExpr(
        "*", "timestamp '2024-01-01' as created", "0 as level", "cast(null as long) as parent_comment", "0 as total_word_count").write.parquet(
            f"{tmp_path}/comments.parquet")
    spark.createDataFrame([("and",), ("and",), ("a",)], "word string").write.parquet(f"{tmp_path}/stop_words.parquet")

    def ids(text, **setting):
        return set(scores(search.search_comments(spark, str(tmp_path), text, **setting)))

    assert ids("café NAÏVE naïve a") == {1, 3} and ids("a and") == set()
    assert ids("a", ignored=[]) == {1} and ids("a café", ignored=[], min_length=2) == {1, 3, 6}
    assert ids("naïve-ish", pattern=r"[^\s,!]+") == {3} and ids("ish naïve", pattern=r"[^\s,!]+") == set()
    assert search.search_comments(spark, sf0001).columns == ["id", "post_id", "username", "score"]


def test_words_are_counted_once_per_document_and_group(spark):
    docs = spark.createDataFrame([(1, "x", "a b a é"), (2, None, "B é"), (3, "x", "a"), (4, "x", None), (5, "y", "")], "id long, g string, t string")
    stops = spark.createDataFrame([("é",)], "word string")
    stats = word_stats(word_entries(docs.coalesce(1), docs["t"], ["g"], stops), ["g"]).collect()
    assert {tuple(r) for r in stats} == {("x", "a", 2, 3), ("x", "b", 1, 1), (None, "b", 1, 1)}
    bags = {r["id"]: (r["word_counts"], r["n_tokens"]) for r in word_bags(docs, "id", docs["t"], stops).collect()}
    assert bags == {1: ({"a": 2, "b": 1}, 3), 2: ({"b": 1}, 1), 3: ({"a": 1}, 1), 4: ({}, 0), 5: ({}, 0)}


def test_one_tokenising_step(spark, sf0001):
    from forumlens.plans.text_stats import comment_word_stats_frame
    plan = comment_word_stats_frame(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall("regexp_extract_all", plan)) == 1

import pytest
from pyspark.sql import functions as F

from forumlens.operators.words import word_bags, word_entries, word_stats
from forumlens.plans import text_stats as ts
from tests.oracle import assert_same

CASES = [
    (ts.comment_words, ts.COMMENT_WORDS_SQL),
    (ts.title_words, ts.TITLE_WORDS_SQL),
    (ts.comment_word_stats, ts.COMMENT_WORD_STATS_SQL),
    (ts.daily_top_words, ts.DAILY_TOP_WORDS_SQL),
    (ts.comment_bag_of_words, ts.COMMENT_BAG_OF_WORDS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), data_dir, sql)


def test_word_entries_and_bags_on_built_rows(spark):
    # Made-up texts: apostrophes, hyphens, accents, digits, stop words only, empty and missing text.
    rows = [(1, "Doesn't the zarn-kel Zarn, a  b Café café x"),
            (2, ""), (3, None), (4, "the and"), (5, "Ünïcode ünïcode 42 42 42")]
    df = spark.createDataFrame(rows, "id int, txt string")
    stop = spark.createDataFrame([("the",), ("and",), ("and",)], "word string")
    stats = {r["word"]: (r["ndoc"], r["nentry"])
             for r in word_stats(word_entries(df, F.col("txt"), [], stop, 2)).collect()}
    assert stats == {"doesn": (1, 1), "zarn": (1, 2), "kel": (1, 1), "café": (1, 2), "ünïcode": (1, 2), "42": (1, 3)}
    bags = {r["id"]: (r["word_counts"], r["n_tokens"]) for r in word_bags(df, "id", F.col("txt"), stop).collect()}
    assert bags[1] == ({"doesn": 1, "t": 1, "zarn": 2, "kel": 1, "a": 1, "b": 1, "café": 2, "x": 1}, 10)
    assert bags[2] == ({}, 0) and bags[3] == ({}, 0) and bags[4] == ({}, 0)
    assert bags[5] == ({"ünïcode": 2, "42": 3}, 5)

import json
import re
import tempfile

from forumlens.plans import export as ex
from forumlens.plans import period_stats as ps

HTTP_DATE = re.compile(r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun), \d{2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
                       r"\d{4} \d{2}:\d{2}:\d{2} GMT$")


def test_stats_json_export_documents(spark, sf0001):
    docs = {(r["statistic"], r["period"]): json.loads(r["document"])
            for r in ex.stats_json_export(spark, sf0001).collect()}
    assert {s for s, _ in docs} == set(ex.statistic_builders())
    top = docs[("posts_highest_comment_count", "all")]
    assert [d["position"] for d in top] == list(range(1, len(top) + 1))
    assert all(HTTP_DATE.match(d["created"]) for d in top)
    assert docs[("average_point_count", "week")][0]["average"] is not None
    deepest = docs[("deepest_comment_tree", "all")][0]
    node, depth = json.loads(deepest["comment_tree"]), 1
    assert node["id"] == deepest["chain"][0]
    while "child_comment" in node:
        node, depth = node["child_comment"], depth + 1
    assert node["id"] == deepest["comment_id"] and depth == len(deepest["chain"])


def test_precomputed_files_serve_same_answers(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="precomputed-") + "/files"
    ex.write_precomputed(spark, sf0001, folder)
    served = ex.serve_precomputed(spark, folder, "all", "users_most_comments", 2).collect()
    live = ps.users_most_comments(spark, sf0001, 2).filter("period = 'all'").orderBy("position").collect()
    assert [(r["username"], r["comment_count"]) for r in served] == [(r["username"], r["comment_count"]) for r in live]
    types = ex.serve_precomputed(spark, folder, "week", "post_types").collect()
    live_types = ps.post_types(spark, sf0001).filter("period = 'week'").collect()
    assert sorted((r["type"], r["type_count"]) for r in types) == sorted((r["type"], r["type_count"]) for r in live_types)

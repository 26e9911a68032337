import datetime as dt
import os
import shutil
import tempfile
from collections import defaultdict

import pytest

from forumlens import cli
from forumlens.sources.tables import RAW_PAGES, STORED_TABLES


def _threads(rows):
    threads = defaultdict(list)
    for r in rows:
        threads[(r["crawl_hour"], r["post_id"])].append(r)
    for v in threads.values():
        v.sort(key=lambda r: (r["page_no"], r["position"]))
    return threads


def _thread_frame(spark):
    """Two crawls of one thread: two roots, replies on a second page, a reply without any
    comment one level up before it, and a deep chain (made up for the tests)."""
    import datetime as dt
    h1, h2 = dt.datetime(2026, 1, 1, 10), dt.datetime(2026, 1, 1, 11)
    levels = [0, 1, 1, 0, 2, 1, 2, 3]          # page 1
    levels2 = [1, 2, 0, 2, 1]                  # page 2 (positions restart at 1)
    rows = [(h1, 7, 1, i + 1, 100 + i, lv) for i, lv in enumerate(levels)]
    rows += [(h1, 7, 2, i + 1, 200 + i, lv) for i, lv in enumerate(levels2)]
    rows += [(h2, 7, 1, 1, 300, 2), (h2, 7, 1, 2, 301, 0), (h2, 7, 1, 3, 302, 1)]
    rows += [(h2, 8, 1, i + 1, 400 + i, i) for i in range(120)]
    return spark.createDataFrame(
        rows, "crawl_hour timestamp, post_id bigint, page_no int, position int, comment_id bigint, level int")


def _snapshot(wh):
    return {name: sorted(tuple(r) for r in wh.table(name).collect()) for name in STORED_TABLES}


def test_command_line_load(spark, sf0001, capsys):
    root = tempfile.mkdtemp(prefix="wh-cli-")
    with pytest.raises(SystemExit, match="not a warehouse"):
        cli.main(["ingest", "--data", sf0001, "--warehouse", root])
    for added in (True, False):
        cli.main(["ingest", "--data", sf0001, "--warehouse", f"{root}/wh"])
        counts = [int(line.split("|")[2]) for line in capsys.readouterr().out.splitlines() if "| " in line and "rows_added" not in line]
        assert len(counts) == 5 and all((n > 0) == added for n in counts)


def _page(rows, end="</table></body></html>"):
    return '<html><body><table id="hnmain">' + "".join(rows) + end


def _post(post_id, title="A title"):
    return (f"<tr class='athing' id='{post_id}'><td><span class=\"rank\">1.</span></td><td><span class=\"titleline\">"
            f'<a href="https://a.example/">{title}</a></span></td></tr><tr><td class="subtext"><span class="score">3 points</span>'
            f'<span class="age"><a href="item?id={post_id}">1 hour ago</a></span></td></tr>')


def _comment(comment_id, level=0):
    return (f"<tr class='athing comtr' id='{comment_id}'><td><table><tr><td class='ind'><img src=\"s.gif\" width=\"{40 * level}\"></td><td>"
            f'<span class="age"><a href="item?id={comment_id}">1 hour ago</a></span><div class="comment"><span class="commtext">Some words'
            "</span></div></td></tr></table></td></tr>")


def _crawl(spark, data_dir, target, pages):
    """The tables of ``data_dir`` with one later crawl of made-up ``pages`` (url path, html), fetched in this order."""
    for name in STORED_TABLES:
        shutil.copyfile(f"{data_dir}/{name}.parquet", f"{target}/{name}.parquet")
    start = dt.datetime(2031, 1, 1, 10)
    rows = [(i, f"https://forum.example/{path}", start + dt.timedelta(minutes=i), html) for i, (path, html) in enumerate(pages)]
    spark.createDataFrame(rows, RAW_PAGES).write.parquet(os.path.join(target, "raw_pages.parquet"))
    return str(target)

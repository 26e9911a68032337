"""Main text of odd pages, and the registered form of the job over a table."""

import time

import pytest

from forumlens.llm import html_text

LONG = "<p>A paragraph long enough to be the main part of a page, with some more words.</p>"


@pytest.mark.parametrize("html, text", [
    ("<p>a<![ endif]-->b</p>", "ab"),
    ("<p>a<![foo[ x ]]>b</p>", "ab"),
    ("<p>a &#" + "9" * 5000 + "; &#000000000066;</p>", "a � B"),
    ("<p>By <span class='social'>Ann</span> there</p>", "By Ann there"),
    ("<table><tr><td>a<tr><td>b<p>c<tr><td>d</table>", "a\n\nb\n\nc\n\nd"),
    ("a<![CDATA[ x", "a"),
    ("", ""), (None, ""), ("a<!-- x", "a"),
])
def test_odd_markup(html, text):
    assert html_text.main_text(html) == text


def test_whole_article_and_what_stands_beside_its_main_part():
    body = f"<h1>Title</h1><div class='body'>{LONG}{LONG}</div><p>Closing line.</p>"
    for page in (f"<article>{body}<nav>menu</nav></article><p>Imprint</p>", f"<div>{body}<div>x</div><ul><li><a>menu</a></ul></div>"):
        blocks = html_text.main_text(page).split("\n\n")
        assert (blocks[0], len(blocks), blocks[-1]) == ("Title", 4, "Closing line.")


@pytest.mark.parametrize("html", ["<b>" * 10_000 + "x", "<span>" * 10_000 + "<p>a paragraph</p>" * 200, "<i>" * 10_000 + "</b>" * 10_000,
                                  "<div>" * 5_000 + "<header>x" * 1_000, "<tr><td>" * 5_000])
def test_unclosed_elements_take_no_longer_than_closed_ones(html):
    start = time.process_time()
    html_text.main_text(html)
    assert time.process_time() - start < 3


def test_pages_of_a_table(spark, tmp_path):
    pages = [(1, "u", f"<article><h1>Título</h1>{LONG}</article>", "old"), (2, None, None, None), (2, None, None, None), (3, "v", "", "x"),
             (4, "w", "<![ endif]-->é", "x")]
    schema = "page_id long, url string, html string, text string"
    spark.createDataFrame(pages, schema).write.parquet(f"{tmp_path}/pages.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/pages.parquet")
    article = "Título\n\n" + LONG[3:-4]
    assert sorted(map(tuple, html_text.page_texts(spark, str(tmp_path)).collect())) == [
        (1, "u", article, len(article)), (2, None, "", 0), (2, None, "", 0), (3, "v", "", 0), (4, "w", "é", 1)]
    assert html_text.page_texts(spark, f"{tmp_path}/none").collect() == []

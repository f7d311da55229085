"""Main text of pages. All pages here are made up."""

from tickvane.llm import html_text

PAGE = "page_id bigint, url string, html string, text string"


def page(i):
    return (f"<html><head><title>T{i}</title><script>var a='</p>';</script></head><body><nav class=menu><a href=/a>Go {i}</a></nav>"
            f"<div class=ad>Buy {i} now.</div><article><h1>Head {i}</h1><p>First <b>bo</b>ld &amp; part\n  {i}.<br>More<p>Second one.</p>"
            f"</article><section class='comments'><p>I think {i}.</p></section><footer>&copy; {i}</footer></body></html>",
            f"Head {i} First bold & part {i}. More Second one.")


def test_blocks_of_untidy_pages():
    texts, chain = html_text.page_blocks("<ul><li>a<li>b &lt;c&gt;</ul>x<p>y<div>z<!-- no --></div><title>t<p>after")
    assert texts == ["a", "b <c>", "x", "y", "z", "after"] and len(chain) == 6
    assert html_text.page_blocks(None) == html_text.page_blocks("") == html_text.page_blocks("<p> &nbsp;\n<br></p>") == ([], [])
    assert html_text.page_blocks("<p>a<b>b</b>c<td>d")[0] == ["abc", "d"]


def test_only_the_article_is_extracted(spark):
    pages = [page(i) for i in range(60)]
    model = html_text.train_extractor(spark.createDataFrame(pages[:40], "html string, text string"))
    long = "<article><p>" + "word " * 100_000 + "</p></article><footer>end</footer>"
    rows = [(i, "u", h, None) for i, (h, _) in enumerate(pages[40:])] + [(90, None, None, None), (91, "u", long, "x"), (91, "u", long, "x")]
    got = spark.createDataFrame(rows, PAGE).select("page_id", html_text.extract_text("html", model).alias("got")).collect()
    assert [r.got for r in got[:20]] == [text for _, text in pages[40:]]
    assert got[20].got == "" and got[21].got == got[22].got == ("word " * 100_000).strip()


def test_without_labelled_pages_nothing_is_article(spark):
    model = html_text.train_extractor(spark.createDataFrame([], "html string, text string"))
    assert html_text.main_text(page(1)[0], model) == ""

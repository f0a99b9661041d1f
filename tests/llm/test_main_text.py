"""Main texts of pages that the tests build, with and without marks of what is what."""

from __future__ import annotations

import time

from logscope.llm.main_text import extract_main_text, main_text

PAGES = "page_id long, url string, html string, host string, text int"


def extracted(spark, rows):
    found = extract_main_text(spark.createDataFrame([(*r, "x", 1) for r in rows], PAGES)).collect()
    assert len(found) == len(rows)
    return {r["page_id"]: r for r in found}


def test_recurring_subtrees_go_and_articles_stay(spark):
    # No element says what it is; only recurrence tells the template.
    page = ("<html><head><title>{0}</title></head><body><div><ul><li>Home<li>About us</ul></div>"
            "<div><p>Story {0} begins.</p><p>It ends.</p></div><table><tr><td>Call 555</table></body>")
    rows = [(i, f"https://Site.example/{i}", page.format(i)) for i in range(12)]
    # Many copies of one page elsewhere are no template, and one page shows none.
    rows += [(100 + i, f"http://copies.example/?{i}", page.format("copied")) for i in range(20)]
    rows += [(200, "http://alone.example", page.format("alone")), (201, None, page.format("lost")), (202, "", None)]
    got = extracted(spark, rows)
    for i in range(12):
        assert (got[i]["text"], got[i]["n_chars"]) == (f"Story {i} begins.", len(f"Story {i} begins."))
        assert got[i]["template_parts"] == 3
    for i in (*range(100, 120), 200, 201):
        assert got[i]["text"].startswith("Home About us Story") and got[i]["text"].endswith("It ends. Call 555")
    assert (got[202]["text"], got[202]["n_chars"]) == ("", 0)


def test_passages_shared_by_articles_stay(spark):
    page = ("<title>{0}</title><nav>Menu</nav><article><h1>{0}</h1><p>A common passage.</p><p>End {0}.</p></article>"
            "<div>Shared notice</div>")
    got = extracted(spark, [(i, "http://a.example/", page.format(i)) for i in range(9)])
    assert {r["text"] for r in got.values()} == {f"{i} A common passage. End {i}." for i in range(9)}


def test_what_is_not_running_text_is_left_out():
    parts = ["<nav>x</nav>", "<header>x</header>", "<footer>x</footer>", "<aside>x</aside>", "<form>x<input></form>",
             '<div class="ad-slot">x</div>', "<div id=comments><article>x</article></div>", "<script>'</p>x'</script>",
             "<style>x</style>", "<!-- x > x -->", '<section role="dialog">x</section>', "<template>x</template>"]
    for part in parts:
        assert main_text(f"{part}<article><p>One</p></article>{part}")[0] == "One", part
        assert main_text(f"<div>One</div>{part}")[0] == "One", part
    assert main_text("<form><header><main><header><h1>T</h1></header>One</main></header></form>")[0] == "T One"
    assert main_text('<body class="has-sidebar"><article>One <div class="comments">x</div>two</article>')[0] == "One two"


def test_text_is_joined_as_it_reads():
    assert main_text("<p>a&amp;b &lt;i&gt; &#233;\n\n c<p>d<b>e</b>f<br>g<ul><li>h<li>i</ul>j < k")[0] == "a&b <i> é c def g h i j < k"
    assert main_text("<article>a</article><article>b</article>")[0] == "a b"
    assert main_text("</p></div>a</b><i>b")[0] == "ab"
    assert main_text("a<p title='x > y' class=\"q\">b")[0] == "a b"


def test_long_and_broken_pages_take_linear_time():
    begun = time.time()
    for source in ("<div>" * 50_000 + "a", "<p><b>a" * 50_000, "<a href='" * 50_000, "<!--" * 50_000, "<script>" * 50_000,
                   "</x>" * 50_000, "<" * 200_000, "a " * 2_000_000, "<a =" * 50_000, "<title " * 50_000):
        main_text(source)
    assert time.time() - begun < 60


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], PAGES)).count() == 0

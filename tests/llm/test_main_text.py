"""The main text of made-up pages, with and without helpful markup."""

import random

from roomledger.llm.main_text import main_texts
from roomledger.llm.page_trees import align, content_blocks, outline, read_page


def texts(html):
    return [block.text for block in content_blocks(read_page(html))]


def test_article_without_its_surroundings():
    assert texts("""<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><ul><li>Home</ul>
        </nav><div class="cookie-notice">We use cookies</div><article><header><h1>Head&shy;line &amp; more</h1></header>
        <p>One <b>bo</b>ld&nbsp;word<br>next<p>Two <script>"<p>no"</script>end<div class="ad">Buy</div>
        <form>Name <input></form><ul><li><a href=x>A link</a></li></ul><section id="comments"><article>Nice!</article>
        </section></article><aside>Also read</aside><footer>&copy;</footer></body></html>""") == [
            "Head\xadline & more", "One bold word next", "Two end", "A link"]


def test_odd_markup():
    assert texts("a < b & c <!-- x > y -->d") == ["a < b & c d"]
    assert texts("<p title='a>b'>x<p title=\"open>y</p><!-- never closed <p>z") == ["x", "y"]
    assert texts("") == texts("<script>never closed") == texts("<") [1:] == []
    assert texts("<div>" * 5000 + "deep") == ["deep"]
    assert texts("<form><main><p>whole page in a form</main></form>") == ["whole page in a form"]
    assert texts("</div></p>x<ul><li><a href=y>menu</a></ul>") == ["x"]


def test_layouts_of_lists_are_alike():
    one, two = (outline(read_page("<div><ul><li>x</ul></div>" * n + "<table></table>"))[0] for n in (1, 40))
    assert one == two == "0 html\n1 div\n2 ul\n1 table"


def brute_match(one, other):
    """Most pairs of equal labels that keep parents and order, by trying every split."""
    if one[0] != other[0]:
        return 0
    def lists(xs, ys):
        return max(lists(xs[1:], ys), lists(xs, ys[1:]), brute_match(xs[0], ys[0]) + lists(xs[1:], ys[1:])) if xs and ys else 0
    return 1 + lists(one[1], other[1])


def test_alignment_matches_as_many_as_possible():
    rng = random.Random(3)
    def tree(depth=0):
        return (rng.choice("ab") if depth else "r", [tree(depth + 1) for _ in range(rng.randint(0, 3) if depth < 3 else 0)])
    def lines(node, depth=0):
        return [f"{depth} {node[0]}"] + [line for child in node[1] for line in lines(child, depth + 1)]
    for _ in range(200):
        one, other = tree(), tree()
        matched = align("\n".join(lines(one)), "\n".join(lines(other)))
        found = [x for x in matched if x is not None]
        assert len(found) == brute_match(one, other) and found == sorted(set(found))


def test_texts_that_all_pages_share_are_template(spark):
    # Made-up pages without telling markup: the same greeting and slogan around each text.
    page = "<body><div><p>Welcome!</div><div><h1>{0}</h1><p>Text {0}</p>{1}<p>Call us now.</div>"
    rows = [(k, "http://a.example/x", page.format(k, f"<ul><li>more {k}</ul>" * (k % 3)), "clash") for k in range(20)]
    rows += [(30 + k, "http://b.example", page.format("same", ""), "clash") for k in range(20)]
    rows += [(60, None, page.format(60, ""), None), (61, "http://a.example", None, None), (62, "no url", "", None), rows[0]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string").repartition(4)
    found = main_texts(pages).collect()
    assert len(found) == len(rows)
    by_id = {row.page_id: row.text for row in found}
    for k in range(20):
        assert by_id[k] == "\n\n".join([str(k), f"Text {k}", *[f"more {k}"] * (k % 3)])
        assert by_id[30 + k] == "Welcome!\n\nsame\n\nText same\n\nCall us now."
    assert by_id[60].startswith("Welcome!") and by_id[61] == by_id[62] == ""
    assert main_texts(pages.limit(0)).count() == 0

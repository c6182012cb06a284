import random
from functools import reduce

from offerscope.llm.page_text import Node, Wrapper, extract_text, match, merge, parse

SCHEMA = "page_id long, url string, html string"


def text_of(frame, pages):
    return {r.page_id: r.text for r in extract_text(frame(pages, SCHEMA)).collect()}


def test_article_without_its_surroundings(frame):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="page has-sidebar"><header>Site</header><nav><ul><li>Menu</ul></nav>
      <div class="cookie-notice">We use <b>cookies</b></div><div class='ad'>Buy<div>now</div></div><article><header><h1>One &amp; two</h1></header>
      <p>A<b>b</b>c&nbsp;&#233;<br>d <p>e &lt;tag&gt; <script>var x="</p>"</script>f<!-- no --><form>Sign up<input></form></p>
      <table><tr><td>1<td>2</table><section id="comments"><p>First!</p></section></article><aside>Side</aside><footer>End</footer></body></html>"""
    got = text_of(frame, [(1, "http://a/1", page), (2, "http://a/2", None), (3, None, ""), (4, "http://a/4", "<article>open <p>end"), (4, "http://a/4", "<article>open <p>end")])
    assert got == {1: "One & two Abc é d e <tag> f 1 2", 2: "", 3: "", 4: "open end"}


def test_constant_blocks_are_template(frame):
    page = "<html><body><div class=top>Welcome to our site</div><div class=text><h2>Title {0}</h2><p>Text {0}</p><p>more</p></div><div>All rights reserved</div></body></html>"
    got = text_of(frame, [(i, f"http://b/{i}", page.format(i)) for i in range(9)])
    assert got == {i: f"Title {i} Text {i} more" for i in range(9)}
    same = text_of(frame, [(i, f"http://b/{i}", page) for i in range(9)])
    assert same[3] == "Welcome to our site Title {0} Text {0} more All rights reserved"


def test_wrapper_decides_inside_and_outside_of_articles(frame):
    page = "<body><article>{1}<div>Read more on our site</div></article><div class=text>A long text about subject {0} and more</div></body>"
    got = text_of(frame, [(i, f"http://c/{i}", page.format(i, f"<p>Teaser {i}</p>" if i % 2 else "")) for i in range(6)])
    assert got == {i: f"Teaser {i} " * (i % 2) + f"A long text about subject {i} and more" for i in range(6)}


def test_names_of_page_wide_elements_do_not_count(frame):
    page = "<body><form><div class='layout has-sidebar'><div class=sidebar>Links {0}</div>{1}</div></form></body>"
    inner = "<article><div class=article-header>Title {0}</div><p>Text {0}</p></article>", "<div><p>Title {0}</p><p>Text {0}</p></div>"
    got = text_of(frame, [(10 * k + i, f"http://d{k}/{i}", page.format(i, x.format(i))) for k, x in enumerate(inner) for i in range(4)])
    assert got == {10 * k + i: f"Title {i} Text {i}" for k in range(2) for i in range(4)}


def test_siblings_of_one_label_are_told_apart(frame):
    page = "<body><div>Menu</div>{0}<div>Footer</div></body>"
    got = text_of(frame, [(i, f"http://e/{i}", page.format("".join(f"<div>Text {i} {k}</div>" for k in range(i + 1)))) for i in range(5)])
    assert got == {i: " ".join(f"Text {i} {k}" for k in range(i + 1)) for i in range(5)}


def test_odd_pages_do_not_change_the_template(frame):
    page = "<body><div>Home Shop About</div><div><h2>Title {0}</h2><p>Text {0}</p></div><div>All rights reserved</div></body>"
    pages = [(i, f"http://f/{i}", page.format(i)) for i in range(20)]
    odd = [(20, "http://f/x", "<body><b>Page not found</b></body>"), (21, "http://f/y", "<div>deep " * 3000), (22, "http://f/z", "<a b " * 20000), (23, "http://f/c", "open <!-- <p>no</p>")]
    got = text_of(frame, pages + odd)
    assert got == {**{i: f"Title {i} Text {i}" for i in range(20)}, 20: "Page not found", 21: " ".join(["deep"] * 3000), 22: " ".join(["<a b"] * 20000), 23: "open"}


def test_tree_matching_against_brute_force():
    rnd = random.Random(3)

    def tree(depth):
        children = [tree(depth - 1) for _ in range(rnd.randrange(4))] if depth else []
        return Node(rnd.choice("ab"), "" if children else rnd.choice("xyz"), children=children)

    def most(a, b):
        """Leaves in the largest common subtree, from every way to match the children in order."""
        if a.label != b.label or bool(a.children) != bool(b.children):
            return 0
        if not a.children:
            return int(a.text == b.text)
        best = lambda x, y: max(best(x[1:], y), best(x, y[1:]), most(x[0], y[0]) + best(x[1:], y[1:])) if x and y else 0
        return best(a.children, b.children)

    for _ in range(400):
        a, b = (Node("", children=[tree(2) for _ in range(3)]) for _ in range(2))
        pairs = match(a, b)
        assert sum(x.text != "" for x, _ in pairs) == most(a, b)
        assert all(x.label == y.label and x.text == y.text for x, y in pairs)


def test_counts_of_blocks_do_not_depend_on_rare_ones():
    pages = [Wrapper(parse(f"<p>one</p><div>{i}</div>" + "<p>half</p>" * (i % 2) + "<p>last</p>")[0]) for i in range(40)]
    whole = Wrapper.load(reduce(merge, pages).dump())
    assert {n.text: n.count for n in whole.tree.walk() if n.text} == {"one": 40, "half": 20, "last": 40}

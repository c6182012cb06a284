"""Main text of web pages by wrapper induction.

The pages of a host share a template. Their element trees are aligned by
simple tree matching, which finds the largest common subtree with the same
order, and merged into one wrapper per host, which counts the pages that have
each block. Blocks that most pages have belong to the template; the others vary and can be
content. Among those, articles and names such as menu, advert or comments help to choose.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Comments, elements whose text is no content, tags, declarations. On input that ends in ">", a tag always has an end.
_TOKEN = re.compile(r"""<!--.*?(?:(?P<end>-->)|\Z)|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*>.*?(?:(?P<close></(?P=raw)\s*>)|\Z)
    |<(?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>|<[!?][^>]*>""", re.S | re.I | re.X)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split())
_CLOSES_P = set("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
_OUTSIDE = set("head nav footer aside form button select menu dialog".split())
_ARTICLE = {"article", "main"}
#: Words in a class, id or role that name something other than content.
_OTHER = set("""ad ads advert adverts advertisement advertising sponsor sponsored promo banner menu nav navbar navigation breadcrumb breadcrumbs
    sidebar footer header masthead cookie cookies consent notice popup modal overlay comment comments reply replies disqus share sharing social
    related newsletter subscribe subscription login signup search complementary contentinfo""".split())
#: Words beside which "header" names the head of the content.
_CONTENT = {"article", "content", "entry", "post", "story"}
#: A block is template if so many pages, and this share of a host's, have it.
_LEAST_PAGES, _LEAST_SHARE = 3, 0.7
#: Blocks on fewer than one in so many pages are forgotten, so counts fall short by that share at most.
_RARE = 8
#: Wrappers of up to this size together are sent to all tasks; beyond it, pages are joined with them in so many parts for each host.
_BROADCAST_BYTES, _SALTS = 32 << 20, 32


@dataclass(eq=False)
class Node:
    """An element. Only leaves have text; that of an element with children is in a leaf of its own, `own`."""

    label: str
    text: str = ""
    count: int = 1
    children: list[Node] = field(default_factory=list)
    parent: Node | None = None
    own: Node | None = None
    named: bool = False
    article: bool = False

    def walk(self) -> list[Node]:
        """All nodes below and including this one, each before its children."""
        found, todo = [], [self]
        while todo:
            found.append(node := todo.pop())
            todo += reversed(node.children)
        return found


@dataclass
class Wrapper:
    """The blocks of so many pages, and whether these differ at all."""

    tree: Node
    pages: int = 1
    varies: bool = False

    def dump(self) -> str:
        depth, rows = {self.tree: 0}, []
        for node in self.tree.walk():
            depth |= dict.fromkeys(node.children, depth[node] + 1)
            rows.append([depth[node], node.label, node.text, node.count])
        return json.dumps([rows, self.pages, self.varies])

    @classmethod
    def load(cls, x: str) -> Wrapper:
        rows, pages, varies = json.loads(x)
        stack = []
        for depth, *values in rows:
            node = Node(*values)
            del stack[depth:]
            if stack:
                stack[-1].children.append(node)
            stack.append(node)
        return cls(stack[0], pages, varies)


def parse(page: str) -> tuple[Node, list[tuple[Node, str]]]:
    """The page's tree, and its pieces of text, each with the element around it.

    Elements that are named as other than content are marked. Block elements
    and line breaks leave a space between pieces.
    """
    root = Node("")
    stack, tags, pieces, at = [root], [""], [], 0
    opened = Counter()
    last = page.rfind(">") + 1

    def put(text: str) -> None:
        if text:
            pieces.append((stack[-1], text))

    def close(to: int) -> None:
        opened.subtract(tags[to:])
        del stack[to:], tags[to:]

    for m in _TOKEN.finditer(page, 0, last):
        put(html.unescape(page[at:m.start()]))
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            if m[0].startswith("<!--") and not m["end"] or m["raw"] and not m["close"]:
                at = len(page)  # it reaches to the end
            continue
        if tag not in _INLINE:
            put(" ")
        if m["slash"]:
            if opened[tag] > 0:
                close(len(tags) - 1 - tags[::-1].index(tag) if tags[-1] != tag else len(tags) - 1)
        elif tag not in _VOID:
            ends = {"p"} if tag in _CLOSES_P else {tag} if tag in ("li", "dt", "dd", "tr", "td", "th", "option") else ()
            while (top := tags[-1]) and (top in ends or ends and top in _INLINE and not ends.isdisjoint(tags[-4:])):
                close(len(tags) - 1)
                if top in ends:
                    break
            names = re.findall(r"[a-z0-9]+", " ".join(filter(None, (x for n in _NAMES.findall(m["rest"]) for x in n))).lower())
            article = stack[-1].article or tag in _ARTICLE
            other = _OTHER.intersection(names)
            if article or not _CONTENT.isdisjoint(names):
                other -= {"header"}
            named = tag in _OUTSIDE or tag == "header" and not article or tag not in ("body", "html") and tag not in _ARTICLE and bool(other)
            node = Node(".".join([tag, *names]), parent=stack[-1], named=named, article=article)
            stack[-1].children.append(node)
            stack.append(node)
            tags.append(tag)
            opened[tag] += 1
        if tag not in _INLINE:
            put(" ")
    put(html.unescape(page[at:]))
    texts = defaultdict(list)
    for node, text in pieces:
        texts[node].append(text)
    for node, own in texts.items():
        if text := tidy(own):
            if node.children or node is root:
                node.own = Node("", text, parent=node)
                node.children.insert(0, node.own)
            else:
                node.own, node.text = node, text
    return root, pieces


def tidy(pieces: list[str]) -> str:
    return " ".join("".join(pieces).split())


def match(a: Node, b: Node) -> list[tuple[Node, Node]]:
    """Simple tree matching: the pairs of nodes of the largest common subtree.

    Inner nodes match by label, leaves by label and text, children in order;
    the size is the number of leaves. Nodes above no common leaf are left out
    first, and rows of equal children are matched from both ends, which is
    always best, so only what lies between is tried in all ways.
    """
    trees = [root.walk() for root in (a, b)]
    common = set.intersection(*({(n.label, n.text) for n in nodes if n.text} for nodes in trees))
    size, sign, below = {}, {}, {}
    for node in (n for nodes in trees for n in reversed(nodes)):
        kids = below[node] = [c for c in node.children if size[c]]
        size[node] = sum(size[c] for c in kids) if node.children else int((node.label, node.text) in common)
        sign[node] = hash((node.label, node.text, *(sign[c] for c in kids)))

    best: dict[tuple[Node, Node], tuple[int, list]] = {}
    todo = [(a, b)]
    while todo:
        x, y = todo[-1]
        left, right = below[x], below[y]
        head, tail, most = 0, 0, min(len(left), len(right))
        while head < most and sign[left[head]] == sign[right[head]]:
            head += 1
        while tail < most - head and sign[left[-1 - tail]] == sign[right[-1 - tail]]:
            tail += 1
        rows, columns = left[head:len(left) - tail], right[head:len(right) - tail]
        open_ = [(r, c) for r in rows for c in columns
                 if r.label == c.label and r.children and c.children and sign[r] != sign[c] and (r, c) not in best]
        if open_:
            todo += open_
            continue
        todo.pop()
        value = lambda r, c: size[r] if sign[r] == sign[c] else best.get((r, c), (0,))[0]
        table = [[0] * (len(columns) + 1)]
        for r in rows:
            line = [0]
            for j, c in enumerate(columns):
                line.append(max(table[-1][j + 1], line[j], table[-1][j] + value(r, c)))
            table.append(line)
        pairs, i, j = [*zip(left[:head], right), *zip(left[len(left) - tail:], right[len(right) - tail:])], len(rows), len(columns)
        while i and j:
            if table[i][j] == table[i - 1][j]:
                i -= 1
            elif table[i][j] == table[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                pairs.append((rows[i], columns[j]))
        best[x, y] = table[-1][-1] + sum(size[c] for c in left[:head] + left[len(left) - tail:]), pairs
    found, todo = [], [(a, b)]
    while todo:
        found.append(pair := todo.pop())
        todo += zip(below[pair[0]], below[pair[1]]) if sign[pair[0]] == sign[pair[1]] else best[pair][1]
    return found


def merge(a: Wrapper, b: Wrapper) -> Wrapper:
    """One wrapper of two, which are used up: counts of matched blocks are added, rare blocks go."""
    pairs, pages = match(a.tree, b.tree), a.pages + b.pages
    blocks = [sum(n.text != "" for n in w.tree.walk()) for w in (a, b)]
    same = sum(x.text != "" for x, _ in pairs)
    partner = {y: x for x, y in pairs}
    for x, y in pairs:
        x.count += y.count
        after, rest = [], iter(x.children)
        for child in y.children:
            if child in partner:
                for c in rest:
                    after.append(c)
                    if c is partner[child]:
                        break
            else:
                after.append(child)
        x.children = [*after, *rest]
    for node in reversed(a.tree.walk()):
        node.children = [c for c in node.children if c.children or c.text and c.count * _RARE >= pages]
    return Wrapper(a.tree, pages, a.varies or b.varies or not blocks[0] == blocks[1] == same)


def template_nodes(root: Node, wrapper: Wrapper | None) -> set[Node]:
    """The page's leaves that most pages of the host have, unless no text differs.

    Paragraphs in a row are running text: if one varies, none is template.
    """
    if not wrapper or not wrapper.varies:
        return set()
    least = max(_LEAST_PAGES, _LEAST_SHARE * wrapper.pages)
    found = {x for x, y in match(root, wrapper.tree) if x.text and y.count >= least}
    flowing = set()
    for node in root.walk():
        for label, run in groupby(node.children, lambda c: c.label):
            if label.split(".")[0] == "p":
                own = [c.own for c in run if c.own]
                if len(own) > 1 and not found.issuperset(own):
                    flowing.update(own)
    return found - flowing


def main_text(page: str, wrapper: Wrapper | None) -> str:
    """The text that varies, without what is named as other than content.

    A name doesn't count on an element that holds an article or, on a page
    without one, most of the varying text. If articles have at least half of
    what is left, the rest is left out too.
    """
    root, pieces = parse(page)
    template, nodes = template_nodes(root, wrapper), root.walk()
    sizes, holds = Counter(), set()
    for node, text in pieces:
        if node.own not in template:
            sizes[node] += len(text.strip())
    for node in reversed(nodes):
        if node.parent and sizes[node]:
            sizes[node.parent] += sizes[node]
            if not node.parent.article and (node.article or node in holds):
                holds.add(node.parent)
    hidden = set()
    for node in nodes:
        wide = node in holds or not holds and 2 * sizes[node] > sizes[root]
        if node.parent in hidden or node.named and (node.label.split(".")[0] == "head" or not wide):
            hidden.add(node)
    kept = [(node.article, text if node.own not in template else " ") for node, text in pieces if node not in hidden]
    size = lambda texts: sum(len(t.strip()) for t in texts)
    article = [t for inside, t in kept if inside]
    every = [t for _, t in kept]
    return tidy(article if size(article) and 2 * size(article) >= size(every) else every)


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """host and `wrapper`, the counted blocks of its pages, from all pages (host, html).

    Each task merges its pages host by host, then wrappers are merged in two
    steps, so no task sees all pages of a large host. Empty pages don't count.
    """
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Wrapper] = {}
        for batch in batches:
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                if page and page.strip():
                    one = Wrapper(parse(page)[0])
                    held[host] = merge(held[host], one) if host in held else one
        yield pa.RecordBatch.from_pydict({"host": list(held), "wrapper": [w.dump() for w in held.values()]})

    def combine(group: pd.DataFrame) -> pd.DataFrame:
        trees = [Wrapper.load(w) for w in sorted(group["wrapper"])]
        whole = trees[0]
        for t in trees[1:]:
            whole = merge(whole, t)
        return pd.DataFrame({"host": group["host"].iloc[:1], "wrapper": [whole.dump()]})

    wrappers = pages.mapInArrow(fold, "host string, wrapper string")
    wrappers = wrappers.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(64))).applyInPandas(combine, "host string, wrapper string")
    return wrappers.groupBy("host").applyInPandas(combine, "host string, wrapper string")


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page (page_id, url, html).

    White space, line breaks and block ends become single spaces. A page that
    is NULL or has no content has an empty text. Pages without a host form a
    group of their own; repeated rows are each extracted.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "^[^/?#]*://([^/?#]*)", 1))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    wrappers = induce_wrappers(pages.select("host", "html")).checkpoint()
    if (wrappers.agg(F.sum(F.octet_length("wrapper"))).first()[0] or 0) <= _BROADCAST_BYTES:
        rows = pages.join(F.broadcast(wrappers), "host", "left")
    else:  # each host is spread over many tasks
        salts = F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt")
        rows = pages.withColumn("salt", F.pmod(F.hash("page_id", "url"), F.lit(_SALTS))).join(wrappers.select("*", salts), ["host", "salt"], "left")
    rows = rows.select("page_id", "url", "html", "wrapper")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load = lru_cache(64)(Wrapper.load)
        for batch in batches:
            texts = [main_text(p or "", w and load(w)) for p, w in zip(batch.column("html").to_pylist(), batch.column("wrapper").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    schema = pages.select("page_id", "url", F.col("html").alias("text")).schema
    return rows.mapInArrow(extract, schema).withColumn("n_chars", F.length("text").cast("long"))

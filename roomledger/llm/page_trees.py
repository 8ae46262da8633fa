"""Reading web pages: blocks of text, the containers they stand in, and the alignment of two pages' containers.

Browsers accept nearly anything, and so does :func:`read_page`: unclosed and misplaced tags,
cut pages and stray brackets give the text that a reader would see.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>"""
                 r"""|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")

# Elements whose content is no text for readers of the article.
SILENT = frozenset("script style title textarea select button svg iframe noscript template object canvas".split())
# Elements that stand inside a line of text.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr
    picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr""".split())
# Blocks of text; all other elements are containers.
CELLS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption figcaption pre summary hr br meta link base".split())

# Containers of everything but the article: by element, role or word in the class or id.
CHROME_TAGS = frozenset("head nav aside footer dialog menu".split())
CHROME_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu".split())
CHROME_WORDS = frozenset("""ad ads advert adverts advertisement comment comments disqus newsletter promo related
    replies respond share sharing social sponsor sponsored subscribe""".split())
# The same, but a container around the whole page may be named for them, too.
PART_WORDS = frozenset("""banner breadcrumb breadcrumbs consent cookie cookies footer header login menu modal nav navbar
    navigation notice pager pagination popup sidebar toolbar widget""".split())


@dataclass
class Block:
    """A block of text and the container it stands in."""

    text: str
    node: int
    cell: str
    linked: bool  # all of it is a link


@dataclass
class Page:
    """Containers in page order (label, parent, whether chrome) and the blocks of text."""

    labels: list[str] = field(default_factory=list)
    parents: list[int] = field(default_factory=list)
    chrome: list[str] = field(default_factory=list)  # "always", "outer" if not around an article, or ""
    blocks: list[Block] = field(default_factory=list)
    title: str = ""

    def open(self, tag: str, parent: int, attributes: str) -> int:
        named = {name.lower(): value.strip("\"'").lower() for name, value in ATTRIBUTE.findall(attributes)}
        words = set(re.split("[^a-z]+", named.get("class", "") + " " + named.get("id", "")))
        hidden = "hidden" in named or named.get("aria-hidden") == "true" or "display:none" in named.get(
            "style", "").replace(" ", "")
        if tag in ("html", "body", "main"):
            kind = ""
        elif hidden or tag in CHROME_TAGS or named.get("role") in CHROME_ROLES or words & CHROME_WORDS:
            kind = "always"
        else:
            kind = "outer" if words & PART_WORDS or tag in ("form", "header") else ""
        self.labels.append(tag + "".join("." + word for word in sorted(words) if word))
        self.parents.append(parent)
        self.chrome.append(kind)
        return len(self.labels) - 1


def read_page(html: str) -> Page:
    """The containers and blocks of a page."""
    page = Page()
    node, stack = page.open("html", -1, ""), [("html", 0)]
    pieces, cell, in_link, plain = [], "", False, False
    at = 0

    def end_block():
        nonlocal pieces, plain
        text = " ".join("".join(pieces).split())
        if text:
            page.blocks.append(Block(text, node, cell, not plain))
        pieces, plain = [], False

    while True:
        found = TAG.search(html, at)
        text = html[at:found.start() if found else len(html)]
        if text:
            pieces.append(unescape(text) if "&" in text else text)
            plain |= not in_link and not text.isspace()
        if not found:
            break
        at = found.end()
        closes, tag, attributes = found.group(1, 2, 3) if found[2] else found.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if tag in SILENT:
            if not closes:
                end = re.compile(f"</{tag}", re.I).search(html, at)
                if end or tag in ("script", "style"):
                    if tag == "title" and not page.title:
                        page.title = " ".join(unescape(html[at:end.start()]).split())
                    at = end.start() if end else len(html)
        elif tag in INLINE:
            in_link = not closes if tag == "a" else in_link
        elif tag == "br":
            pieces.append(" ")
        elif tag in CELLS:
            end_block()
            cell = "" if closes else tag
        else:
            end_block()
            cell = ""
            if closes:
                depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), None)
                if depth:
                    del stack[depth:]
                    node = stack[-1][1]
            elif tag != "html" and not (tag == "body" and "body" in page.labels):
                node = page.open(tag, node, attributes)
                stack.append((tag, node))
    end_block()
    return page


def content_blocks(page: Page) -> list[Block]:
    """Blocks that may be part of the main text.

    They stand in an ``article``, else in ``main``, else anywhere; never in menus, footers,
    adverts, forms, comments and the like, and outside an article a mere link is no text.
    """
    n = len(page.labels)
    tags = [label.split(".")[0] for label in page.labels]
    around = [False] * n  # holds an article or the main part
    for node in range(n - 1, 0, -1):
        main = tags[node] == "main" or tags[node] == "article" and not page.chrome[node]
        around[page.parents[node]] |= around[node] or main
    shown, inside = [True] * n, [""] * n
    for node in range(n):
        parent = page.parents[node]
        kind = page.chrome[node]
        within = inside[parent] if node else ""
        if within == "article" and kind == "outer" and "header" in page.labels[node].split("."):
            kind = ""  # the headline
        shown[node] = (parent < 0 or shown[parent]) and not (kind == "always" or kind == "outer" and not around[node])
        inside[node] = "article" if "article" in (tags[node], within) else "main" if tags[node] == "main" else within
    blocks = [block for block in page.blocks if shown[block.node]]
    for part in ("article", "main"):
        found = [block for block in blocks if inside[block.node] == part]
        if found:
            return found
    return [block for block in blocks if not block.linked]


def outline(page: Page) -> tuple[str, list[int]]:
    """The page's layout, and for each container its place in it.

    The layout lists depth and label of the containers in page order.  Containers alike in
    the kinds of blocks and containers they hold, under one parent, are one place, so lists of
    any length have one layout.
    """
    n = len(page.labels)
    cells = [set() for _ in range(n)]
    for block in page.blocks:
        cells[block.node].add(block.cell)
    kinds, kind, inner = {}, [0] * n, [[] for _ in range(n)]
    for node in range(n - 1, -1, -1):
        known = tuple(dict.fromkeys(reversed(inner[node])))
        kind[node] = kinds.setdefault((page.labels[node], frozenset(cells[node]), known), len(kinds))
        if node:
            inner[page.parents[node]].append(kind[node])
    places, place, depth, lines = {}, [0] * n, [0] * n, []
    for node, parent in enumerate(page.parents):
        key = (place[parent] if node else -1, kind[node])
        place[node] = places.setdefault(key, len(places))
        depth[node] = depth[parent] + 1 if node else 0
        if len(places) > len(lines):
            lines.append(f"{depth[node]} {page.labels[node]}")
    return "\n".join(lines), place


def _children(layout: str) -> tuple[list[str], list[list[int]]]:
    labels, children, path = [], [], []
    for line in layout.split("\n"):
        depth, label = line.split(" ", 1)
        del path[int(depth):]
        if path:
            children[path[-1]].append(len(labels))
        path.append(len(labels))
        labels.append(label)
        children.append([])
    return labels, children


@lru_cache(10_000)
def align(layout: str, model: str) -> list[int | None]:
    """For each place of ``layout`` the one it matches in ``model``, by simple tree matching.

    Matched containers have equal labels, matched parents and the same order, and as many
    as possible are matched.
    """
    labels, children = _children(layout)
    model_labels, model_children = _children(model)
    if layout == model:
        return list(range(len(labels)))
    pairs = [(0, 0)]
    for one, other in pairs:
        pairs += [(x, y) for x in children[one] for y in model_children[other] if labels[x] == model_labels[y]]
    size, tables = {}, {}
    for one, other in reversed(pairs):
        table = [[0] * (len(model_children[other]) + 1)]
        for x in children[one]:
            above, row = table[-1], [0]
            for k, y in enumerate(model_children[other]):
                row.append(max(above[k + 1], row[k], above[k] + size.get((x, y), 0)))
            table.append(row)
        size[one, other], tables[one, other] = table[-1][-1] + 1, table
    matched, todo = [None] * len(labels), [(0, 0)]
    while todo:
        one, other = todo.pop()
        matched[one] = other
        table, i, j = tables[one, other], len(children[one]), len(model_children[other])
        while i and j:
            if table[i][j] == table[i - 1][j]:
                i -= 1
            elif table[i][j] == table[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                todo.append((children[one][i], model_children[other][j]))
    return matched

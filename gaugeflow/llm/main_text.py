"""The main text of web pages, separated from boilerplate by a minimum cut.

A page becomes a row of text blocks. A classifier's costs for calling a block boilerplate or main text
are the capacities of its edges to the two terminals. Blocks that follow each other or share a parent
are tied by smoothness edges, stronger the more of their ancestors they share. The minimum cut is the
cheapest labelling: a short line between paragraphs goes with them, whatever it looks like alone.
"""

from __future__ import annotations

import re
from collections import deque
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Elements whose content is never text of the page.
UNSHOWN = "script|style|title|noscript|template|svg|iframe|object|canvas|textarea|select|button"
#: The rest of a tag up to its ">". As in HTML, a quote opens a string only right after "=".
IN_TAG = r"""(?:[^>=]|=\s*(?:"[^"]*"|'[^']*'|[^\s"'>][^\s>]*|))*+"""
MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<svg(?=[\s/]){IN_TAG}(?<=/)>|<(?P<unshown>{UNSHOWN})(?=[\s/>]){IN_TAG}>.*?(?:</(?P=unshown)\s*>|\Z)"""
    rf"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>{IN_TAG})(?:>|\Z)|<[!?][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>][^\s>]*)))?""")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements that do not end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark nobr q ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base col embed hr link meta param source track".split())
#: Elements that hold boilerplate, and words in a class, id or role that hint at it.
ASIDE = frozenset("nav aside footer form menu dialog".split())
BOILERPLATE = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies dialog disqus footer form login masthead menu menubar modal nav navbar "
    "navigation newsletter notice notices notification pager pagination popup promo promoted promotion recommended related replies respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe subscription toolbar widget".split()
)
WHOLE_PAGE = frozenset("html body main".split())
#: Costs of labelling against a sign, larger for surer signs; smoothness between blocks with equal ancestors.
SURE, LIKELY, SMOOTH = 12.0, 5.0, 1.5
#: An element with this share of the page's paragraphs is its layout, whatever its class says.
MOST = 0.8


class Block:
    """A run of text without block-level markup inside: its text, how much of it is links, and its ancestors."""

    def __init__(self, text: str, linked: int, path: tuple) -> None:
        self.text, self.linked, self.path, self.hinted = text, linked, path, False


def _signs(name: str, attributes: str, in_article: bool) -> tuple[bool, bool]:
    """Whether an element surely holds boilerplate, and whether its class, id or role hints at it."""
    if name in ASIDE or (name == "header" and not in_article):
        return True, False
    if name in WHOLE_PAGE or not attributes:
        return False, False
    hinted = False
    for key, *values in ATTRIBUTE.findall(attributes):
        key, value = key.lower(), next(filter(None, values), "")
        if key == "hidden" or (key == "aria-hidden" and value == "true") or (key == "style" and re.search(r"display\s*:\s*none", value)):
            return True, False
        words = {w.lower() for w in NAME_PART.findall(value)} if key in ("class", "id", "role") else set()
        hinted |= bool(words & ({"comment", "comments", "ad", "sponsored"} if name == "article" else BOILERPLATE))
    return False, hinted


def _weigh_hints(page: list[Block], hints: set[int]) -> None:
    """Mark the blocks below a hint, unless its element holds the main or longest article or most paragraphs."""
    paragraphs: dict[int, int] = {}
    articles: dict[tuple, int] = {}
    total = 0
    for block in page:
        if not block.path or block.path[-1][2]:
            continue
        size = len(block.text) - min(block.linked, len(block.text))
        for k, (number, name, _) in enumerate(block.path):
            if name in ("article", "main") and number not in hints:
                articles[block.path[: k + 1]] = articles.get(block.path[: k + 1], 0) + size
        if block.path[-1][1] == "p":
            total += size
            for number, *_ in block.path:
                paragraphs[number] = paragraphs.get(number, 0) + size
    longest = max(articles, key=articles.get, default=())
    layout = {p[0] for p in longest} | {n for n, size in paragraphs.items() if size >= MOST * total > 0}
    for block in page:
        block.hinted = any(p[0] in hints and p[0] not in layout for p in block.path)


def blocks(html: str) -> list[Block]:
    """The text blocks of a page in order. An element of a path is (number, name, surely boilerplate)."""
    found: list[Block] = []
    path: list[tuple[int, str, bool]] = []
    pieces: list[str] = []
    hints: set[int] = set()
    linked = in_link = at = number = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            found.append(Block(text, linked, tuple(path)))
        pieces.clear()
        linked = 0

    for mark in MARKUP.finditer(html):
        if at < mark.start():
            pieces.append(html[at : mark.start()])
            linked += bool(in_link) * (mark.start() - at)
        at = mark.end()
        name = (mark["name"] or "").lower()
        if not name or name in INLINE:
            in_link = (not mark["end"]) if name == "a" else in_link
            if name == "br":
                pieces.append(" ")
            continue
        close()
        if name in VOID:
            continue
        if mark["end"]:
            if any(p[1] == name for p in path):
                while path.pop()[1] != name:
                    pass
        else:
            if name in ("p", "li", "td", "th", "tr", "dd", "dt", "option") and path and path[-1][1] == name or path and path[-1][1] == "p":
                path.pop()  # the end tag may be left out
            number += 1
            in_article = any(p[1] in ("article", "main") for p in path)
            sure, hinted = _signs(name, mark["attributes"], in_article)
            path.append((number, name, bool(path and path[-1][2]) or sure))
            if hinted:
                hints.add(number)
    if at < len(html):
        pieces.append(html[at:])
    close()
    if hints:
        _weigh_hints(found, hints)
    return found


def cost(block: Block) -> float:
    """How much more it costs to call the block boilerplate than main text; negative for likely boilerplate."""
    names = {p[1] for p in block.path}
    if block.path and block.path[-1][2]:
        return -SURE
    words = len(block.text.split())
    score = LIKELY if names & {"article", "main"} else -1.0
    score += min(words, 40) / 10 + (1.0 if block.path and block.path[-1][1] in ("p", "h1", "blockquote", "pre") else 0.0)
    return score - 8.0 * min(1.0, block.linked / len(block.text)) - SURE * block.hinted


def ties(page: list[Block]) -> list[tuple[int, int, float]]:
    """Smoothness edges: each block with the next one, and with the next one of the same parent."""
    edges, last = [], {}
    for k, block in enumerate(page):
        parent = block.path[-2][0] if len(block.path) > 1 else 0
        near = {j for j in (k - 1, last.get(parent, -1)) if j >= 0}
        for j in near:
            shared = sum(a[0] == b[0] for a, b in zip(page[j].path, block.path))
            edges.append((j, k, SMOOTH * (1 + shared) / (1 + max(len(page[j].path), len(block.path)))))
        last[parent] = k
    return edges


def minimum_cut(costs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """For each node, whether it is on the main text's side of a minimum cut."""
    costs = costs[:]
    around: list[dict[int, float]] = [{} for _ in costs]
    for a, b, weight in edges:
        around[a][b] = around[b][a] = around[a].get(b, 0.0) + weight
    side: list[bool | None] = [None] * len(costs)
    # A node whose own cost outweighs all its edges is settled; its edges then add to its neighbours' costs.
    waiting = deque(range(len(costs)))
    while waiting:
        k = waiting.popleft()
        if side[k] is None and abs(costs[k]) >= sum(around[k].values()):
            side[k] = costs[k] > 0
            for j, weight in around[k].items():
                costs[j] += weight if side[k] else -weight
                del around[j][k]
                waiting.append(j)
            around[k] = {}
    left = [k for k, s in enumerate(side) if s is None]
    if not left:
        return side
    # Maximum flow among the rest, along shortest paths, from main text (-1) to boilerplate (-2).
    room: dict[int, dict[int, float]] = {k: dict(around[k]) for k in left} | {-1: {}, -2: {}}
    for k in left:
        if costs[k] > 0:
            room[-1][k], room[k][-1] = costs[k], 0.0
        else:
            room[k][-2], room[-2][k] = -costs[k], 0.0
    while True:
        came, waiting = {-1: -1}, deque([-1])
        while waiting and -2 not in came:
            k = waiting.popleft()
            for j, free in room[k].items():
                if free > 1e-9 and j not in came:
                    came[j] = k
                    waiting.append(j)
        if -2 not in came:
            break
        steps, k = [], -2
        while k != -1:
            steps.append((came[k], k))
            k = came[k]
        flow = min(room[a][b] for a, b in steps)
        for a, b in steps:
            room[a][b] -= flow
            room[b][a] += flow
    for k in left:
        side[k] = k in came
    return side


def main_text(html: str | None) -> str:
    page = blocks(html or "")
    kept = minimum_cut([cost(b) for b in page], ties(page))
    return "\n".join(b.text for b, main in zip(page, kept) if main)


def _main_texts(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(p.as_py()) for p in pages], pa.string())


def extract(html: Column) -> Column:
    """The main text of each page, empty if there is none or the page is null. Whole pages are read."""
    return F.arrow_udf(_main_texts, "string")(html)


def extract_pages(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per page, repeated rows included: page_id, text."""
    return pages.select(F.col(id_col).alias("page_id"), extract(F.col(html_col)).alias("text"))

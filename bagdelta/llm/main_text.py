"""Main text of web pages, by gradient-boosted trees over the nodes of their DOM.

Every block element is a node with features of its subtree (text density, links), of its
place (depth, siblings) and of its tag and attributes, for itself and for what encloses
it. Trees give each node's odds of being main text. Decoding then chooses for whole
subtrees: a node is taken whole, dropped whole, or opened, and only the parts of an
opened node are judged apart, so no choice contradicts that of an ancestor.

Labels to learn from come from pages that mark their article and their other parts by
tags or attributes. Restyled copies of those pages, with the marks replaced by other
usual ones, teach the trees not to rest on one spelling.
"""

from __future__ import annotations

import html as entities
import random
import re
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagdelta.llm.batches import map_texts, read
from bagdelta.llm.boosting import Trees, boost

# Pages to learn from, and characters of each.
SAMPLE_PAGES = 300
SAMPLE_CHARS = 50_000
# Log odds that opening a node must win, in characters of undecided text.
OPENING_COST = 5.0


def _closed(tag: str, start: str = "", inside: str = "(?!)") -> str:
    """Pattern of an element up to its own end tag, with no other of its kind in it but ``inside``."""
    return rf"<{tag}(?=[\s/>])[^>]*+{start}>(?:[^<]++|<(?!/?{tag}[\s/>])|{inside})*+</{tag}[^>]*+>"


_SVG = _closed("svg", "(?<!/)")
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|iframe|title)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    rf"|{_closed('button')}|{_closed('select')}|{_closed('svg', '(?<!/)', rf'<svg[^>]*+(?<=/)>|{_SVG}')}"
    # Without an end tag, or closed in itself, only the tag goes.
    r"|</?(?:button|select|svg)(?=[\s/>])[^>]*+>"
    r"|<(/?)([a-z][\w:-]*)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[a-z/!?][^>]*>",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_WORD = re.compile(r"[a-z]+")
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr img input link meta".split()
)
# A block of one of these kinds ends where the next of its kind begins.
ITEMS = frozenset("li dd dt td th tr option".split())
# Marks of an article, and of what is none although it may stand inside one.
ARTICLE = ("article", "main", "articlebody")
OTHER = (
    "nav", "header", "footer", "aside", "form", "ad", "ads", "advert", "banner", "breadcrumb", "comment", "comments", "cookie",
    "menu", "newsletter", "notice", "popup", "promo", "related", "share", "sidebar", "social", "sponsor", "widget",
)
BODIES = ("content", "post", "entry", "story", "text", "article", "main")


@dataclass
class Node:
    """A block element with what stands in it."""

    parent: int
    depth: int
    marks: tuple[str, ...]
    tag: str
    children: list[int] = field(default_factory=list)
    own: int = 0
    linked: int = 0


def parse(page: str) -> tuple[list[Node], list[tuple[int, int, str]]]:
    """Block elements in page order, and the texts in them as (node, block, text)."""
    nodes = [Node(-1, 0, (), "")]
    runs: list[tuple[int, int, str]] = []
    open_nodes, at, block, link = [0], 0, 0, False

    def add(text: str) -> None:
        if "&" in text:
            text = entities.unescape(text)
        runs.append((open_nodes[-1], block, text))
        size = len(text) - text.count(" ")
        nodes[open_nodes[-1]].own += size
        nodes[open_nodes[-1]].linked += size * link

    for found in _MARKUP.finditer(page):
        if found.start() > at:
            add(page[at : found.start()])
        at = found.end()
        if not found[3]:
            continue
        tag = found[3].lower()
        if tag in INLINE:
            if tag == "a":
                link = not found[2]
            continue
        block += 1
        if tag in ("br", "hr"):
            continue
        link = False
        if found[2]:
            for depth in range(len(open_nodes) - 1, 0, -1):
                if nodes[open_nodes[depth]].tag == tag:
                    del open_nodes[depth:]
                    break
            continue
        if nodes[open_nodes[-1]].tag == "p":
            open_nodes.pop()
        if tag in ITEMS and nodes[open_nodes[-1]].tag == tag:
            open_nodes.pop()
        marks = [tag]
        if found[4]:
            for values in _ATTRIBUTE.findall(found[4]):
                marks += _WORD.findall("".join(values).lower())
        nodes[open_nodes[-1]].children.append(len(nodes))
        nodes.append(Node(open_nodes[-1], len(open_nodes), tuple(marks), tag))
        open_nodes.append(len(nodes) - 1)
    if at < len(page):
        add(page[at:])
    return nodes, runs


def features(nodes: list[Node], odds: dict[str, float]) -> np.ndarray:
    """One row per node; ``odds`` has the log odds of tags and attribute words."""
    size = len(nodes)
    text, linked, below = [n.own for n in nodes], [n.linked for n in nodes], [1] * size
    for i in range(size - 1, 0, -1):
        up = nodes[i].parent
        text[up] += text[i]
        linked[up] += linked[i]
        below[up] += below[i]
    least, most = [0.0] * size, [0.0] * size
    rows = []
    for i, n in enumerate(nodes):
        own = [odds.get(m, 0.0) for m in n.marks] or [0.0]
        up = max(n.parent, 0)
        least[i], most[i] = min(least[up], *own), max(most[up], *own)
        siblings = nodes[up].children
        rows.append((
            min(own), max(own), least[i], most[i], n.depth, text[i], text[i] / below[i], linked[i] / (text[i] + 1),
            n.own, below[i], len(siblings), text[i] / (text[up] + 1), text[up] / (text[0] + 1), linked[up] / (text[up] + 1),
        ))
    return np.array(rows, dtype=np.float64)


def labels(nodes: list[Node]) -> list[bool]:
    """Whether each node is inside a marked article and not inside anything marked as other."""
    inside, outside = [], []
    for n in nodes:
        up = n.parent
        inside.append(up >= 0 and inside[up] or any(m in ARTICLE for m in n.marks))
        outside.append(up >= 0 and outside[up] or any(m in OTHER for m in n.marks))
    anywhere = not any(inside)
    return [(i or anywhere) and not o for i, o in zip(inside, outside, strict=True)]


def _restyled(page: str, rng: random.Random) -> str:
    """The page with its article and other parts marked in another usual way, and with a comment section."""
    other = lambda: f'<div class="{rng.choice(OTHER)}">'
    body = rng.choice(BODIES)
    extra = "".join(f"<p>{text}</p>" for text in re.findall(r"<p>([^<]{20,400})", page)[:3])
    page = re.sub(r"(?i)<(nav|footer|aside|header)\b[^>]*>", lambda _: other(), page)
    page = re.sub(r"(?i)</(nav|footer|aside|header)>", "</div>", page)
    page = re.sub(r"(?i)</article>", lambda _: f"{other()}{extra}</div></div>", page)
    return re.sub(r"(?i)<article\b[^>]*>", f'<div itemprop="articleBody" class="{body}">', page)


@dataclass
class Model:
    """What extraction needs: log odds of marks, and the trees."""

    odds: dict[str, float]
    trees: Trees


def fit(pages: list[str], seed: int = 5) -> Model:
    """Learn from pages that mark their parts; with no page, everything counts as main text."""
    rng = random.Random(seed)
    seen: dict[str, list[int]] = {}
    parsed = []
    for page in [*pages, *(_restyled(p, rng) for p in pages)]:
        nodes, _ = parse(page)
        yes = labels(nodes)
        parsed.append((nodes, yes))
        for n, y in zip(nodes, yes, strict=True):
            for m in n.marks:
                # The mark that names a restyled article is known to the labels only.
                if m != "articlebody":
                    seen.setdefault(m, [0, 0])[y] += 1
    odds = {m: float(np.log((y + 0.5) / (n + 0.5))) for m, (n, y) in seen.items() if n + y >= 5}
    if not parsed:
        return Model({}, boost(np.zeros((0, 14)), np.zeros(0)))
    x = np.concatenate([features(nodes, odds) for nodes, _ in parsed])
    return Model(odds, boost(x, np.concatenate([y for _, y in parsed]).astype(float)))


def decode(nodes: list[Node], log_odds: np.ndarray) -> list[bool]:
    """Which nodes' own texts are taken: the consistent choice with the best total odds."""
    own = [o * n.own for o, n in zip(log_odds.tolist(), nodes, strict=True)]
    whole, best = list(own), [max(o, 0.0) for o in own]
    for i in range(len(nodes) - 1, -1, -1):
        opened = best[i] - OPENING_COST if nodes[i].children else -np.inf
        best[i] = max(whole[i], 0.0, opened)
        up = nodes[i].parent
        if up >= 0:
            whole[up] += whole[i]
            best[up] += best[i]
    taken: list[bool | None] = []
    for i, n in enumerate(nodes):
        above = taken[n.parent] if n.parent >= 0 else None
        taken.append(above if above is not None else True if best[i] == whole[i] and whole[i] > 0 else False if best[i] <= 0 else None)
    return [o > 0 if t is None else t for t, o in zip(taken, own, strict=True)]


def _text(runs: list[tuple[int, int, str]], taken: list[bool]) -> str:
    parts, last = [], None
    for node, block, text in runs:
        if taken[node]:
            parts.append(text if block == last else " " + text)
            last = block
    return " ".join("".join(parts).split())


def main_texts(pages: list[str], model: Model) -> list[str]:
    """Main text of each page; empty if it has none."""
    parsed = [parse(p) for p in pages]
    if not parsed:
        return []
    log_odds = model.trees.log_odds(np.concatenate([features(nodes, model.odds) for nodes, _ in parsed]))
    ends = np.cumsum([len(nodes) for nodes, _ in parsed])
    return [_text(runs, decode(nodes, o)) for (nodes, runs), o in zip(parsed, np.split(log_odds, ends[:-1]), strict=True)]


def learn(pages: DataFrame, html: str = "html", key: str = "page_id") -> Model:
    """Fit on a bounded sample of ``pages``, chosen by a hash of ``key``."""
    there = pages.where(F.length(html) > 0)
    share = SAMPLE_PAGES / max(there.count(), 1) * 1_000_000
    chosen = there.where(F.pmod(F.xxhash64(F.col(key), F.lit(3)), F.lit(1_000_000)) < share)
    return fit(sorted(r[0] for r in chosen.select(F.substring(html, 1, SAMPLE_CHARS)).collect()))


def extract(pages: DataFrame, model: Model, html: str = "html") -> DataFrame:
    """Replace ``html`` by ``text``, the main text; NULL and empty pages have an empty one."""

    def make():
        return lambda texts: {"text": main_texts(texts, model)}

    return map_texts(pages, html, make, "text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    pages = read(spark, folder, "pages", "page_id", "url", "html")
    return extract(pages, learn(pages)).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

"""Main text of web pages by a graphical model over the document tree.

Every element and every block of text is a node that is either content or not.
A node's own evidence (class words, length, share of links) and how often such
an element stands as content or not below its parent's state make it more or
less likely to be content.  Messages passed up
from the leaves and down from the root give each node's exact probability
given the whole page, so a short line inside an article and a long one inside
an advert both follow their surroundings.  All tables of the model are counted
from labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.labelled_pages import labelled_pages

#: Formulas and drawings, whose text is shown with the line they stand in.
DRAWN = frozenset("""math annotation annotation-xml maction menclose merror mfenced mfrac mglyph mi mlabeledtr mmultiscripts mn mo mover
mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics
svg animate animatemotion animatetransform circle clippath defs desc ellipse filter foreignobject g image line lineargradient marker mask
metadata mpath path pattern polygon polyline radialgradient rect set stop switch symbol text textpath tspan use view""".split())
#: Elements that are part of the line of text around them.
INLINE = DRAWN | frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small
span strike strong sub sup time tt u var wbr br""".split())
#: Inline elements that are set apart from the text before them.
APART = frozenset("annotation annotation-xml br desc mtd text".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never shown as text.
HIDDEN = frozenset("title script style noscript template iframe object canvas audio video select textarea".split())
#: Elements that end an open one of the same group when they start.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
HINTS = ("class", "id", "role")
WORDS = re.compile("[a-z]+")


@dataclass
class Node:
    """An element or, with the tag ``#text``, a block of text below one."""

    parent: int
    tag: str
    hints: str = ""
    label: str | None = None
    parts: list[str] = field(default_factory=list)
    linked: int = 0


class TagReader(HTMLParser):
    """The tags and texts of a page in order, and where each hidden element among them ends.

    A hidden element ends with its end tag.  If that is missing when the element
    around it ends, it was left open, and already ended before the first block in it.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, str, list[tuple[str, str | None]]]] = []
        self.ends: dict[int, int] = {}
        self.open: list[tuple[str, int]] = []
        self.count: Counter[str] = Counter()
        self.without_block: list[int] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        at = len(self.found)
        self.found.append(("start", tag, attrs))
        if tag in INLINE or tag in VOID:
            return
        if tag in HIDDEN:
            self.without_block.append(at)
        elif tag not in ("option", "optgroup"):
            for k in self.without_block:
                self.ends.setdefault(k, at)
            self.without_block.clear()
        self.open.append((tag, at))
        self.count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in HIDDEN:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        at = len(self.found)
        self.found.append(("end", tag, []))
        while self.count[tag]:
            last, start = self.open.pop()
            self.count[last] -= 1
            if last == tag:
                if tag in HIDDEN:
                    self.ends[start] = at + 1
                return
            if last in HIDDEN:
                self.ends.setdefault(start, at)

    def handle_data(self, data: str) -> None:
        self.found.append(("text", data, []))


class TreeBuilder:
    """The nodes of a page, parents first; forgiving about tags left open or never opened."""

    def __init__(self) -> None:
        self.nodes = [Node(-1, "#page")]
        self.open = [("#page", 0)]
        self.count: Counter[str] = Counter()
        self.block = -1
        self.links = 0

    def _close(self, tags: Iterable[str], until: frozenset[str] = frozenset()) -> None:
        """Close the innermost open element out of ``tags``, and what is open inside it."""
        if not any(self.count[t] for t in tags):
            return
        k = len(self.open) - 1
        while k and self.open[k][0] not in tags:
            if self.open[k][0] in until:
                return
            k -= 1
        for tag, _ in self.open[k:]:
            self.count[tag] -= 1
        del self.open[k:]
        self.block = -1

    def start(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.links += tag == "a"
            if tag in APART:
                self.text(" ")
            return
        self.block, self.links = -1, 0
        given = dict(attrs)
        hints = " ".join(given.get(h) or "" for h in HINTS)
        if tag in ("html", "body"):  # the page itself, whether or not it has these tags
            self.nodes[0].hints += " " + hints
            self.nodes[0].label = self.nodes[0].label or given.get("data-main")
        elif tag not in VOID and tag != "head":
            self._close({"p"})
            if tag in CLOSES:
                self._close(CLOSES[tag], frozenset(("ul", "ol", "dl", "table")))
            self.nodes.append(Node(self.open[-1][1], tag, hints, given.get("data-main")))
            self.open.append((tag, len(self.nodes) - 1))
            self.count[tag] += 1

    def end(self, tag: str) -> None:
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
        else:
            self.block, self.links = -1, 0
            self._close({tag})

    def text(self, data: str) -> None:
        if self.block < 0:
            if not data.strip():
                return
            self.nodes.append(Node(self.open[-1][1], "#text", "heading" if self.open[-1][0] in HEADINGS else "text"))
            self.block = len(self.nodes) - 1
        node = self.nodes[self.block]
        node.parts.append(data)
        node.linked += len(data) if self.links else 0


def page_nodes(html: str | None) -> list[Node]:
    reader = TagReader()
    reader.feed(html or "")
    reader.close()
    builder, at = TreeBuilder(), 0
    while at < len(reader.found):
        kind, what, attrs = reader.found[at]
        if kind == "start" and what in HIDDEN:
            at = reader.ends.get(at, len(reader.found))
            continue
        if kind == "start":
            builder.start(what, attrs)
        elif kind == "end":
            builder.end(what)
        else:
            builder.text(what)
        at += 1
    return builder.nodes


def evidence(node: Node) -> list[str]:
    """What speaks for or against a node, besides its place and tag: names for an element, length and links for a block of text.

    Its first word says among which nodes it is compared: elements with names, headings, or other texts.
    """
    if node.tag != "#text":
        return [*{"named " + w for w in WORDS.findall(node.hints.lower())}]
    n = sum(map(len, node.parts))
    return [f"{node.hints} length {min(5, n.bit_length() // 2)}, links {3 * node.linked // max(1, n)}"]


@dataclass
class TreeModel:
    """``start``: log-odds of the root to be content.  ``edge[tag][y][z]``: probability that below a node in state
    ``y`` stands such an element in state ``z``.  ``seen``: log-odds that a piece of evidence gives."""

    start: float
    edge: dict[str, list[list[float]]]
    seen: dict[str, float]

    def content(self, nodes: list[Node]) -> list[float]:
        """The log-odds of each node to be content, by one pass up and one down the tree."""
        edges = [self.edge.get(n.tag) or self.edge["div"] for n in nodes]
        own = [sum([self.seen.get(e, 0.0) for e in evidence(n)]) for n in nodes]
        up = [0.0] * len(nodes)
        for k in range(len(nodes) - 1, 0, -1):  # children come after their parents
            (e00, e01), (e10, e11) = edges[k]
            odds = exp(max(-600.0, min(600.0, own[k])))
            up[k] = log((e10 + e11 * odds) / (e00 + e01 * odds))
            own[nodes[k].parent] += up[k]
        result = [self.start + own[0]]
        for k in range(1, len(nodes)):
            (e00, e01), (e10, e11) = edges[k]
            odds = exp(max(-600.0, min(600.0, result[nodes[k].parent] - up[k])))  # the parent without this child
            result.append(own[k] + log((e01 + e11 * odds) / (e00 + e10 * odds)))
        return result


def fit(pages: Iterable[str], smoothing: float = 0.5) -> TreeModel:
    """Count a model from pages whose elements say ``data-main="yes"`` or ``"no"``; others follow their parent.

    Elements that no page has count as ``div``, names that none has as nothing.
    """
    start, edge = np.full(2, smoothing), {"div": np.full((2, 2), smoothing)}
    seen: dict[str, np.ndarray] = {}
    among: dict[str, np.ndarray] = {}
    for html in pages:
        states: list[int] = []
        for node in page_nodes(html):
            above = states[node.parent] if states else 0
            state = {"yes": 1, "no": 0}.get(node.label or "", above)
            if states:
                edge.setdefault(node.tag, np.full((2, 2), smoothing))[above, state] += 1
            else:
                start[state] += 1
            found = evidence(node)
            for e in found:
                seen.setdefault(e, np.full(2, smoothing))[state] += 1
            if found:
                among.setdefault(found[0].split()[0], np.full(2, smoothing))[state] += 1
            states.append(state)
    below = sum(edge.values()).sum(axis=1, keepdims=True)
    odds = {e: log(n[1] / n[0]) - log(np.divide(*among[e.split()[0]][::-1])) for e, n in seen.items()}
    return TreeModel(log(start[1] / start[0]), {tag: (n / below).tolist() for tag, n in edge.items()}, odds)


def main_text(html: str | None, model: TreeModel) -> str:
    """Blocks that are more likely content than not, white space as single blanks, one to a line."""
    nodes = page_nodes(html)
    blocks = [" ".join("".join(n.parts).split()) for n, p in zip(nodes, model.content(nodes), strict=True) if n.tag == "#text" and p > 0]
    return "\n".join(b for b in blocks if b)


def extract_pages(pages: DataFrame, model: TreeModel | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages``.

    A null or empty page has an empty text, an empty table gives no rows, and
    very long pages are read whole.  Repeated rows come back as often as they
    are given; other columns are ignored.  Without a ``model`` the one of the
    library's own labelled pages is used.
    """
    tree = model or fit(labelled_pages())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py(), tree) for x in batch["html"]]
            yield pa.record_batch({"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string()),
                                   "n_chars": pa.array(map(len, texts), pa.int64())})

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")

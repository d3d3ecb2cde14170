"""Main text of web pages by a tree-structured graphical model over the page's elements.

Every element and text of a page is a node that is either content or not.  A node's own features and
the states of parent and child carry potentials, learned from labelled pages.  The features are tags,
class names and how much running text a division holds, which tells content without telling names.  Messages pass up the
tree and down again (sum-product), which gives each node's exact marginal probability of being
content.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.labelled_pages import LABEL, LABELLED_PAGES

# Elements by their role in HTML's grammar.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("script style noscript template title head svg math iframe object".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre "
    "search section summary table tbody td tfoot th thead tr ul".split()
)
CONTROLS = frozenset("button input select textarea".split())
DIVISIONS = frozenset(
    "article aside body button dialog div footer form header label main menu nav search section "
    "select".split()
)
UNTELLING = frozenset("body div section".split())  # divisions of content and of anything else
# Start tags that end an open element of the second kind, up to an element of the third kind.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SPACE = re.compile(r"\s+")
_STOP = re.compile(r"[.!?…。！？।؟۔]")
_SOME, _MUCH = 40, 140  # code points of running text


class Node:
    """An element (or a text, if ``tag`` is empty) of a page; ``parent`` is its number or -1."""

    __slots__ = ("tag", "parent", "names", "text", "label")

    def __init__(self, tag: str, parent: int, names: tuple[str, ...], text: str, label: str | None):
        self.tag, self.parent, self.names, self.text, self.label = tag, parent, names, text, label


class PageTree(HTMLParser):
    """Nodes of a page in document order, parents first; end tags that HTML lets go are implied."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("html", -1, (), "", None)]
        self._open = [0]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag in BLOCKS:
            self._end("p", {"table", "td", "th", "button", "object"})
        if tag in CLOSES:
            ended, scope = CLOSES[tag]
            for name in ended:
                self._end(name, scope)
        given = dict(attrs)
        words = " ".join(given.get(a) or "" for a in ("class", "id", "role"))
        names = tuple(dict.fromkeys(w.lower() for w in _NAME_PARTS.findall(words)))
        self.nodes.append(Node(tag, self._open[-1], names, "", given.get(LABEL)))
        if tag not in VOID:
            self._open.append(len(self.nodes) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # HTML ignores the slash

    def handle_endtag(self, tag: str) -> None:
        if tag != "html":
            self._end(tag, BLOCKS - {tag, "p", "li"} if tag not in BLOCKS else set())

    def handle_data(self, data: str) -> None:
        self.nodes.append(Node("", self._open[-1], (), data, None))

    def _end(self, tag: str, scope: set[str] | frozenset[str]) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            name = self.nodes[self._open[depth]].tag
            if name == tag:
                del self._open[depth:]
                return
            if name in scope:
                return


def _features(node: Node, prose: str) -> list[str]:
    """What a node says by itself; texts, paragraphs, lists and the like go with their parent.

    ``prose`` is left empty below content, where short texts belong to it as well as long ones.
    """
    tag = [f"tag:{node.tag}"] if node.tag in DIVISIONS else []
    text = [f"prose:{prose}"] if prose else []
    return ["any", *tag, *text, *(f"name:{name}" for name in node.names)]


def _prose(nodes: list[Node]) -> list[str]:
    """How much running text each body, div and section has: ``much`` or ``some``.

    Text counts for the closest division around it; the little text of a div without names counts
    for the next one too, as paragraphs may be divs.  All other nodes have the empty string, and so
    have those with mostly links: tags and names that tell content do so without running text.
    """
    plain, linked, stops = [0] * len(nodes), [0] * len(nodes), [False] * len(nodes)
    kinds = [""] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):
        node = nodes[i]
        if node.tag in HIDDEN:
            continue
        if not node.tag:
            plain[i] = len(node.text.strip())
            stops[i] = plain[i] > 0 and _STOP.search(node.text) is not None
        elif node.tag == "a":
            plain[i], linked[i], stops[i] = 0, plain[i] + linked[i], False
        elif node.tag in DIVISIONS:
            if node.tag in UNTELLING and stops[i] and plain[i] >= max(_SOME, linked[i]):
                kinds[i] = "some" if plain[i] < _MUCH else "much"
            if node.tag != "div" or node.names or kinds[i] == "much":
                continue
        plain[node.parent] += plain[i]
        linked[node.parent] += linked[i]
        stops[node.parent] |= stops[i]
    return kinds


class PageModel:
    """Potentials of a page's tree, for the states other (0) and content (1).

    ``links`` has, for each state of the parent, the weights of a child's features for being
    content; every parent-child potential is the logistic function of their sum.  ``control`` is how
    much a form control speaks for content around it.
    """

    def __init__(self, links: tuple[dict[str, float], dict[str, float]], control: float) -> None:
        self._links = links
        self._control = control

    @classmethod
    def train(cls, pages: list[str], rounds: int = 300) -> PageModel:
        """Learn from pages whose elements carry a label; it holds for all below until the next."""
        examples: tuple[list, list] = ([], [])
        controls = [1, 1]
        for page in pages:
            nodes, states = PageTree(page).nodes, []
            for node, prose in zip(nodes, _prose(nodes), strict=True):
                above = states[node.parent] if node.parent >= 0 else 0
                states.append(above if node.label is None else int(node.label == "1"))
                examples[above].append((_features(node, "" if above else prose), states[-1]))
                controls[states[-1]] += node.tag in CONTROLS
        return cls(tuple(_logistic(e, rounds) for e in examples), controls[1] / controls[0])

    def marginals(self, nodes: list[Node]) -> np.ndarray:
        """Each node's probability of being content, given the whole page (sum-product)."""
        # Probability of content below another node and below content.
        below_other, below_content = self._links
        chances: dict[tuple, tuple[float, float]] = {}
        link = np.empty((len(nodes), 2))
        for i, (n, prose) in enumerate(zip(nodes, _prose(nodes), strict=True)):
            key = (n.tag if n.tag in DIVISIONS else "", n.names, prose)
            if key not in chances:
                chances[key] = (
                    _chance(below_other, _features(n, prose)),
                    _chance(below_content, _features(n, "")),
                )
            link[i] = chances[key]
        up = [[1.0, self._control if n.tag in CONTROLS else 1.0] for n in nodes]
        sent = [(1.0, 1.0)] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            a, b = up[i]
            m0, m1 = (a + (b - a) * p for p in link[i].tolist())
            sent[i] = m0, m1 = m0 / (m0 + m1), m1 / (m0 + m1)
            parent = up[nodes[i].parent]
            total = parent[0] * m0 + parent[1] * m1
            parent[0], parent[1] = parent[0] * m0 / total, parent[1] * m1 / total
        belief = np.zeros(len(nodes))  # the page as a whole is not content, parts of it may be
        for i in range(1, len(nodes)):
            above = float(belief[nodes[i].parent])
            # What the parent believes without this child's own message.
            other, content = (1 - above) / sent[i][0], above / sent[i][1]
            p0, p1 = link[i].tolist()
            a = up[i][0] * (other * (1 - p0) + content * (1 - p1))
            b = up[i][1] * (other * p0 + content * p1)
            belief[i] = b / (a + b)
        return belief


def _chance(weights: dict[str, float], features: list[str]) -> float:
    return 1 / (1 + exp(-sum(weights.get(f, 0.0) for f in features)))


def _logistic(examples: list[tuple[list[str], int]], rounds: int) -> dict[str, float]:
    """Logistic regression on named features; frequent ones take shorter steps."""
    weights: dict[str, float] = defaultdict(float)
    moved: dict[str, float] = defaultdict(float)
    for _ in range(rounds):
        step: dict[str, float] = defaultdict(float)
        for features, state in examples:
            lack = state - _chance(weights, features)
            for feature in features:
                step[feature] += lack
        for feature, lack in step.items():
            lack -= 0.01 * weights[feature]
            moved[feature] += lack * lack
            weights[feature] += 0.5 * lack / (moved[feature] ** 0.5 + 1e-9)
    return dict(weights)


@lru_cache(maxsize=1)
def page_model() -> PageModel:
    """The model learned from the labelled pages of this package, once per worker process."""
    return PageModel.train(LABELLED_PAGES)


def main_text(html: str | None, model: PageModel) -> str:
    """The page's content: blocks in page order with an empty line between, white space folded."""
    nodes = PageTree(html or "").nodes
    content = model.marginals(nodes) > 0.5
    hidden = np.zeros(len(nodes), dtype=bool)
    blocks, parts, block = [], [], None
    for i, node in enumerate(nodes):
        hidden[i] = node.tag in HIDDEN or (node.parent >= 0 and hidden[node.parent])
        if node.tag == "br":
            parts.append(" ")
        if node.tag or not content[i] or hidden[i]:
            continue
        inside = node.parent
        while inside > 0 and nodes[inside].tag not in BLOCKS:
            inside = nodes[inside].parent
        if inside != block:
            blocks.append("".join(parts))
            parts, block = [], inside
        parts.append(node.text)
    blocks.append("".join(parts))
    texts = (_SPACE.sub(" ", b).strip() for b in blocks)
    return "\n\n".join(t for t in texts if t)


def extract_pages(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Main text of every page: its id and url, ``text`` and ``n_chars`` (code points).

    A null or empty page, and one without content, has the empty text.  Repeated rows repeat their
    results; other columns are not read.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = page_model()
        for batch in batches:
            texts = [main_text(html.as_py(), model) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array(texts, pa.string()),
                    pa.array([len(t) for t in texts], pa.int64()),
                ],
                names=["id", "url", "text", "n_chars"],
            )

    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html")
    )
    kind = rows.schema["id"].dataType.simpleString()
    done = rows.mapInArrow(extract, f"id {kind}, url string, text string, n_chars long")
    return done.withColumnsRenamed({"id": id_col, "url": url_col})

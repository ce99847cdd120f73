"""Main text of web pages by a tree-structured graphical model.

Every block element and every block of text of a page is a node with one of three states: a frame
around the article, the article, or something else.  Parent-child potentials connect the nodes, and
the tags, names and links of a node speak for its states.  All potentials are fitted to labelled
pages.  Messages passed up and then down the tree give each text block's exact chance of belonging
to the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellthrough.llm.arrays import slices
from sellthrough.llm.labelled_pages import PAGES

FRAME, MAIN, OTHER = range(3)
# Elements within a block of text.
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark "
                    "q ruby rt s samp small span strike strong sub sup time tt u var wbr".split())
# Elements without text for readers.
_SILENT = frozenset("script style head title noscript template svg math textarea select button iframe object canvas".split())
# What can stand in a page's head; anything else ends it where the closing tag was left out.
_HEAD = frozenset("head base basefont bgsound link meta noframes noscript script style template title".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# What an opening tag ends where the closing tag was left out.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}
# Elements that occur alike inside and outside of articles; they count as one kind of tag.
_COMMON = frozenset("body div section p ul ol li dl dt dd table thead tbody tfoot tr td th h1 h2 h3 h4 h5 h6 hr html center".split())
_NAMES = re.compile(r"[a-z]+")


class _Tree(HTMLParser):
    """Nodes of a page in order: parent, depth, what is known of the node, and its text."""

    def __init__(self, page: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.depth, self.signs, self.text, self.marks = [-1], [0], [("page",)], [None], [None]
        self.open: list[tuple[str, int]] = [("", 0)]
        self.silent: list[str] = []
        self.words: list[str] = []
        self.linked = self.links = 0
        self.feed(page)
        self.close()
        self.end_block()

    def add(self, signs: tuple[str, ...], text: str | None, mark: str | None = None) -> int:
        above = self.open[-1][1]
        self.parent.append(above)
        self.depth.append(self.depth[above] + 1)
        self.signs.append(signs)
        self.text.append(text)
        self.marks.append(mark)
        return len(self.parent) - 1

    def end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            self.add(("=links" if self.linked * 2 > len(text) else "=text",), text)
        self.words, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.silent:
            in_head = self.silent[-1] == "head"
            if in_head and tag not in _HEAD:
                self.silent = []
            elif tag == self.silent[-1] or in_head and tag in _SILENT:
                self.silent.append(tag)
            elif tag == "body":
                self.silent = []
            if self.silent:
                return
        if tag in _SILENT:
            self.silent.append(tag)
            return
        if tag in _INLINE:
            self.links += tag == "a"
            return
        self.end_block()
        if tag in _EMPTY:
            return
        ends = _CLOSES.get(tag, {"p"})
        if self.open[-1][0] in ends:
            self.open.pop()
        found = dict(attrs)
        names = " ".join(found.get(k) or "" for k in ("class", "id", "role")).lower()
        signs = ("<" if tag in _COMMON else "<" + tag,)
        if names.strip():
            signs += tuple(_NAMES.findall(names))
        mark = (found["data-main"] or "yes") if "data-main" in found else None
        self.open.append((tag, self.add(signs, None, mark)))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        if tag not in _SILENT:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            if tag == self.silent[-1]:
                self.silent.pop()
            elif tag == "head" == self.silent[0]:
                self.silent = []
            return
        if tag in _INLINE:
            self.links -= tag == "a" and self.links > 0
            return
        self.end_block()
        self.links = 0
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                break

    def handle_data(self, data: str) -> None:
        if self.silent[-1:] == ["head"] and data.strip():
            self.silent = []
        if not self.silent:
            self.words.append(data)
            if self.links:
                self.linked += len(data)


def _states(tree: _Tree) -> list[int]:
    """The states of a labelled page: inside a mark, around one, or neither."""
    states = [FRAME] * len(tree.parent)
    holds = [False] * len(tree.parent)
    for k in range(len(tree.parent) - 1, 0, -1):
        holds[tree.parent[k]] |= holds[k] or tree.marks[k] == "yes"
    for k in range(1, len(tree.parent)):
        above, mark = states[tree.parent[k]], tree.marks[k]
        if mark:
            states[k] = MAIN if mark == "yes" else OTHER
        else:
            states[k] = above if above != FRAME else FRAME if holds[k] else OTHER
    return states


# What is no frame has none inside, and what is not the article holds none of it.
_BARRED = np.array([[0, 0, 0], [1, 0, 0], [1, 1, 0]], bool)


class MainTextModel:
    """Potentials fitted by maximum likelihood to pages whose article is marked with ``data-main``."""

    def __init__(self, pages: list[str], rounds: int = 300, rate: float = 0.3, penalty: float = 0.02):
        trees = [_Tree(page) for page in pages]
        states = np.concatenate([_states(tree) for tree in trees])
        self.signs = {s: k for k, s in enumerate(sorted({s for t in trees for signs in t.signs for s in signs}))}
        self.weights, self.steps = np.zeros((len(self.signs), 3)), np.zeros((3, 3))
        node, sign = np.array([(n, self.signs[s]) for n, signs in enumerate(x for t in trees for x in t.signs) for s in signs]).T
        parent = self._join(trees)[0]
        below = np.flatnonzero(parent >= 0)
        true_steps = np.zeros((3, 3))
        np.add.at(true_steps, (states[parent[below]], states[below]), 1)
        size_w, size_s = np.full_like(self.weights, 1e-3), np.full((3, 3), 1e-3)
        for _ in range(rounds):
            chances, steps = self._chances(trees)
            slope = np.zeros_like(self.weights)
            np.add.at(slope, sign, np.eye(3)[states[node]] - chances[node])
            slope -= penalty * self.weights
            turn = true_steps - steps - penalty * self.steps
            size_w, size_s = size_w + slope**2, size_s + turn**2
            self.weights += rate * slope / np.sqrt(size_w)
            self.steps += rate * turn / np.sqrt(size_s)

    @staticmethod
    def _join(trees: list[_Tree]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Parents (-1 for none), depths and the first node of each tree, for all trees as one table."""
        first = np.cumsum([0, *(len(t.parent) for t in trees)])
        parent = np.concatenate([np.array(t.parent) + f for t, f in zip(trees, first)])
        parent[first[:-1]] = -1
        return parent, np.concatenate([t.depth for t in trees]), first

    def _chances(self, trees: list[_Tree]) -> tuple[np.ndarray, np.ndarray]:
        """Each node's chance of each state, and the expected number of each parent-child step."""
        parent, depth, first = self._join(trees)
        known: dict[tuple, np.ndarray] = {}
        for t in trees:
            for signs in t.signs:
                if signs not in known:
                    known[signs] = sum((self.weights[self.signs[s]] for s in signs if s in self.signs), np.zeros(3))
        own = np.array([known[signs] for t in trees for signs in t.signs])
        own[first[:-1]] = [0, -50, -50]
        steps = np.where(_BARRED, -50, self.steps)
        order = np.argsort(depth, kind="stable")
        levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)
        below, up, down = own.copy(), np.zeros_like(own), np.zeros_like(own)
        for nodes in levels[:0:-1]:
            up[nodes] = np.logaddexp.reduce(steps[None] + below[nodes][:, None, :], axis=2)
            np.add.at(below, parent[nodes], up[nodes])
        expected = np.zeros((3, 3))
        for nodes in levels[1:]:
            above = parent[nodes]
            pairs = steps[None] + (down[above] + below[above] - up[nodes])[:, :, None]
            down[nodes] = np.logaddexp.reduce(pairs, axis=1)
            pairs = pairs + below[nodes][:, None, :]
            expected += np.exp(pairs - np.logaddexp.reduce(pairs, axis=(1, 2), keepdims=True)).sum(axis=0)
        belief = below + down
        return np.exp(belief - np.logaddexp.reduce(belief, axis=1, keepdims=True)), expected

    def main_chances(self, trees: list[_Tree]) -> list[np.ndarray]:
        """For each tree, each node's chance of the article's state, by sum-product messages."""
        return np.split(self._chances(trees)[0][:, MAIN], np.cumsum([len(t.parent) for t in trees])[:-1])


def main_texts(pages: DataFrame, labelled: list[str] | None = None) -> DataFrame:
    """``page_id, url, text`` for each row of ``pages(page_id, url, html)``.

    The text blocks of the article, with character references decoded and white space turned into
    single spaces, are joined in page order by one space.  Null, empty and article-less pages have
    the empty text; other columns are ignored.  ``labelled`` replaces the pages that the model is
    trained on.
    """
    model = MainTextModel(labelled or PAGES)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            trees = [_Tree(html or "") for html in batch.column("html").to_pylist()]
            texts = [" ".join(t for t, c in zip(tree.text, chance.tolist()) if t is not None and c > 0.5)
                     for tree, chance in zip(trees, model.main_chances(trees))]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    chosen = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                          F.col("html").cast("string").alias("html"))
    return chosen.mapInArrow(extract, "page_id long, url string, text string")

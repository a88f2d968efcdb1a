"""Main text of web pages, from a graphical model over the page's tree.

Every element and every block of text is a variable: main text or not.  Its own features (tag,
class names, length, share of links, punctuation) give a first opinion, and a potential between
parent and child says how far they agree.  Sum-product message passing, once up and once down the
tree, gives the exact probability of each block.  All potentials are learned from labelled pages.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airshed.llm.html_examples import labelled_pages
from airshed.llm.words import text_slices

_SILENT = frozenset("head script style noscript template svg iframe object select option textarea button".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong "
    "sub sup time tt u var "
    # Formulas stand inside sentences.
    "math semantics annotation mrow mi mn mo ms mtext mspace mstyle mpadded mphantom merror menclose mfrac msqrt mroot msub msup msubsup "
    "munder mover munderover mmultiscripts mprescripts mtable mtr mtd".split()
)
#: Elements that end when another of the group begins in the same container.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_SCOPES = frozenset("body article main section div ul ol dl table blockquote aside nav header footer".split())
_NAMES = re.compile(r"[a-z]+")


class _Tree(HTMLParser):
    """Nodes of a page in order: parent, features, and for blocks of text the text itself."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents: list[int] = [-1]
        self.features: list[list[str]] = [["root"]]
        self.texts: list[str | None] = [None]
        self.labels: list[bool | None] = [None]
        self.open: list[tuple[str, int]] = []
        self.silent = 0
        self.links = 0
        self.parts: list[str] = []
        self.linked = 0
        self.feed(html)
        self.close()
        self._end_block()

    def _node(self, features: list[str], text: str | None = None, label: bool | None = None) -> int:
        self.parents.append(self.open[-1][1] if self.open else 0)
        self.features.append(features)
        self.texts.append(text)
        self.labels.append(label)
        return len(self.parents) - 1

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            words = text.count(" ") + 1
            share = self.linked / len(text)
            self._node(
                [
                    f"length:{min(4, int(math.log2(words) / 1.5))}",
                    f"links:{0 if share < 0.1 else 1 if share < 0.6 else 2}",
                    f"sentence:{text[-1] in '.!?…»”'}",
                ],
                text,
            )
        self.parts, self.linked = [], 0

    def _close(self, at: int) -> None:
        self._end_block()
        self.silent -= sum(tag in _SILENT for tag, _ in self.open[at:])
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID:
            if tag == "hr":
                self._end_block()
            self.parts.append(" ")
            return
        if tag in _INLINE:
            self.links += tag == "a"
            return
        if tag == "body" or tag == "html":
            self.silent, self.open = 0, []
            return
        ends = _SIBLINGS.get(tag, set()) | {"p"}
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in ends:
                self._close(at)
                break
            if self.open[at][0] in _SCOPES:
                break
        self._end_block()
        found = dict(attrs)
        named = " ".join(filter(None, (found.get(k) for k in ("class", "id", "role", "itemprop", "aria-label")))).lower()
        label = True if "data-main" in found else False if "data-other" in found else None
        self.open.append((tag, self._node([f"tag:{tag}", *{f"name:{n}" for n in _NAMES.findall(named)}], None, label)))
        self.silent += tag in _SILENT

    def handle_endtag(self, tag: str) -> None:
        if tag in _INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self._close(at)
                self.links = 0
                return

    def handle_data(self, data: str) -> None:
        if self.silent <= 0:
            self.parts.append(data)
            self.linked += len(data) if self.links else 0


class ContentModel:
    """Potentials for main text, learned from pages labelled with ``data-main`` and ``data-other``.

    A node's own log-odds are the sum of its features' weights; ``bond`` raises the odds that parent
    and child agree.  Both maximise the likelihood of the labels of whole pages: each step compares the
    labelled features and agreements with those that message passing expects.
    """

    def __init__(self, pages: Sequence[str], *, steps: int = 100, rate: float = 0.2, shrink: float = 0.0005):
        index: dict[str, int] = {"bias": 0, "bond": 1}
        examples = []
        for page in pages:
            tree = _Tree(page)
            labels: list[bool] = []
            for parent, own in zip(tree.parents, tree.labels):
                labels.append(own if own is not None else parent > 0 and labels[parent])
            columns = [[index.setdefault(f, len(index)) for f in (*fs, "bias")] for fs in tree.features]
            nodes = np.repeat(np.arange(len(columns)), list(map(len, columns)))
            same = sum(labels[i] == labels[p] for i, p in enumerate(tree.parents) if p > 0)
            examples.append((tree.parents, nodes, np.concatenate(columns), np.array(labels, float), same))
        weights, speed, square = np.zeros((3, len(index)))
        for step in range(1, steps + 1):
            slope = -shrink * len(examples) * weights
            for parents, nodes, columns, labels, same in examples:
                chance, agreeing = self._pass(parents, np.bincount(nodes, weights[columns]).tolist(), weights[1])
                missing = labels - chance
                missing[0] = 0
                slope += np.bincount(columns, missing[nodes], minlength=len(index))
                slope[1] += same - agreeing
            speed, square = 0.8 * speed + 0.2 * slope, 0.95 * square + 0.05 * slope**2
            weights = weights + rate * speed / (1 - 0.8**step) / (np.sqrt(square / (1 - 0.95**step)) + 1e-8)
        self.weights = {f: float(weights[i]) for f, i in index.items()}

    @staticmethod
    def _pass(parents: Sequence[int], odds: list[float], bond: float) -> tuple[list[float], float]:
        """Each node's probability, and the expected number of agreeing neighbours.

        Messages are ratios of "main text" to "not".  The page itself (node 0) is no variable: what stands
        side by side in it is independent.  Parents come before their children.
        """
        bond = math.exp(max(-10.0, min(10.0, bond)))
        below = [math.exp(max(-20.0, min(20.0, x))) for x in odds]
        up = [1.0] * len(below)
        for i in range(len(below) - 1, 0, -1):
            if parents[i]:
                up[i] = (1 + bond * below[i]) / (bond + below[i])
                below[parents[i]] = min(1e30, max(1e-30, below[parents[i]] * up[i]))
        whole, agreeing = below[:], 0.0
        for i in range(1, len(below)):
            if parents[i]:
                rest = whole[parents[i]] / up[i]
                whole[i] = min(1e30, max(1e-30, below[i] * (1 + bond * rest) / (bond + rest)))
                alike = bond * (1 + rest * below[i])
                agreeing += alike / (alike + rest + below[i])
        return [r / (1 + r) for r in whole], agreeing

    def marginals(self, parents: Sequence[int], features: Sequence[Sequence[str]]) -> list[float]:
        """Probability of being main text for every node."""
        known = self.weights
        return self._pass(parents, [known["bias"] + sum(known.get(f, 0.0) for f in fs) for fs in features], known["bond"])[0]


@lru_cache(maxsize=1)
def default_model() -> ContentModel:
    return ContentModel(labelled_pages())


def main_text(html: str, model: ContentModel | None = None) -> str:
    """Main text of a page: its blocks in page order, one per line, white space collapsed."""
    tree = _Tree(html)
    chance = (model or default_model()).marginals(tree.parents, tree.features)
    return "\n".join(t for t, p in zip(tree.texts, chance) if t is not None and p > 0.5)


def extract_pages(pages: DataFrame, model: ContentModel | None = None) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    ``text`` is the main text, empty where there is none or the html is null.  Repeated rows give
    equal results; extra columns are ignored.
    """
    model = model or default_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, sources in text_slices(batch, "html"):
                texts = [main_text(s.decode("utf-8", "replace"), model) for s in sources]
                columns = [rows.column("page_id"), rows.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                yield pa.record_batch(columns, ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")

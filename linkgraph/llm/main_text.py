"""Main text of web pages from a graphical model over the element tree.

Every block element and every run of text is a node that is part of the article
or not.  Its markup and text speak for one of both; potentials between parent
and child carry that along the tree.  Sum-product messages, first from the
leaves up and then from the root down, give each text's probability of being
content.  Weights are those that make labelled pages most likely.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.llm import textarrays as ta
from linkgraph.llm.labelled_pages import labelled_pages

#: Elements whose content is no text of the page.
_HIDDEN = "script|style|title|noscript|template|iframe|object|svg|math|textarea"
_ATTRIBUTES = r"""(?:[^>"']|"[^"]*"|'[^']*')*"""
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:{_HIDDEN})(?=[\s/>]){_ATTRIBUTES}>.*?(?:</(?:{_HIDDEN})\s*>|\Z)|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES}|[^>]*)>|<[!?/][^>]*>", re.I | re.S
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements that stand within a line of text.
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split())
#: Elements without content or end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: The open elements that a start tag ends, and those that keep it from looking further out.
_ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}
_ENDS = {tag: (frozenset(ends.split()), frozenset(walls.split())) for tag, (ends, walls) in _ENDS.items()}
#: Elements that group others, and so may begin or end an article; the rest mostly goes with its parent.
_GROUPS = frozenset("<article> <aside> <body> <center> <dialog> <div> <fieldset> <footer> <form> <header> <main> <menu> <nav> <section> <table> <td>".split())
_P, _P_WALLS = frozenset(["p"]), frozenset("td th table button caption".split())


@lru_cache(1 << 14)
def _markup_features(tag: str, attributes: str) -> tuple[str, ...]:
    names = " ".join(found.strip("\"'") for found in _NAMED.findall(attributes))
    return (f"<{tag}>", *{word.lower() for word in _WORD.findall(names)})


@dataclass
class Forest:
    """Nodes of many pages: parents stand before their children."""

    parent: list[int] = field(default_factory=list)
    depth: list[int] = field(default_factory=list)
    features: list[tuple[str, ...]] = field(default_factory=list)
    chars: list[int] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)
    text: list[str | None] = field(default_factory=list)
    label: list[bool] = field(default_factory=list)

    def _add(self, parent: int, features: tuple[str, ...], label: bool, text: str | None = None, linked: int = 0) -> int:
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1 if parent >= 0 else 0)
        self.features.append(features)
        self.chars.append(len(text or ""))
        self.linked.append(linked)
        self.text.append(text)
        self.label.append(label)
        return len(self.parent) - 1

    def add_page(self, page: str) -> None:
        """Add the element tree of a page, well-formed or not; attributes ``main`` and ``side`` label its elements."""
        stack = [("body", self._add(-1, ("<body>",), False))]
        run, linked, links, place = [], 0, 0, 0

        def end_text() -> None:
            nonlocal linked
            text = " ".join("".join(run).split()) if run else ""
            if text:
                self._add(stack[-1][1], ("text",), self.label[stack[-1][1]], text, min(linked, len(text)))
            run.clear()
            linked = 0

        def close(ends: frozenset[str], walls: frozenset[str] = frozenset()) -> None:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] in ends:
                    del stack[k:]
                    return
                if stack[k][0] in walls:
                    return

        for found in _MARKUP.finditer(page):
            if found.start() > place:
                run.append(html.unescape(page[place : found.start()]))
                linked += len(run[-1]) if links else 0
            place = found.end()
            tag = (found.group(2) or "").lower()
            if not tag or tag in ("html", "head", "body"):
                continue
            closing = found.group(1) == "/"
            if tag in _INLINE:
                if tag == "a":
                    links = 0 if closing else 1
                elif tag == "br":
                    run.append(" ")
                continue
            end_text()
            links = 0
            if closing:
                close(frozenset([tag]))
                continue
            close(_P, _P_WALLS)
            if tag in _ENDS:
                close(*_ENDS[tag])
            if tag not in _VOID:
                attributes = found.group(3)
                words = attributes.split()
                label = "main" in words or (self.label[stack[-1][1]] and "side" not in words)
                stack.append((tag, self._add(stack[-1][1], _markup_features(tag, attributes), label)))
        if place < len(page):
            run.append(html.unescape(page[place:]))
        end_text()


class Tree:
    """Arrays of a forest, with its nodes by depth."""

    def __init__(self, forest: Forest, names: dict[str, int]):
        self.parent = np.array(forest.parent, np.int64)
        depth = np.array(forest.depth, np.int64)
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)[1:]
        self.leaf = np.array([t is not None for t in forest.text], np.int64)
        self.kind = np.array([f[0] in _GROUPS for f in forest.features], np.int64) + 2 * self.leaf
        chars, linked = np.array(forest.chars, np.int64), np.array(forest.linked, np.int64)
        for level in reversed(self.levels):
            np.add.at(chars, self.parent[level], chars[level])
            np.add.at(linked, self.parent[level], linked[level])
        size = np.minimum(np.log2(chars + 1).astype(np.int64), 9) // 2
        share = np.ceil(3 * linked / np.maximum(chars, 1)).astype(np.int64)
        # Five features for size and four for links, apart for texts and elements; markup comes after them.
        known = [[names[n] for n in f if n in names] for f in forest.features]
        count = np.array([len(k) for k in known])
        node = np.arange(len(self.parent))
        self.node = np.concatenate([node, node, np.repeat(node, count)])
        self.feature = np.concatenate([size + 5 * self.leaf, 10 + share + 4 * self.leaf, np.array([n for k in known for n in k], np.int64)])


#: Where features of markup begin.
FIRST_NAME = 18


def marginals(tree: Tree, score: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of label 1 per node, and of each (parent label, label) per node, by sum-product messages.

    ``score`` is a node's log-odds for label 1 by itself; ``pair`` holds the log
    potentials of an edge by kind of child (element, grouping element, text), parent label and label.
    """
    own = np.stack([np.zeros(len(score)), score], axis=1)
    edge = pair[tree.kind]
    up = np.zeros((len(score), 2))
    for level in reversed(tree.levels):
        up[level] = np.logaddexp(*np.moveaxis(edge[level] + own[level][:, None, :], 2, 0))
        np.add.at(own, tree.parent[level], up[level])
    belief, joint = own.copy(), np.zeros((len(score), 2, 2))
    for level in tree.levels:
        above = belief[tree.parent[level]] - up[level]
        both = above[:, :, None] + edge[level] + own[level][:, None, :]
        both -= both.max(axis=(1, 2), keepdims=True)
        belief[level] = np.logaddexp(both[:, 0], both[:, 1])
        chance = np.exp(both)
        joint[level] = chance / chance.sum(axis=(1, 2), keepdims=True)
    return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -500, 500))), joint


@dataclass
class MainTextModel:
    names: dict[str, int]
    weights: np.ndarray
    pair: np.ndarray

    @classmethod
    def fit(cls, pages: Iterable[str], rounds: int = 300, rate: float = 0.3, decay: float = 1e-5) -> "MainTextModel":
        """Climb the likelihood of the labels: observed minus expected features, with steps scaled per weight."""
        forest = Forest()
        for page in pages:
            forest.add_page(page)
        names = {name: FIRST_NAME + k for k, name in enumerate(sorted({n for f in forest.features for n in f}))}
        tree, label = Tree(forest, names), np.array(forest.label, np.int64)
        child = np.concatenate(tree.levels)
        seen = np.zeros((len(label), 2, 2))
        seen[child, label[tree.parent[child]], label[child]] = 1
        weights, pair = np.zeros(FIRST_NAME + len(names)), np.zeros((3, 2, 2))
        weight_steps, pair_steps = np.full_like(weights, 1e-8), np.full_like(pair, 1e-8)
        for _ in range(rounds):
            chance, joint = marginals(tree, np.bincount(tree.node, weights[tree.feature], len(label)), pair)
            slope = np.bincount(tree.feature, (label - chance)[tree.node], len(weights)) / len(label) - decay * weights
            bend = np.stack([(seen - joint)[tree.kind == kind].sum(axis=0) for kind in range(3)]) / len(label) - decay * pair
            weight_steps += slope**2
            pair_steps += bend**2
            weights += rate * slope / np.sqrt(weight_steps)
            pair += rate * bend / np.sqrt(pair_steps)
        return cls(names, weights, pair)

    def extract(self, pages: list[str | None]) -> list[str]:
        """The main text of each page, one block a line."""
        forest, ends = Forest(), []
        for page in pages:
            forest.add_page(page or "")
            ends.append(len(forest.parent))
        tree = Tree(forest, self.names)
        chance, _ = marginals(tree, np.bincount(tree.node, self.weights[tree.feature], len(tree.parent)), self.pair)
        keep = (chance > 0.5).tolist()
        return ["\n".join(t for t, k in zip(forest.text[a:b], keep[a:b]) if k and t) for a, b in zip([0, *ends], ends)]


def extract_main_text(pages: DataFrame, model: MainTextModel | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` (the article, blocks in page order, one a line) and ``n_chars``.

    White space inside a block is one space, character references are decoded,
    and nothing of the article is cut.  A page without ``html``, without text or
    without an article has an empty text.  Every row gives one row, repeated
    rows and null ids too.  Without a ``model``, one is trained on the labelled
    pages of :mod:`linkgraph.llm.labelled_pages`.
    """
    model = model or MainTextModel.fit(labelled_pages())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.slices(batches, 1 << 20):
            texts = pa.array(model.extract(part.column("text").to_pylist()), pa.string())
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), texts], ["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").alias("text"))
    return rows.mapInArrow(run, "page_id long, url string, text string").withColumn("n_chars", F.char_length("text").cast("long"))

"""Main text of web pages by a linear-chain conditional random field over leaf blocks.

A leaf block is the text between two block-level tags. Its features are the tags
and the words in class, id and role of its ancestors, and the shape of its text.
The chain also weighs how labels follow each other, and the Viterbi algorithm
finds the best labelling of a whole page. Scripts, styles and other invisible
content never become blocks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html label legend li main menu nav ol option p pre section select summary "
    "table tbody td tfoot th thead tr ul".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN_TAGS = frozenset("script style noscript template title svg iframe textarea select object".split())
# A form around one of these is not a form to fill in but wraps a whole page.
PAGE_PARTS = frozenset("header nav main article footer h1".split())
# A new one of these ends an open one of the same group.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
TAG_FEATURES = ("article", "main", "nav", "header", "footer", "aside", "form", "li", "table", "a", "p", "blockquote",
                "figure", "section", "button", "label", "h1", "h2", "h3", "div")
# What class, id and role names say about an element.
NAME_FEATURES = {
    "content": r"article|content|post|entry|story|text|main|body",
    "menu": r"nav|navigation|menu|breadcrumbs?|pagination|pager|tabs|toc|toolbar",
    "head": r"header|masthead|topbar|logo|branding|title",
    "foot": r"footer|copyright|legal|colophon",
    "side": r"sidebar|aside|widgets?|related|recommended|recommendations|popular|trending|complementary",
    "advert": r"ads?|adverts?|advertisement|advertising|sponsor|sponsored|promo|promotion|banner|dfp",
    "notice": r"cookies?|consent|gdpr|notice|alert|newsletter|subscribe|subscription|popup|modal|overlay|dialog|disclaimer",
    "comment": r"comments?|commentlist|disqus|discussion|replies|reply|responses|respond",
    "share": r"share|sharing|social|follow|author|byline|meta|tags",
    "form": r"form|login|signup|register|search|contact",
}
_NAMES = {name: re.compile(rf"(?<![a-z])(?:{words})(?![a-z])") for name, words in NAME_FEATURES.items()}
_PLAIN_START = re.compile(r"<(p|b|i|em|strong|br|li|ul|ol|tr|td|div|h[1-6])>")
_PLAIN_END = re.compile(r"</(p|b|i|em|strong|a|li|ul|ol|tr|td|div|h[1-6])>")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")
SHAPE_FEATURES = ("always", "short", "medium", "long", "linked", "ended", "copyright", "sentences")
FEATURES = len(TAG_FEATURES) + len(NAME_FEATURES) + len(SHAPE_FEATURES)


@lru_cache(maxsize=10_000)
def _element(tag: str, names: str) -> frozenset[int]:
    """Features that an element gives to all blocks inside it."""
    names = _CAMEL.sub("-", names).lower()
    found = {len(TAG_FEATURES) + i for i, name in enumerate(_NAMES) if names and _NAMES[name].search(names)}
    if tag in TAG_FEATURES:
        found.add(TAG_FEATURES.index(tag))
    return frozenset(found)


class BlockParser(HTMLParser):
    """Cuts a page into leaf blocks; tolerates unclosed, misplaced and unfinished tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, frozenset[int]]] = []
        self.blocks: list[tuple[str, frozenset[int], int]] = []
        self.text: list[str] = []
        self.linked = self.unseen = self.links = 0

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers are not needed."""
        return j

    def parse_starttag(self, i: int) -> int:
        """Most tags have no attributes and need no full parse."""
        plain = _PLAIN_START.match(self.rawdata, i)
        if not plain:
            return super().parse_starttag(i)
        self.handle_starttag(plain[1], ())
        return plain.end()

    def parse_endtag(self, i: int) -> int:
        plain = _PLAIN_END.match(self.rawdata, i)
        if not plain or self.cdata_elem:
            return super().parse_endtag(i)
        self.handle_endtag(plain[1])
        return plain.end()

    def end_block(self) -> None:
        if not self.text:
            return
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((text, frozenset().union(*(found for _, found in self.open)), self.linked))
        self.text, self.linked = [], 0

    def leave(self, depth: int) -> None:
        for tag, _ in self.open[depth:]:
            self.unseen -= tag in UNSEEN_TAGS
            self.links -= tag == "a"
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag in BLOCK_TAGS:
            self.end_block()
            ended = SIBLINGS.get(tag, set()) | {"p"}
            for depth in range(len(self.open) - 1, -1, -1):
                above = self.open[depth][0]
                if above in ended:
                    self.leave(depth)
                    break
                if above in BLOCK_TAGS:
                    break
        if tag not in VOID_TAGS:
            # What a page calls itself as a whole says nothing about its blocks.
            named = () if tag in ("html", "body") else attrs
            names = " ".join(value for name, value in named if value and name in ("class", "id", "role"))
            if tag in PAGE_PARTS:
                self.open = [(above, frozenset() if above == "form" else found) for above, found in self.open]
            inside = tag == "header" and any(above == "article" for above, _ in self.open)
            self.open.append((tag, _element("article" if inside else tag, names)))
            self.unseen += tag in UNSEEN_TAGS
            self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        """Only drawings have elements that end in their own tag; elsewhere the slash means nothing."""
        self.handle_starttag(tag, attrs)
        around = next((above for above, _ in reversed(self.open) if above in ("svg", "foreignobject")), None)
        if around == "svg" and self.open[-1][0] == tag:
            self.leave(len(self.open) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                self.leave(depth)
                break

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.text.append(data)
            if self.links:
                self.linked += len(data)


def leaf_blocks(html: str | None) -> tuple[list[str], np.ndarray]:
    """(texts, features) of a page's leaf blocks in page order; a NULL or empty page has none."""
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    shape = FEATURES - len(SHAPE_FEATURES)
    cells = []
    for row, (text, found, linked) in enumerate(parser.blocks):
        size, at = len(text), row * FEATURES
        cells += [at + place for place in found]
        cells += (at + shape, at + shape + (1 if size < 30 else 2 if size < 120 else 3))
        tests = (linked > size / 2, text[-1] in '.!?:"»”', "©" in text[:40], text.count(". ") > 1)
        cells += [at + shape + 4 + i for i, true in enumerate(tests) if true]
    features = np.zeros((len(parser.blocks), FEATURES), np.float32)
    features.put(cells, 1)
    return [text for text, _, _ in parser.blocks], features


@dataclass
class Chain:
    """``emit`` weighs features per label, ``move`` label pairs, ``start`` the first label (0: other, 1: main text)."""

    emit: np.ndarray
    move: np.ndarray
    start: np.ndarray

    def best_labels(self, features: np.ndarray) -> list[int]:
        """The Viterbi labelling of one page."""
        if not len(features):
            return []
        scores = (features @ self.emit).tolist()
        (aa, ab), (ba, bb) = self.move.tolist()
        a, b = scores[0][0] + float(self.start[0]), scores[0][1] + float(self.start[1])
        steps = []
        for other, main in scores[1:]:
            steps.append((int(b + ba > a + aa), int(b + bb > a + ab)))
            a, b = other + max(a + aa, b + ba), main + max(a + ab, b + bb)
        label = int(b > a)
        labels = [label]
        for step in reversed(steps):
            label = step[label]
            labels.append(label)
        return labels[::-1]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    peak = x.max(axis=axis, keepdims=True)
    return (peak + np.log(np.exp(x - peak).sum(axis=axis, keepdims=True))).squeeze(axis)


def train(pages: list[tuple[str, list[int]]], steps: int = 200, rate: float = 0.15, decay: float = 3e-4) -> Chain:
    """Fit the chain to (html, label of each leaf block) by its conditional likelihood."""
    parsed = [(leaf_blocks(html)[1], np.array(labels)) for html, labels in pages]
    parsed = [(x, y) for x, y in parsed if len(x)]
    longest = max(len(x) for x, _ in parsed)
    x = np.zeros((len(parsed), longest, FEATURES), np.float32)
    y = np.zeros((len(parsed), longest, 2), np.float32)
    there = np.zeros((len(parsed), longest, 1), np.float32)
    for i, (features, labels) in enumerate(parsed):
        x[i, :len(labels)], there[i, :len(labels)] = features, 1
        y[i, np.arange(len(labels)), labels] = 1
    weights = [np.zeros((FEATURES, 2)), np.zeros((2, 2)), np.zeros(2)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    pairs = np.einsum("nta,ntb->ab", y[:, :-1], y[:, 1:])
    for step in range(1, steps + 1):
        emit, move, start = weights
        scores = x @ emit
        ahead, back = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0] + start
        for t in range(1, longest):
            reached = scores[:, t] + _log_sum(ahead[:, t - 1, :, None] + move, 1)
            ahead[:, t] = np.where(there[:, t] > 0, reached, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            onward = _log_sum(move + (scores[:, t + 1] + back[:, t + 1])[:, None], 2)
            back[:, t] = np.where(there[:, t + 1] > 0, onward, 0)
        total = _log_sum(ahead[:, -1], 1)[:, None, None]
        single = np.exp(ahead + back - total) * there
        double = np.exp(ahead[:, :-1, :, None] + move + (scores + back)[:, 1:, None] - total[..., None])
        slopes = [np.einsum("ntf,nta->fa", x, single - y), (double * there[:, 1:, :, None]).sum(axis=(0, 1)) - pairs,
                  (single - y)[:, 0].sum(axis=0)]
        for weight, slope, (mean, square) in zip(weights, slopes, moments):
            slope = slope / len(parsed) + decay * weight
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Chain(*weights)


def main_text(html: str | None, chain: Chain) -> str:
    """The blocks labelled main text, one to a line; empty if there are none."""
    texts, features = leaf_blocks(html)
    return "\n".join(text for text, label in zip(texts, chain.best_labels(features)) if label)


def extract(pages: DataFrame, chain: Chain, html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with ``html`` replaced by its main text in column ``into``; a column already called that gives way."""
    columns = [c for c in pages.columns if c not in (html, into)]
    schema = pages.select(*columns).withColumn(into, F.lit("")).schema

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *kept, source = batch.columns
            texts = pa.array([main_text(page.as_py(), chain) for page in source], pa.string())
            yield pa.RecordBatch.from_arrays([*kept, texts], names=schema.names)

    return pages.select(*columns, F.col(html).alias("_html")).mapInArrow(extracted, schema)

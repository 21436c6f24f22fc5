"""Main text of web pages from a tree-structured graphical model.

A page becomes a tree of its block elements, with runs of text as leaves.  Every node is main
text or not; its own features speak for one or the other, and potentials between parent and
child make neighbours agree.  On a tree the marginals are exact: messages go up from the
leaves and down from the root (sum-product), for all pages of a batch at once, level by
level.  The weights maximise the likelihood of labelled pages, by the same messages.

Each page is handled in its own partition; the model has a few dozen weights.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from glucoscope.llm.page_layouts import Layouts
from glucoscope.llm.store import table
from glucoscope.llm.texts import as_strings, slices

TRAINING_PAGES = 600
#: Blocks nested deeper than this count as siblings, as in browsers; their text stays.
DEEPEST = 500
#: Elements whose content a reader never sees as text.
UNSEEN = {"script", "style", "head", "title", "template", "noscript", "svg", "iframe", "object", "select", "textarea", "button", "canvas", "annotation", "annotation-xml"}
#: Elements that leave an open head open.
IN_HEAD = {"html", "head", "title", "base", "link", "meta", "style", "script", "noscript", "template"}
#: Elements without content.
EMPTY = {"br", "hr", "img", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr", "param"}
#: Formulas are read with the text around them.
MATH = set(
    "math mi mn mo ms mtext mspace mrow mfrac msqrt mroot mstyle merror mpadded mphantom menclose msub msup msubsup munder mover munderover"
    " mmultiscripts mprescripts none mtable mtr mtd maction semantics annotation annotation-xml".split()
)
#: Elements that stand in a line of text; all others begin a block.
INLINE = MATH | set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt rp s samp small span strike strong sub sup time tt u var".split()
)
#: What an opening element ends, up to the given enclosing ones.
CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
#: Groups of elements with a weight each.
TAGS = [{"nav", "menu"}, {"header"}, {"footer", "address"}, {"aside"}, {"form", "fieldset", "dialog"}, {"article"}, {"main"}, {"section"},
        {"p"}, {"h1"}, {"h2", "h3", "h4", "h5", "h6"}, {"li", "ul", "ol", "dl", "dt", "dd"}, {"table", "tr", "td", "th", "tbody"}, {"blockquote", "pre", "figure"}, {"div"}, {"body"}]
#: Groups of words in class, id and role with a weight each.
HINTS = [re.compile(rf"(?:^|[^a-z])(?:{w})") for w in (
    "nav|menu|breadcrumb|toolbar|tabs?(?![a-z])|pag(?:er|ination)", "header|masthead|top(?![a-z])|logo", "foot|bottom|copyright|legal|contentinfo",
    "side|right|left|widget|related|recommend|column|complementary", "ads?(?![a-z])|advert|sponsor|promo|banner|outbrain|taboola",
    "comment|discuss|repl(?:y|ies)|disqus|feedback|reader|remark", "cookie|consent|notice|alert|popup|modal|gdpr|overlay|warning",
    "share|social|follow|tags?(?![a-z])|meta(?![a-z])|byline", "form|search|login|sign|subscri|newsletter", "content|article|post|entry|story|main|text|body",
)]
N_TEXT = 8
N_FEATURES = 1 + len(TAGS) + len(HINTS) + N_TEXT


@cache
def _element_features(tag: str, names: str) -> tuple[int, ...]:
    """Numbers of the features that an element's tag and names set."""
    named = [k for k, h in enumerate(HINTS) if h.search(names)] if names else []
    return (*(1 + k for k, group in enumerate(TAGS) if tag in group), *(1 + len(TAGS) + k for k in named))


class Tree(HTMLParser):
    """Blocks of one page: ``parent`` and set features of every node, text of the leaves."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        # The root is the body, which every page has whether it says so or not.
        self.parent, self.set, self.mark, self.text, self.linked = [-1], [_element_features("body", "")], [0], [None], [0]
        self.depth = [0]
        # Open elements: tag and node of the block around what follows; and the places of each tag among them.
        self.open: list[tuple[str, int]] = [("", 0)]
        self.places: dict[str, list[int]] = defaultdict(list)
        self.unseen = 0
        self.run: list[str] = []
        self.in_link = 0
        self.link_chars = 0
        self.feed(html)
        self.close()
        self.flush()

    def parse_comment(self, i: int, report: bool = True) -> int:
        """A comment without an end goes on to the end of the page."""
        end = super().parse_comment(i, report)
        return len(self.rawdata) if end < 0 else end

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """``<![...]>`` means nothing in a page, whatever it holds; like other declarations it ends at ``>``."""
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def add(self, features: tuple[int, ...], mark: int, text: str | None = None) -> int:
        parent = self.open[-1][1]
        if self.depth[parent] == DEEPEST:
            parent = self.parent[parent]
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1)
        self.set.append(features)
        self.mark.append(mark)
        self.text.append(text)
        self.linked.append(self.link_chars)
        return len(self.parent) - 1

    def flush(self) -> None:
        """End the current run of text."""
        if self.run:
            text = " ".join("".join(self.run).split())
            self.run = []
            if text:
                block = self.open[-1][1]
                self.add(self.set[block], self.mark[block], text)
            self.link_chars = 0

    def push(self, tag: str, node: int) -> None:
        self.places[tag].append(len(self.open))
        self.open.append((tag, node))

    def pop(self, depth: int) -> None:
        """Close the open elements from ``depth`` on."""
        if any(tag not in INLINE for tag, _ in self.open[depth:]):
            self.flush()
        for tag, _ in self.open[depth:]:
            self.places[tag].pop()
            self.unseen -= tag in UNSEEN
            self.in_link -= tag == "a"
        del self.open[depth:]

    def last(self, tags: set[str], until: set[str] = frozenset()) -> int:
        """Place of the innermost open element of ``tags`` inside ``until``, 0 if none."""
        found, bound = (max((self.places[t][-1] for t in group if self.places.get(t)), default=0) for group in (tags, until))
        return found if found > bound else 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1][0] == "head" and tag not in IN_HEAD:
            self.pop(len(self.open) - 1)
        if tag in EMPTY:
            self.run.append(" ")
            if tag == "hr":
                self.flush()
            return
        if tag in INLINE:
            self.in_link += tag == "a"
            self.unseen += tag in UNSEEN
            self.push(tag, self.open[-1][1])
            return
        if tag == "body" and (k := self.last({"head"})):
            self.pop(k)
        # A block ends an open paragraph, and some elements end their like.
        if k := self.last({"p"}, {"table", "td", "th", "button"}):
            self.pop(k)
        if tag in CLOSES and (k := self.last(*CLOSES[tag])):
            self.pop(k)
        self.flush()
        if tag in UNSEEN:
            self.unseen += 1
            self.push(tag, self.open[-1][1])
            return
        found = dict(attrs) if attrs else {}
        names = " ".join(str(found[n]) for n in ("class", "id", "role") if found.get(n)).lower()
        mark = int(found["data-main"] == "1") if "data-main" in found else self.mark[self.open[-1][1]]
        if tag in ("html", "body"):
            self.set[0], self.mark[0] = _element_features("body", names), mark
            return
        self.push(tag, self.add(_element_features(tag, names), mark))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        # The slash ends drawings and formulas only; HTML ignores it elsewhere.
        if tag == "svg" or tag in MATH:
            self.pop(len(self.open) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag not in EMPTY and (k := self.last({tag}, frozenset() if tag not in INLINE else {"table"})):
            self.pop(k)

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self.pop(len(self.open) - 1)
        if not self.unseen:
            self.run.append(data)
            if self.in_link:
                self.link_chars += len(data.strip())


@dataclass
class Forest:
    """Trees of several pages as arrays; nodes come after their parents."""

    features: np.ndarray
    parent: np.ndarray
    levels: list[np.ndarray]
    mark: np.ndarray
    leaf: np.ndarray
    page: np.ndarray
    texts: list[str]

    @classmethod
    def of(cls, pages: list[str]) -> Forest:
        trees = [Tree(p) for p in pages]
        sizes = np.array([len(t.parent) for t in trees])
        start = np.cumsum(sizes) - sizes
        page = np.repeat(np.arange(len(trees)), sizes)
        parent = np.fromiter((p for t in trees for p in t.parent), np.int64, sizes.sum())
        parent = np.where(parent < 0, -1, parent + start[page])
        depth = np.fromiter((d for t in trees for d in t.depth), np.int64, sizes.sum())
        x = np.zeros((len(parent), N_FEATURES), np.float32)
        x[:, 0] = 1
        on = [s for t in trees for s in t.set]
        count = np.fromiter(map(len, on), np.int64, len(on))
        x[np.repeat(np.arange(len(on)), count), np.fromiter((k for s in on for k in s), np.int64, count.sum())] = 1
        texts = [s for t in trees for s in t.text]
        leaf = np.array([s is not None for s in texts])
        texts = [s for s in texts if s is not None]
        length = np.fromiter(map(len, texts), np.float32, len(texts))
        linked = np.fromiter((n for t in trees for n in t.linked), np.float32, len(leaf))[leaf]
        stops = np.array([s.count(".") + s.count(",") for s in texts], np.float32)
        ends = np.array([s[-1] in ".!?:;\"”…" for s in texts], np.float32)
        share = np.minimum(linked / np.maximum(length, 1), 1)
        x[leaf, -N_TEXT:] = np.stack([np.ones(len(texts)), np.log1p(length) / 5, length < 25, length > 100, share, share > 0.5, np.minimum(stops, 10) / 10, ends], axis=1) if texts else 0
        order = np.argsort(depth, kind="stable")
        return cls(x, parent, np.split(order, np.cumsum(np.bincount(depth))[:-1]), np.array([m for t in trees for m in t.mark]), leaf, page, texts)


@dataclass
class PageModel:
    """``own``: weight of each feature for main text; ``pair[a, b]``: potential of a parent ``a`` with a child ``b``."""

    own: np.ndarray
    pair: np.ndarray

    def beliefs(self, f: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Marginal of every node and, for every child, of the pair with its parent."""
        local = np.zeros((len(f.parent), 2))
        local[:, 1] = f.features @ self.own
        inside, message = local.copy(), np.zeros_like(local)
        for nodes in f.levels[:0:-1]:
            message[nodes] = np.logaddexp.reduce(self.pair[None] + inside[nodes, None, :], axis=2)
            for s in (0, 1):
                np.add.at(inside[:, s], f.parent[nodes], message[nodes, s])
        outside, pairs = np.zeros_like(local), np.zeros((len(f.parent), 2, 2))
        for nodes in f.levels[1:]:
            up = f.parent[nodes]
            above = outside[up] + inside[up] - message[nodes]
            both = above[:, :, None] + self.pair[None] + inside[nodes, None, :]
            outside[nodes] = np.logaddexp.reduce(above[:, :, None] + self.pair[None], axis=1)
            both -= np.logaddexp.reduce(both.reshape(-1, 4), axis=1)[:, None, None]
            pairs[nodes] = np.exp(both)
        full = inside + outside
        return np.exp(full[:, 1] - np.logaddexp(full[:, 0], full[:, 1])), pairs

    def extract(self, pages: list[str]) -> list[str]:
        """Main text of every page: its blocks in page order, one a line."""
        f = Forest.of(pages)
        main = self.beliefs(f)[0][f.leaf] > 0.5
        out: list[list[str]] = [[] for _ in pages]
        for page, text in ((p, t) for p, t, keep in zip(f.page[f.leaf].tolist(), f.texts, main.tolist()) if keep):
            out[page].append(text)
        return ["\n".join(blocks) for blocks in out]


def train(pages: list[str], steps: int = 300, decay: float = 5e-6) -> PageModel:
    """Maximise the likelihood of pages labelled by ``data-main`` attributes."""
    f = Forest.of(pages)
    child = np.flatnonzero(f.parent >= 0)
    seen = np.zeros((2, 2))
    np.add.at(seen, (f.mark[f.parent[child]], f.mark[child]), 1)
    model = PageModel(np.zeros(N_FEATURES), np.zeros((2, 2)))
    value = np.zeros(N_FEATURES + 4)
    first, second = np.zeros_like(value), np.zeros_like(value)
    for t in range(1, steps + 1):
        marginal, pairs = model.beliefs(f)
        slope = np.concatenate([(f.mark - marginal) @ f.features, (seen - pairs[child].sum(axis=0)).ravel()]) / len(f.parent) - decay * value
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        value = value + 0.1 * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.99**t)) + 1e-8)
        model = PageModel(value[:N_FEATURES], value[N_FEATURES:].reshape(2, 2))
    return model


def with_main_text(pages: DataFrame, model: PageModel, html: str = "html") -> DataFrame:
    """Every row without its markup, with ``text`` and its length ``n_chars`` in code points.

    A null or empty page, and one without main text, gives an empty text.  Columns that are
    already called ``text`` or ``n_chars`` are replaced.
    """
    kept = [f for f in pages.schema if f.name not in (html, "text", "n_chars")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, html, 1 << 20):
            texts = model.extract(as_strings(part.column(html)))
            columns = [part.column(f.name) for f in kept] + [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in kept] + ["text", "n_chars"])

    return pages.mapInArrow(run, StructType([*kept, StructField("text", StringType()), StructField("n_chars", LongType())]))


def page_texts(spark: SparkSession, tables_dir: str, training_pages: int = TRAINING_PAGES) -> DataFrame:
    """Main text of every web page, by a model trained on ``training_pages`` labelled layouts."""
    layouts = Layouts()
    model = train([layouts.page() for _ in range(training_pages)])
    return with_main_text(table(spark, tables_dir, "pages", "page_id", "url", "html"), model)

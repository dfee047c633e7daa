"""Main text of web pages, with a tree-structured graphical model over the page's elements.

Every element that can hold a block of text, or that carries a class, id or role, is a node that is content or
not.  Its tag, its class words and its share of link text give it an own potential; a second potential ties it to
its parent.  One pass of messages from the leaves up and one back down give exact marginals for all nodes of a
batch of pages together.  The weights are learned from labelled pages.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopla.llm.word_arrays import map_texts

_ATTRIBUTES = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|iframe)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>"
    r"|<(/?)([a-z][^\s/>]*)([^>]*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
#: Tags of elements that are left out whole if they are closed, apart from those in comments and raw text.
_HIDDEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|iframe)(?=[\s/>])[^>]*(?<!/)>.*?</\1\s*>"
    rf"|<(/?)(noscript|template|svg|select)(?=[\s/>])({_ATTRIBUTES}|[^>]*)>",
    re.IGNORECASE | re.DOTALL,
)
HIDDEN_TAGS = frozenset(("noscript", "template", "svg", "select"))
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")

BLOCK_TAGS = frozenset(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 "
    "h6 header hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul html head".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when a new one of the listed kind begins in the same parent.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
#: Elements that are meant for the main text; elements around one are told apart by a feature of their own.
MAIN_TAGS = frozenset(("article", "main"))
#: The first feature numbers: no text, mostly links, mostly plain text, and around a main element.
AROUND_MAIN = 3
PLAIN_FEATURES = 4
N_FEATURES = 1 << 14


@lru_cache(maxsize=20_000)
def _features(tag: str, attributes: str) -> tuple[int, ...]:
    """Feature numbers of an element: its tag and the words of its class, id and role."""
    names = " ".join("".join(m) for m in _NAMES.findall(attributes)) if "=" in attributes else ""
    words = {f".{w}" for w in _WORD.findall(names.lower())}
    return tuple(PLAIN_FEATURES + crc32(x.encode()) % (N_FEATURES - PLAIN_FEATURES) for x in {tag, *words})


@dataclass
class Tree:
    """Nodes of one or more pages in document order, and the pieces of text they hold."""

    parent: list[int] = field(default_factory=list)
    depth: list[int] = field(default_factory=list)
    features: list[tuple[int, ...]] = field(default_factory=list)
    letters: list[int] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)
    pieces: list[tuple[int, int, str]] = field(default_factory=list)  # (node, block, text)
    around: list[bool] = field(default_factory=list)

    def add(self, parent: int, tag: str = "", attributes: str = "") -> int:
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1 if parent >= 0 else 0)
        self.features.append(_features(tag, attributes) if tag else ())
        self.letters.append(0)
        self.linked.append(0)
        self.around.append(False)
        if tag in MAIN_TAGS:
            while parent >= 0 and not self.around[parent]:
                self.around[parent] = True
                parent = self.parent[parent]
        return len(self.parent) - 1


def _hidden_elements(page: str) -> dict[int, int]:
    """Start and end of each hidden element that is closed; an opening tag belongs to the next free closing tag."""
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = {tag: [] for tag in HIDDEN_TAGS}
    for found in _HIDDEN.finditer(page):
        closing, tag, attributes = found.group(2, 3, 4)
        if not tag:
            continue
        starts = opened[tag.lower()]
        if closing:
            if starts:
                ends[starts.pop()] = found.end()
        elif tag.lower() == "svg" and attributes.endswith("/"):
            ends[found.start()] = found.end()
        else:
            starts.append(found.start())
    return ends


@lru_cache(maxsize=1_000)
def _ended_by(tag: str) -> tuple[str, ...]:
    """Open elements that a new element of this kind ends."""
    return (*[name for name, by in CLOSED_BY.items() if tag in by], *(("p",) if tag in BLOCK_TAGS else ()))


def parse_page(page: str, tree: Tree) -> None:
    """Append a page's elements and texts to the tree; markup that was never closed is closed where it must be."""
    root = tree.add(-1)
    open_tags: list[tuple[str, int]] = [("", root)]  # (tag, node that holds the text inside it)
    count: Counter[str] = Counter()  # open elements by tag, so that tags which match none cost nothing

    def close(place: int) -> int:
        """Close all elements from a place on; returns how many of them were links."""
        links = 0
        for tag, _ in open_tags[place:]:
            count[tag] -= 1
            links += tag == "a"
        del open_tags[place:]
        return links

    block, links, at = 0, 0, 0
    hidden = _hidden_elements(page)
    while found := _MARKUP.search(page, at):
        if found.start() > at:
            _text(tree, open_tags[-1][1], block, page[at : found.start()], links)
        at = hidden.get(found.start(), found.end())
        closing, tag, attributes = found.group(2, 3, 4) if found.group(3) else found.group(5, 6, 7)
        if not tag or (tag := tag.lower()) in HIDDEN_TAGS:
            continue
        is_block = tag in BLOCK_TAGS
        if tag == "br":
            _text(tree, open_tags[-1][1], block, " ", 0)
        block += is_block
        if closing:
            if count[tag] > 0:
                place = len(open_tags) - 1
                while open_tags[place][0] != tag:
                    place -= 1
                links -= close(place)
        elif tag not in VOID_TAGS:
            ended = _ended_by(tag)
            for place in range(len(open_tags) - 1, 0, -1) if ended and any(count[name] > 0 for name in ended) else ():
                name = open_tags[place][0]
                if name in ended:
                    links -= close(place)
                    break
                if name in BLOCK_TAGS:
                    break
            node = open_tags[-1][1]
            if is_block or _NAMES.search(attributes):
                node = tree.add(node, tag, attributes)
            open_tags.append((tag, node))
            count[tag] += 1
            links += tag == "a"
    if at < len(page):
        _text(tree, open_tags[-1][1], block, page[at:], links)


def _text(tree: Tree, node: int, block: int, text: str, links: int) -> None:
    tree.pieces.append((node, block, text))
    tree.letters[node] += len(text)
    if links:
        tree.linked[node] += len(text)


@dataclass
class PageModel:
    own: np.ndarray  # log odds of content by feature
    tie: np.ndarray  # log potential by label of parent and child


def _inputs(tree: Tree) -> tuple[np.ndarray, np.ndarray]:
    """Node and feature number of every feature of every node."""
    letters, linked = np.array(tree.letters), np.array(tree.linked)
    bins = np.where(letters == 0, 0, np.where(2 * linked > letters, 1, 2))
    nodes = np.repeat(np.arange(len(bins)), [len(f) for f in tree.features])
    flat = np.fromiter((x for f in tree.features for x in f), np.int64, len(nodes))
    around = np.flatnonzero(tree.around)
    return np.concatenate([np.arange(len(bins)), nodes, around]), np.concatenate([bins, flat, np.full(len(around), AROUND_MAIN)])


def content_marginals(model: PageModel, tree: Tree) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each node to be content, and the joint chances of its parent's label and its own."""
    n = len(tree.parent)
    nodes, features = _inputs(tree)
    belief = np.zeros((n, 2))
    belief[:, 1] = np.bincount(nodes, model.own[features], n)
    parent, depth = np.array(tree.parent), np.array(tree.depth)
    order = np.argsort(depth, kind="stable")
    levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)
    up = np.zeros((n, 2))
    for level in reversed(levels[1:]):
        up[level] = np.logaddexp(model.tie[:, 0] + belief[level, :1], model.tie[:, 1] + belief[level, 1:])
        up[level] -= up[level].max(1, keepdims=True)
        np.add.at(belief, parent[level], up[level])
    joint = np.zeros((n, 2, 2))
    for level in levels[1:]:
        above = belief[parent[level]] - up[level]  # what the parent believes without this child
        both = above[:, :, None] + model.tie + belief[level][:, None, :]
        both = np.exp(both - both.max((1, 2), keepdims=True))
        joint[level] = both / both.sum((1, 2), keepdims=True)
        down = np.logaddexp(above[:, :1] + model.tie[0], above[:, 1:] + model.tie[1])
        belief[level] += down - down.max(1, keepdims=True)
    return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -40, 40))), joint


def fit_pages(tree: Tree, labels: np.ndarray, rounds: int = 250, penalty: float = 1e-5) -> PageModel:
    """Maximise the likelihood of the labelled nodes by gradient steps of adaptive size."""
    model = PageModel(np.zeros(N_FEATURES), np.zeros((2, 2)))
    nodes, features = _inputs(tree)
    parent = np.array(tree.parent)
    inner = parent >= 0
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[parent[inner]], labels[inner]), 1)
    moment, square = np.zeros(N_FEATURES + 4), np.zeros(N_FEATURES + 4)
    for i in range(1, rounds + 1):
        chance, joint = content_marginals(model, tree)
        own = np.bincount(features, (labels - chance)[nodes], N_FEATURES)
        slope = np.concatenate([own, (seen - joint.sum(0)).ravel()]) / len(labels)
        slope -= penalty * np.concatenate([model.own, model.tie.ravel()])
        moment = 0.9 * moment + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        move = 0.1 * (moment / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
        model.own += move[:N_FEATURES]
        model.tie += move[N_FEATURES:].reshape(2, 2)
    return model


#: Elements that hold the main text of the labelled pages, and those that hold everything else.
CONTENT_ELEMENTS = (
    "article", "main", 'div class="content"', 'div id="content"', 'div class="post"', 'div class="entry-content"',
    'div class="article-body"', 'div id="main"', 'section class="story"', 'div class="text"', 'div role="main"',
    'article class="post"', 'main id="main-content"',
)
OTHER_ELEMENTS = (
    "nav", "header", "footer", "aside", "form", "menu", 'div class="ad"', 'div class="ads"', 'div class="advert"',
    'div class="advertisement"', 'div class="banner"', 'div class="promo"', 'div class="sponsored"',
    'div class="menu"', 'div id="menu"', 'div class="navigation"', 'div class="nav"', 'div class="navbar"',
    'ul class="breadcrumb"', 'ul class="breadcrumbs"', 'div class="header"', 'div id="header"', 'div class="footer"',
    'div id="footer"', 'div class="copyright"', 'div class="sidebar"', 'div id="sidebar"', 'div class="widget"',
    'div class="related"', 'div class="recommended"', 'div class="share"', 'div class="social"',
    'div class="cookie"', 'div class="cookies"', 'div class="cookie-banner"', 'div class="consent"',
    'div class="notice"', 'div role="alert"', 'div class="popup"', 'div class="modal"', 'div class="newsletter"',
    'div class="subscribe"', 'div class="login"', 'div class="search"', 'div class="comment"',
    'div class="comments"', 'section class="comments"', 'section id="comments"', 'ol class="comment-list"',
    'div class="reply"', 'div role="navigation"', 'div role="banner"', 'div role="contentinfo"',
    'div class="gdpr"', 'div class="privacy"', 'div class="topbar"', 'div class="toolbar"', 'div class="masthead"', 'div class="subnav"',
    'div id="disqus_thread"', 'div id="respond"', 'div class="discussion"', 'div class="responses"', 'div class="sponsor"',
    'div role="complementary"', 'div class="pagination"', 'div class="tags"', 'div class="disclaimer"', 'span class="ad"', 'span class="share"',
)


def labelled_pages(pages: int = 300, seed: int = 7) -> tuple[Tree, np.ndarray]:
    """Made-up pages whose nodes are known to be content or not.

    Each page has one region of main text among several other regions; now and then another region lies inside
    the main text, as adverts do.  Both kinds hold the same plain elements, so only structure tells them apart.
    Some pages are laid out with a table, whose cells have no names; there menus are told by their links.
    """
    rng = random.Random(seed)
    tree, labels = Tree(), []

    def region(parent: int, element: str, label: int, depth: int = 0, links: float = 0.4) -> None:
        tag, _, attributes = element.partition(" ")
        node = tree.add(parent, tag, attributes)
        labels.append(label)
        for _ in range(rng.randint(1, 6)):
            inner = rng.choice(("p", "p", "p", "h1", "h2", "ul", "ol", "li", "div", "section", "blockquote", "table", "figure", "pre"))
            child = tree.add(node, inner)
            labels.append(label)
            tree.letters[child] = rng.randint(2, 400)
            tree.linked[child] = tree.letters[child] * (rng.random() < (0.05 if label else links))
            if inner in ("ul", "ol", "table", "div", "section"):
                tree.letters[child] = tree.linked[child] = 0
                leaf = tree.add(child, {"ul": "li", "ol": "li", "table": "tr"}.get(inner, "p"))
                labels.append(label)
                tree.letters[leaf] = rng.randint(2, 400)
        if label and depth == 0 and rng.random() < 0.4:
            region(node, rng.choice(OTHER_ELEMENTS), 0, 1)

    for _ in range(pages):
        bare = int(rng.random() < 0.25)  # main text without an element of its own
        outer = tree.add(-1)
        labels.append(bare)
        for tag in ("html", "body"):
            outer = tree.add(outer, tag)
            labels.append(bare)
        if rng.random() < 0.5:
            outer = tree.add(outer, "div", rng.choice(("", 'class="page"', 'class="container"', 'id="wrapper"')))
            labels.append(bare)
        layout = not bare and rng.random() < 0.15
        if layout:
            outer = tree.add(outer, "table")
            labels.append(0)
        others = [rng.choice(OTHER_ELEMENTS) for _ in range(rng.randint(0 if bare else 1, 6))]
        place, row = rng.randint(0, len(others)), -1
        for element in [*others[:place], "", *others[place:]]:
            if layout:
                if row < 0 or rng.random() < 0.5:
                    row = tree.add(outer, "tr")
                    labels.append(0)
                region(row, "td", int(not element), links=0.95)
            elif element or not bare:
                region(outer, element or rng.choice(CONTENT_ELEMENTS), int(not element))
            for _ in range(0 if element or not bare else rng.randint(1, 6)):
                child = tree.add(outer, rng.choice(("p", "p", "p", "h1", "h2", "blockquote")))
                labels.append(1)
                tree.letters[child] = rng.randint(2, 400)
    return tree, np.array(labels)


def page_texts(model: PageModel, pages: list[str | None]) -> list[str]:
    """Main text of each page: its content blocks in page order, one per line, white space made single spaces."""
    tree, ends = Tree(), []
    for page in pages:
        parse_page(page or "", tree)
        ends.append(len(tree.pieces))
    content = (content_marginals(model, tree)[0] >= 0.5).tolist()
    out, at = [], 0
    for end in ends:
        blocks: dict[int, list[str]] = {}
        for node, block, text in tree.pieces[at:end]:
            if content[node]:
                blocks.setdefault(block, []).append(text)
        # References are decoded piece by piece: markup between the parts of one keeps them apart.
        lines = (" ".join("".join(map(html.unescape, b)).split()) for b in blocks.values())
        out.append("\n".join(line for line in lines if line))
        at = end
    return out


def extract_pages(pages: DataFrame, key: str = "page_id", source: str = "html") -> DataFrame:
    """Main text of every page from its whole source: ``key`` and ``text``.

    Menus, headers, footers, side bars, notices, adverts, forms, comments, scripts and styles are left out.  A
    null or empty source, or one without main text, gives an empty text.  Repeated rows are extracted each; other
    columns are not read.
    """
    shared = pages.sparkSession.sparkContext.broadcast(fit_pages(*labelled_pages()))

    def compute(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = page_texts(shared.value, batch.column(1).to_pylist())
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["key", "text"])

    rows = pages.select(F.col(key).alias("key"), F.col(source).alias("source"))
    schema = "text string"
    return map_texts(rows, "source", compute, schema, limit=1 << 20).withColumnRenamed("key", key)

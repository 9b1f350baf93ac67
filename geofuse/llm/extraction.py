"""Main text of web pages, from a conditional random field over their blocks of text.

A page is read as a sequence of leaf blocks: runs of text with no block-level tag inside. Each block has
features of its ancestors (tags, and words in their class and id) and of its own text. A linear chain
weighs these and how labels follow each other, and Viterbi's algorithm finds the likeliest labels.
The weights are fitted to labelled pages: labelled_pages() lays given texts out as articles amid menus,
notices, adverts, forms and comments in many arrangements, so the label of every block is known.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from dataclasses import dataclass, field
from html import escape
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geofuse.llm.frames import add_from_text

#: Pages whose texts fill the labelled pages, chosen by a hash of the address, and labelled pages made from them.
SAMPLE_PAGES, LABELLED_PAGES = 100, 600

#: Texts of several lengths that labelled pages hold besides, for samples with hardly any text.
FILLING = [" ".join(["Word", *["word"] * n]) + "." * (n > 4) for n in (0, 1, 3, 7, 15, 30, 60)]

UNSEEN = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object", "canvas"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split())
TAGS = "article main section header footer nav aside form ul ol li dl table h1 h2 h3 h4 h5 h6 p div blockquote pre figure figcaption button select textarea fieldset address details dialog".split()
CONTENT_WORDS = "content article post entry story text main prose".split()
OTHER_WORDS = {
    "nav": "nav menu navbar breadcrumb toc pagination tab".split(),
    "header": "header masthead topbar logo branding".split(),
    "footer": "footer copyright legal colophon".split(),
    "aside": "sidebar aside related widget recommended trending popular rail".split(),
    "notice": "cookie consent notice gdpr alert popup modal overlay".split(),
    "advert": "ad advert advertisement sponsor sponsored promo banner".split(),
    "form": "form newsletter subscribe login signup search".split(),
    "comments": "comment reply discussion disqus respond reader".split(),
    "share": "share social follow".split(),
}
WORDS = [*CONTENT_WORDS, *(w for own in OTHER_WORDS.values() for w in own)]
TEXT_FEATURES = ["short", "medium", "long", "ends a sentence", "mostly links", "some links", "first", "bias"]
FEATURES = {name: k for k, name in enumerate([*(f"<{t}>" for t in TAGS), *WORDS, *TEXT_FEATURES])}


@dataclass
class Block:
    text: str
    features: list[int]
    marked: bool = False  # holds the mark of labelled pages


@dataclass
class Open:
    """An open tag, with the features that it and the tags around it give to blocks inside."""

    tag: str
    own: frozenset[int]
    features: frozenset[int]
    marked: bool


class BlockReader(HTMLParser):
    """Collects the leaf blocks of a page. Tags may be unclosed or close in the wrong order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[Open] = []
        self.parts: list[str] = []
        self.number: Counter[str] = Counter()  # open tags of each kind
        self.unseen = self.links = self.linked = 0

    def push(self, tag: str, own: frozenset[int], marked: bool) -> None:
        around = self.open[-1] if self.open else Open("", frozenset(), frozenset(), False)
        self.open.append(Open(tag, own, around.features | own, marked or around.marked))
        self.number[tag] += 1
        self.unseen += tag in UNSEEN

    def pop(self) -> Open:
        last = self.open.pop()
        self.number[last.tag] -= 1
        self.unseen -= last.tag in UNSEEN
        return last

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID or tag in INLINE:
            self.links += tag == "a"
            if tag in ("br", "hr"):
                self.parts.append(" ")
            return
        self.end_block()
        if tag in ("body", "article", "main") and self.unseen:  # an unclosed head ends here
            left = [self.pop() for _ in range(len(self.open))]
            for o in reversed(left):
                if o.tag not in UNSEEN:
                    self.push(o.tag, o.own, o.marked)
        if tag in ("p", "li") and self.open and self.open[-1].tag == tag:
            self.pop()
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        found = {f"<{tag}>", *(w if w in WORDS else w.removesuffix("s") for w in re.split("[^a-z]+", names))}
        own = frozenset(FEATURES[w] for w in found if w in FEATURES and w not in TEXT_FEATURES)
        self.push(tag, own, any(k == "data-main" for k, _ in attrs))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID or tag in INLINE:
            self.handle_starttag("br" if tag == "br" else "img", [])

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in INLINE or tag in VOID:
            return
        self.end_block()
        while self.number[tag] and self.pop().tag != tag:
            pass

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append(data)
            self.linked += len(data) * (self.links > 0)

    def end_block(self) -> None:
        raw = "".join(self.parts)
        if text := " ".join(raw.split()):
            words = text.count(" ") + 1
            own = ["short" if words < 6 else "medium" if words < 25 else "long", "bias"]
            own += ["ends a sentence"] * (text[-1] in ".!?…\"”»") + ["first"] * (not self.blocks)
            own += ["mostly links"] * (2 * self.linked > len(raw)) + ["some links"] * (0 < 2 * self.linked <= len(raw))
            features = {FEATURES[f] for f in own} | (self.open[-1].features if self.open else set())
            self.blocks.append(Block(text, sorted(features), bool(self.open) and self.open[-1].marked))
        self.parts, self.linked, self.links = [], 0, 0


def read_blocks(html: str) -> list[Block]:
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks


def labelled_pages(texts: list[str], number: int, seed: int = 3) -> list[list[Block]]:
    """Pages laid out from the texts; blocks of the article are marked."""
    pick = random.Random(seed)

    def some(low: int, high: int) -> list[str]:
        return [escape(pick.choice(texts)) for _ in range(pick.randint(low, high))]

    def cut(text: str, words: int) -> str:
        return " ".join(text.split()[:words])

    def other(kind: str) -> str:
        tag = {"nav": "nav", "header": "header", "footer": "footer", "aside": "aside", "form": "form"}.get(kind)
        named = tag is None or pick.random() < 0.5
        tag = "div" if tag is None or pick.random() < 0.4 else tag
        names = f' {pick.choice(["class", "id"])}="{pick.choice(OTHER_WORDS[kind])}"' if named or tag == "div" else ""
        if kind in ("nav", "share") or kind in ("footer", "aside") and pick.random() < 0.4:
            inner = "<ul>" + "".join(f"<li><a href='/'>{cut(t, pick.randint(1, 5))}</a></li>" for t in some(2, 8)) + "</ul>"
        elif kind in ("comments", "aside", "notice", "advert"):
            inner = "".join(f"<p>{cut(t, pick.randint(3, 60))}</p>" if pick.random() < 0.6 else f"<div>{t}</div>" for t in some(1, 4))
        else:
            inner = "".join(f"<{t}>{cut(x, pick.randint(1, 20))}</{t}>" for x in some(1, 3) for t in [pick.choice(["div", "p", "h2", "label", "button"])])
        return f"<{tag}{names}>{inner}</{tag}>"

    pages = []
    for _ in range(number):
        tag = pick.choice(["article", "article", "main", "div", "section"])
        names = f' class="{pick.choice(CONTENT_WORDS)}"' if tag in ("div", "section") or pick.random() < 0.3 else ""
        body = [f"<h1 data-main>{cut(some(1, 1)[0], pick.randint(1, 12))}</h1>"] * (pick.random() < 0.8)
        for t in some(1, 9):
            inner = pick.choice(["p"] * 8 + ["h2", "li", "blockquote", "pre", "td"])
            body.append(f"<{inner} data-main>{cut(t, pick.choice([2, 8, 30, 10**6]))}</{inner}>")
            if pick.random() < 0.08:
                body.append(other(pick.choice(["advert", "aside", "share", "form", "notice"])))
        if pick.random() < 0.2:
            body.append(other("comments"))
        some_before = pick.choice([0, 0.5, 0.5])  # a third of the pages begin with their article
        before = [other(k) for k in ("notice", "header", "nav", "advert", "form", "aside") if pick.random() < some_before]
        after = [other(k) for k in ("share", "comments", "aside", "form", "advert", "notice", "footer") if pick.random() < 0.5]
        pick.shuffle(before)
        pages.append(read_blocks(f"<body>{''.join(before)}<{tag}{names}>{''.join(body)}</{tag}>{''.join(after)}</body>"))
    return pages


@dataclass
class Chain:
    """Weights of a linear chain over two labels, 1 for the main text."""

    features: np.ndarray = field(default_factory=lambda: np.zeros((len(FEATURES), 2)))
    follow: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def weights(self, blocks: list[Block]) -> np.ndarray:
        return np.array([self.features[b.features].sum(axis=0) for b in blocks])

    def labels(self, blocks: list[Block]) -> list[int]:
        """The likeliest sequence of labels (Viterbi)."""
        if not blocks:
            return []
        (a, b), (c, d) = self.follow.tolist()
        each = self.weights(blocks).tolist()
        zero, one = each[0]
        came = []
        for w0, w1 in each[1:]:
            came.append((zero + a < one + c, zero + b < one + d))
            zero, one = max(zero + a, one + c) + w0, max(zero + b, one + d) + w1
        path = [int(one > zero)]
        for back in reversed(came):
            path.append(int(back[path[-1]]))
        return path[::-1]

    def expected(self, blocks: list[Block]) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of each block's labels, and the expected number of each pair of neighbours."""
        each, n = self.weights(blocks), len(blocks)
        ahead, behind = np.zeros((n, 2)), np.zeros((n, 2))
        ahead[0] = each[0]
        for k in range(1, n):
            ahead[k] = np.logaddexp(ahead[k - 1, 0] + self.follow[0], ahead[k - 1, 1] + self.follow[1]) + each[k]
            behind[n - 1 - k] = np.logaddexp(*(self.follow + each[n - k] + behind[n - k]).T)
        total = np.logaddexp(*ahead[-1])
        pairs = ahead[:-1, :, None] + self.follow + (each[1:] + behind[1:])[:, None, :]
        return np.exp(ahead + behind - total), np.exp(pairs - total).sum(axis=0)


def fit(pages: list[list[Block]], passes: int = 6, rate: float = 0.2, decay: float = 1e-4) -> Chain:
    """Maximise the likelihood of the marks with Adagrad."""
    chain, order = Chain(), random.Random(5)
    squares = [np.full_like(chain.features, 1e-2), np.full_like(chain.follow, 1e-2)]
    pages = [p for p in pages if p]
    for _ in range(passes):
        order.shuffle(pages)
        for blocks in pages:
            likely, pairs = chain.expected(blocks)
            truth = np.array([int(b.marked) for b in blocks])
            slope, follow = decay * chain.features, pairs + decay * chain.follow
            for b, given in zip(blocks, likely - np.eye(2)[truth], strict=True):
                slope[b.features] += given
            np.add.at(follow, (truth[:-1], truth[1:]), -1)
            for weights, gradient, square in zip((chain.features, chain.follow), (slope, follow), squares, strict=True):
                square += gradient**2
                weights -= rate * gradient / np.sqrt(square)
    return chain


def main_text(html: str, chain: Chain) -> str:
    """The blocks labelled as main text, in page order, with an empty line between them."""
    blocks = read_blocks(html)
    return "\n\n".join(b.text for b, label in zip(blocks, chain.labels(blocks), strict=True) if label)


def train(pages: DataFrame) -> Chain:
    """Fit to labelled pages that are filled with the texts of at most SAMPLE_PAGES rows of column html."""
    known = pages.filter("html is not null").select("html", F.xxhash64("html").alias("h"))
    # Hashes come first, so that tasks don't send on pages that aren't chosen.
    chosen = [r["h"] for r in known.select("h").distinct().orderBy("h").limit(SAMPLE_PAGES).collect()]
    rows = known.filter(F.col("h").isin(chosen)).groupBy("h").agg(F.first("html").alias("html")).orderBy("h").collect()
    texts = [b.text for r in rows for b in read_blocks(r["html"])]
    return fit(labelled_pages(texts + FILLING, LABELLED_PAGES))


def extract(pages: DataFrame, chain: Chain) -> DataFrame:
    """pages without html, with text; null and empty pages, and those without main text, give an empty one."""

    def compute(htmls: pa.Array) -> list[pa.Array]:
        return [pa.array([main_text(h, chain) for h in htmls.to_pylist()], pa.string())]

    return add_from_text(pages, compute, "text string", text="html", drop=("html",))

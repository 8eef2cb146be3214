"""Main text of web pages, by a recurrent network that labels every block.

A page is read as a sequence of blocks, the texts between block-level tags.
Each block becomes a vector of its tag path (names, classes and ids of the
elements around it) and of its words, both hashed.  A bidirectional LSTM in
numpy reads the whole sequence and says for every block whether it belongs to
the article, knowing all that comes before and after it.

The network learns from made-up layouts, with the names that menus, notices,
adverts, forms and comments commonly have.  Their texts come from a sample of
the pages: the article where semantic elements mark one, else the long blocks.
Sampled pages with such elements are learned from as they are, too.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pages to learn from, about, and the most characters one of them may have, which bounds what is gathered.
SAMPLE_PAGES, SAMPLE_CHARS = 240, 200_000
#: Made-up layouts to learn from, and the most pieces of sampled pages beside them; blocks in a piece.
LAYOUTS, SAMPLE_PIECES, PIECE = 720, 1_000, 60
#: Passes over the pieces; pieces per training step.
EPOCHS, STEP = 10, 24
#: Hash buckets of path names and of words; units per direction.
PATH_BUCKETS, WORD_BUCKETS, UNITS = 512, 32, 16
SIZE = PATH_BUCKETS + WORD_BUCKETS + 3
#: Blocks that are turned into vectors together, and that are labelled together unless one page has more.
SLICE, TOGETHER = 2_048, 8_192
#: Words that make a block count as prose where no element marks the article.
LONG_BLOCK = 12

#: Markup from "<" to its end, or to the end of the page.  No part is read twice, however damaged the page is.
TOKEN = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|[!?][^>]*+(?:>|\Z)"
    r"|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z))",
    re.S,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*+=\s*+(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements whose content is no text of the page; the first three hold everything up to their end tag, even if there is none.
RAW = set("script style textarea".split())
HIDDEN = {tag: re.compile(rf"</{tag}\b[^>]*+>", re.I) for tag in [*sorted(RAW), "template", "noscript", "select", "svg"]}
DECIMAL = re.compile("&#0*([0-9]+)")
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr br img".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: A new one of these ends an open one.
ALONE = set("p li dt dd tr td th option".split())

ARTICLE = ["article", "main", "main article", "div content", "div article body", "div post", "div entry content", "section story", "div main text", "div", "section"]
SURROUNDINGS = {
    "menu": ["nav ul li a", "div menu ul li a", "ul navigation li a", "div navbar a", "div breadcrumbs a", "header nav a", "ol pagination li a"],
    "text": [
        "header", "header p", "div header", "div masthead", "footer", "footer p", "div footer", "div copyright", "aside", "aside p", "div sidebar", "div sidebar p", "div widget",
        "div ad", "div ads", "div advert", "div advertisement", "div banner", "div sponsored", "div promo", "div cookie", "div cookie notice p", "div consent banner", "div notice",
        "div alert", "div popup", "div modal", "form", "form p", "form label", "div newsletter", "div subscribe", "div login", "div search", "button", "div related", "div related li a",
        "div recommended", "div share", "div social", "section comments p", "div comments", "div comment p", "ol comments li p", "div comment body p", "div disqus", "head title", "div tags",
    ],
}
INSIDE = ["p", "p", "p", "p", "h1", "h2", "ul li", "blockquote p", "table tr td", "pre", "div", "figure figcaption", ""]
SEMANTIC_IN = {"article", "main"}
SEMANTIC_OUT = {"nav", "footer", "header", "aside", "form", "head", "ad", "comments"}


class Block(NamedTuple):
    """A text with the hashed names of the elements around it (one bit each), and the share of it in links."""

    path: int
    text: str
    links: float
    in_article: bool = False


class Element(NamedTuple):
    """An open element; all but its tag includes what the elements around it add."""

    tag: str
    path: int
    article: bool
    outside: bool


@lru_cache(100_000)
def path_bits(names: str) -> int:
    bits = 0
    for name in names.split():
        bits |= 1 << crc32(name.encode()) % PATH_BUCKETS
    return bits


def element_names(tag: str, attributes: str) -> str:
    """The tag and the words of its class, id and role, in lower case."""
    names = " ".join(part for found in NAMES.findall(attributes) for part in found)
    return " ".join([tag, *re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower())])


def decoded(text: str) -> str:
    """Character references decoded, white space made one space; numbers are cut to eight digits, beyond any character."""
    if "&#" in text:
        text = DECIMAL.sub(lambda number: "&#" + number[1][:8], text)
    return " ".join(html.unescape(text).split())


def read_blocks(page: str) -> list[Block]:
    """Every block with text, in page order.

    One forward pass: the time grows with the length of the page, whatever is
    unclosed, unquoted or nested in it.
    """
    blocks, text, linked, at, link = [], [], 0, 0, 0
    open_, count, endless = [Element("", 0, False, False)], Counter(), set()

    def close() -> None:
        nonlocal linked
        joined = decoded("".join(text))
        if joined:
            around = open_[-1]
            blocks.append(Block(around.path, joined, min(1.0, linked / len(joined)), around.article and not around.outside))
        text.clear()
        linked = 0

    def leave(tag: str) -> None:
        """End the innermost open ``tag`` and all within it."""
        while count[tag]:
            last = open_.pop().tag
            count[last] -= 1
            if last == tag:
                break

    while token := TOKEN.search(page, at):
        if token.start() > at:
            text.append(page[at : token.start()])
            linked += (token.start() - at) * (link > 0)
        at = token.end()
        tag, ends = (token[2] or "").lower(), bool(token[1])
        if not tag:
            continue
        if tag in HIDDEN:
            if not ends and tag not in endless and not (tag == "svg" and token[3].endswith("/")):
                end = HIDDEN[tag].search(page, at)
                if end or tag in RAW:
                    at = end.end() if end else len(page)
                else:
                    endless.add(tag)
            continue
        if tag in INLINE:
            link = max(0, link + (-1 if ends else 1)) if tag == "a" else link
            if tag in ("br", "img"):
                text.append(" ")
            continue
        close()
        if ends:
            leave(tag)
        elif tag not in VOID:
            replaced = tag if tag in ALONE else "p" if open_[-1].tag == "p" else None
            if replaced and any(element.tag == replaced for element in open_[-3:]):
                leave(replaced)
            names, around = element_names(tag, token[3]), open_[-1]
            words = set(names.split())
            open_.append(Element(tag, around.path | path_bits(names), around.article or bool(words & SEMANTIC_IN), around.outside or bool(words & SEMANTIC_OUT)))
            count[tag] += 1
            link = 0
    text.append(page[at:])
    close()
    return blocks


def vectors(blocks: list[Block]) -> np.ndarray:
    """One row per block: path names, words, share of links, length, and whether it ends like a sentence."""
    out = np.zeros((len(blocks), SIZE), np.float32)
    paths = np.frombuffer(b"".join(block.path.to_bytes(PATH_BUCKETS // 8, "little") for block in blocks), np.uint8)
    out[:, :PATH_BUCKETS] = np.unpackbits(paths.reshape(len(blocks), PATH_BUCKETS // 8), axis=1, bitorder="little")
    for row, block in zip(out, blocks):
        words = block.text.encode("utf-8", "replace").split()
        row[PATH_BUCKETS : PATH_BUCKETS + WORD_BUCKETS] = np.bincount([crc32(word) % WORD_BUCKETS for word in words], minlength=WORD_BUCKETS) / max(1, len(words))
        row[-3:] = block.links, np.log1p(len(words)) / 5, block.text[-1] in ".!?"
    return out


class BlockLabeller:
    """Bidirectional LSTM with one output per block."""

    def __init__(self, seed: int = 1) -> None:
        random = np.random.default_rng(seed)
        self.weights = {}
        for way in ("ahead", "back"):
            self.weights[way + "_in"] = random.normal(0, 0.1, (SIZE, 4 * UNITS)).astype(np.float32)
            self.weights[way + "_state"] = random.normal(0, 0.2, (UNITS, 4 * UNITS)).astype(np.float32)
            self.weights[way + "_bias"] = np.repeat(np.float32([0, 1, 0, 0]), UNITS)
        self.weights["out"] = random.normal(0, 0.2, 2 * UNITS + 1).astype(np.float32)

    def _enter(self, way: str, x: np.ndarray) -> np.ndarray:
        return x @ self.weights[way + "_in"] + self.weights[way + "_bias"]

    def _run(self, way: str, inner: np.ndarray, mask: np.ndarray, kept: list | None = None) -> np.ndarray:
        """States of one direction for what enters it (steps, pages, 4 x UNITS); padding passes a state on.

        Learning needs all that a step worked out; it is added to ``kept``.
        """
        steps, pages = mask.shape
        h, c = np.zeros((2, pages, UNITS), np.float32)
        states = np.empty((steps, pages, UNITS), np.float32)
        for t in range(steps) if way == "ahead" else reversed(range(steps)):
            z = inner[t] + h @ self.weights[way + "_state"]
            gates = 1 / (1 + np.exp(-z[:, : 3 * UNITS]))
            i, f, o = gates[:, :UNITS], gates[:, UNITS : 2 * UNITS], gates[:, 2 * UNITS :]
            g, live = np.tanh(z[:, 3 * UNITS :]), mask[t][:, None]
            new = f * c + i * g
            squashed = np.tanh(new)
            if kept is not None:
                kept.append((t, h, c, i, f, o, g, squashed, live))
            h, c = np.where(live, o * squashed, h), np.where(live, new, c)
            states[t] = h
        return states

    def scores(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """Probability that each block belongs to the article, for every page."""
        mask = np.arange(max(map(len, pages)))[:, None] < np.array([len(blocks) for blocks in pages])
        inner = {way: np.zeros((*mask.shape, 4 * UNITS), np.float32) for way in ("ahead", "back")}
        for column, blocks in enumerate(pages):
            for i in range(0, len(blocks), SLICE):
                x = vectors(blocks[i : i + SLICE])
                for way, entered in inner.items():
                    entered[i : i + len(x), column] = self._enter(way, x)
        both = np.concatenate([self._run(way, entered, mask) for way, entered in inner.items()], axis=2)
        p = 1 / (1 + np.exp(-(both @ self.weights["out"][:-1] + self.weights["out"][-1])))
        return [p[: len(blocks), column] for column, blocks in enumerate(pages)]

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy, by going back through all steps."""
        steps = {"ahead": [], "back": []}
        both = np.concatenate([self._run(way, self._enter(way, x), mask, kept) for way, kept in steps.items()], axis=2)
        p = 1 / (1 + np.exp(-(both @ self.weights["out"][:-1] + self.weights["out"][-1])))
        error = (p - y) * mask / mask.sum()
        out = {"out": np.r_[np.einsum("tp,tpu->u", error, both), error.sum()]}
        for way, part in (("ahead", slice(0, UNITS)), ("back", slice(UNITS, 2 * UNITS))):
            from_out = error[:, :, None] * self.weights["out"][:-1][part]
            dz_all, recurrent = np.zeros((*mask.shape, 4 * UNITS), np.float32), self.weights[way + "_state"]
            dh, dc, d_state = np.zeros_like(from_out[0]), np.zeros_like(from_out[0]), np.zeros_like(recurrent)
            for t, h, c, i, f, o, g, squashed, live in reversed(steps[way]):
                dh = dh + from_out[t]
                inner = np.where(live, dc + dh * o * (1 - squashed**2), 0)
                dz = np.concatenate([inner * g * i * (1 - i), inner * c * f * (1 - f), np.where(live, dh * squashed * o * (1 - o), 0), inner * i * (1 - g**2)], axis=1)
                dz_all[t] = dz
                d_state += h.T @ dz
                dh, dc = np.where(live, dz @ recurrent.T, dh), np.where(live, inner * f, dc)
            out |= {way + "_state": d_state, way + "_in": np.einsum("tps,tpz->sz", x, dz_all, optimize=True), way + "_bias": dz_all.sum((0, 1))}
        return out

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], epochs: int = EPOCHS, rate: float = 0.01, seed: int = 2) -> None:
        """Adam over (vectors, labels) of pages."""
        random, n = np.random.default_rng(seed), 0
        moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.weights.items()}
        for _ in range(epochs):
            order = random.permutation(len(pages))
            for i in range(0, len(pages), STEP):
                x, mask, y = padded([pages[j] for j in order[i : i + STEP]])
                n += 1
                for k, d in self.gradients(x, mask, y).items():
                    first, second = moments[k]
                    first += 0.1 * (d - first)
                    second += 0.01 * (d * d - second)
                    self.weights[k] = self.weights[k] - (rate * (first / (1 - 0.9**n)) / (np.sqrt(second / (1 - 0.99**n)) + 1e-8)).astype(np.float32)


def padded(pages: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    steps = max(len(x) for x, _ in pages)
    x, mask, y = np.zeros((steps, len(pages), SIZE), np.float32), np.zeros((steps, len(pages)), bool), np.zeros((steps, len(pages)), np.float32)
    for i, (rows, labels) in enumerate(pages):
        x[: len(rows), i], mask[: len(rows), i], y[: len(rows), i] = rows, True, labels
    return x, mask, y


def relaid(article: list[str], others: list[str], random: np.random.Generator) -> list[Block]:
    """Article texts in a layout of random names, with surroundings made of other texts before, within and after them."""
    pick = lambda some: some[int(random.integers(len(some)))]
    frame = "html body " + pick(["", "", "div page", "div wrapper", "div container"]) + " "
    main = frame + pick(ARTICLE) + " "

    def around(prefix: str) -> list[Block]:
        if random.random() < 0.3:
            path = path_bits(prefix + pick(SURROUNDINGS["menu"]))
            return [Block(path, " ".join(pick(others).split()[: int(random.integers(1, 4))]), 1.0) for _ in range(int(random.integers(2, 7)))]
        path = prefix + pick(SURROUNDINGS["text"])
        return [Block(path_bits(path), pick(others), float(path.endswith(" a"))) for _ in range(int(random.integers(1, 4)))]

    blocks = []
    for _ in range(int(random.integers(0, 5))):
        blocks += around(frame)
    for i, text in enumerate(article):
        blocks.append(Block(path_bits(main + (pick(["h1", "header h1", "h1 title"]) if i == 0 else pick(INSIDE))), text, 0.0, True))
        if random.random() < 0.06:
            blocks += around(main)
    for _ in range(int(random.integers(0, 5))):
        blocks += around(frame)
    return blocks


def article_texts(blocks: list[Block], random: np.random.Generator) -> list[str]:
    """Texts of a page to make articles of: the marked article, else the long blocks under headings of their own words."""
    marked = [block.text for block in blocks if block.in_article]
    if marked:
        return marked
    out = []
    for text in [block.text for block in blocks if block.links < 0.5 and len(block.text.split()) >= LONG_BLOCK]:
        if not out or random.random() < 0.2:
            out.append(" ".join(text.split()[: int(random.integers(1, 8))]))
        out.append(text)
    return out


def learn(pages: DataFrame, sample_pages: int = SAMPLE_PAGES, html_column: str = "html", seed: int = 4) -> BlockLabeller:
    """Labeller trained on about ``sample_pages`` pages of at most SAMPLE_CHARS characters, chosen by a hash of their html.

    Without any such page, or any with prose, the made-up layouts hold filler.
    """
    short = pages.select(html_column).filter(F.length(html_column).between(1, SAMPLE_CHARS))
    share = min(1.0, sample_pages / max(1, short.count()))
    chosen = short.filter(F.pmod(F.xxhash64(html_column), F.lit(1 << 20)) < share * (1 << 20)).orderBy(html_column).limit(2 * sample_pages)
    random = np.random.default_rng(seed)
    read = [read_blocks(row[0]) for row in chosen.toLocalIterator()]
    filler = " ".join(["text"] * 2 * LONG_BLOCK) + "."
    articles = [texts for blocks in read if (texts := article_texts(blocks, random))] or [["text", filler, filler]]
    others = [block.text for blocks in read for block in blocks] or ["text", filler]
    examples = [relaid(articles[i % len(articles)], others, random) for i in range(LAYOUTS)]
    pieces = [piece for blocks in examples for piece in cut(blocks)]
    marked = [piece for blocks in read if any(block.in_article for block in blocks) for piece in cut(blocks)]
    pieces += [marked[i] for i in random.permutation(len(marked))[:SAMPLE_PIECES]]
    labeller = BlockLabeller()
    labeller.fit([(vectors(blocks), np.array([block.in_article for block in blocks], np.float32)) for blocks in pieces])
    return labeller


def cut(blocks: list[Block]) -> list[list[Block]]:
    """All blocks in pieces that can be learned from together."""
    return [blocks[i : i + PIECE] for i in range(0, len(blocks), PIECE)]


def extract(pages: DataFrame, labeller: BlockLabeller, html_column: str = "html", out: str = "text") -> DataFrame:
    """Add the main text of every page: its article blocks in page order, joined by line breaks.

    Whole pages are read.  Null and empty pages, and pages without an article,
    have an empty text.  All rows and other columns stay.
    """

    @F.pandas_udf("string")
    def main_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = np.full(len(batch), "", object)
            for i in range(0, len(batch), 512):
                read = [read_blocks(page) if page else [] for page in batch.iloc[i : i + 512]]
                order = sorted((j for j, blocks in enumerate(read) if blocks), key=lambda j: len(read[j]))
                while order:
                    most = max(1, TOGETHER // len(read[order[-1]]))
                    some, order = order[-most:], order[:-most]
                    for j, scores in zip(some, labeller.scores([read[j] for j in some])):
                        texts[i + j] = "\n".join(block.text for block, p in zip(read[j], scores) if p >= 0.5)
            yield pd.Series(texts)

    return pages.withColumn(out, main_text(F.col(html_column)))

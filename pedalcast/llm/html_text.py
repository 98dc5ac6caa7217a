"""Main text of web pages by a conditional random field over their blocks.

A page is a sequence of leaf blocks: runs of text between block-level tags.
Each block's ancestor tags with their classes, and the look of its text, vote
for article or clutter; transitions let neighbours agree. Viterbi decoding
picks the likeliest labelling of the whole page.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pedalcast.llm.crf import Field, fit, summed, viterbi
from pedalcast.llm.words import slices

#: Table that the hashes of features share.
TABLE = 1 << 14

#: Tags whose content is never markup or text; without an end tag it is the rest.
_RAW = "script|style|iframe|textarea"
#: Tags whose content is not text of the page. Without an end tag they count as
#: empty, as does ``<svg/>``.
_SILENT = {tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE) for tag in ("noscript", "template", "select", "button", "svg")}
#: Tags that belong to the text around them; all others end a block.
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup"
    " time tt u var wbr".split()
)
#: Tags without content.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that end an open one of the same kind.
_REPEATED = frozenset("p li dt dd tr td th option".split())

#: A quote only opens a value behind a sign, and no tag goes on over the next one.
#: Nothing is tried twice, so broken markup takes no longer than sound markup.
_ATTRIBUTES = r"""(?:[^<>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+|["'])*+"""
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<title\b[^>]*>.*?(?:</title\s*>|(?=</head\s*>|<body\b)|\Z)"
    rf"|<(/?)([a-z][^\s/<>]*+)({_ATTRIBUTES})>|<[!?][^<>]*+>",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_PARTS = re.compile(r"[a-z]+")
_SIGNS = {
    "rights": re.compile(r"©|copyright|all rights", re.IGNORECASE),
    "notice": re.compile(r"cookie|subscribe|newsletter|sign in|log in|share|advert", re.IGNORECASE),
    "ends": re.compile(r"[.!?]['\")”]?$"),
}


class Block(NamedTuple):
    text: str
    features: list[int]


@lru_cache(maxsize=1 << 16)
def _feature(name: str) -> int:
    return zlib.crc32(name.encode()) % TABLE


class _OpenTags:
    """The open elements, with counts of their tags and marks, so that neither a
    block nor an end tag has to walk through them."""

    def __init__(self):
        self.all: list[tuple[str, list[str]]] = []
        self.outer: list[str] = []
        self.tags, self.marks = Counter(), Counter()

    def push(self, tag: str, marks: list[str]) -> None:
        self.all.append((tag, marks))
        self.tags[tag] += 1
        self.marks.update(marks)
        if tag not in _INLINE:
            self.outer.append(tag)

    def close(self, tag: str) -> None:
        """End the innermost element of this tag and all within it."""
        while self.tags[tag]:
            last, marks = self.all.pop()
            self.tags[last] -= 1
            for mark in marks:
                self.marks[mark] -= 1
                if not self.marks[mark]:
                    del self.marks[mark]
            if last not in _INLINE:
                self.outer.pop()
            if last == tag:
                break


def blocks(page: str) -> list[Block]:
    """Leaf blocks with text, in page order: white space is one space and
    character references are decoded. Broken markup closes what it can."""
    found, text, links = [], [], 0
    open_tags = _OpenTags()

    def end() -> None:
        nonlocal links
        own = " ".join(unescape("".join(text)).split())
        if own:
            own_tag = open_tags.outer[-1] if open_tags.outer else ""
            look = ["any", f"own {own_tag}", f"size {min(len(own).bit_length(), 10)}", f"linked {links * 40 > len(own)}"]
            look += [sign for sign, rule in _SIGNS.items() if rule.search(own)]
            found.append(Block(own, [_feature(x) for x in (*look, *open_tags.marks)]))
        text.clear()
        links = 0

    at, endless = 0, set()
    while markup := _MARKUP.search(page, at):
        text.append(page[at : markup.start()])
        at = markup.end()
        tag = (markup[3] or "").lower()
        if not tag:
            continue
        if tag in _SILENT and tag not in endless and not markup[2] and not (tag == "svg" and markup[4].endswith("/")):
            if ends := _SILENT[tag].search(page, at):
                at = ends.end()
                continue
            endless.add(tag)
        if tag not in _INLINE:
            end()
        elif tag == "br":
            text.append(" ")
        if markup[2]:
            open_tags.close(tag)
        elif tag not in _VOID and tag not in _SILENT and tag != "head":  # a head may lack its end tag, and has no text
            if tag in _REPEATED and any(x == tag for x, _ in open_tags.all[-3:]):
                open_tags.close(tag)
            links += tag == "a"
            named = " ".join("".join(x) for x in _NAMES.findall(markup[4])).lower() if "=" in markup[4] else ""
            open_tags.push(tag, [f"in {tag}", *(f"named {x}" for x in _PARTS.findall(named))] if tag not in _INLINE else [])
    text.append(page[at:])
    end()
    return found


#: Names that pages give to the containers of articles and of clutter.
_ARTICLE_NAMES = "article content post entry main story text body".split()
_CLUTTER = {
    "nav": "nav menu navigation breadcrumb topbar",
    "header": "header masthead banner logo",
    "footer": "footer legal copyright bottom",
    "aside": "sidebar side widget related recommended rail",
    "form": "form search newsletter subscribe signup login",
    "div": "ad ads advert advertisement sponsored promo cookie consent notice popup modal alert share social comment comments reply"
    " replies discussion disqus menu nav footer header sidebar related tags pager",
    "section": "comments comment related newsletter promo discussion responses",
    "ul": "menu nav comments breadcrumb share links tags",
}


def example_pages(count: int = 1200, seed: int = 3) -> list[tuple[str, list[bool]]]:
    """Labelled pages made up by rule: markup, and for each block whether it is
    article text. Words are random letters, so only structure can be learned."""
    rng = np.random.default_rng(seed)

    def pick(options: list[str]) -> str:
        return options[int(rng.integers(len(options)))]

    def words(low: int, high: int) -> str:
        letters = rng.integers(97, 123, (int(rng.integers(low, high)), 6)).astype(np.uint8)
        return " ".join(bytes(x[: rng.integers(2, 7)]).decode() for x in letters).capitalize() + pick([".", ".", "", "!"])

    def clutter() -> tuple[str, int]:
        tag = pick(list(_CLUTTER))
        name = pick(["", f' class="{pick(_CLUTTER[tag].split())}"', f' id="{pick(_CLUTTER[tag].split())}"'])
        if tag in ("div", "section", "ul") and not name:
            name = f' class="{pick(_CLUTTER[tag].split())}"'
        kind, many = int(rng.integers(12)), int(rng.integers(1, 6))
        if kind == 10:
            # Comments are often articles of their own, with the names of one.
            name = pick(['id="comments" class="comments-area"', 'class="comments"', 'id="comments"', 'class="post-comments"', 'id="respond"'])
            inner = "".join(f'<article class="{pick(["comment-body", "comment", "reply"])}"><p>{words(2, 60)}</p></article>' for _ in range(many))
            return f"<{pick(['div', 'section'])} {name}>{inner}</div></section>", many
        if kind == 11:
            cells = "".join(f'<td><a href="#">{words(1, 4)}</a></td>' for _ in range(many))
            return f"<table><tr>{cells}</tr></table>", many
        kind %= 4
        if kind == 0 or tag == "ul":
            inner = "".join(f'<li><a href="#">{words(1, 4)}</a></li>' for _ in range(many))
            return f"<{tag}{name}>{inner if tag == 'ul' else f'<ul>{inner}</ul>'}</{tag}>", many
        if kind == 1:
            return f"<{tag}{name}>{pick(['', '&copy; '])}{words(2, 30)}</{tag}>", 1
        return f"<{tag}{name}>" + "".join(f"<p>{words(2, 60)}</p>" for _ in range(many)) + f"</{tag}>", many

    def article() -> tuple[str, list[bool]]:
        out, labels = [], []
        if rng.random() < 0.8:
            out.append(f"<h1>{words(1, 12)}</h1>")
            labels.append(True)
        for _ in range(int(rng.integers(1, 12))):
            kind = rng.random()
            if kind < 0.07:
                part, many = clutter()
                if rng.random() < 0.5:
                    part, many = f'<footer class="{pick(_ARTICLE_NAMES)}-footer">{words(2, 20)}</footer>', 1
                out.append(part)
                labels += [False] * many
            elif kind < 0.2:
                tag = pick(["h2", "h3", "blockquote", "pre", "figcaption", "li", "td", "div"])
                out.append(f"<{tag}>{words(1, 30)}</{tag}>")
                labels.append(True)
            else:
                out.append(f"<p>{pick(['', '<b>'])}{words(1, 90)}{pick(['</p>', '</p>', '<br>'])}")
                labels.append(True)
        return "".join(out), labels

    pages = []
    for _ in range(count):
        before, after = ([clutter() for _ in range(int(rng.integers(0, 4)))] for _ in range(2))
        inner, labels = article()
        tag = pick(["article", "article", "main", "div", "section"])
        name = f' {pick(["class", "id"])}="{pick(_ARTICLE_NAMES)}"' if tag in ("div", "section") or rng.random() < 0.3 else ""
        page = "".join(x for x, _ in before) + f"<{tag}{name}>{inner}</{tag}>" + "".join(x for x, _ in after)
        labels = [False] * sum(n for _, n in before) + labels + [False] * sum(n for _, n in after)
        pages.append((f"<html><body>{page}</body></html>", labels))
    return pages


def _padded(pages: list[list[Block]]) -> tuple[np.ndarray, np.ndarray]:
    """The number of each page's blocks among all, and which places are its own."""
    length = max(1, *map(len, pages))
    inside = np.arange(length) < np.array([len(own) for own in pages])[:, None]
    places = np.zeros(inside.shape, np.int64)
    places[inside] = np.arange(inside.sum())
    return places, inside


def train(pages: list[tuple[str, list[bool]]]) -> Field:
    """Fit the field on labelled pages: markup and a label per block."""
    found = [blocks(page) for page, _ in pages]
    if [len(own) for own in found] != [len(labels) for _, labels in pages]:
        raise ValueError("each block of a page needs a label")
    places, inside = _padded(found)
    truth = np.zeros(inside.shape, np.int64)
    truth[inside] = [label for _, labels in pages for label in labels]
    return fit([block.features for own in found for block in own], places, truth, inside, TABLE, 2, rounds=60)


def main_texts(field: Field, pages: list[str | None]) -> list[str]:
    """Article blocks of each page, joined by blank lines."""
    found = [blocks(page or "") for page in pages]
    out = [""] * len(pages)
    order = sorted((i for i, own in enumerate(found) if own), key=lambda i: len(found[i]))
    while order:
        # Pages of similar length are decoded together; a very long one alone.
        some = order[:: -1][: max(1, 20_000 // len(found[order[-1]]))]
        del order[-len(some) :]
        places, inside = _padded([found[i] for i in some])
        scores = summed(field.weights, [block.features for i in some for block in found[i]])
        labels = viterbi(scores[places], inside, field.links)
        for i, own in zip(some, labels):
            out[i] = "\n\n".join(block.text for block, label in zip(found[i], own) if label)
    return out


def extract_text(pages: DataFrame, field: Field) -> DataFrame:
    """Return ``page_id, url, text, n_chars`` per row of ``pages`` (``page_id``,
    ``url``, ``html``; others are ignored). A null or empty page, or one
    without an article, has an empty text."""
    shipped = pages.sparkSession.sparkContext.broadcast(field)

    def extract(batches):
        for batch in batches:
            for first, last in slices(batch.column(2)):
                texts = main_texts(shipped.value, batch.column(2)[first:last].to_pylist())
                columns = [batch.column(0)[first:last], batch.column(1)[first:last], pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array([len(x) for x in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"]
                )

    kinds = [pages.schema[name].dataType.simpleString() for name in ("page_id", "url")]
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {kinds[0]}, url {kinds[1]}, text string, n_chars bigint"
    )

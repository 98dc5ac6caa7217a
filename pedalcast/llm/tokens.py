"""Token ids of whole texts, computed once per distinct word.

BPE tokenizers split a text before they merge anything, and a split always
falls before a single space between words. So the ids of a text are the ids of
its space-separated words in order. A worker asks the tokenizers library for
each word once, keeps the answer, and puts the texts of a batch together with
numpy.
"""

from __future__ import annotations

import os
import posixpath
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from pedalcast.llm.words import UNSPACED, Words, find_words, mix, slices

#: Words that a worker remembers before it starts anew.
KNOWN_WORDS = 1_000_000

#: The split pattern of byte-level BPE.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """A tokenizer's JSON file as text, from ``folder`` or ``TOKENIZER_DIR``.

    The text is shipped to the tasks, so the file only has to be where the job
    is started.
    """
    with open(posixpath.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _byte_symbols() -> str:
    """The printable character that stands for each byte: itself if it is
    printable, otherwise the next free one from 256 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return "".join(chr(b if b in plain else next(spare)) for b in range(256))


class Encoded(NamedTuple):
    """Ids of all texts of a batch in order. Text ``i`` has ``ids[bounds[i]]``
    to ``ids[bounds[i + 1]]``; ``ends`` counts the ids up to each word's end."""

    ids: np.ndarray
    bounds: np.ndarray
    ends: np.ndarray
    words: Words


class WordEncoder:
    """Encodes batches of texts and remembers their words."""

    def __init__(self, source: str):
        self.tokenizer = Tokenizer.from_str(source)
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        #: Whether white space has ids; if not, words are the same with and without it.
        self.keeps_space = isinstance(self.tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel)
        self.direct = self.keeps_space and self.tokenizer.normalizer is None
        self.split, self.symbols = regex.compile(BYTE_LEVEL_SPLIT).findall, _byte_symbols()
        self.forget()

    def forget(self) -> None:
        self.keys, self.sizes = np.empty(0, np.uint64), np.empty(0, np.int32)
        self.starts, self.ids = np.empty(0, np.int64), np.empty(0, np.uint32)

    def encode_one(self, text: str) -> list[int]:
        """Ids of one text, as the library gives them without added tokens."""
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode_many(self, texts: list[str]) -> list[list[int]]:
        """Ids of many short texts. A byte-level tokenizer without a normalizer
        only has to merge the distinct pieces that its pattern makes of them."""
        joined = "\ufffe".join(texts)
        if not self.direct or any(x in joined for x in self.special):
            return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        pieces = [self.split(text) for text in texts]
        distinct = list(set(chain.from_iterable(pieces)))
        raw = "\ufffe".join(distinct).encode().replace("\ufffe".encode(), b"\xff").decode("latin-1")
        symbols = raw.translate(self.symbols).split("\xff")
        if len(symbols) != len(distinct):  # a text holds the character that separates them
            return [self.encode_one(text) for text in texts]
        merge = self.tokenizer.model.tokenize
        ids = {piece: [x.id for x in merge(x)] for piece, x in zip(distinct, symbols)}
        return [ids[own[0]] if len(own) == 1 else [x for piece in own for x in ids[piece]] for own in pieces]

    def _learn(self, keys: np.ndarray, texts: list[str]) -> None:
        """Add words under sorted keys."""
        found = self.encode_many(texts)
        sizes = np.fromiter(map(len, found), np.int32, len(found))
        starts = len(self.ids) + np.cumsum(sizes, dtype=np.int64) - sizes
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))))
        order = np.argsort(np.concatenate((self.keys, keys)), kind="stable")
        for name, new in (("keys", keys), ("sizes", sizes), ("starts", starts)):
            setattr(self, name, np.concatenate((getattr(self, name), new))[order])

    def encode(self, texts: pa.Array) -> Encoded:
        """Ids of whole texts; a null text has none."""
        words = find_words(texts, UNSPACED)
        hashes, bounds, (begin, end), data, offsets = words
        if self.keeps_space:
            bare = np.isin(begin, offsets)
            hashes = np.where(bare, mix(hashes + np.uint64(1)), hashes)
        distinct, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) + len(distinct) > KNOWN_WORDS:
            self.forget()
        at = np.minimum(np.searchsorted(self.keys, distinct), max(0, len(self.keys) - 1))
        new = self.keys[at] != distinct if len(self.keys) else np.ones(len(distinct), bool)
        if new.any():
            raw, own = data.tobytes(), first[new]
            texts = [raw[low:high].decode() for low, high in zip(begin[own].tolist(), end[own].tolist())]
            if self.keeps_space:
                texts = [text if alone else " " + text for text, alone in zip(texts, bare[own].tolist())]
            self._learn(distinct[new], texts)
            at = np.searchsorted(self.keys, distinct)
        sizes, starts = self.sizes[at][place], self.starts[at][place]
        ends = np.cumsum(sizes, dtype=np.int64)
        ids = self.ids[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
        return Encoded(ids, np.concatenate(([0], ends))[bounds], ends, words)

    def unusual(self, words: Words) -> np.ndarray:
        """Texts whose spaces can't all be split at: a space that ends the text
        or stands by another, or between other white space. Characters beyond
        ASCII that may be white space count as such."""
        data, offsets = words.data, words.offsets
        if not self.keeps_space or not len(data):
            return np.empty(0, np.int64)
        blank = np.zeros(256, bool)
        blank[[0x20, *range(0x09, 0x0E)]] = True
        before, after = blank.copy(), blank.copy()
        before[0x80:] = True
        after[[0xC2, 0xE1, 0xE2, 0xE3]] = True
        spaces = np.flatnonzero(data == 0x20)
        text = np.searchsorted(offsets, spaces, "right") - 1
        last = spaces + 1 == offsets[text + 1]
        following = data[np.minimum(spaces + 1, len(data) - 1)]
        inner = (spaces > offsets[text]) & before[data[spaces - 1]] & after[following]
        return np.unique(text[last | (following == 0x20) | inner])


@lru_cache(maxsize=2)
def word_encoder(source: str) -> WordEncoder:
    """The worker's encoder for a tokenizer, which outlives its tasks."""
    return WordEncoder(source)


def encode_texts(source: str, texts: pa.Array) -> list[bytes]:
    """Ids of each text as little-endian unsigned 32-bit integers, without
    added special tokens; a null text has none."""
    encoder = word_encoder(source)
    encoded = encoder.encode(texts)
    raw, bounds = encoded.ids.astype("<u4").tobytes(), (4 * encoded.bounds).tolist()
    out = [raw[low:high] for low, high in zip(bounds, bounds[1:])]
    for row in encoder.unusual(encoded.words):
        out[row] = np.array(encoder.encode_one(texts[int(row)].as_py()), "<u4").tobytes()
    return out


def map_texts(docs: DataFrame, rows: Callable, schema: str) -> DataFrame:
    """Apply ``rows`` to ``doc_id`` and ``text`` of a few megabytes of
    documents at a time; it returns a list or array per column of ``schema``,
    whose first column is ``doc_id``."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches):
        for batch in batches:
            for first, last in slices(batch.column(1)):
                ids = batch.column(0)[first:last]
                head, *columns = rows(ids, batch.column(1)[first:last])
                yield pa.RecordBatch.from_arrays([pa.array(head, ids.type), *map(pa.array, columns)], names=names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)

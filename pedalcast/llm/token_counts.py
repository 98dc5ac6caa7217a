"""Exact token counts at every prefix of a text.

A tokenizer splits a text into white space, letters, digits and signs before it
merges anything. The count at a prefix that ends with such a piece is the count
before the piece plus its own tokens, so one pass over a text fills the table
for all of them, with or without spaces. A prefix that ends inside a piece adds
the tokens of that part alone. Truncation and budget questions read the table
and never encode the text again.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from pedalcast.llm.tokens import WordEncoder, map_texts, word_encoder

#: A character with all that joins it.
_GRAPHEME = regex.compile(r"\X")


def _inner_ends(encoder: WordEncoder, word: str) -> tuple[list[int], list[int]]:
    """Bytes where the pieces inside a word end, and the tokens up to there.

    Three kinds of ends are left out, since a prefix that stops there has other
    tokens than the word up to there: the end of the word itself; one before an
    added token, as the piece would run on into a part of that token; and one
    inside a character as the tokenizer normalises it, such as between a letter
    and an accent that it joins, or within a letter that it takes apart.
    """
    found = encoder.tokenizer.encode(word, add_special_tokens=False)
    owners, tokens, offsets = found.word_ids, found.tokens, found.offsets
    changes = [i for i in range(1, len(owners)) if owners[i] != owners[i - 1] and tokens[i] not in encoder.special]
    cuts = [i for i in changes if offsets[i - 1][1] <= offsets[i][0]]
    if word.isascii():
        return [offsets[i][0] for i in cuts], cuts
    if cuts and not unicodedata.is_normalized("NFC", word):
        whole = {match.end() for match in _GRAPHEME.finditer(word)}
        cuts = [i for i in cuts if offsets[i][0] in whole]
    raw = np.frombuffer(word.encode(), np.uint8)
    begins = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))
    return begins[[offsets[i][0] for i in cuts]].tolist() if cuts else [], cuts


#: Short words come again in later texts.
_known_ends = lru_cache(maxsize=300_000)(_inner_ends)


def prefix_counts(source: str, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The table of each text: byte where each piece ends, and the tokens up to
    there. Text ``i`` has the entries ``bounds[i]`` to ``bounds[i + 1]``, the
    third result. ``source`` is the JSON of a tokenizer that drops white space."""
    encoder = word_encoder(source)
    if encoder.keeps_space:
        raise ValueError("prefix counts need a tokenizer that drops white space")
    _, before, after, words = encoder.encode(texts)
    own = np.diff(after, prepend=0)
    _, first, place = np.unique(words.hashes, return_index=True, return_inverse=True)
    raw, (begin, end) = words.data.tobytes(), words.spans
    ends, counts, sizes = [], [], []
    for low, high, tokens in zip(begin[first].tolist(), end[first].tolist(), own[first].tolist()):
        word = raw[low:high].decode() if tokens > 1 else ""
        find = _known_ends if len(word) < 40 else _inner_ends
        inner = find(encoder, word) if word and not word.isalpha() else ([], [])
        ends += [*inner[0], high - low]
        counts += [*inner[1], tokens]
        sizes.append(len(inner[0]) + 1)
    sizes = np.array(sizes, np.int64)
    starts, sizes = (np.cumsum(sizes) - sizes)[place], sizes[place]
    total = np.concatenate(([0], np.cumsum(sizes)))
    entries = np.repeat(starts - total[:-1], sizes) + np.arange(total[-1])
    bounds = total[words.bounds]
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    places = np.repeat(begin, sizes) + np.array(ends, np.int64)[entries] - words.offsets[text]
    return places, np.repeat(after - own, sizes) + np.array(counts, np.int64)[entries] - before[text], bounds


def tokens_at(source: str, text: str, ends: np.ndarray, counts: np.ndarray, length: int) -> int:
    """Tokens of ``text[:length]``, from the text's table."""
    prefix = text[:length].encode()
    whole = int(np.searchsorted(ends, len(prefix), "right"))
    known, done = (int(counts[whole - 1]), int(ends[whole - 1])) if whole else (0, 0)
    rest = prefix[done:].decode()
    return known + (len(word_encoder(source).encode_one(rest)) if rest else 0)


def count_tokens(docs: DataFrame, tokenizer: str, budget: int = 2048, keep_prefixes: bool = False) -> DataFrame:
    """Count the tokens of whole texts.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer`` is the JSON of a tokenizer that drops white space. Returns
    per document ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, ``fit_bytes``
    (end of the last whole piece within ``budget`` tokens) and, with
    ``keep_prefixes``, the table of prefix counts as ``word_ends`` and
    ``prefix_tokens``. A null text counts as empty: 0 tokens.
    """

    def count(ids, texts):
        ends, counts, bounds = prefix_counts(tokenizer, texts)
        totals, fits = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        some = np.flatnonzero(np.diff(bounds))
        totals[some] = counts[bounds[some + 1] - 1]
        for row in some:
            low, high = bounds[row], bounds[row + 1]
            fitting = high if totals[row] <= budget else low + np.searchsorted(counts[low:high], budget, "right")
            fits[row] = ends[fitting - 1] if fitting > low else 0
        sizes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
        tables = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(x)) for x in (ends, counts)]
        return [ids, sizes, totals, fits, *tables * keep_prefixes]

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_bytes bigint, n_tokens bigint, fit_bytes bigint"
    return map_texts(docs, count, schema + ", word_ends array<bigint>, prefix_tokens array<bigint>" * keep_prefixes)

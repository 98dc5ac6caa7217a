"""Words, word hashes and word n-grams of whole Arrow batches of text.

A batch's texts lie in one UTF-8 buffer, so word boundaries and 64-bit hashes
are found with numpy over that buffer instead of word by word in Python. Both
word rules below are stated on bytes, which is exact for UTF-8: every byte of
a non-ASCII character is above 0x7F.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 2 << 20
_BLOCK_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class WordRule(NamedTuple):
    """Which bytes belong to words, and the value each byte adds to a hash."""

    in_word: np.ndarray
    value: np.ndarray


def _rule(separators: list[int], fold: bool = True) -> WordRule:
    in_word = np.ones(256, bool)
    in_word[separators] = False
    value = mix(np.arange(1, 257, dtype=np.uint64))
    if fold:
        value[ord("A") : ord("Z") + 1] = value[ord("a") : ord("z") + 1]
    return WordRule(in_word, value)


#: Words between ASCII white space; A-Z count as a-z.
SPACED = _rule([0x20, *range(0x09, 0x0E)])
#: Runs of ASCII letters and digits and of anything beyond ASCII; A-Z count as a-z.
ALPHANUMERIC = _rule([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
#: Punctuation and line ends, which part phrases.
PHRASE_ENDS = (*b".,;:!?", *range(0x0A, 0x0E))
#: Words between spaces, tabs and the ends of phrases; A-Z count as a-z.
PHRASED = _rule([0x20, 0x09, *PHRASE_ENDS])
#: What stands between spaces, with its case.
UNSPACED = _rule([0x20], fold=False)


class Words(NamedTuple):
    """Hashes of all words of some texts in order; text ``i`` has the words
    ``bounds[i]`` to ``bounds[i + 1]``. ``spans`` are the words' first and end
    bytes in ``data``, where text ``i`` starts at ``offsets[i]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    spans: np.ndarray | None = None
    data: np.ndarray | None = None
    offsets: np.ndarray | None = None


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about ``most`` bytes together, or one row.

    Arrow keeps the memory of earlier batches for later ones. A worker outlives
    its tasks, so that memory goes back to the system after each batch."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    total = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(total, total[first] + most, "right")) - 1)
        yield first, last
        first = last
    pa.default_memory_pool().release_unused()


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, modulo 2**64."""
    steps = np.full((2, length), [[_MULTIPLIER], [_INVERSE]], np.uint64)
    steps[:, 0] = 1
    up, down = np.cumprod(steps, axis=1)
    return up, down


def find_words(texts: pa.Array, rule: WordRule) -> Words:
    """Words of each text; a null text has none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        none = np.zeros(len(texts) + 1, np.int64)
        return Words(np.empty(0, np.uint64), none, np.empty((2, 0), np.int64), np.empty(0, np.uint8), none)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    inside = rule.in_word[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cuts] = inside[cuts]
    stops[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1

    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _BLOCK_BYTES, "right")))
        low, high = int(starts[first]), int(ends[last - 1])
        up, down = _powers(max(high - low + 1, _BLOCK_BYTES))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(rule.value[data[low:high]] * up[: high - low], out=sums[1:])
        begin, end = starts[first:last] - low, ends[first:last] - low
        hashes[first:last] = mix((sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64))
        first = last
    return Words(hashes, np.searchsorted(starts, offsets), np.stack((starts, ends)), data, offsets)


def ngrams(words: Words, length: int) -> Words:
    """Hashes of each text's word n-grams; a text of fewer words, but not
    none, has its whole word sequence as one."""
    hashes, bounds = words[:2]
    counts = np.diff(bounds)
    grams = np.zeros(max(0, len(hashes) - length + 1), np.uint64)
    for at in range(length):
        grams = mix(grams * np.uint64(_MULTIPLIER) + hashes[at : at + len(grams)])
    sizes = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    to = np.concatenate(([0], np.cumsum(sizes)))
    texts = np.repeat(np.arange(len(counts)), sizes)
    places = bounds[texts] + np.arange(to[-1]) - to[texts]
    out = np.empty(to[-1], np.uint64)
    whole = counts[texts] >= length
    out[whole] = grams[places[whole]]
    for text in np.flatnonzero((counts > 0) & (counts < length)):
        gram = np.array([counts[text]], np.uint64)
        for value in hashes[bounds[text] : bounds[text + 1]]:
            gram = mix(gram * np.uint64(_MULTIPLIER) + value)
        out[to[text]] = gram[0]
    return Words(out, to)

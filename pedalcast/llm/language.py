"""Language identification by a conditional random field over words.

Each word's affixes, letter n-grams and the word itself vote for languages;
learned transitions make neighbours agree unless a text really switches.
Forward-backward gives every word a probability per language, and a text has
the language that its words have on average. A very long word, such as a
sentence in a script without spaces, is read whole and counts as several.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.llm.crf import Field, fit, marginals, summed
from pedalcast.llm.tokens import map_texts
from pedalcast.llm.words import ALPHANUMERIC, Words, find_words

#: Table that the hashes of features share.
TABLE = 1 << 16
#: Letters of a word that count once. Scripts without spaces have whole sentences
#: as one word, which counts for as many words as it is likely to hold.
WORD_LETTERS = 12
#: Parts in which each language is searched for texts to learn from.
PARTS = 64
#: Words of a chain; a longer text is several chains.
CHAIN = 64


def word_features(word: str) -> list[int]:
    """Hashed features: the word, its affixes of up to three letters and all
    its letter triples."""
    word = word.lower()
    edged = f"<{word}>"
    names = ["=" + word, *("^" + word[:n] for n in (1, 2, 3)), *("$" + word[-n:] for n in (1, 2, 3))]
    names += [edged[i : i + 3] for i in range(len(edged) - 2)]
    return [zlib.crc32(name.encode()) % TABLE for name in names]


def _distinct(words: Words) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Sorted keys of the distinct words, each word's place there, their texts."""
    keys, first, place = np.unique(words.hashes, return_index=True, return_inverse=True)
    raw, (begin, end) = words.data.tobytes(), words.spans[:, first].tolist()
    return keys, place, [raw[low:high].decode() for low, high in zip(begin, end)]


def _chains(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts of so many words into chains: the text of each chain, its
    words' numbers and which of them are its own."""
    pieces = -(-counts // CHAIN)
    text = np.repeat(np.arange(len(counts)), pieces)
    number = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = (np.cumsum(counts) - counts)[text] + number * CHAIN
    length = np.minimum(counts[text] - number * CHAIN, CHAIN)
    inside = np.arange(CHAIN) < length[:, None]
    return text, np.where(inside, begin[:, None] + np.arange(CHAIN), 0), inside


def sample(labelled: DataFrame, texts: int = 400, chars: int = 600) -> DataFrame:
    """Choose ``text, lang`` to learn from: up to ``texts`` different texts of
    each language, however rare it is, those with the least hashes. Of a longer
    text it is a window of ``chars`` characters at a hashed place, since many
    texts share their opening."""
    rows = labelled.where("text is not null and lang is not null").select("text", "lang", F.xxhash64("text").alias("key"))
    chosen = rows.select("lang", "key").distinct()
    # A common language is narrowed in parts first, so no task reads all of it.
    for part in (F.pmod("key", F.lit(PARTS)), F.lit(0)):
        place = F.row_number().over(Window.partitionBy("lang", "part").orderBy("key"))
        chosen = chosen.withColumn("part", part).withColumn("place", place).where(F.col("place") <= texts).drop("part", "place")
    window = F.expr(f"substring(text, cast(1 + pmod(key, greatest(length(text) - {chars}, 0) + 1) as int), {chars})")
    found = rows.join(F.broadcast(chosen), ["lang", "key"], "left_semi").groupBy("key", "lang").agg(F.min(window).alias("text"))
    return found.orderBy("key", "lang").select("text", "lang")


def train(labelled: DataFrame) -> tuple[list[str], Field] | None:
    """Fit the field on a sample of labelled texts (``text``, ``lang``).

    Every second training chain joins halves of two texts, so the field also
    learns where a language changes. Returns the languages and the field, or
    None without labelled words.
    """
    rows = sample(labelled).toArrow()
    texts, langs = rows.column(0).combine_chunks(), rows.column(1).to_pylist()
    names = sorted(set(langs))
    words = find_words(texts, ALPHANUMERIC)
    if not len(words.hashes):
        return None
    _, place, distinct = _distinct(words)
    text, at, inside = _chains(np.diff(words.bounds))
    truth = np.repeat(np.array([names.index(x) for x in langs])[text][:, None], CHAIN, axis=1)
    places = place[at]
    order = np.random.default_rng(1).permutation(len(text))
    half = len(order) // 2
    mixed, other = order[: half // 2], order[half // 2 : 2 * (half // 2)]
    for part in (places, truth, inside):
        part[mixed, CHAIN // 2 :] = part[other, : CHAIN // 2]
    inside[mixed] &= np.cumprod(inside[mixed], axis=1).astype(bool)
    return names, fit([word_features(word) for word in distinct], places, truth, inside, TABLE, len(names))


class _Scores:
    """Scores of the words that a worker has met."""

    def __init__(self, weights: np.ndarray):
        self.weights, self.keys, self.rows = weights, np.empty(0, np.uint64), np.empty((0, weights.shape[1] + 2), np.float32)

    def of(self, words: Words) -> np.ndarray:
        keys, place, texts = _distinct(words)
        new = ~np.isin(keys, self.keys)
        if new.any():
            fresh = [text for text, unknown in zip(texts, new.tolist()) if unknown]
            scores = summed(self.weights, [word_features(word) for word in fresh])
            letters = np.array([any(map(str.isalpha, word)) for word in fresh])
            shares = np.array([-(-len(word) // WORD_LETTERS) for word in fresh])
            known = (self.keys, self.rows) if len(self.keys) < 2_000_000 else (keys[:0], self.rows[:0])
            if len(known[0]) < len(self.keys):  # start anew, with all words of this batch
                self.keys, self.rows = known
                return self.of(words)
            order = np.argsort(np.concatenate((self.keys, keys[new])), kind="stable")
            self.keys = np.concatenate((self.keys, keys[new]))[order]
            self.rows = np.concatenate((self.rows, np.column_stack((scores, shares, letters)).astype(np.float32)))[order]
        return self.rows[np.searchsorted(self.keys, keys)][place]


def identify(docs: DataFrame, model: tuple[list[str], Field] | None) -> DataFrame:
    """Return ``doc_id, lang_pred, score, shares`` per row of ``docs``
    (``doc_id``, ``text``; others are ignored).

    ``shares`` is the mean probability of each language over all words, where
    a word counts once per started ``WORD_LETTERS`` characters,
    ``score`` the largest. A null text, one without a letter, and any text if
    there is no model have ``und`` and 0.
    """
    names, field = model or ([], Field(np.zeros((TABLE, 1)), np.zeros((1, 1))))
    shipped = docs.sparkSession.sparkContext.broadcast(field)
    kept: list[_Scores] = []

    def predict(ids, texts):
        if not kept:
            kept.append(_Scores(shipped.value.weights))
        words = find_words(texts, ALPHANUMERIC)
        counts = np.diff(words.bounds)
        sums, letters, total = np.zeros((len(texts), len(names) or 1)), np.zeros(len(texts)), np.zeros(len(texts))
        if len(words.hashes):
            rows = kept[0].of(words)
            text, at, inside = _chains(counts)
            both, _ = marginals(rows[at][:, :, :-2].astype(float), inside, shipped.value.links)
            np.add.at(sums, text, (both * rows[at][:, :, -2:-1]).sum(axis=1))
            own = np.repeat(np.arange(len(texts)), counts)
            letters += np.bincount(own, rows[:, -1], len(texts))
            total += np.bincount(own, rows[:, -2], len(texts))
        shares = sums / np.maximum(total, 1)[:, None]
        known = (letters > 0) & bool(names)
        best = shares.argmax(axis=1)
        langs = [names[k] if sure else "und" for k, sure in zip(best, known)]
        return ids, langs, np.where(known, shares.max(axis=1), 0.0), pa.array(shares.tolist(), pa.list_(pa.float64()))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs, predict, f"doc_id {kind}, lang_pred string, score double, shares array<double>")

"""Groups of spelling variants: words one inserted, deleted or replaced letter apart.

Two words are one edit apart exactly if their common prefix and common suffix
together reach the longer word's length minus one. Comparing all words is not
needed: the letters of the longer word are cut into short segments, and the edit
lies in one of them, so both words agree before and behind it. Words meet under
what they have outside a segment. There they lie as rows of padded code-point
matrices, and blocks of rows are compared with blocks some rows further on.

A meeting place is small whatever the table holds, since its words are distinct
and differ within one segment only: a segment has two letters in words of up to
``2 * MOST_SEGMENTS`` letters, so at most the square of the alphabet meets.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.llm.tables import stored

#: Segments that a word is cut into at most; longer words have longer segments.
MOST_SEGMENTS = 10
#: Bytes of padded rows compared at once.
_TILE_BYTES = 1 << 22

#: Bits of a place's hash; the word's size class stands above them.
_PLACE_BITS = 57

_LETTERS = "A-Za-zÀ-ÿ"


def letter_runs(docs: DataFrame, shortest: int) -> DataFrame:
    """Return ``doc_id, run`` for all maximal runs of at least ``shortest``
    Latin letters in ``text``, A-Z as a-z. A null text has none."""
    runs = F.regexp_extract_all("text", F.lit(f"[{_LETTERS}]{{{shortest},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("run")).withColumn("run", F.translate("run", ascii_uppercase, ascii_lowercase))


def count_words(runs: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """Return ``word, n`` of the values of ``word`` with at least ``shortest``
    letters that occur ``least`` times or more."""
    return runs.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def _segments(longer: int) -> list[int]:
    """Where the segments of a word of so many letters begin, and its end."""
    count = min(MOST_SEGMENTS, -(-longer // 2))
    return [longer * i // count for i in range(count + 1)]


def _places(words: DataFrame) -> DataFrame:
    """Each word under every place where it can meet a variant, as the longer
    or the shorter of both."""

    def deal(batches):
        out, size = ([], [], [], []), 0
        for batch in batches:
            for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist()):
                length = len(word)
                for longer in (length, length + 1):
                    cuts = _segments(longer)
                    for low, high in zip(cuts, cuts[1:]):
                        rest = word[length - (longer - high) :] if high < longer else ""
                        for column, value in zip(out, (longer.bit_length(), f"{longer} {word[:low]} {rest}", word, n)):
                            column.append(value)
                        size += 40 + 2 * length
                if size > _TILE_BYTES:
                    yield emit(out)
                    out, size = ([], [], [], []), 0
        yield emit(out)

    def emit(out):
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(out, schema.types)], schema=schema)

    schema = pa.schema([("size", pa.int32()), ("place", pa.string()), ("word", pa.string()), ("n", pa.int64())])
    dealt = words.select("word", "n").mapInArrow(deal, "size int, place string, word string, n bigint")
    # Places of words of about the same length follow each other.
    key = F.shiftleft(F.col("size").cast("bigint"), _PLACE_BITS) + F.shiftrightunsigned(F.xxhash64("place"), 64 - _PLACE_BITS)
    return dealt.select(key.alias("place"), "word", "n")


def _matrices(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lengths, and code points padded behind and before the words."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    width = int(lengths.max(initial=1))
    left = np.frombuffer(b"".join(x.ljust(width, b"\0") for x in words), np.uint8).reshape(-1, width)
    right = np.frombuffer(b"".join(x.rjust(width, b"\0") for x in words), np.uint8).reshape(-1, width)
    return lengths, left, right


def _common(a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Length of the equal start of each row pair, at most ``most``."""
    differ = a != b
    return np.minimum(np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1]), most)


def _near_rows(places: np.ndarray, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of near words that share a place. ``places`` is
    sorted. A pair that shares several is repeated."""
    lengths, left, right = _matrices(words)
    ends = np.searchsorted(places, places, "right")
    found = [], []
    rows, step = np.arange(len(words)), 1
    while len(rows := rows[rows + step < ends[rows]]):
        block = max(1, _TILE_BYTES // left.shape[1])
        for first in range(0, len(rows), block):
            a = rows[first : first + block]
            b = a + step
            shorter, longer = np.minimum(lengths[a], lengths[b]), np.maximum(lengths[a], lengths[b])
            prefix = _common(left[a], left[b], shorter)
            suffix = _common(right[a][:, ::-1], right[b][:, ::-1], shorter)
            near = (longer - shorter <= 1) & (prefix + suffix >= longer - 1) & ~((prefix == longer) & (shorter == longer))
            found[0].append(a[near])
            found[1].append(b[near])
        step += 1
    none = [np.empty(0, np.int64)]
    return np.concatenate(found[0] or none), np.concatenate(found[1] or none)


def near_words(words: DataFrame) -> DataFrame:
    """Return ``word, near, near_n`` for every ordered pair of words one edit
    apart. ``words`` has distinct ``word`` of Latin letters and its count ``n``."""

    def compare(batches):
        places, texts, counts = np.empty(0, np.int64), [], np.empty(0, np.int64)
        for batch in batches:
            places = np.concatenate((places, batch.column("place").to_numpy()))
            texts += [x.encode("latin-1") for x in batch.column("word").to_pylist()]
            counts = np.concatenate((counts, batch.column("n").to_numpy()))
            # The last place may go on in the next batch.
            done = int(np.searchsorted(places, places[-1])) if len(places) else 0
            yield from pairs(places[:done], texts[:done], counts[:done])
            places, texts, counts = places[done:], texts[done:], counts[done:]
        yield from pairs(places, texts, counts)

    def pairs(places, texts, counts):
        shared = np.flatnonzero(np.searchsorted(places, places, "right") - np.searchsorted(places, places) > 1)
        sizes = places[shared] >> _PLACE_BITS
        for rows in np.split(shared, np.flatnonzero(np.diff(sizes)) + 1):
            if len(rows):
                yield near(places[rows], [texts[i] for i in rows.tolist()], counts[rows])

    def near(places, texts, counts):
        a, b = _near_rows(places, texts)
        names = pa.array([x.decode("latin-1") for x in texts])
        one, other = np.concatenate((a, b)), np.concatenate((b, a))
        columns = [names.take(pa.array(one)), names.take(pa.array(other)), pa.array(counts[other])]
        return pa.RecordBatch.from_arrays(columns, names=["word", "near", "near_n"])

    met = _places(words).repartition("place").sortWithinPartitions("place")
    return met.mapInArrow(compare, "word string, near string, near_n bigint").distinct()


def _follow(forms: DataFrame) -> DataFrame:
    """Replace each word's form by the last one that forms lead to. Every step
    doubles the distance, and counts grow tenfold per form, so few are needed."""
    ahead = forms
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        ahead = moved.drop("next")
        if moved.where("next is not null").isEmpty():
            return ahead


def spelling_groups(words: DataFrame, dominance: int = 10) -> DataFrame:
    """Lead rare spellings to the common word they are variants of.

    ``words`` has distinct ``word`` and ``n``; other columns are ignored. Returns per word
    ``n``, ``n_near`` (words one edit apart), ``form`` (the most frequent of
    these, the first in code-point order among equals, if it has ``dominance``
    times the word's count; otherwise null) with its count ``form_n``, and
    ``root``, the end of the chain of forms. An empty table gives no rows.
    """
    words = stored(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.rank") >= dominance * F.col("n")
    found = stored(
        words.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, F.col("best.near")).alias("form"),
            F.when(usual, -F.col("best.rank")).alias("form_n"),
        ),
        "forms",
    )
    roots = _follow(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))

"""Phrases whose words stand together more often than their parts do apart.

Words are numbered, so a phrase is a few numbers packed into 64 bits: two words
are a pair of word ids; three or four words are a pair of pair ids, as only
phrases of frequent pairs can be frequent. Phrases are counted in counting
quotient filters. An invertible permutation spreads the packed phrases evenly
over 64 bits. The upper bits (the quotient) are not stored, they follow from the
place in the filter; the lower ones (the remainder) are stored in full, so a
filter is compact but loses nothing. Filters are sorted: those of all tasks are
merged shard by shard, and the permutation is undone for the frequent phrases.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.llm.tables import stored
from pedalcast.llm.words import PHRASE_ENDS, PHRASED, find_words, mix, slices

#: Bits of the quotient, and bytes of the remainder.
QUOTIENT_BITS = 16
_REMAINDER_BYTES = (64 - QUOTIENT_BITS) // 8
#: Phrases gathered in a task before they become a filter, and words that a
#: merged shard should cover.
_FILTER_PHRASES = 1_000_000
_SHARD_WORDS = 2_000_000
#: Entries of a dictionary (16 bytes each) that tasks may hold; for a larger
#: one, texts are joined with it.
MOST_HELD = 4_000_000


def unmix(values: np.ndarray) -> np.ndarray:
    """Undo ``mix``."""
    for shift, factor in ((31, 0x94D049BB133111EB), (27, 0xBF58476D1CE4E5B9), (30, 1)):
        values = values ^ (values >> np.uint64(shift)) ^ (values >> np.uint64(2 * shift))
        values = values * np.uint64(pow(factor, -1, 1 << 64))
    return values


def build_filter(keys: np.ndarray, shard_bits: int) -> Iterator[dict]:
    """Count 64-bit keys; yields the filter's part of each shard with keys.

    ``runs`` has the number of keys per quotient, ``remainders`` their low bits
    and ``counts`` a byte each, where 255 stands for the next value of ``large``.
    """
    found, counts = np.unique(mix(keys), return_counts=True)
    per_shard = 1 << (QUOTIENT_BITS - shard_bits)
    runs = np.bincount((found >> np.uint64(64 - QUOTIENT_BITS)).astype(np.int64), minlength=1 << QUOTIENT_BITS).astype(np.uint32)
    low = np.ascontiguousarray(found.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_REMAINDER_BYTES])
    ends = np.concatenate(([0], np.cumsum(runs, dtype=np.int64)))[::per_shard]
    for shard in np.flatnonzero(np.diff(ends)).tolist():
        own = slice(ends[shard], ends[shard + 1])
        yield {
            "shard": shard,
            "runs": runs[shard * per_shard : (shard + 1) * per_shard].tobytes(),
            "remainders": low[own].tobytes(),
            "counts": np.minimum(counts[own], 255).astype(np.uint8).tobytes(),
            "large": counts[own][counts[own] >= 255].astype(np.int64).tobytes(),
        }


def read_filter(part: dict) -> tuple[np.ndarray, np.ndarray]:
    """The permuted keys of a filter's part, ascending, and their counts."""
    runs = np.frombuffer(part["runs"], np.uint32)
    quotients = np.repeat(np.arange(len(runs), dtype=np.uint64) + np.uint64(part["shard"] * len(runs)), runs)
    raw = np.zeros((len(quotients), 8), np.uint8)
    raw[:, :_REMAINDER_BYTES] = np.frombuffer(part["remainders"], np.uint8).reshape(-1, _REMAINDER_BYTES)
    counts = np.frombuffer(part["counts"], np.uint8).astype(np.int64)
    counts[counts == 255] = np.frombuffer(part["large"], np.int64)
    return (quotients << np.uint64(64 - QUOTIENT_BITS)) | raw.view("<u8").ravel(), counts


def merge_filters(parts: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Keys and total counts of the same shard of several filters."""
    keys, counts = map(np.concatenate, zip(*map(read_filter, parts)))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate(([True], np.diff(keys) != 0)))
    return unmix(keys[starts]), np.add.reduceat(counts, starts)


def _count_phrases(lines: DataFrame, phrases: Callable, sizes: tuple[int, ...], least: int, shard_bits: int) -> DataFrame:
    """Return ``size, first, second, n`` of the phrases that ``phrases(line, size)``
    packs, if they occur ``least`` times or more."""

    def fill(batches):
        waiting, total = {size: [] for size in sizes}, 0
        for batch in batches:
            for line in batch.column(0):
                ids = np.frombuffer(line.as_buffer(), np.uint32).astype(np.uint64)
                for size in sizes:
                    waiting[size].append(phrases(ids, size))
                    total += len(waiting[size][-1])
                if total > _FILTER_PHRASES:
                    yield from emit(waiting)
                    waiting, total = {size: [] for size in sizes}, 0
        yield from emit(waiting)

    def emit(waiting):
        for size, keys in waiting.items():
            if keys:
                yield pa.RecordBatch.from_pylist([{"size": size} | part for part in build_filter(np.concatenate(keys), shard_bits)], schema=schema)

    def merge(table):
        keys, counts = merge_filters(table.to_pylist())
        kept = counts >= least
        keys, size = keys[kept], table["size"][0].as_py()
        columns = np.full(len(keys), size), keys >> np.uint64(32), keys & np.uint64(0xFFFFFFFF), counts[kept]
        return pa.table({name: x.astype(np.int64) for name, x in zip(("size", "first", "second", "n"), columns)})

    blobs = ("runs", "remainders", "counts", "large")
    schema = pa.schema([("size", pa.int32()), ("shard", pa.int32()), *((name, pa.binary()) for name in blobs)])
    filters = lines.select("ids").mapInArrow(fill, "size int, shard int, runs binary, remainders binary, counts binary, large binary")
    return filters.groupBy("size", "shard").applyInArrow(merge, "size bigint, first bigint, second bigint, n bigint")


def _numbered(df: DataFrame, name: str) -> DataFrame:
    """Store rows with an ``id`` from 1 on, without gaps."""
    kept = stored(df.withColumn("at", F.monotonically_increasing_id()), name)
    part = F.shiftright("at", 33)
    sizes = sorted(kept.groupBy(part.alias("part")).agg(F.max("at")).collect())
    ends = np.cumsum([0, *((last & ((1 << 33) - 1)) + 1 for _, last in sizes)]).tolist()
    starts = df.sparkSession.createDataFrame([(part, end) for (part, _), end in zip(sizes, ends)], "part bigint, before bigint")
    numbered = kept.withColumn("part", part).join(starts, "part")
    return numbered.withColumn("id", F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1) + 1).drop("part", "before", "at")


def _symbols(langs: pa.Array, texts: pa.Array) -> Iterator[tuple]:
    """Words of some texts at a time with a 64-bit hash of language and word."""
    for first, last in slices(texts):
        words = find_words(texts[first:last], PHRASED)
        names = pc.dictionary_encode(langs[first:last])
        salts = [hashlib.blake2b(x.encode(), digest_size=8).digest() for x in names.dictionary.to_pylist()]
        salt = np.frombuffer(b"".join(salts), np.uint64)[names.indices.to_numpy(zero_copy_only=False)]
        rows = np.repeat(np.arange(last - first), np.diff(words.bounds))
        yield mix(words.hashes ^ salt[rows]), words, rows, names


def count_words(docs: DataFrame) -> DataFrame:
    """Return ``lang, word, symbol, n`` for all words of ``lang, text``."""

    def count(batches):
        for batch in batches:
            for symbols, words, rows, names in _symbols(*batch.columns):
                found, first, counts = np.unique(symbols, return_index=True, return_counts=True)
                raw, (begin, end) = words.data.tobytes(), words.spans[:, first].tolist() if len(first) else ([], [])
                texts = pa.array([raw[low:high].lower().decode() for low, high in zip(begin, end)], pa.string())
                langs = names.dictionary.take(names.indices.take(pa.array(rows[first])))
                yield pa.RecordBatch.from_arrays(
                    [langs, texts, pa.array(found.view(np.int64)), pa.array(counts, pa.int64())], names=["lang", "word", "symbol", "n"]
                )

    counted = docs.select("lang", "text").mapInArrow(count, "lang string, word string, symbol bigint, n bigint")
    return counted.groupBy("lang", "word", "symbol").agg(F.sum("n").alias("n"))


def _text_lines(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Word symbols in order, with a 0 where a phrase ends."""
    ends = np.zeros(256, bool)
    ends[list(PHRASE_ENDS)] = True
    for symbols, words, rows, _ in _symbols(*batch.columns):
        if len(symbols):
            passed = np.concatenate(([0], np.cumsum(ends[words.data])))[words.spans[0]] + rows
            yield np.insert(symbols, np.flatnonzero(np.diff(passed)) + 1, 0)


def _pair_lines(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for line in batch.column(0):
        yield _adjacent(np.frombuffer(line.as_buffer(), np.uint32).astype(np.uint64), 1, keep=True)


def _adjacent(ids: np.ndarray, apart: int, keep: bool = False) -> np.ndarray:
    """Ids packed with those ``apart`` places on, where no id between is 0;
    with ``keep``, the others are 0 instead of left out."""
    pairs = (ids[:-apart] << np.uint64(32)) | ids[apart:]
    whole = np.ones(len(pairs), bool)
    for at in range(apart + 1):
        whole &= ids[at : at + len(pairs)] > 0
    return np.where(whole, pairs, np.uint64(0)) if keep else pairs[whole]


def _recode(lines: DataFrame, symbols: Callable, dictionary: DataFrame, most_held: int) -> DataFrame:
    """Replace symbols by the ids that ``dictionary`` (``symbol, id``) gives, or
    by 0. Returns ``ids`` (unsigned 32-bit) per line."""
    if dictionary.count() <= most_held:
        known = dictionary.select("symbol", "id").toArrow()
        keys, ids = known["symbol"].to_numpy().view(np.uint64), known["id"].to_numpy().astype(np.uint32)
        order = np.argsort(keys)
        keys, ids = keys[order], ids[order]

        def look_up(batches):
            for batch in batches:
                for line in symbols(batch):
                    at = np.minimum(np.searchsorted(keys, line), max(0, len(keys) - 1))
                    found = np.where(keys[at] == line, ids[at], 0).astype(np.uint32) if len(keys) else np.zeros(len(line), np.uint32)
                    yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()], pa.binary())], names=["ids"])

        return lines.mapInArrow(look_up, "ids binary")

    def spread(batches):
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for line in symbols(batch):
                order = np.argsort(line, kind="stable")
                cuts = np.flatnonzero(np.diff(line[order])) + 1
                groups = [x for x in np.split(order, cuts) if len(x) and line[x[0]]]
                columns = [[number] * len(groups), [int(line[x[0]].view(np.int64)) for x in groups], [x.astype(np.uint32).tobytes() for x in groups]]
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], names=["line", "symbol", "places"])
                number += 1

    def gather(table):
        places = [np.frombuffer(x, np.uint32) for x in table["places"].to_pylist()]
        line = np.zeros(max(int(x[-1]) for x in places) + 1, np.uint32)
        for own, word in zip(places, table["id"].to_pylist()):
            line[own] = word
        return pa.table({"ids": pa.array([line.tobytes()], pa.binary())})

    kinds = pa.int64(), pa.int64(), pa.binary()
    met = lines.mapInArrow(spread, "line bigint, symbol bigint, places binary").join(dictionary.select("symbol", "id"), "symbol")
    return met.select("line", "id", "places").groupBy("line").applyInArrow(gather, "ids binary")


def frequent_phrases(docs: DataFrame, least: int = 30, most_held: int = MOST_HELD) -> tuple[DataFrame, DataFrame]:
    """Count words and phrases of two to four words within each language.

    ``docs`` has ``lang`` and ``text``; a null language counts as ``und``, a null
    text as empty. A-Z count as a-z. Returns ``lang, words`` (an array), ``n``
    for all that occur ``least`` times or more, and ``lang, n`` with the number
    of all words.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counted = stored(count_words(docs), "words")
    totals = counted.groupBy("lang").agg(F.sum("n").alias("n"))
    all_words = totals.agg(F.sum("n")).first()[0] or 0
    shard_bits = min(QUOTIENT_BITS, max(4, (all_words // _SHARD_WORDS).bit_length()))

    words = _numbered(counted.where(F.col("n") >= least), "dictionary")
    lines = stored(_recode(docs, _text_lines, words, most_held), "lines")
    pairs = _numbered(_count_phrases(lines, lambda ids, size: _adjacent(ids, 1), (2,), least, shard_bits), "pairs")
    pairs = stored(pairs.withColumn("symbol", F.shiftleft("first", 32).bitwiseOR(F.col("second"))), "pairs")
    pair_lines = stored(_recode(lines, _pair_lines, pairs, most_held), "pair-lines")
    # Three words are two pairs that overlap, four are two that follow each other.
    longer = stored(_count_phrases(pair_lines, lambda ids, size: _adjacent(ids, size - 2), (3, 4), least, shard_bits), "longer")

    single = words.select("id", "lang", F.array("word").alias("words"), "n")
    double = stored(_spelled(pairs, single, F.lit(1)), "double")
    known = [single.drop("id"), double.select("lang", "words", "n"), _spelled(longer, double, F.col("size") - 2).select("lang", "words", "n")]
    return stored(known[0].union(known[1]).union(known[2]), "phrases"), totals


def _spelled(phrases: DataFrame, parts: DataFrame, added: Column) -> DataFrame:
    """Words of phrases that consist of two ``parts``: the first one's, and the
    last ``added`` of the second."""
    first = parts.select(F.col("id").alias("first"), "lang", F.col("words").alias("begin"))
    second = parts.select(F.col("id").alias("second"), F.col("words").alias("end"))
    joined = phrases.join(first, "first").join(second, "second")
    return joined.withColumn("words", F.concat("begin", F.slice("end", -added.cast("int"), added.cast("int")))).drop("begin", "end")


def collocations(docs: DataFrame, least: int = 30, first: int = 2000, covered: int = 80, most_held: int = MOST_HELD) -> DataFrame:
    """Each language's ``first`` phrases by how firmly their words belong together.

    A phrase of two to four words with count ``a`` is cut where its parts, with
    counts ``l`` and ``r``, give the lowest ``score``, two million times
    ``a / (l + r)`` rounded down; the earliest such cut counts. A phrase is left
    out if a longer frequent one that contains it has ``covered`` percent of its
    count. Returns ``lang, rank, phrase, a, l, r, n, score``, where ``n`` counts
    all words of the language. An empty table gives no rows.
    """
    phrases, totals = frequent_phrases(docs, least, most_held)
    phrases = phrases.withColumn("phrase", F.array_join("words", " "))
    many = phrases.where(F.size("words") > 1).withColumnRenamed("n", "a")

    cuts = many.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    head = F.array_join(F.slice("words", F.lit(1), F.col("k")), " ")
    tail = F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ")
    counts = phrases.select("lang", "phrase", "n")
    parts = cuts.select("lang", "phrase", "a", "k", head.alias("head"), tail.alias("tail"))
    parts = parts.join(counts.toDF("lang", "head", "l"), ["lang", "head"]).join(counts.toDF("lang", "tail", "r"), ["lang", "tail"])
    score = F.expr("(2000000 * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)")
    best = parts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("best"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda at: F.array_join(F.slice("words", at, size), " "))))
    around = many.where(F.size("words") > 2).select("lang", "a", F.explode(inner).alias("phrase"))
    around = around.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = best.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("around") < covered * F.col("a"), F.lit(True)))

    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = kept.select("lang", "phrase", "a", "best.*").withColumn("rank", rank.cast("bigint")).where(F.col("rank") <= first)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

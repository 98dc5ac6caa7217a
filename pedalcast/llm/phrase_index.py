"""Benchmark decontamination on a distributed positional inverted index.

``build_index`` stores, for each chunk of whole documents, the sorted terms of
the chunk and the places where each stands. ``find_phrases`` then answers any
set of phrases without reading texts again: for each phrase it starts from the
places of its rarest term and keeps those that agree with the places of the
next rarest, each shifted by the term's offset in the phrase. With ``slop``
above 0 a term may stand that many words away from its place, which finds
passages with words added, lost or swapped.

Chunks are searched where they lie, so documents are never shuffled. Phrases
reach the tasks in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.llm.tables import stored
from pedalcast.llm.words import ALPHANUMERIC, find_words, slices

#: Words of benchmark text that one pass over the index looks for.
BLOCK_WORDS = 1 << 20


def build_index(docs: DataFrame) -> DataFrame:
    """Store the index of ``docs`` (``doc_id``, ``text``) and return it.

    One row per chunk: ``chunk``, ``doc_ids``, ``bounds`` (where each
    document's words begin, and the end), ``terms`` (sorted hashes), ``starts``
    (where each term's places begin, and the end) and ``places``.
    """

    def index(batches):
        for batch in batches:
            for first, last in slices(batch.column(1)):
                hashes, bounds = find_words(batch.column(1)[first:last], ALPHANUMERIC)[:2]
                places = np.argsort(hashes, kind="stable").astype(np.int32)
                terms = hashes[places]
                starts = np.flatnonzero(np.concatenate(([True], terms[1:] != terms[:-1]))[: len(terms)])
                packed = (terms[starts], np.append(starts, len(terms)).astype(np.int32), places)
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays([0, len(x)], x) for x in (batch.column(0)[first:last], pa.array(bounds, pa.int32()))]
                    + [pa.array([x.tobytes()], pa.binary()) for x in packed],
                    names=["doc_ids", "bounds", "terms", "starts", "places"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").mapInArrow(
        index, f"doc_ids array<{kind}>, bounds array<int>, terms binary, starts binary, places binary"
    )
    return stored(rows.withColumn("chunk", F.monotonically_increasing_id()), "index")


class Phrases(NamedTuple):
    """Phrases of one block: a row of term hashes each, 0 beyond its length."""

    items: list
    item: np.ndarray
    terms: np.ndarray
    lengths: np.ndarray


def _phrases(items: list, texts: list, length: int) -> Phrases:
    hashes, bounds = find_words(pa.array(texts, pa.large_string()), ALPHANUMERIC)[:2]
    counts = np.diff(bounds)
    windows = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    item = np.repeat(np.arange(len(items)), windows)
    begin = bounds[item] + np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows)
    lengths = np.minimum(counts[item], length)
    at = begin[:, None] + np.arange(length)
    inside = np.arange(length) < lengths[:, None]
    terms = np.where(inside, np.append(hashes, np.zeros(length, np.uint64))[at], np.uint64(0))
    return Phrases(items, item, terms, lengths)


def phrase_blocks(items: DataFrame, length: int, most: int = BLOCK_WORDS) -> Iterator[Phrases]:
    """Every run of ``length`` words of each item (a shorter item is one
    phrase), in blocks of about ``most`` characters' worth of words."""
    ids, texts, size = [], [], 0
    for row in items.where("item_id is not null and text is not null").select("item_id", "text").toLocalIterator():
        ids.append(str(row[0]))
        texts.append(row[1])
        size += len(row[1]) // 4 + 1
        if size > most:
            yield _phrases(ids, texts, length)
            ids, texts, size = [], [], 0
    if ids:
        yield _phrases(ids, texts, length)


def _slots(terms: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Place of each wanted hash in sorted ``terms``, -1 if it isn't there."""
    if not len(terms):
        return np.full(wanted.shape, -1)
    at = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
    return np.where(terms[at] == wanted, at, -1)


def _frequencies(index: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each term of a block stands in all documents."""
    shipped = index.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        found = np.zeros(len(shipped.value), np.int64)
        for batch in batches:
            for terms, starts in zip(batch.column(0), batch.column(1)):
                slots = _slots(np.frombuffer(terms.as_py(), np.uint64), shipped.value)
                runs = np.append(np.diff(np.frombuffer(starts.as_py(), np.int32)), 0)
                found += runs[slots]
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], names=["term", "n"])

    counts = index.select("terms", "starts").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n"))
    out = np.zeros(len(vocabulary), np.int64)
    for term, n in counts.collect():
        out[term] = n
    return out


def _matches(chunk: dict, phrases: Phrases, order: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrase, document and first word of each match in a chunk."""
    terms = np.frombuffer(chunk["terms"], np.uint64)
    starts, places = np.frombuffer(chunk["starts"], np.int32), np.frombuffer(chunk["places"], np.int32)
    bounds = np.array(chunk["bounds"], np.int64)
    slots = _slots(terms, phrases.terms)
    phrase = np.flatnonzero(((slots >= 0) | (phrases.terms == 0)).all(axis=1))
    if not len(phrase):
        return (np.empty(0, np.int64),) * 3
    rarest = order[phrase, 0]
    slot = slots[phrase, rarest]
    counts = starts[slot + 1] - starts[slot]
    at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = places[np.repeat(starts[slot], counts) + at].astype(np.int64) - np.repeat(rarest, counts)
    anchor, phrase = begin + np.repeat(rarest, counts), np.repeat(phrase, counts)
    doc = np.searchsorted(bounds, anchor, "right") - 1
    low, high = bounds[doc], bounds[doc + 1]
    keep = (begin >= low - slop) & (begin + phrases.lengths[phrase] <= high + slop)
    keys = (np.repeat(np.arange(len(terms)), np.diff(starts)) << 32) | places
    for rank in range(1, order.shape[1]):
        phrase, begin, doc, low, high = (x[keep] for x in (phrase, begin, doc, low, high))
        offset = order[phrase, rank]
        ends = rank >= phrases.lengths[phrase]
        slot = slots[phrase, offset]
        least = np.maximum(begin + offset - slop, low)
        most = np.minimum(begin + offset + slop, high - 1)
        found = np.searchsorted(keys, (slot << 32) | least)
        key = keys[np.minimum(found, len(keys) - 1)]
        keep = ends | ((found < len(keys)) & (key <= ((slot << 32) | most)) & (least <= most))
    phrase, begin, doc, low = (x[keep] for x in (phrase, begin, doc, low))
    return phrase, doc, np.maximum(begin - low, 0)


def find_phrases(index: DataFrame, phrases: Phrases, slop: int = 0) -> DataFrame:
    """Return ``chunk, row, item_id, spans`` for each document (``row`` of its
    chunk) and item with a match; ``spans`` are the matches' first and last
    words, joined where they touch."""
    vocabulary = np.unique(phrases.terms[phrases.terms != 0])
    common = _frequencies(index, vocabulary)
    counts = np.where(phrases.terms == 0, np.iinfo(np.int64).max, common[_slots(vocabulary, phrases.terms)])
    shipped = index.sparkSession.sparkContext.broadcast((phrases, np.argsort(counts, axis=1, kind="stable")))

    def search(batches):
        wanted, order = shipped.value
        for batch in batches:
            for chunk in batch.to_pylist():
                phrase, doc, begin = _matches(chunk, wanted, order, slop)
                item, end = wanted.item[phrase], begin + wanted.lengths[phrase] - 1
                by = np.lexsort((begin, item, doc))
                rows = {}
                for d, i, low, high in zip(doc[by].tolist(), item[by].tolist(), begin[by].tolist(), end[by].tolist()):
                    spans = rows.setdefault((d, i), [])
                    if spans and low <= spans[-1]["last"] + 1:
                        spans[-1]["last"] = max(high, spans[-1]["last"])
                    else:
                        spans.append({"first": low, "last": high})
                found = [
                    {"chunk": chunk["chunk"], "row": d, "item_id": wanted.items[i], "spans": s} for (d, i), s in rows.items()
                ]
                yield pa.RecordBatch.from_pylist(found, schema=schema)

    span = pa.struct([("first", pa.int32()), ("last", pa.int32())])
    schema = pa.schema([("chunk", pa.int64()), ("row", pa.int32()), ("item_id", pa.string()), ("spans", pa.list_(span))])
    return index.select("chunk", "bounds", "terms", "starts", "places").mapInArrow(
        search, "chunk bigint, row int, item_id string, spans array<struct<first:int,last:int>>"
    )


def contamination(docs: DataFrame, items: DataFrame, length: int = 10, slop: int = 0) -> DataFrame:
    """Find benchmark passages in documents.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored. Words are runs of ASCII letters and
    digits and of characters beyond ASCII; A-Z count as a-z. A passage is any
    ``length`` consecutive words of an item; an item of fewer words is one
    passage. Items without id or words match nothing.

    Returns a row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit``
    (words inside a passage), ``items`` (sorted ids of the items found) and
    ``spans`` (first and last word of each hit). A null text has no words.
    """
    index = build_index(docs)
    found = None
    for block in phrase_blocks(items, length):
        if len(block.item):
            matches = find_phrases(index, block, slop)
            found = matches if found is None else found.union(matches)
    each = index.select("chunk", "bounds", F.posexplode("doc_ids").alias("row", "doc_id")).select(
        "chunk", "row", "doc_id", (F.col("bounds")[F.col("row") + 1] - F.col("bounds")[F.col("row")]).cast("bigint").alias("n_words")
    )
    spans = "array<struct<first:int,last:int>>"
    if found is None:
        none = {"n_hit": F.lit(0).cast("bigint"), "items": F.array().cast("array<string>"), "spans": F.array().cast(spans)}
        return each.drop("chunk", "row").withColumns(none)
    hits = found.groupBy("chunk", "row").agg(
        F.array_sort(F.collect_set("item_id")).alias("items"),
        F.sort_array(F.flatten(F.collect_list("spans"))).alias("spans"),
    )
    covered = F.expr(
        "aggregate(spans, named_struct('n', 0L, 'last', -1),"
        " (a, s) -> named_struct('n', a.n + greatest(0, s.last - greatest(s.first - 1, a.last)),"
        " 'last', greatest(a.last, s.last)), a -> a.n)"
    )
    return each.join(hits.withColumn("n_hit", covered), ["chunk", "row"], "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("spans", F.array().cast(spans)).alias("spans"),
    )

"""Token ids in directly addressable codes.

An id is cut into chunks of eight bits, lowest first. Level 0 holds the first
chunk of every id, level 1 the second chunk of the ids that have one, and so
on. A bitmap per level marks the ids that go on, and a rank directory counts
the marks before every block of it. So any id, or the ids of any document, is
found with one look-up per level, and nothing before it is decoded.

The file format is Parquet without compression: a row holds the codes of some
consecutive documents. Rows come in ascending order of ``part, chunk``, and
their documents in ascending order of ``doc_id``.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalcast.llm.tokens import encode_texts
from pedalcast.llm.words import slices

#: Bits of a bitmap between two entries of its rank directory.
_BLOCK = 512

_ONES = np.array([bin(x).count("1") for x in range(256)], np.uint8)


def encode_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """Codes of unsigned 32-bit ids: ``chunks``, ``more`` and ``ranks`` by level."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        goes_on = rest > 0xFF
        more = np.packbits(goes_on, bitorder="little")
        filled = np.append(more, np.zeros(-len(more) % (_BLOCK // 8), np.uint8)).reshape(-1, _BLOCK // 8)
        ranks = np.cumsum(np.concatenate(([0], _ONES[filled].sum(axis=1, dtype=np.uint32))), dtype=np.uint32)
        levels.append({"chunks": rest.astype(np.uint8).tobytes(), "more": more.tobytes(), "ranks": ranks.tobytes()})
        rest = rest[goes_on] >> np.uint32(8)
    return levels


def _rank(level: dict[str, bytes], place: int) -> int:
    """Ids before ``place`` that go on to the next level."""
    block = place // _BLOCK
    rank = int(np.frombuffer(level["ranks"], np.uint32)[block])
    bits = np.frombuffer(level["more"], np.uint8)[block * _BLOCK // 8 : place // 8 + 1]
    rank += int(_ONES[bits[: place // 8 - block * _BLOCK // 8]].sum())
    return rank + (int(_ONES[bits[-1] & ((1 << place % 8) - 1)]) if place % 8 else 0)


def read_ids(levels: list[dict[str, bytes]], first: int, last: int) -> np.ndarray:
    """Ids ``first`` to ``last - 1``, decoded from their own codes alone."""
    ids = np.frombuffer(levels[0]["chunks"], np.uint8)[first:last].astype(np.uint32)
    at = np.arange(len(ids))
    for depth, level in enumerate(levels[:-1]):
        bits = np.unpackbits(np.frombuffer(level["more"], np.uint8)[first // 8 : last // 8 + 1], bitorder="little")
        at = at[bits[first % 8 : first % 8 + last - first].astype(bool)]
        if not len(at):
            break
        first = _rank(level, first)
        last = first + len(at)
        following = np.frombuffer(levels[depth + 1]["chunks"], np.uint8)[first:last]
        ids[at] |= following.astype(np.uint32) << np.uint32(8 * (depth + 1))
    return ids


_LEVELS = "array<struct<chunks:binary,more:binary,ranks:binary>>"


def write_codes(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0) -> None:
    """Tokenize whole documents and write their codes to a new folder.

    ``docs`` has ``doc_id`` and ``text``; each document's ids end with
    ``end_id``, so an empty or null text has that one. ``tokenizer`` is a
    byte-level BPE tokenizer's JSON. Rows with equal or null ids stay separate.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches):
        part, chunk = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, last in slices(batch.column(1)):
                texts = encode_texts(tokenizer, batch.column(1)[first:last])
                ids = np.frombuffer(b"".join(x + end_id.to_bytes(4, "little") for x in texts), "<u4")
                bounds = np.cumsum([0, *(len(x) // 4 + 1 for x in texts)])
                columns = [pa.array([part]), pa.array([chunk])]
                columns += [pa.ListArray.from_arrays([0, len(x)], x) for x in (batch.column(0)[first:last], pa.array(bounds))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([encode_levels(ids)])], names=names)
                chunk += 1

    names = ["part", "chunk", "doc_ids", "bounds", "levels"]
    schema = f"part bigint, chunk bigint, doc_ids array<{kind}>, bounds array<bigint>, levels {_LEVELS}"
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, schema).write.option("compression", "uncompressed").parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ids back from its own codes.

    Returns ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32``.
    """
    codes = spark.read.parquet(path)
    kind = codes.schema["doc_ids"].dataType.elementType.simpleString()

    def read(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                part, chunk, ids, bounds, levels = (column[row] for column in batch.columns)
                bounds, levels = bounds.as_py(), levels.as_py()
                sums = [zlib.crc32(read_ids(levels, low, high).astype("<u4").tobytes()) for low, high in zip(bounds, bounds[1:])]
                place = [pa.array([x.as_py()] * len(sums)) for x in (part, chunk)]
                columns = [ids.values, pa.array(bounds[:-1]), pa.array(np.diff(bounds)), pa.array(sums)]
                yield pa.RecordBatch.from_arrays(
                    [*place, *columns], names=["part", "chunk", "doc_id", "place", "n_tokens", "ids_crc32"]
                )

    found = codes.select("part", "chunk", "doc_ids", "bounds", "levels").mapInArrow(
        read, f"part bigint, chunk bigint, doc_id {kind}, place bigint, n_tokens bigint, ids_crc32 bigint"
    )
    sizes = codes.select("part", "chunk", F.element_at("bounds", -1).alias("size"))
    # One total per partition of the writing job; their running sum places the parts.
    totals = sorted(sizes.groupBy("part").agg(F.sum("size")).collect())
    starts = np.cumsum([0, *(size for _, size in totals)]).tolist()
    parts = spark.createDataFrame([(part, start) for (part, _), start in zip(totals, starts)], "part bigint, part_start bigint")
    before = F.sum("size").over(Window.partitionBy("part").orderBy("chunk")) - F.col("size")
    places = sizes.join(parts, "part").select("part", "chunk", (F.col("part_start") + before).alias("chunk_start"))
    return found.join(places, ["part", "chunk"]).select(
        "doc_id", (F.col("chunk_start") + F.col("place")).alias("start"), "n_tokens", "ids_crc32"
    )

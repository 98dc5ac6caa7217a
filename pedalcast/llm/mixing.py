"""Mix sources to target weights, block by block.

Each source's words are one long stream, cut into blocks of fixed length. The
mix is a number of output shards. How many blocks of a source each shard gets is
a multinomial draw, so every shard holds about the wanted mix, and the draws of
a source add up to exactly what it has to give. The source's n-th slot over all
shards takes the block that a pseudorandom permutation puts in n-th place; when
all are used, the next permutation follows. So blocks are found by joining on
their index, no block is used twice before all others are used once, and the
whole mix follows from the seed.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.llm.tables import stored
from pedalcast.llm.words import mix

#: Words as the mix counts them: what ASCII white space separates.
WORD = r"[^\x20\x09-\x0D]+"
_ROUNDS = 6
#: Documents that are summed up in one task.
_GROUP_ROWS = 50_000


def _round(half: np.ndarray, key: int, bits: int) -> np.ndarray:
    return mix(half * np.uint64(2) + np.uint64(key)) & np.uint64((1 << bits) - 1)


def permuted(places: np.ndarray, size: int, seed: int, backwards: bool = False) -> np.ndarray:
    """A pseudorandom permutation of the numbers below ``size``, applied to
    ``places``, or its inverse. Numbers are swapped within the next power of
    four; one that leaves the range is moved on until it is back."""
    bits = max(1, -(-max(1, size - 1).bit_length() // 2))
    low = np.uint64((1 << bits) - 1)
    keys = [int(x) for x in np.random.default_rng(seed).integers(0, 1 << 62, _ROUNDS)]
    out = places.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> np.uint64(bits), out[todo] & low
        for key in reversed(keys) if backwards else keys:
            if backwards:
                left, right = right ^ _round(left, key, bits), left
            else:
                left, right = right, left ^ _round(right, key, bits)
        out[todo] = (left << np.uint64(bits)) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def fill_targets(sources: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``target`` to ``source, source_size, weight``.

    The targets add up to ``share`` times all sizes and follow the weights, but
    none exceeds ``most`` times its source's size: what would, goes to the
    others by weight. Each pass finds the sources that are full at the present
    level (target per weight), which can only rise, until no more are.
    """
    full = most * F.col("source_size")
    total, level = share * (sources.agg(F.sum("source_size")).first()[0] or 0), 0.0
    while True:
        capped = full <= level * F.col("weight")
        taken, open_weight = sources.agg(F.sum(F.when(capped, full)), F.sum(F.when(~capped, F.col("weight")))).first()
        risen = (total - (taken or 0)) / open_weight if open_weight else level
        if risen <= level:
            return sources.withColumn("target", F.least(full, level * F.col("weight")).cast("double"))
        level = risen


def _same(source: Column) -> Column:
    """A source's name as a join key that a null has too."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def word_streams(docs: DataFrame, keep_text: bool = False) -> DataFrame:
    """Give each document its place in its source's stream of words.

    Returns ``row`` (a number of its own per row), ``doc_id, source, key, size``
    (words) and ``start`` (words of the source before it); with ``keep_text``
    also ``text``. The order follows a hash of the document, so it doesn't
    depend on files or tasks. A source's documents are summed up in groups of
    limited size first, so no task sees a whole source.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    counted = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"), F.xxhash64("doc_id", "text").alias("code"),
            "doc_id", "source", _same(F.col("source")).alias("key"), words.alias("size"), *["text"] * keep_text,
        ),
        "counted",
    )
    groups = max(1, counted.count() // _GROUP_ROWS)
    counted = counted.withColumn("part", F.pmod("code", F.lit(groups)))
    parts = counted.groupBy("key", "part").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("key").orderBy("part")) - F.col("words")
    order = Window.partitionBy("key", "part").orderBy("code", "row").rowsBetween(Window.unboundedPreceding, -1)
    placed = counted.withColumn("inner", F.coalesce(F.sum("size").over(order), F.lit(0)))
    placed = placed.join(parts.select("key", "part", before.alias("before")), ["key", "part"])
    return placed.withColumn("start", F.col("before") + F.col("inner")).drop("part", "code", "before", "inner")


def _slots_of(size: int, target: int, block: int, seed: int) -> tuple[int, int]:
    """Slots that take ``target`` words of a source, and words of the last."""
    blocks, passes, rest = -(-size // block), target // size, target % size
    if not rest:
        return passes * blocks, block
    # Within a pass all blocks are full but the stream's last one.
    missing = blocks * block - size
    short = int(permuted(np.array([blocks - 1]), blocks, seed + passes, backwards=True)[0])
    slots = -(-rest // block)
    if slots > short:
        slots = max(short + 1, -(-(rest + missing) // block))
    before = (slots - 1) * block - (missing if slots - 1 > short else 0)
    return passes * blocks + slots, rest - before


def draw_slots(sources: DataFrame, block: int = 2048, shard_blocks: int = 4096, seed: int = 42) -> DataFrame:
    """Deal each source's blocks to output shards.

    ``sources`` has ``key, source_size, target`` (words). Returns per slot
    ``key, block``, its ``shard``, its pseudorandom ``place`` there, and ``take``,
    the words that it uses: all but for the last slot of a source, which ends
    where the target is reached.
    """
    total = sources.agg(F.sum("target")).first()[0] or 0
    shards = max(1, round(total / block / shard_blocks))

    def draw(batches):
        for batch in batches:
            for key, size, target in zip(*(batch.column(i).to_pylist() for i in range(3))):
                own = zlib.crc32(key.encode()) + (seed << 32)
                slots, last = _slots_of(size, round(target), block, own)
                rng = np.random.default_rng([seed, own])
                if slots < shards:
                    shard, count = np.unique(rng.integers(0, shards, slots), return_counts=True)
                else:
                    count = rng.multinomial(slots, np.full(shards, 1 / shards))
                    shard = np.flatnonzero(count)
                    count = count[shard]
                n = len(shard)
                columns = [pa.array([key] * n, pa.string()), *(pa.array(np.full(n, x)) for x in (own, size, slots, last))]
                columns += [pa.array(shard.astype(np.int64)), pa.array(np.cumsum(count) - count), pa.array(count.astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["key", "own", "size", "slots", "last", "shard", "first", "count"]

    def fill(batches):
        for batch in batches:
            for key, own, size, slots, last, shard, first, count in zip(*(x.to_pylist() for x in batch.columns)):
                slot, blocks = np.arange(first, first + count), -(-size // block)
                index = np.empty(count, np.int64)
                for turn in np.unique(slot // blocks).tolist():
                    now = slot // blocks == turn
                    index[now] = permuted(slot[now] % blocks, blocks, own + turn)
                place = mix(slot.astype(np.uint64) + np.uint64(own)).view(np.int64)
                take = np.where(slot == slots - 1, last, block)
                columns = [pa.array([key] * count, pa.string()), pa.array(index), pa.array(np.full(count, shard)), pa.array(place), pa.array(take)]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "block", "shard", "place", "take"])

    wanted = sources.where("source_size > 0 and round(target) > 0").select("key", "source_size", F.col("target").cast("double"))
    kinds = "key string, own bigint, size bigint, slots bigint, last bigint, shard bigint, first bigint, count bigint"
    drawn = wanted.mapInArrow(draw, kinds).repartition("key", "shard")
    return drawn.mapInArrow(fill, "key string, block bigint, shard bigint, place bigint, take bigint")


def mix_sources(streams: DataFrame, sources: DataFrame, block: int = 2048, shard_blocks: int = 4096, seed: int = 42) -> DataFrame:
    """The mix: parts of documents, each with its place in an output shard.

    ``streams`` comes from ``word_streams``, ``sources`` has ``key``,
    ``source_size`` and ``target``. Returns ``shard, place, at`` (the order
    within a shard is by place, then ``at``), ``row, doc_id, source``, the
    part's first word ``begin`` and its number of words ``length``; if the
    streams keep texts, also ``text``, the part's words joined by spaces.
    Documents without words are in no part.
    """
    indexes = F.sequence(F.expr(f"start div {block}"), F.expr(f"(start + size - 1) div {block}"))

    def part(index: Column, words: Column | None = None) -> Column:
        begin = F.greatest(index * block - F.col("start"), F.lit(0))
        length = F.least((index + 1) * block - F.col("start"), F.col("size")) - begin
        fields = [index.alias("block"), (F.col("start") + begin - index * block).alias("at"), begin.alias("begin"), length.alias("length")]
        return F.struct(*fields, *([F.slice(words, begin.cast("int") + 1, length.cast("int")).alias("words")] if words is not None else []))

    parts = F.transform(indexes, lambda index: part(index))
    if "text" in streams.columns:
        # The words are split once per document, not once per part.
        found = F.array(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
        parts = F.flatten(F.transform(found, lambda words: F.transform(indexes, lambda index: part(index, words))))
    pieces = streams.where("size > 0").select("key", "row", "doc_id", "source", F.explode(parts).alias("part")).select("*", "part.*").drop("part")
    met = pieces.join(draw_slots(sources, block, shard_blocks, seed), ["key", "block"]).where("at < take")
    met = met.withColumn("length", F.least("length", F.col("take") - F.col("at")))
    out = ["shard", "place", "at", "row", "doc_id", "source", "begin", "length"]
    if "text" in streams.columns:
        return met.select(*out, F.array_join(F.slice("words", F.lit(1), F.col("length").cast("int")), " ").alias("text"))
    return met.select(*out)

"""Best-fit packing of tokenized documents into sequences of fixed length.

Documents are tokenized where they lie. Their pieces are then spread evenly over
packers, each with few enough to keep every sequence open until short pieces
have filled it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.llm.tables import stored
from pedalcast.llm.tokens import encode_texts, map_texts

#: Pieces that one packer places, on average. With more than ``OPEN_BINS``, the
#: sequences of long pieces would close before short ones come.
PACKER_PIECES = 4000
#: Sequences that a packer holds open.
OPEN_BINS = 4096


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Tokenize documents and cut those longer than ``capacity``.

    ``docs`` has ``doc_id`` and ``text``, ``tokenizer`` is a byte-level BPE
    tokenizer's JSON. Every document ends with ``end_id``, so an empty or null
    text is one piece of one id. A cut document has full pieces but for the
    first. Returns per piece ``doc_id, piece, start, length, ids_crc32`` and,
    with ``keep_ids``, ``ids`` (little-endian unsigned 32-bit integers).
    """

    def cut(ids, texts):
        out = [[] for _ in range(5 + keep_ids)]
        for doc_id, codes in zip(ids.to_pylist(), encode_texts(tokenizer, texts)):
            codes += end_id.to_bytes(4, "little")
            total = len(codes) // 4
            starts = [0, *range(total % capacity or capacity, total, capacity)]
            for piece, (start, end) in enumerate(zip(starts, [*starts[1:], total])):
                own = codes[4 * start : 4 * end]
                for column, value in zip(out, (doc_id, piece, start, end - start, zlib.crc32(own), own)):
                    column.append(value)
        return out

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece bigint, start bigint, length bigint, ids_crc32 bigint" + ", ids binary" * keep_ids
    return map_texts(docs, cut, schema).withColumn("piece", F.col("piece").cast("int"))


def best_fit(lengths: list[int], capacity: int, open_bins: int = OPEN_BINS) -> Iterator[tuple[int, int]]:
    """Place pieces one after the other; yields each one's bin and offset.

    A piece goes to the open bin with the least free space that holds it. A
    bitset marks the free spaces that open bins have, so that bin is found with
    one shift. When a new bin would exceed ``open_bins``, the fullest closes.
    """
    by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
    marks, count, opened = 0, 0, 0
    for length in lengths:
        fitting = marks >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            chosen = by_free[free].pop()
            if not by_free[free]:
                marks ^= 1 << free
            opened -= 1
        else:
            free, chosen, count = capacity, count, count + 1
        yield chosen, capacity - free
        free -= length
        if free:
            if opened == open_bins:
                fullest = (marks & -marks).bit_length() - 1
                if fullest <= free:
                    by_free[fullest].pop()
                    if not by_free[fullest]:
                        marks ^= 1 << fullest
                    opened -= 1
                else:
                    continue
            by_free[free].append(chosen)
            marks |= 1 << free
            opened += 1


def pack(pieces: DataFrame, capacity: int = 2048, open_bins: int = OPEN_BINS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (``doc_id``, ``piece``,
    ``length`` up to ``capacity``, any other columns).

    A hash deals the pieces to packers, so each has the same mix of lengths
    whatever the size of the table. There they come longest first, which leaves
    the short ones to fill the gaps. Each packer works alone and leaves about
    one sequence part-filled.
    """
    kept = stored(pieces, "pieces")
    packers = -(-kept.count() // PACKER_PIECES) or 1
    names = [name for name in ("doc_id", "piece", "start", "ids_crc32") if name in kept.columns]
    dealt = kept.withColumn("_packer", F.pmod(F.xxhash64("length", *names), F.lit(packers)))

    def place(batches):
        packer = None
        for batch in batches:
            bins, offsets = [], []
            *columns, packers_of = batch.columns
            for own, length in zip(packers_of.to_pylist(), batch.column("length").to_pylist()):
                if own != packer:
                    packer, waiting = own, []
                    placed = best_fit(iter(waiting.pop, None), capacity, open_bins)
                waiting.append(length)
                chosen, offset = next(placed)
                bins.append((packer << 32) + chosen)
                offsets.append(offset)
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(bins, pa.int64()), pa.array(offsets, pa.int64())],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    schema = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in kept.schema)
    ordered = dealt.repartition("_packer").sortWithinPartitions("_packer", F.desc("length"), *names)
    return ordered.mapInArrow(place, f"{schema}, sequence_id bigint, offset bigint")


def sequences(packed: DataFrame) -> DataFrame:
    """Join packed pieces with ``ids`` into ``sequence_id, ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))

"""Exact similarity join of documents on their word shingles.

Two documents link when the Jaccard similarity of their sets of word n-grams
reaches a threshold. The join never compares all documents of a group:

1. Equal sets are one node from the start, so exact copies cost one row each.
2. Shingles are counted over all nodes. A shingle of one node alone can't be
   shared; the others of each node are ordered rarest first.
3. Similar sets share a shingle among the rarest few (the prefix). Nodes meet
   on those only, and length, position and suffix bounds discard most meetings.
4. In each meeting place all nodes first meet its most typical one only (a
   star), and each is compared with one such partner. This joins up groups of
   near copies at one comparison per node. Only places with nodes that are
   still in different components need more.
5. In a crowded one of these, nodes are described by how they differ from the
   place's typical node. Two nodes that are similar, but aren't both close to
   it, share some of these differences. So they meet again on the rarest of
   those, where edited copies of one text no longer all meet each other.
6. Nodes left apart meet pairwise, and each surviving pair is verified once by
   intersecting the two sets.

Bounds for a pair ``a, b`` at either kind of place follow from one rule. Let a
node's excess be ``(100 + percent) * d - (100 - percent) * size``, where ``d``
is the number of shingles in which it differs from the reference (all of them
where there is none). The pair links exactly if the excesses add up to at most
``2 * (100 + percent)`` times the number of differences that both share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcast.llm.components import connected_components
from pedalcast.llm.tables import stored
from pedalcast.llm.words import SPACED, find_words, ngrams, slices

#: Bits of a shingle's hash kept beside its range, and their bytes.
_TOKEN_BYTES = 5
_TOKEN_BITS = 8 * _TOKEN_BYTES
#: Bits of a node's signature: each is the parity of its shingles in one of as
#: many parts, so sets differ in at least as many shingles as bits.
_SIGNATURE = 256
#: Shingles that a hash range should hold, and the most bits that number ranges.
_RANGE_SHINGLES = 2_000_000
_MOST_BITS = 20
#: Frequent shingles are those found in so many documents of a sample, which has
#: one document in so many, but a least number of them.
_SAMPLE_HITS = 20
_SAMPLE_EVERY = 50_000
_SAMPLE_LEAST = 2000
#: Nodes of a place that may meet pairwise without further distinction.
_CROWD = 64
_POSTING = ("node", "size", "marks", "own", "excess", "left", "typical")


def _sets(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, int | None]]:
    """Per text: its row, the sorted set of shingle hashes and the set's key."""
    for first, last in slices(texts):
        grams = ngrams(find_words(texts[first:last], SPACED), words)
        for row in range(first, last):
            own = np.unique(grams.hashes[grams.bounds[row - first] : grams.bounds[row - first + 1]])
            key = hashlib.blake2b(own.tobytes(), digest_size=8).digest() if len(own) else None
            yield row, own, key and int.from_bytes(key, "little", signed=True)


def shingle_sets(docs: DataFrame, words: int = 5) -> DataFrame:
    """Return ``doc_id, n_shingles, node`` per document, where ``node`` is a
    key of the shingle set: equal for equal sets, null for an empty one."""

    def sets(batches):
        for batch in batches:
            found = [(len(own), key) for _, own, key in _sets(batch.column(1), words)]
            sizes, nodes = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64())],
                names=["doc_id", "n_shingles", "node"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sets, f"doc_id {kind}, n_shingles bigint, node bigint")


def _pack(**columns: np.ndarray) -> dict[str, bytes]:
    return {name: values.tobytes() for name, values in columns.items()}


def _unpack(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def _frequent_shingles(docs: DataFrame, words: int, bits: int, documents: int) -> dict[int, int]:
    """Shingles that would fill a hash range of their own, with about how many
    documents have them, from a sample that grows with the table.

    They are only spread differently and ordered by this estimate, so the
    sample has no effect on results. A shingle that is missed costs balance."""
    fraction = min(1.0, max(1 / _SAMPLE_EVERY, _SAMPLE_LEAST / max(1, documents)))

    def tokens(batches):
        for batch in batches:
            for _, own, key in _sets(batch.column(0), words):
                if key is not None:
                    yield pa.RecordBatch.from_arrays([pa.array(_token_ids(own, bits).view(np.int64))], names=["token"])

    drawn = docs.select("text").sample(fraction, seed=11).mapInArrow(tokens, "token bigint")
    often = drawn.groupBy("token").count().where(F.col("count") >= _SAMPLE_HITS)
    return {row["token"]: int(row["count"] / fraction) for row in often.collect()}


def _token_ids(hashes: np.ndarray, bits: int) -> np.ndarray:
    """A shingle's range followed by the bits kept beside it."""
    return hashes >> np.uint64(64 - _TOKEN_BITS - bits)


def _dealt_shingles(docs: DataFrame, words: int, bits: int, frequent: dict[int, int]) -> DataFrame:
    """Shingles of all sets, packed by the range (the top ``bits``) of their
    hash; frequent ones by the range of the node's key instead."""
    often = np.array(sorted(frequent), np.uint64)

    def deal(batches):
        seen = set()
        for batch in batches:
            fresh = []
            size = 0
            for _, own, key in _sets(batch.column(0), words):
                if key is None or key in seen:
                    continue
                seen.add(key)
                fresh.append((own, key))
                size += len(own)
                if size > 1 << 19:
                    yield from emit(fresh)
                    fresh, size = [], 0
            if fresh:
                yield from emit(fresh)

    def emit(fresh):
        sizes = np.array([len(own) for own, _ in fresh], np.int32)
        keys = np.array([key for _, key in fresh], np.int64)
        tokens = _token_ids(np.concatenate([own for own, _ in fresh]), bits)
        owners = np.repeat(np.arange(len(fresh)), sizes)
        ranges = (tokens >> np.uint64(_TOKEN_BITS)).astype(np.uint32)
        if len(often):
            hot = often[np.minimum(np.searchsorted(often, tokens), len(often) - 1)] == tokens
            ranges[hot] = (1 << bits) + (keys.view(np.uint64)[owners[hot]] >> np.uint64(64 - bits))
        order = np.argsort(ranges.astype(np.uint16) if bits < 16 else ranges, kind="stable")
        tokens, owners, ranges = tokens[order], owners[order], ranges[order]
        cuts = np.flatnonzero(np.diff(ranges)) + 1
        rows = []
        for low, high in zip([0, *cuts], [*cuts, len(ranges)]):
            starts = np.concatenate(([0], np.flatnonzero(np.diff(owners[low:high])) + 1))
            who = owners[low:high][starts]
            kept = 8 if ranges[low] >> bits else _TOKEN_BYTES
            rows.append(
                {"place": int(ranges[low])}
                | _pack(
                    nodes=keys[who],
                    sizes=sizes[who],
                    counts=np.diff(np.append(starts, high - low)).astype(np.int32),
                    tokens=np.ascontiguousarray(tokens[low:high].view(np.uint8).reshape(-1, 8)[:, :kept]),
                )
            )
        yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("place", pa.int32()), *((n, pa.binary()) for n in ("nodes", "sizes", "counts", "tokens"))])
    return docs.select("text").mapInArrow(deal, "place int, nodes binary, sizes binary, counts binary, tokens binary")


def _shared_shingles(dealt: DataFrame, bits: int, frequent: dict[int, int]) -> DataFrame:
    """Of each range, the shingles that two nodes or more have, with the number
    of those nodes, packed by a part of the node's key."""
    often = np.array(sorted(frequent), np.uint64)
    documents = np.array([frequent[token] for token in sorted(frequent)], np.int64)

    def count(table: pa.Table) -> pa.Table:
        place = table["place"][0].as_py()
        kept = 8 if place >> bits else _TOKEN_BYTES
        raw = _unpack(table, "tokens", np.uint8).reshape(-1, kept)
        token = np.zeros((len(raw), 8), np.uint8)
        token[:, :kept] = raw
        token = token.view(np.uint64).ravel()
        owners = np.repeat(np.arange(len(counts := _unpack(table, "counts", np.int32))), counts)
        nodes, sizes = _unpack(table, "nodes", np.int64), _unpack(table, "sizes", np.int32)
        order = np.argsort(token)
        same = np.diff(token[order]) == 0
        if not place >> bits:
            order = order[np.concatenate((same, [False])) | np.concatenate(([False], same))]
        token, node, size = token[order], nodes[owners[order]], sizes[owners[order]]
        order = np.lexsort((node, token))
        token, node, size = token[order], node[order], size[order]
        first = np.ones(len(token), bool)
        first[1:] = (np.diff(token) != 0) | (np.diff(node) != 0)
        token, node, size = token[first], node[first], size[first]
        if place >> bits:
            common = documents[np.searchsorted(often, token)]
        else:
            starts = np.flatnonzero(np.concatenate(([True], np.diff(token) != 0))[: len(token)])
            runs = np.diff(np.append(starts, len(token)))
            common = np.repeat(runs, runs)
            keep = common > 1
            token, node, size, common = token[keep] | np.uint64(place << _TOKEN_BITS), node[keep], size[keep], common[keep]
        bucket = (node.view(np.uint64) >> np.uint64(64 - bits)).astype(np.int64)
        order = np.lexsort((node, bucket))
        cuts = np.flatnonzero(np.diff(bucket[order])) + 1
        rows = [
            {"bucket": int(bucket[part[0]])}
            | _pack(nodes=node[part], sizes=size[part], tokens=token[part], common=common[part].astype(np.int64))
            for part in np.split(order, cuts)
            if len(part)
        ]
        return pa.Table.from_pylist(rows, schema=schema)

    schema = pa.schema([("bucket", pa.int32()), *((n, pa.binary()) for n in ("nodes", "sizes", "tokens", "common"))])
    return dealt.groupBy("place").applyInArrow(count, "bucket int, nodes binary, sizes binary, tokens binary, common binary")


def _candidates(shared: DataFrame, percent: int) -> DataFrame:
    """Nodes that may have a partner: size of the set, its shared shingles
    rarest first, how many of them lie in the prefix, their signature, and how
    common its shingles are on average."""

    def order(table: pa.Table) -> pa.Table:
        node, size = _unpack(table, "nodes", np.int64), _unpack(table, "sizes", np.int32)
        token, common = _unpack(table, "tokens", np.int64), _unpack(table, "common", np.int64)
        by = np.lexsort((token, common, node))
        node, size, token, common = node[by], size[by], token[by], common[by]
        starts = np.flatnonzero(np.concatenate(([True], np.diff(node) != 0))[: len(node)])
        rows = []
        for low, high in zip(starts, [*starts[1:], len(node)]):
            n = int(size[low])
            # The n - (high - low) shingles that nobody shares are the rarest.
            prefix = (high - low) - -(-percent * n // 100) + 1
            if prefix > 0:
                own = token[low:high]
                odd = np.bincount(own % _SIGNATURE, minlength=_SIGNATURE).astype(np.uint8) & 1
                marks = np.packbits(odd).view(np.int64)
                typical = float(np.log2(common[low:high]).sum() / n)
                rows.append({"node": int(node[low]), "size": n, "prefix": prefix, "typical": typical, "marks": marks, "tokens": own})
        return pa.Table.from_pylist(rows, schema=schema)

    kinds = [("node", pa.int64()), ("size", pa.int32()), ("prefix", pa.int32()), ("typical", pa.float64())]
    schema = pa.schema([*kinds, ("marks", pa.list_(pa.int64())), ("tokens", pa.list_(pa.int64()))])
    return shared.groupBy("bucket").applyInArrow(
        order, "node bigint, size int, prefix int, typical double, marks array<bigint>, tokens array<bigint>"
    )


def _may_link(percent: int) -> Column:
    """Length, position and suffix bounds for nodes ``a`` and ``b`` that meet
    where ``left`` of their differences are still to come."""
    sizes = F.col("a.size") + F.col("b.size")
    length = 100 * F.least("a.size", "b.size") >= percent * F.greatest("a.size", "b.size")
    position = F.col("a.excess") + F.col("b.excess") <= 2 * (100 + percent) * F.least("a.left", "b.left")
    marks = [F.bit_count(F.col("a.marks")[i].bitwiseXOR(F.col("b.marks")[i])) for i in range(_SIGNATURE // 64)]
    differ = sum(marks, F.col("a.own") + F.col("b.own"))
    return length & position & ((100 + percent) * differ <= (100 - percent) * sizes)


def _verified(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The rows of ``pairs`` whose sets ``u`` and ``v`` are similar enough."""
    u = nodes.select(F.col("node").alias("u"), F.col("size").alias("su"), F.col("tokens").alias("tu"))
    v = nodes.select(F.col("node").alias("v"), F.col("size").alias("sv"), F.col("tokens").alias("tv"))
    both = F.size(F.array_intersect("tu", "tv"))
    return pairs.join(u, "u").join(v, "v").where((100 + percent) * both >= percent * (F.col("su") + F.col("sv"))).select("u", "v")


def _star(postings: DataFrame, percent: int) -> DataFrame:
    """Pair each node with the most typical node that it meets as such."""
    hub = F.max_by(F.struct(*_POSTING, "root"), F.struct("typical", "node"))
    hubs = postings.groupBy("place").agg(hub.alias("hub")).select("place", "hub.*")
    met = postings.alias("a").join(hubs.alias("b"), "place").where((F.col("a.root") != F.col("b.root")) & _may_link(percent))
    return met.groupBy(F.col("a.node").alias("u")).agg(F.max_by("b.node", F.struct("b.typical", "b.node")).alias("v"))


def _unsettled(postings: DataFrame, roots: DataFrame) -> DataFrame:
    """Postings with their component, of the places where several still meet."""
    placed = postings.drop("root").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = placed.groupBy("place").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return placed.join(mixed.select("place"), "place", "left_semi").select("place", *_POSTING, "root")


def _pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes of different components that may link: those outside a
    place's largest component meet all nodes of the others."""
    groups = postings.groupBy("place", "root").count().groupBy("place").agg(F.max_by("root", F.struct("count", "root")).alias("main"))
    others = postings.join(groups, "place").where("root != main")
    once = (F.col("b.root") == F.col("a.main")) | (F.col("a.node") < F.col("b.node"))
    met = others.alias("a").join(postings.alias("b"), "place").where((F.col("a.root") != F.col("b.root")) & once & _may_link(percent))
    return met.select(F.least("a.node", "b.node").alias("u"), F.greatest("a.node", "b.node").alias("v")).distinct()


def _joined(roots: DataFrame, links: DataFrame) -> DataFrame:
    """Components after further links. A node without a row in ``roots`` is a
    component of its own."""
    for side in "uv":
        known = roots.select(F.col("node").alias(side), "root")
        links = links.join(known, side, "left").withColumn(side, F.coalesce("root", side)).drop("root")
    tops = connected_components(stored(links.distinct(), "bridges")).toDF("root", "top")
    return stored(
        roots.join(tops, "root", "full").select(F.coalesce("node", "root").alias("node"), F.coalesce("top", "root").alias("root")), "roots"
    )


def _differences(crowded: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Describe the nodes of each crowded place by the shingles in which they
    differ from the place's most typical node, ``hub``."""
    hubs = crowded.groupBy("place").agg(F.max_by("node", F.struct("typical", "node")).alias("hub"))
    members = crowded.join(hubs, "place").select("hub", "node", "root").distinct()
    theirs = nodes.select(F.col("node").alias("hub"), F.col("tokens").alias("of_hub"))
    found = members.join(nodes, "node").join(theirs, "hub")
    differ = F.concat(F.array_except("tokens", "of_hub"), F.array_except("of_hub", "tokens"))
    # Shingles that only the hub has are missing from both nodes of any pair.
    own = F.col("size") - F.size("tokens")
    excess = (100 + percent) * (F.size("differ") + F.col("own")) - (100 - percent) * F.col("size")
    return (
        found.withColumn("differ", differ).withColumn("own", own).withColumn("excess", excess)
        .select("hub", "node", "root", "size", "marks", "own", "excess", "differ")
    )


def _relative_postings(differences: DataFrame, nearest: DataFrame, percent: int) -> DataFrame:
    """Let nodes meet on the rarest differences from their hub."""
    each = differences.select("hub", "node", F.explode("differ").alias("token"))
    common = each.groupBy("hub", "token").count().where("count > 1")
    ordered = each.join(common, ["hub", "token"]).groupBy("hub", "node").agg(F.sort_array(F.collect_list(F.struct("count", "token"))).alias("differ"))
    # The least number of differences that a partner outside the star shares:
    # one as near the hub as any, and one no larger than similarity allows.
    near = (F.col("excess") + F.col("least")) / (2 * (100 + percent))
    large = (F.col("excess") - (100 - percent) * 100 * F.col("size") / percent) / (100 + percent)
    needed = F.greatest(F.lit(1), F.ceil(F.greatest(near, large) - 1e-6))
    rows = differences.drop("differ").join(ordered, ["hub", "node"]).join(nearest.select("hub", "least"), "hub")
    rows = rows.withColumn("shared", F.size("differ")).withColumn("prefix", (F.col("shared") - needed + 1).cast("int")).where("prefix > 0")
    return rows.select("*", F.posexplode(F.slice("differ", 1, F.col("prefix"))).alias("at", "met")).select(
        F.xxhash64("hub", "met.token").alias("place"), "node", "size", "marks", "own", "excess",
        (F.col("shared") - F.col("at")).alias("left"), (-F.col("excess")).cast("double").alias("typical"), "root",
    )


def similar_sets(docs: DataFrame, percent: int = 80, words: int = 5, totals: tuple[int, int] | None = None) -> DataFrame:
    """Return ``node, root`` for each shingle set with a similar one. ``root``
    is the same for exactly the sets that similar pairs connect. ``totals`` are
    the numbers of documents and of their shingles, if they are known."""
    spark = docs.sparkSession
    documents, shingles = totals or shingle_sets(docs, words).agg(F.count("*"), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    ranges = max(32, int(spark.conf.get("spark.sql.shuffle.partitions")), shingles // _RANGE_SHINGLES)
    bits = min(_MOST_BITS, (ranges - 1).bit_length())
    frequent = _frequent_shingles(docs, words, bits, documents)
    dealt = _dealt_shingles(docs, words, bits, frequent)
    nodes = stored(_candidates(_shared_shingles(dealt, bits, frequent), percent), "nodes")
    shared = F.size("tokens")
    postings = nodes.select(
        "node", "size", "marks", "typical", (F.col("size") - shared).alias("own"), shared.alias("shared"),
        F.posexplode(F.slice("tokens", 1, F.col("prefix"))).alias("at", "place"),
    ).select(
        "place", "node", "size", "marks", "own", (2 * percent * F.col("size")).alias("excess"),
        (F.col("shared") - F.col("at")).alias("left"), "typical", F.col("node").alias("root"),
    )
    roots = connected_components(stored(_verified(_star(postings, percent), nodes, percent), "links"))

    meeting = stored(_unsettled(postings, roots), "postings")
    crowds = meeting.groupBy("place").count().where(F.col("count") > _CROWD).select("place")
    crowded = stored(meeting.join(crowds, "place", "left_semi"), "crowded")
    pairs = _pairs(meeting.join(crowds, "place", "left_anti"), percent)
    if not crowded.isEmpty():
        differences = stored(_differences(crowded, nodes, percent), "differences")
        nearest = differences.groupBy("hub").agg(F.min("excess").alias("least"), F.min_by("node", F.struct("excess", "node")).alias("nearest"))
        # Differences so few need no check: both nodes together stay within the bound.
        close = differences.join(nearest, "hub").where("excess + least <= 0 and node != nearest").select(F.col("node").alias("u"), F.col("nearest").alias("v"))
        relative = stored(_relative_postings(differences, nearest, percent), "relative")
        star = _verified(_star(relative, percent), nodes, percent)
        roots = _joined(roots, close.union(star))
        pairs = pairs.union(_pairs(_unsettled(relative, roots), percent)).distinct()
    return _joined(roots, _verified(pairs, nodes, percent))


def ngram_components(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """Group documents that similar texts connect.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are
    separated by ASCII white space and A-Z count as a-z. A text of fewer than
    ``words`` words has its whole word sequence as its only shingle.

    Returns a row per row of ``docs``: ``doc_id``, ``n_shingles`` (bigint, size
    of the set) and ``component_id`` (the least ``doc_id`` that links of at
    least ``percent`` percent similarity lead to, itself included). A null or
    blank text has no shingles, links with nothing and keeps its own id. Rows
    that repeat a ``doc_id`` are documents of their own.
    """
    sets = stored(shingle_sets(docs, words), "sets")
    totals = sets.agg(F.count("*"), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    roots = similar_sets(docs, percent, words, tuple(totals))
    least = sets.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("component_id"))
    rooted = least.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    tops = rooted.groupBy("root").agg(F.min("component_id").alias("component_id"))
    named = rooted.select("node", "root").join(tops, "root").select("node", "component_id")
    return sets.join(named, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )

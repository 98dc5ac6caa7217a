"""Quality scores from random Fourier features of document statistics.

Cosines of random projections approximate a Gaussian kernel, so ridge
regression on them fits smooth, non-linear boundaries. Tasks sum the normal
equations of their own rows; isotonic regression then turns the raw outputs
into probabilities.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.llm.tokens import map_texts
from pedalcast.llm.words import SPACED, find_words, ngrams

#: Characters whose shares of a text are statistics, by name.
_SHARES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".?",
    "commas": b",;:",
    "shouts": b"!",
    "symbols": b"#*$%&|<>=+_/\\^~{}[]",
    "lines": b"\n",
    "foreign": bytes(range(0x80, 0x100)),
}
STATISTICS = ["log_words", "word_length", "distinct_words", "distinct_triples", "top_word", *_SHARES]


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, statistics`` (array, in the order of ``STATISTICS``).
    A null or empty text has zeros."""

    def describe(ids, texts):
        words = find_words(texts, SPACED)
        triples = ngrams(words, 3)
        out = np.zeros((len(texts), len(STATISTICS)))
        counts = np.diff(words.bounds)
        sizes = np.maximum(np.diff(words.offsets), 1)
        out[:, 0] = np.log1p(counts)
        for row in np.flatnonzero(counts):
            own = np.sort(words.hashes[words.bounds[row] : words.bounds[row + 1]])
            starts = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
            grams = triples.hashes[triples.bounds[row] : triples.bounds[row + 1]]
            most = np.diff(np.append(starts, len(own))).max()
            out[row, 2:5] = len(starts) / len(own), len(np.unique(grams)) / len(grams), most / len(own)
        for column, characters in enumerate(_SHARES.values(), 5):
            chosen = np.zeros(256, np.int64)
            chosen[list(characters)] = 1
            sums = np.concatenate(([0], np.cumsum(chosen[words.data])))
            out[:, column] = np.sqrt(np.diff(sums[words.offsets]) / sizes)
        out[:, 1] = sizes / np.maximum(counts, 1) / 10 * (counts > 0)
        return ids, pa.array(list(out), pa.list_(pa.float64()))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs, describe, f"doc_id {kind}, statistics array<double>")


class QualityModel(NamedTuple):
    """Scaling, random projection and weights, and the calibration's steps."""

    mean: np.ndarray
    spread: np.ndarray
    projection: np.ndarray
    phase: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.fourier(statistics) @ self.weights

    def fourier(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.mean) / self.spread, -8, 8)
        waves = np.cos(scaled @ self.projection + self.phase) * np.sqrt(2 / len(self.phase))
        return np.column_stack((waves, np.ones(len(waves))))

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(statistics), self.steps, self.levels), 0, 1)


def _isotonic(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Means of ordered groups, pooled until they don't decrease."""
    pools: list[list[float]] = []
    for total, count in zip(sums, counts):
        pools.append([total, count, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.concatenate([[total / count] * int(groups) for total, count, groups in pools])


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def train(labelled: DataFrame, waves: int = 200, width: float = 3.0, ridge: float = 1e-3) -> QualityModel | None:
    """Fit on all rows of ``labelled`` (``statistics``, ``label`` 0 or 1).

    What reaches the driver has a fixed size: moments, at most 32 partial sums
    of the normal equations, which are added up in a tree, and the label counts of at most some thousand steps
    of the raw output. Returns None without labelled rows.
    """
    labelled = labelled.where("label is not null").select("statistics", F.col("label").cast("double"))
    size = len(STATISTICS)
    moments = labelled.agg(
        F.count("*"),
        *(f(F.col("statistics")[i]) for f in (F.avg, F.stddev_pop) for i in range(size)),
    ).first()
    if not moments[0]:
        return None
    rng = np.random.default_rng(7)
    mean, spread = np.array(moments[1:]).reshape(2, size)
    projection, phase = rng.normal(0, 1 / width, (size, waves)), rng.uniform(0, 2 * np.pi, waves)
    model = QualityModel(mean, np.maximum(spread, 1e-3), projection, phase, np.zeros(waves + 1), np.zeros(1), np.zeros(1))

    def equations(batches):
        total = np.zeros((waves + 1, waves + 2))
        for batch in batches:
            terms = model.fourier(_matrix(batch.column(0), size))
            total += terms.T @ np.column_stack((terms, batch.column(1).to_numpy(zero_copy_only=False)))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["part"])

    def add(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py()) for x in table["part"])
        return pa.table({"place": pa.array([key[0].as_py()], pa.int32()), "part": [total.tobytes()]})

    parts = labelled.mapInArrow(equations, "part binary").withColumn("place", F.spark_partition_id())
    for groups in (1024, 32):
        parts = parts.groupBy((F.col("place") % groups).alias("group")).applyInArrow(add, "place int, part binary")
    total = sum(np.frombuffer(row["part"]) for row in parts.collect()).reshape(waves + 1, waves + 2)
    weights = np.linalg.solve(total[:, :-1] + ridge * moments[0] * np.eye(waves + 1) / waves, total[:, -1])
    model = model._replace(weights=weights)

    def outputs(batches):
        for batch in batches:
            raw = np.clip(np.round(model.raw(_matrix(batch.column(0), size)), 3), -2, 3)
            yield pa.RecordBatch.from_arrays([pa.array(raw), batch.column(1)], names=["raw", "label"])

    steps = labelled.mapInArrow(outputs, "raw double, label double").groupBy("raw").agg(F.sum("label"), F.count("*"))
    raw, sums, counts = np.array(sorted(steps.collect())).T
    return model._replace(steps=raw, levels=_isotonic(sums, counts))


def score(statistics: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add ``score`` to rows of ``statistics``: the probability of label 1, or
    0.5 without a model."""
    kinds = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in statistics.schema)
    place = statistics.columns.index("statistics")

    def judge(batches):
        for batch in batches:
            rows = _matrix(batch.column(place), len(STATISTICS))
            scores = model.score(rows) if model else np.full(len(rows), 0.5)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, "score"])

    return statistics.mapInArrow(judge, f"{kinds}, score double")

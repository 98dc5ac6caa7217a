"""Linear-chain conditional random fields over many chains at once.

A chain's places have scores for each label, the sum of the weights of their
features; ``links`` scores each label after each other one. Chains are padded
to one length, and ``inside`` marks their own places.
"""

from __future__ import annotations

from itertools import chain
from typing import NamedTuple

import numpy as np

#: Scores of chains that are worked on at once while fitting.
_VALUES = 2_000_000


class Field(NamedTuple):
    """Weights by feature and label, and by pair of labels."""

    weights: np.ndarray
    links: np.ndarray


def marginals(scores: np.ndarray, inside: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: probability of each label at each place, and how often
    each label is expected after each other one, over all chains."""
    chains, length, labels = scores.shape
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(links)
    forward, backward = np.empty_like(local), np.ones_like(local)
    forward[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        now = (forward[:, t - 1] @ step) * local[:, t]
        forward[:, t] = np.where(inside[:, t, None], now / now.sum(axis=1, keepdims=True), forward[:, t - 1])
    for t in range(length - 2, -1, -1):
        now = (backward[:, t + 1] * local[:, t + 1]) @ step.T
        backward[:, t] = np.where(inside[:, t + 1, None], now / now.sum(axis=1, keepdims=True), 1.0)
    both = forward * backward
    both /= both.sum(axis=2, keepdims=True)
    before, after = forward[:, :-1][inside[:, 1:]], (local * backward)[:, 1:][inside[:, 1:]]
    total = ((before @ step) * after).sum(axis=1, keepdims=True)
    return both * inside[:, :, None], step * ((before / total).T @ after)


def viterbi(scores: np.ndarray, inside: np.ndarray, links: np.ndarray) -> np.ndarray:
    """The likeliest labels of each chain."""
    chains, length, labels = scores.shape
    best, came = scores[:, 0], np.zeros((chains, length, labels), np.int64)
    for t in range(1, length):
        options = best[:, :, None] + links
        came[:, t] = np.where(inside[:, t, None], options.argmax(axis=1), np.arange(labels))
        best = np.where(inside[:, t, None], options.max(axis=1) + scores[:, t], best)
    path = np.empty((chains, length), np.int64)
    path[:, -1] = best.argmax(axis=1)
    for t in range(length - 1, 0, -1):
        path[:, t - 1] = came[np.arange(chains), t, path[:, t]]
    return path


def summed(weights: np.ndarray, items: list[list[int]]) -> np.ndarray:
    """Scores of items: the sum of the weights of each one's features, of which
    it has one or more."""
    if not items:
        return np.empty((0, weights.shape[1]))
    flat, sizes = _joined(items)
    starts = np.cumsum(sizes) - sizes
    return np.stack([np.add.reduceat(column[flat], starts) for column in weights.T], axis=1)


def _joined(items: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, items), np.int64, len(items))
    return np.fromiter(chain.from_iterable(items), np.int64, int(sizes.sum())), sizes


def fit(
    items: list[list[int]], places: np.ndarray, truth: np.ndarray, inside: np.ndarray, size: int, labels: int, rounds: int = 40
) -> Field:
    """Maximise the likelihood of labelled chains, with a small penalty on
    large weights. ``items`` are lists of features of any length, and
    ``places`` has the number of the item at each place of each chain."""
    weights, links = np.zeros((size, labels)), np.zeros((labels, labels))
    seen = [np.full_like(weights, 1e-6), np.full_like(links, 1e-6)]
    after = inside[:, 1:]
    pairs = np.zeros((labels, labels))
    np.add.at(pairs, (truth[:, :-1][after], truth[:, 1:][after]), 1)
    flat, sizes = _joined(items)
    total_places = inside.sum()
    step = max(1, _VALUES // (places.shape[1] * labels))
    for _ in range(rounds):
        scores, errors, expected = summed(weights, items), np.zeros((labels, len(items))), np.zeros_like(links)
        for first in range(0, len(places), step):
            some = slice(first, first + step)
            both, follow = marginals(scores[places[some]], inside[some], links)
            expected += follow
            for k in range(labels):
                error = ((truth[some] == k) & inside[some]) - both[:, :, k]
                errors[k] += np.bincount(places[some].ravel(), error.ravel(), len(items))
        slopes = np.stack([np.bincount(flat, np.repeat(error, sizes), size) for error in errors], axis=1)
        slopes = slopes / total_places - 1e-6 * weights
        for value, slope, total in ((weights, slopes, seen[0]), (links, (pairs - expected) / total_places, seen[1])):
            total += slope**2
            value += 0.5 * slope / np.sqrt(total)
    return Field(weights, links)

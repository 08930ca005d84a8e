"""Context-tree weighting over bytes, as arrays.

Every byte is eight binary decisions, the highest bit first. A node of the tree is a
context (the last ``d`` bytes) with the bits of the byte so far. It counts the zeros and
ones that followed in training and estimates the next bit by Krichevsky and Trofimov's
rule. Its weighted likelihood is the mean of its own estimate's likelihood and of the
product of its children's, over all depths; the share of its own part tells how much the
node itself counts in a prediction, against longer contexts.

A *gram* is one byte with its context as a number: the nearest context byte first, the
byte itself last. A level holds the sorted distinct grams of one depth with their counts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_HALF = np.log(0.5)


class Level(NamedTuple):
    """Per bit: the node of every gram, each node's first gram, its two counts and the log likelihood of its estimates."""

    nodes: list[np.ndarray]
    firsts: list[np.ndarray]
    counts: list[tuple[np.ndarray, np.ndarray]]
    likelihoods: list[np.ndarray]


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after shifting the argument by 8 so that it is exact to about 1e-13."""
    shift = np.log(x * (x + 1) * (x + 2) * (x + 3)) + np.log((x + 4) * (x + 5) * (x + 6) * (x + 7))
    x = x + 8
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - shift


def level(grams: np.ndarray, counts: np.ndarray) -> Level:
    """Nodes of one depth from its sorted distinct grams."""
    found = Level([], [], [], [])
    for bit in range(8):
        prefix = grams >> (8 - bit)
        new = np.ones(len(grams), bool)
        new[1:] = prefix[1:] != prefix[:-1]
        firsts = np.flatnonzero(new)
        ones = np.add.reduceat(np.where((grams >> (7 - bit)) & 1, counts, 0), firsts).astype(float)
        zeros = np.add.reduceat(counts, firsts) - ones
        found.nodes.append(np.cumsum(new) - 1)
        found.firsts.append(firsts)
        found.counts.append((zeros, ones))
        found.likelihoods.append(_log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi))
    return found


def shorten(grams: np.ndarray, counts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The grams one context byte shorter, their counts, and for each gram given the place of its short form."""
    short, places = np.unique((grams >> 16 << 8) | (grams & 255) if depth else grams, return_inverse=True)
    return short, np.bincount(places, counts, len(short)).astype(np.int64), places


def weigh(own: Level, below: list[np.ndarray] | None) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Weighted log likelihood of each node, and the share of its own estimate.

    ``below`` has, for each node, the sum of its children's weighted log likelihoods;
    without it the nodes are leaves.
    """
    if below is None:
        return own.likelihoods, [np.ones(len(x)) for x in own.likelihoods]
    both = [_HALF + np.logaddexp(x, y) for x, y in zip(own.likelihoods, below, strict=True)]
    return both, [np.exp(_HALF + x - y) for x, y in zip(own.likelihoods, both, strict=True)]


def gather(lower: Level, weighted: list[np.ndarray], places: np.ndarray, upper: Level) -> list[np.ndarray]:
    """Sum the lower nodes' weighted log likelihoods for each upper node."""
    return [np.bincount(upper.nodes[bit][places[lower.firsts[bit]]], weighted[bit], len(upper.firsts[bit])) for bit in range(8)]


def predict(own: Level, shares: list[np.ndarray], grams: np.ndarray, places: np.ndarray, longer: np.ndarray | None) -> np.ndarray:
    """Probability of each of the eight bits of ``grams``, whose short forms are at ``places`` in the level.

    ``longer`` holds what longer contexts predict, not a number where training had none.
    """
    found = np.empty((8, len(grams)))
    for bit in range(8):
        node = own.nodes[bit][places]
        zeros, ones = own.counts[bit][0][node], own.counts[bit][1][node]
        estimate = np.where((grams >> (7 - bit)) & 1, ones, zeros) + 0.5
        estimate = np.where(zeros + ones > 0, estimate / (zeros + ones + 1), np.nan)
        if longer is not None:
            share = shares[bit][node]
            estimate = np.where(np.isnan(longer[bit]), estimate, share * estimate + (1 - share) * longer[bit])
        found[bit] = estimate
    return found

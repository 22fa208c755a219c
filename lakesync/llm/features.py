"""Hashed n-gram features of whole texts, shared by the text classifiers."""

from __future__ import annotations

import numpy as np

from lakesync.llm.texts import U64, Texts, mixed

BITS = 18
SIZE = 1 << BITS
CHAR_GRAM = 4
#: Stands for the pair of any word with itself, so that stuttering text is one feature and not one for each word.
SAME_WORD_TWICE = 1


def ngrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Every n-gram of every text as (text number, feature number), grouped by text within each kind.

    Kinds: four-byte strings as written, words, and pairs of neighbouring
    words.  Feature numbers are hashes of ``BITS`` bits; 0 is kept free.
    """
    data, grams = texts.data, max(len(texts.data) - CHAR_GRAM + 1, 0)
    codes = np.zeros(grams, np.uint32)
    for i in range(CHAR_GRAM):
        codes |= data[i : grams + i].astype(np.uint32) << np.uint32(8 * i)
    inside = texts.owners[:grams] == texts.owners[CHAR_GRAM - 1 :] if grams else np.zeros(0, bool)
    chars = (codes[inside] * np.uint32(2654435761)) >> np.uint32(32 - BITS)

    words, owners = texts.word_hashes, texts.word_owners
    pair = owners[1:] == owners[:-1]
    left, right = words[:-1][pair], words[1:][pair]
    pairs = np.where(left == right, U64(SAME_WORD_TWICE), mixed(left * U64(3) + right) >> U64(64 - BITS))
    found = [chars, words >> U64(64 - BITS), pairs]
    numbers = np.maximum(np.concatenate([x.astype(np.uint32) for x in found]), 1)
    return np.concatenate([texts.owners[:grams][inside], owners, owners[1:][pair]]), numbers


def distinct_ngrams(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each feature of each text once, sorted by text, with its number of occurrences."""
    owners, numbers = ngrams(texts)
    keys = (owners.astype(np.uint32) << np.uint32(BITS)) | numbers
    keys.sort()
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    counts = np.diff(np.append(first, len(keys)))
    return (keys[first] >> np.uint32(BITS)).astype(np.int32), keys[first] & np.uint32(SIZE - 1), counts


def log_odds(y: np.ndarray, weights: np.ndarray) -> float:
    """Of label 1, if a row of class c stands for ``weights[c]`` rows."""
    totals = np.bincount(y, weights[y], 2)
    return float(np.log((totals[1] + 1) / (totals[0] + 1)))


def calibrated(margins: np.ndarray, y: np.ndarray, weights: np.ndarray, steps: int = 200) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits labels to margins (Platt's scaling).

    A row of class c stands for ``weights[c]`` rows, so the curve holds for the
    mix of all labels and not for that of the sample.
    """
    positives = y.sum()
    goal = np.where(y == 1, (positives + 1) / (positives + 2), 1 / (len(y) - positives + 2))
    rows = np.column_stack([margins, np.ones(len(y))])
    at, share = np.array([1.0, log_odds(y, weights)]), weights[y] / weights[y].mean()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ at, -30, 30)))
        hessian = (rows * (share * p * (1 - p))[:, None]).T @ rows + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, rows.T @ (share * (p - goal)))
        at -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-9:
            break
    return max(float(at[0]), 1e-3), float(at[1])


def probability(margins: np.ndarray, curve: tuple[float, float]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins * curve[0] + curve[1], -500, 500)))

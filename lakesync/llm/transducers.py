"""Finite-state machines over words: a lexicon that names words, and a grammar that reads the names clause by clause.

Running one after the other composes them: the lexicon turns letters into
symbols, the grammar turns symbols into weighted matches.  Both are plain
tables, and all words or clauses of a batch take each step together.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

DEAD, START = 0, 1
NOTHING = 0


class Lexicon:
    """Names words by entries of (text, is a stem, symbol, weight); a stem fits words with any ending.

    If several entries fit a word, the shortest stem counts, and whole words only without one.
    """

    def __init__(self, entries: Iterable[tuple[str, bool, int, float]]):
        steps: list[dict[int, int]] = [{}, {}]
        stems, words = {}, {}
        for text, is_stem, symbol, weight in entries:
            state = START
            for byte in text.encode():
                if byte not in steps[state]:
                    steps.append({})
                    steps[state][byte] = len(steps) - 1
                state = steps[state][byte]
            (stems if is_stem else words)[state] = symbol, weight
        self.steps = np.zeros((len(steps), 256), np.int32)
        for state, arcs in enumerate(steps):
            for byte, reached in arcs.items():
                self.steps[state, byte] = reached
        self.stem, self.word = (np.zeros((len(steps), 2)) for _ in range(2))
        for found, table in ((stems, self.stem), (words, self.word)):
            for state, named in found.items():
                table[state] = named

    def read(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbol and weight of each word ``data[starts[i]:ends[i]]``."""
        named = np.zeros((len(starts), 2))
        words, states, place = np.arange(len(starts)), np.full(len(starts), START), starts.copy()
        while len(words):
            states = self.steps[states, data[place]]
            done = self.stem[states, 0] > 0
            named[words[done]] = self.stem[states[done]]
            place = place + 1
            over = ~done & (place == ends[words])
            named[words[over]] = self.word[states[over]]
            on = (states != DEAD) & ~done & ~over
            words, states, place = words[on], states[on], place[on]
        return named[:, 0].astype(int), named[:, 1]


class Grammar:
    """A clause machine given as ``step[state, symbol]`` and the match that each step makes, ``NOTHING`` for none."""

    def __init__(self, step: np.ndarray, match: np.ndarray):
        self.step, self.match = step, match

    def read(self, symbols: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """The match at each symbol; clauses start at the places ``firsts``."""
        matches = np.zeros(len(symbols), int)
        place, ends = firsts, np.append(firsts[1:], len(symbols))
        states = np.zeros(len(firsts), int)
        while len(place):
            on = place < ends
            place, ends, states = place[on], ends[on], states[on]
            matches[place] = self.match[states, symbols[place]]
            states, place = self.step[states, symbols[place]], place + 1
        return matches

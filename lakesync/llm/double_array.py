"""Double-array tries over sorted sequences of small numbers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FREE, ROOT = -1, 0
#: After so many slots that don't fit, later searches start further on.
PATIENCE = 16


class DoubleArray:
    """The child of state s by symbol c is slot ``base[s] + c``, if ``check`` there names s."""

    def __init__(self, codes: np.ndarray, bounds: np.ndarray):
        """Sequence i is ``codes[bounds[i]:bounds[i+1]]``; sequences must be sorted, symbols start at 0."""
        self.codes, self.starts, self.lengths = codes, bounds[:-1], np.diff(bounds)
        self._base, self._check = [0], [ROOT]
        self._single = self._several = 1
        states = np.zeros(len(self.lengths), np.int64)
        for alive, symbols in self._levels():
            parents = states[alive]
            new_parent = np.append(True, parents[1:] != parents[:-1])
            new_child = new_parent | np.append(True, symbols[1:] != symbols[:-1])
            children = symbols[new_child].tolist()
            groups = np.flatnonzero(new_parent[new_child]).tolist() + [len(children)]
            owners = parents[new_parent].tolist()
            slots = [s for i, p in enumerate(owners) for s in self._place(p, children[groups[i] : groups[i + 1]])]
            states[alive] = np.array(slots)[np.cumsum(new_child) - 1]
        self.base, self.check = np.array(self._base), np.array(self._check)

    def _levels(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each depth the sequences that go on, and their next symbols."""
        depth, alive = 0, np.flatnonzero(self.lengths > 0)
        while len(alive):
            yield alive, self.codes[self.starts[alive] + depth]
            depth += 1
            alive = alive[self.lengths[alive] > depth]

    def _place(self, parent: int, symbols: list[int]) -> list[int]:
        """Give ``parent`` a base at which the slots of all its children are free."""
        check, first = self._check, symbols[0]
        slot = self._single if len(symbols) == 1 else self._several
        tries = 0
        while True:
            while slot < len(check) and check[slot] != FREE:
                slot += 1
            base = slot - first
            last = base + symbols[-1]
            if last >= len(check):
                check.extend([FREE] * (last + 1 - len(check)))
                self._base.extend([0] * (last + 1 - len(self._base)))
            if all(check[base + s] == FREE for s in symbols):
                break
            slot, tries = slot + 1, tries + 1
        if len(symbols) == 1:
            self._single = slot + 1
        elif tries > PATIENCE:
            self._several = slot
        self._base[parent] = base
        for s in symbols:
            check[base + s] = parent
        return [base + s for s in symbols]

    def walk(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Follows all sequences from the root: for each depth the sequences still under way and their states."""
        states = np.zeros(len(self.lengths), np.int64)
        for alive, symbols in self._levels():
            reached = self.base[states[alive]] + symbols
            if (self.check[reached] != states[alive]).any():
                raise ValueError("a sequence leaves the trie")
            states[alive] = reached
            yield alive, reached

"""Finding similar sets by walking a prefix tree of them."""

from __future__ import annotations

import numpy as np


class SetTree:
    """Sets whose members are put in one order, so that similar ones begin alike.

    A walk visits the sets in the order of their paths. The overlaps of a path with all
    other sets are counted member by member; those of a shared beginning are counted once
    and kept for the next path. A branch is left when what remains of its paths can't make
    a pair any more, or when all sets in reach are linked already.
    """

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent, self.size = percent, np.array([len(s) for s in sets])
        self.label = np.arange(len(sets))
        member, at, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        # Common members come first: paths share long beginnings. A member that no other
        # set has can't add to an overlap.
        rank = np.empty(len(member), "i8")
        rank[np.argsort(-count, kind="stable")] = np.arange(len(member))
        common = int((count > 1).sum())
        owner, at = np.repeat(np.arange(len(sets)), self.size), rank[at]
        owner, at = owner[at < common], at[at < common]
        order = np.lexsort([at, owner])
        self.paths = np.split(at[order], np.searchsorted(owner[order], np.arange(1, len(sets))))
        order = np.lexsort([owner, at])
        self.having = np.split(owner[order], np.searchsorted(at[order], np.arange(1, common)))
        self.typical = int(np.argmax(np.bincount(owner, weights=np.sort(count)[::-1][at], minlength=len(sets))))

    def _overlaps(self, members: np.ndarray) -> np.ndarray:
        if not len(members):
            return np.zeros(len(self.size), "i8")
        return np.bincount(np.concatenate([self.having[m] for m in members]), minlength=len(self.size))

    def _join(self, row: int, overlap: np.ndarray) -> None:
        both = self.size + self.size[row]
        similar = (100 + self.percent) * overlap >= self.percent * both
        similar[row] = True
        labels = np.unique(self.label[similar])
        if len(labels) > 1:
            self.label[np.isin(self.label, labels)] = labels[0]

    def walk(self, rows: np.ndarray) -> None:
        """Link each of ``rows`` with all sets similar to it, as far as they aren't linked."""
        rows = sorted(rows.tolist(), key=lambda r: self.paths[r].astype(">i4").tobytes())
        longest = max((len(self.paths[r]) for r in rows), default=0)
        least = -(-self.percent * self.size // 100)  # that a set shares with any similar one
        kept, left = [(0, np.zeros(len(self.size), "i8"))], None
        shared = [0, *(_shared(self.paths[a], self.paths[b]) for a, b in zip(rows, rows[1:], strict=False)), 0]
        for i, row in enumerate(rows):
            if left is not None and shared[i] >= left:
                continue
            left = None
            while kept[-1][0] > shared[i]:
                kept.pop()
            if (self.label == self.label[row]).all():
                continue
            path, (depth, overlap), branch = self.paths[row], kept[-1], shared[i + 1]
            if branch > depth:
                overlap = overlap + self._overlaps(path[depth:branch])
                kept.append((branch, overlap))
                depth = branch
                if (overlap + (longest - branch) >= least).sum() < 2:
                    left = branch
                    continue
            self._join(row, overlap + self._overlaps(path[depth:]))

    def link_all(self) -> None:
        """Link all similar sets: first with a typical one, then those still apart from most."""
        self.walk(np.array([self.typical]))
        most = np.bincount(self.label).argmax()
        self.walk(np.flatnonzero(self.label != most))


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    return int(differ[0]) if len(differ) else n

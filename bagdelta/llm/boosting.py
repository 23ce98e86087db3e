"""Small gradient-boosted trees for a yes-or-no question, as arrays that ship with tasks."""

from __future__ import annotations

import numpy as np

BINS = 32


class Trees:
    """Trees of equal depth; each split sends rows above its cut to the right."""

    def __init__(self, depth: int, base: float) -> None:
        self.depth, self.base = depth, base
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Log odds of yes for each row of ``x``."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for column, cut, value in self.trees:
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, column[node]] > cut[node])
            total += value[node - (2**self.depth - 1)]
        return total


def boost(x: np.ndarray, yes: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3) -> Trees:
    """Fit trees to the log loss; columns are cut at quantiles of their values."""
    share = np.clip(yes.mean() if len(yes) else 0.5, 0.01, 0.99)
    model = Trees(depth, float(np.log(share / (1 - share))))
    if not 0 < yes.sum() < len(yes):
        return model
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T, strict=True)])
    raw = np.full(len(x), model.base)
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-raw))
        slope, curve = yes - chance, chance * (1 - chance)
        column, cut = np.zeros(2**depth - 1, dtype=np.int64), np.full(2**depth - 1, np.inf)
        node = np.zeros(len(x), dtype=np.int64)
        for number in range(2**depth - 1):
            own = np.flatnonzero(node == number)
            best = 1e-6
            whole = slope[own].sum() ** 2 / (curve[own].sum() + 1)
            for c, values in enumerate(binned):
                g = np.cumsum(np.bincount(values[own], slope[own], BINS))[: len(cuts[c])]
                h = np.cumsum(np.bincount(values[own], curve[own], BINS))[: len(cuts[c])]
                gain = g**2 / (h + 1) + (slope[own].sum() - g) ** 2 / (curve[own].sum() - h + 1) - whole
                if len(gain) and gain.max() > best:
                    best, column[number], cut[number] = gain.max(), c, cuts[c][gain.argmax()]
            node[own] = 2 * number + 1 + (x[own, column[number]] > cut[number])
        leaf = node - (2**depth - 1)
        value = rate * np.bincount(leaf, slope, 2**depth) / (np.bincount(leaf, curve, 2**depth) + 1)
        raw += value[leaf]
        model.trees.append((column, cut, value))
    return model

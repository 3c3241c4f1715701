"""The steps of growing boosted trees from sums per node and bin, on NumPy arrays.

A block is ``(set, part, bins, positive, margins)``: binned features (features x rows), which rows
are positive, and one margin per row for each model trained on the set.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np

# Gains below this are rounding errors.
LEAST_GAIN = 1e-12
# Rows and positive rows are counted in one number: a row adds 1, a positive one POSITIVE more.
POSITIVE = 2.0 ** 26
# Rows handled at a time, so that their arrays fit a core's cache.
ROWS_AT_ONCE = 2 ** 15


@dataclass
class Tree:
    """Flat arrays; the right child follows the left one, and a leaf is its own left child."""
    feature: list = field(default_factory=lambda: [0])
    cut: list = field(default_factory=lambda: [np.iinfo(np.int32).max])
    left: list = field(default_factory=lambda: [0])
    gain: list = field(default_factory=lambda: [-1.0])
    sums: np.ndarray = None   # (3, nodes): rows, positive rows, weighted residuals
    value: np.ndarray = None  # (nodes,)

    @classmethod
    def root(cls) -> Tree:
        return cls(sums=np.zeros((3, 1)))

    def split(self, node: int, feature: int, cut: int, gain: float, left: np.ndarray, right: np.ndarray) -> list[int]:
        """Bins up to ``cut`` go left; returns the two children."""
        first = len(self.left)
        self.feature[node], self.cut[node], self.left[node], self.gain[node] = int(feature), int(cut), first, float(gain)
        leaves = Tree()
        self.feature += leaves.feature * 2
        self.cut += leaves.cut * 2
        self.gain += leaves.gain * 2
        self.left += [first, first + 1]
        self.sums = np.column_stack([self.sums, left, right])
        return [first, first + 1]

    def routes(self) -> tuple:
        return np.array(self.feature), np.array(self.cut, dtype=np.int32), np.array(self.left)


def next_nodes(routes: tuple, node: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """The node of each row one split further down."""
    feature, cut, left = routes
    rows = np.arange(len(node))
    found = np.empty_like(node)
    for part in in_parts(len(node)):
        at = node[part]
        found[part] = left[at] + (bins.reshape(-1).take(feature[at] * len(node) + rows[part]) > cut[at])
    return found


def nodes_of(routes: tuple, levels: int, bins: np.ndarray) -> np.ndarray:
    """The node that each row reaches after ``levels`` splits."""
    node = np.zeros(bins.shape[1], dtype=np.int64)
    for _ in range(levels):
        node = next_nodes(routes, node, bins)
    return node


def in_parts(n: int) -> list[slice]:
    return [slice(start, start + ROWS_AT_ONCE) for start in range(0, n, ROWS_AT_ONCE)]


def residuals(positive: np.ndarray, margins: np.ndarray, pos_weight: float, number: int) -> np.ndarray:
    """Weighted labels for the first tree, then the weighted gradient of the logistic loss."""
    residual = np.where(positive, pos_weight, -1.0)
    if number:
        with np.errstate(over="ignore"):
            residual = 4.0 * residual / (1.0 + np.exp(2.0 * np.where(positive, 1.0, -1.0) * margins))
    return residual


def node_sums(wanted: tuple, number: int, part: int, bins: np.ndarray, positive: np.ndarray, node: np.ndarray,
              residual: np.ndarray) -> np.ndarray:
    """(2, nodes, bins): packed counts and weighted residuals of the rows in the wanted nodes."""
    routes, _, build, bin_counts, _, rate, seed = wanted
    place = np.full(len(routes[0]), -1)
    place[build] = np.arange(len(build))
    at = place[node]
    if rate < 1:
        at[np.random.default_rng([seed, number, part]).random(len(at)) >= rate] = -1
    chosen = np.flatnonzero(at >= 0)
    sums = [np.zeros(len(build) * size, dtype=complex) for size in bin_counts]
    for some in in_parts(len(chosen)):
        rows = some if len(chosen) == len(at) else chosen[some]
        # as complex numbers, counts and residuals are added up in one go
        weight = (1.0 + POSITIVE * positive[rows]) + 1j * residual[rows]
        first = {size: at[rows] * size for size in set(bin_counts)}
        for column, size, total in zip(bins[:, rows], bin_counts, sums):
            np.add.at(total, first[size] + column, weight)
    sums = np.concatenate([total.reshape(-1, size) for total, size in zip(sums, bin_counts)], axis=1)
    return np.stack([sums.real, sums.imag])


def level_sums(wanted: dict, number: int):
    """Per block and model: ``(model, part, sums)`` with the ``node_sums`` of its wanted nodes."""

    def run(block):
        s, part, bins, positive, margins = block
        for fit, asked in wanted.items():
            if fit[0] == s:
                routes, levels, _, _, pos_weight, *_ = asked
                yield fit, part, node_sums(asked, number, part, bins, positive, nodes_of(routes, levels, bins),
                                           residuals(positive, margins[fit[1]], pos_weight, number))

    return run


def unpacked(sums: np.ndarray) -> np.ndarray:
    """(3, nodes, bins): rows, positive rows, weighted residuals."""
    positive = np.floor(sums[0] / POSITIVE)
    return np.stack([sums[0] - positive * POSITIVE, positive, sums[1]])


def next_margins(steps: dict):
    """Add each model's new tree to the margins of its rows."""

    def run(block):
        s, part, bins, positive, margins = block
        margins = margins.copy()
        for (of, k), (routes, levels, value) in steps.items():
            if of == s:
                margins[k] += value[nodes_of(routes, levels, bins)]
        return s, part, bins, positive, margins

    return run


class Growth:
    """The current tree of one model while its levels are added."""

    def __init__(self, bin_counts: list[int], pos_weight: float, params, number: int):
        self.params, self.pos_weight, self.number = params, pos_weight, number
        self.least = max(1, params["min_instances_per_node"])
        self.bins = np.array(bin_counts)
        self.ends = np.cumsum(self.bins) - 1  # the last bin of each feature
        self.tree = Tree.root()
        self.level, self.frontier, self.to_build = 0, [0], [0]
        self.parents = None

    def weight(self, sums: np.ndarray) -> np.ndarray:
        """Rows, positive rows and residuals come first in ``sums``; positives weigh ``pos_weight``."""
        return sums[0] + (self.pos_weight - 1) * sums[1]

    def add_level(self, built: np.ndarray) -> None:
        """Split the frontier, given the (3, nodes, bins) sums of the nodes in ``to_build``."""
        if self.parents is None:
            sums = built
            self.tree.sums[:, 0] = built[:, 0, :self.bins[0]].sum(axis=-1)
        else:  # of two siblings one is built, the other is what remains of their parent
            sums = np.empty((3, len(self.frontier), built.shape[2]))
            place = {node: i for i, node in enumerate(self.frontier)}
            at = np.array([place[node] for node in self.to_build])
            sums[:, at], sums[:, at ^ 1] = built, self.parents - built
        split, frontier, self.to_build = [], [], []
        offered = self.offered(len(self.frontier))
        for i, node in enumerate(self.frontier):  # one at a time, so that the arrays fit a core's cache
            total = self.tree.sums[:, node]
            if total[0] < 2 * self.least:
                continue
            running = np.cumsum(sums[:, i], axis=1)
            left = running - np.concatenate([np.zeros((3, 1)), running[:, self.ends[:-1]]], axis=1).repeat(self.bins, axis=1)
            right = total[:, None] - left
            allowed = (left[0] >= self.least) & (right[0] >= self.least) & offered[i].repeat(self.bins)
            with np.errstate(divide="ignore", invalid="ignore"):
                score = left[2] ** 2 / self.weight(left) + right[2] ** 2 / self.weight(right)
            b = np.where(allowed, score, -np.inf).argmax()
            weight = self.weight(total)
            gain = (score[b] - total[2] ** 2 / weight) / weight if allowed[b] and weight > 0 else 0.0
            if gain > LEAST_GAIN:
                feature = int(np.searchsorted(self.ends, b))
                cut = b - (self.ends[feature] - self.bins[feature] + 1)
                pair = self.tree.split(node, feature, cut, gain, left[:, b], right[:, b])
                split.append(i)
                frontier += pair
                self.to_build.append(pair[int(left[0, b] > right[0, b])])
        self.frontier, self.parents = frontier, sums[:, split]
        self.level += 1
        if self.level >= self.params["max_depth"]:
            self.to_build = []

    def offered(self, nodes: int) -> np.ndarray:
        """(nodes, features): which features each node may split on."""
        n = len(self.bins)
        k = math.ceil(float(self.params["feature_subset"]) * n)
        order = np.random.default_rng([self.params["seed"], self.number, self.level]).random((nodes, n)).argsort(axis=1)
        return order.argsort(axis=1) < k

    def finished(self) -> Tree:
        weight = self.weight(self.tree.sums)
        self.tree.value = np.divide(self.tree.sums[2], weight, out=np.zeros(len(weight)), where=weight > 0)
        return self.tree


def boost(fits: dict, sums_of, advance) -> dict:
    """The trees of each model, given ``{model: (bins per feature, weight of positives, settings)}``.

    ``sums_of(wanted, number)`` returns the ``level_sums`` of all blocks, and ``advance(steps, number)``
    updates their margins after each tree.
    """
    trees = {fit: [] for fit in fits}
    for number in range(max(params["max_iter"] for *_, params in fits.values())):
        growing = {fit: Growth(*f, number) for fit, f in fits.items() if number < f[2]["max_iter"]}
        while wanted := {fit: (g.tree.routes(), g.level, g.to_build, *fits[fit][:2], g.params["subsampling_rate"], g.params["seed"])
                         for fit, g in growing.items() if g.to_build}:
            # sums of fractions depend on their order
            found = sorted(sums_of(wanted, number), key=lambda f: f[:2])
            for fit in wanted:
                growing[fit].add_level(sum(unpacked(sums) for of, _, sums in found if of == fit))
        steps = {}
        for fit, g in growing.items():
            trees[fit].append(g.finished())
            steps[fit] = (g.tree.routes(), g.level, g.tree.value * (g.params["step_size"] if number else 1.0))
        advance(steps, number)
    return trees


def boost_block(fit: tuple, setting: tuple, block: tuple) -> list[Tree]:
    """The trees of one model whose rows are all in ``block``: ``(part, bins, positive)``.

    The rows' nodes and residuals are kept from level to level.
    """
    part, bins, positive = block
    margins, node, residual = np.zeros(len(positive)), None, None

    def sums_of(wanted: dict, number: int) -> list:
        nonlocal node, residual
        routes, levels, _, _, pos_weight, *_ = wanted[fit]
        if levels:
            node = next_nodes(routes, node, bins)
        else:
            node, residual = np.zeros(len(positive), dtype=np.int64), residuals(positive, margins, pos_weight, number)
        return [(fit, part, node_sums(wanted[fit], number, part, bins, positive, node, residual))]

    def advance(steps: dict, number: int) -> None:
        nonlocal margins
        routes, _, value = steps[fit]
        margins = margins + value[next_nodes(routes, node, bins)]

    return boost({fit: setting}, sums_of, advance)[fit]

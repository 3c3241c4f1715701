"""Path-dependent TreeSHAP (Lundberg, Erion and Lee, 2018), vectorised over a batch of rows.

A tree is a set of flat arrays (feature, threshold, left, right, value,
cover) with rows going left when ``x <= threshold``.  The recursion of
the algorithm depends only on the tree's structure; what differs per row
is which child is "hot", so the per-row quantities of the path (one
fractions and permutation weights) are NumPy vectors over the batch and
each node is visited once per batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Tree:
    feature: np.ndarray    # int, -1 on leaves
    threshold: np.ndarray  # float
    left: np.ndarray       # int child index, -1 on leaves
    right: np.ndarray      # int
    value: np.ndarray      # float leaf value (already scaled to the output unit)
    cover: np.ndarray      # float training cover of each node

    def expected_value(self) -> float:
        leaves = self.feature < 0
        return float(np.sum(self.value[leaves] * self.cover[leaves]) / self.cover[0])


class _Elem:
    __slots__ = ("d", "z", "o", "w")

    def __init__(self, d, z, o, w):
        self.d, self.z, self.o, self.w = d, z, o, w


def _extend(path, z, o, d, n):
    path = [_Elem(e.d, e.z, e.o, e.w.copy()) for e in path]
    depth = len(path)
    path.append(_Elem(d, z, o, np.ones(n) if depth == 0 else np.zeros(n)))
    for i in range(depth - 1, -1, -1):
        path[i + 1].w = path[i + 1].w + o * path[i].w * (i + 1) / (depth + 1)
        path[i].w = z * path[i].w * (depth - i) / (depth + 1)
    return path


def _unwind(path, k):
    depth = len(path) - 1
    o, z = path[k].o, path[k].z
    nxt = path[depth].w.copy()
    new_w = [e.w.copy() for e in path[:depth]]
    has_one = o != 0
    safe_o = np.where(has_one, o, 1.0)
    for i in range(depth - 1, -1, -1):
        tmp = new_w[i]
        w_one = nxt * (depth + 1) / ((i + 1) * safe_o)
        nxt_one = tmp - w_one * z * (depth - i) / (depth + 1)
        w_zero = tmp * (depth + 1) / (z * (depth - i)) if z != 0 else np.zeros_like(tmp)
        new_w[i] = np.where(has_one, w_one, w_zero)
        nxt = np.where(has_one, nxt_one, nxt)
    elems = [path[j] for j in range(depth + 1) if j != k]
    return [_Elem(e.d, e.z, e.o, w) for e, w in zip(elems, new_w)]


def _unwound_sum(path, k):
    depth = len(path) - 1
    o, z = path[k].o, path[k].z
    nxt = path[depth].w
    total = np.zeros_like(nxt)
    has_one = o != 0
    safe_o = np.where(has_one, o, 1.0)
    for i in range(depth - 1, -1, -1):
        tmp = nxt * (depth + 1) / ((i + 1) * safe_o)
        zero_part = (path[i].w / z) / ((depth - i) / (depth + 1)) if z != 0 else np.zeros_like(tmp)
        total = total + np.where(has_one, tmp, zero_part)
        nxt = np.where(has_one, path[i].w - tmp * z * ((depth - i) / (depth + 1)), nxt)
    return total


def tree_shap(tree: Tree, x: np.ndarray, phi: np.ndarray) -> None:
    """Add one tree's attributions for the rows of ``x`` (n x m) into ``phi`` (n x m)."""
    n = x.shape[0]

    def recurse(node, path, z, o, d):
        path = _extend(path, z, o, d, n)
        f = tree.feature[node]
        if f < 0:
            v = tree.value[node]
            for k in range(1, len(path)):
                e = path[k]
                w = _unwound_sum(path, k)
                phi[:, e.d] += w * (e.o - e.z) * v
            return
        goes_left = (x[:, f] <= tree.threshold[node]).astype(float)
        left, right = tree.left[node], tree.right[node]
        cover = tree.cover[node]
        inz, ino = 1.0, np.ones(n)
        k = next((i for i, e in enumerate(path) if e.d == f), None)
        if k is not None:
            inz, ino = path[k].z, path[k].o
            path = _unwind(path, k)
        recurse(left, path, inz * tree.cover[left] / cover, ino * goes_left, f)
        recurse(right, path, inz * tree.cover[right] / cover, ino * (1.0 - goes_left), f)

    recurse(0, [], 1.0, np.ones(n), -1)


def ensemble_shap(trees: list[Tree], x: np.ndarray) -> np.ndarray:
    phi = np.zeros_like(x, dtype=float)
    for t in trees:
        tree_shap(t, x, phi)
    return phi


def trees_from_rows(rows) -> list[Tree]:
    """Build trees from rows of (tree_id, node_id, feature, threshold, left, right, value, cover);
    node ids are 0-based per tree with the root at 0."""
    by_tree: dict[int, list] = {}
    for r in rows:
        by_tree.setdefault(int(r[0]), []).append(r)
    trees = []
    for tid in sorted(by_tree):
        nodes = sorted(by_tree[tid], key=lambda r: int(r[1]))
        size = int(nodes[-1][1]) + 1
        feat = np.full(size, -1, dtype=int)
        thr = np.zeros(size)
        left = np.full(size, -1, dtype=int)
        right = np.full(size, -1, dtype=int)
        val = np.zeros(size)
        cov = np.zeros(size)
        for r in nodes:
            i = int(r[1])
            feat[i] = int(r[2])
            thr[i] = float(r[3]) if r[3] is not None else 0.0
            left[i] = int(r[4])
            right[i] = int(r[5])
            val[i] = float(r[6])
            cov[i] = float(r[7])
        trees.append(Tree(feat, thr, left, right, val, cov))
    return trees


@dataclass
class BranchTables:
    """One tree, cut into branches of up to four leaves, with its attributions precomputed.

    What a branch's leaves attribute to a row depends only on the row's way at the nodes above the
    branch and inside it: seven at most in a tree of depth six, so 128 patterns.  Each branch's
    attribution to each feature tested at those nodes is tabulated per pattern once per model; scoring
    a row is then a few comparisons, lookups and sums (the idea of "Fast TreeSHAP", Yang 2021).
    """
    feature: np.ndarray    # (I,) feature tested at each inner node
    threshold: np.ndarray  # (I,)
    weight: np.ndarray     # (I, B) what going left at a node adds to the pattern of each branch
    start: np.ndarray      # (B,) first row of each branch in ``table``
    slots: np.ndarray      # (B * S,) the feature of each entry, branch by branch (padding: 0)
    table: np.ndarray      # (patterns of all branches, S) attributions


# Levels of a tree that its branches span.
BRANCH_LEVELS = 2


def _leaf_paths(tree: Tree):
    """(value, [(node, go_left, zero_fraction), ...]) for every leaf, leaves of one branch in a row."""
    out = []
    stack = [(0, [])]
    while stack:
        node, edges = stack.pop()
        if tree.feature[node] < 0:
            out.append((float(tree.value[node]), edges))
            continue
        c = tree.cover[node]
        left, right = tree.left[node], tree.right[node]
        stack.append((left, edges + [(int(node), True, tree.cover[left] / c)]))
        stack.append((right, edges + [(int(node), False, tree.cover[right] / c)]))
    return out


def _leaf_attributions(z: np.ndarray, values: np.ndarray) -> np.ndarray:
    """(L, D, 2**D): what each of L leaves attributes to each of the D features on its path.

    ``z`` (L, D) are the features' zero fractions.  Bit e of a pattern says whether the row satisfies
    all the path's conditions on feature e.  Shorter paths are padded with features that every row
    satisfies (z = 1), which are null players and change no attribution.
    """
    L, D = z.shape
    M = 2 ** D
    # One fractions of every element for every pattern: (M, D)
    ones = ((np.arange(M)[:, None] >> np.arange(D)[None, :]) & 1).astype(float)
    # Extend the path with all elements (vectorised over leaves and patterns).
    w = np.zeros((L, M, D + 1))
    w[:, :, 0] = 1.0
    for e in range(D):
        depth = e + 1
        o = ones[None, :, e]
        ze = z[:, e][:, None]
        w[:, :, depth] = 0.0
        for i in range(depth - 1, -1, -1):
            w[:, :, i + 1] += o * w[:, :, i] * (i + 1) / (depth + 1)
            w[:, :, i] = ze * w[:, :, i] * (depth - i) / (depth + 1)
    table = np.zeros((L, D, M))
    for e in range(D):
        o = np.broadcast_to(ones[None, :, e], (L, M))
        ze = z[:, e][:, None]
        has_one = o != 0
        safe_o = np.where(has_one, o, 1.0)
        nxt = w[:, :, D].copy()
        total = np.zeros((L, M))
        for i in range(D - 1, -1, -1):
            tmp = nxt * (D + 1) / ((i + 1) * safe_o)
            zero_part = (w[:, :, i] / ze) / ((D - i) / (D + 1))
            total += np.where(has_one, tmp, zero_part)
            nxt = np.where(has_one, w[:, :, i] - tmp * ze * ((D - i) / (D + 1)), nxt)
        table[:, e, :] = total * (o - ze) * values[:, None]
    return table


def build_branch_tables(tree: Tree) -> BranchTables:
    paths = _leaf_paths(tree)
    depth = max(len(edges) for _, edges in paths)
    D = max(depth, 1)
    z = np.ones((len(paths), D))
    orders = []
    for li, (_, edges) in enumerate(paths):
        order = list(dict.fromkeys(int(tree.feature[node]) for node, _, _ in edges))
        for node, _, zero_fraction in edges:
            z[li, order.index(tree.feature[node])] *= zero_fraction
        orders.append(order)
    by_leaf = _leaf_attributions(z, np.array([value for value, _ in paths]))

    above = max(0, depth - BRANCH_LEVELS)
    branches: dict[tuple, list[int]] = {}
    for li, (_, edges) in enumerate(paths):
        branches.setdefault(tuple(edge[:2] for edge in edges[:above]), []).append(li)
    inner = np.flatnonzero(tree.feature >= 0)
    place = {int(node): i for i, node in enumerate(inner)}
    weight = np.zeros((len(inner), len(branches)), dtype=np.float32)
    tables, features = [], []
    for b, leaves in enumerate(branches.values()):
        nodes = list(dict.fromkeys(node for li in leaves for node, _, _ in paths[li][1]))
        tested = list(dict.fromkeys(int(tree.feature[node]) for node in nodes))
        patterns = np.arange(2 ** len(nodes))
        for bit, node in enumerate(nodes):
            weight[place[node], b] = 2 ** bit
        table = np.zeros((len(patterns), len(tested)))
        for li in leaves:
            satisfied = np.full(len(patterns), 2 ** D - 1)
            for node, go_left, _ in paths[li][1]:
                went_left = (patterns >> nodes.index(node)) & 1 == 1
                satisfied[went_left != go_left] &= ~(1 << orders[li].index(tree.feature[node]))
            for e, f in enumerate(orders[li]):
                table[:, tested.index(f)] += by_leaf[li, e, satisfied]
        tables.append(table)
        features.append(tested)
    width = max(map(len, features))
    slots = np.array([tested + [0] * (width - len(tested)) for tested in features], dtype=np.int64).ravel()
    start = np.cumsum([0] + [len(t) for t in tables[:-1]])
    table = np.concatenate([np.pad(t, ((0, 0), (0, width - t.shape[1]))) for t in tables])
    return BranchTables(tree.feature[inner], tree.threshold[inner], weight, start, slots, table)


def build_leaf_tables(trees: list[Tree]) -> list[BranchTables]:
    """The tables of all trees that split at all; a single leaf attributes nothing."""
    return [build_branch_tables(tree) for tree in trees if tree.feature[0] >= 0]


def fast_ensemble_shap(tables: list[BranchTables], x: np.ndarray, chunk_rows: int = 512) -> np.ndarray:
    """Attributions of every row of ``x`` (n x m) from precomputed tables."""
    n, m = x.shape
    phi = np.zeros((n, m))
    for a in range(0, n, chunk_rows):
        columns = np.ascontiguousarray(x[a:a + chunk_rows].T)
        c = columns.shape[1]
        first = np.arange(c)[:, None] * m
        for t in tables:
            went_left = (columns[t.feature] <= t.threshold[:, None]).astype(np.float32)
            # sums of distinct powers of two, exact in single precision
            pattern = (went_left.T @ t.weight).astype(np.int64)
            found = t.table.take(pattern + t.start, axis=0)
            phi[a:a + c] += np.bincount((first + t.slots).ravel(), found.ravel(), c * m).reshape(c, m)
    return phi

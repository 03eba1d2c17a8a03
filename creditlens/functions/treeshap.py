"""Tree margins and path-dependent TreeSHAP on numpy arrays.

This module runs inside Python workers and depends on numpy only.  A tree is
given as its leaves, each with the path of splits from the root; the arrays
built by ``compile_paths`` let ``shap_values`` explain a whole batch of rows
with vectorized operations over rows and leaves.
"""

from __future__ import annotations

import math
import numpy as np


WALK_CELLS = 1 << 20  # rows times trees walked together
BLOCK_CELLS = 1 << 20  # numbers held at once for each tree's contributions
LEAST_SHARE = 1e-30
PART_CHOICES = 10  # a part of a tree has at most so many yes-or-no choices that tell rows apart
GATHERED_ROWS = 65_536  # rows explained together, so that what is worked out for a tree serves many


def margins(x: np.ndarray, nodes: dict) -> np.ndarray:
    """Sum over trees of the leaf that each row of ``x`` reaches, NaN going the default way."""
    total = np.zeros(len(x))
    step = max(1, WALK_CELLS // len(nodes["roots"]))
    for start in range(0, len(x), step):
        block = x[start:start + step]
        row = np.arange(len(block))[:, None]
        at = np.broadcast_to(nodes["roots"], (len(block), len(nodes["roots"])))
        for _ in range(nodes["depth"]):
            value = block[row, nodes["feature"][at]]
            left = np.where(np.isnan(value), nodes["default_left"][at], value <= nodes["threshold"][at])
            at = np.where(left, nodes["left"][at], nodes["right"][at])
        for leaf in nodes["leaf"][at].T:
            total[start:start + step] += leaf
    return total


# A compiled tree is a dict of plain numpy arrays (so it pickles without this
# module):
#   leaf_value (L,); feature (L, D) index of each distinct path feature, -1 as
#   padding; zero (L, D) cover share of the path through that feature's splits;
#   weights (L, D) Shapley weight k!(d-k-1)!/d! by subset size k; and per path
#   condition: cond_slot (flat index l*D+p), cond_feature, cond_threshold,
#   cond_left (the path goes left), cond_default_left.


def compile_paths(trees: list, feature_order: list[str]) -> list[dict]:
    """Arrays for ``shap_values`` from per-tree lists of (leaf value, path)."""
    index = {f: i for i, f in enumerate(feature_order)}
    compiled = []
    for leaves in trees:
        steps = _steps(leaves, index)
        depth = max(1, max(len({p[0] for p in path}) for _, path in leaves))
        n_leaves = len(leaves)
        feat = np.full((n_leaves, depth), -1, dtype=np.int64)
        zero = np.ones((n_leaves, depth))
        weights = np.zeros((n_leaves, depth))
        slots, cfeat, cthr, cleft, cdef = [], [], [], [], []
        values = np.zeros(n_leaves)
        for li, (value, path) in enumerate(leaves):
            values[li] = value
            order: list[str] = []
            for f, thr, left, dflt, share in path:
                if f not in order:
                    order.append(f)
                p = order.index(f)
                feat[li, p] = index[f]
                zero[li, p] *= share
                slots.append(li * depth + p)
                cfeat.append(index[f])
                cthr.append(thr)
                cleft.append(left)
                cdef.append(dflt)
            d = len(order)
            for k in range(d):
                weights[li, k] = math.factorial(k) * math.factorial(d - k - 1) / math.factorial(d)
        compiled.append({
            "leaf_value": values, "feature": feat, "zero": zero, "weights": weights,
            "cond_slot": np.array(slots, dtype=np.int64), "cond_feature": np.array(cfeat, dtype=np.int64),
            "cond_threshold": np.array(cthr, dtype=float), "cond_left": np.array(cleft, dtype=bool),
            "cond_default_left": np.array(cdef, dtype=bool),
            "features": len(feature_order), "steps": steps, "points": depth // 2 + 1,
            "parts": [_part(*p) for p in _parts(steps)],
            "levels": 6 * (1 + max(len(path) for _, path in leaves))})
    return compiled


# Pattern tables hold L * 2^D * D numbers per tree; they are built only for
# shallow trees and within a total budget so the broadcast model stays small.
MAX_TABLE_DEPTH = 6
MAX_TABLE_ENTRIES = 1 << 22
MAX_TABLE_SPLITS = 8  # trees with at most so many splits get a table by their outcomes


def _leaf_phi(value: float, zero: np.ndarray, one: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Shapley values of one leaf's product game for each of its d path features.

    ``zero`` and ``one`` (length d) are the factors with a feature absent and
    present; ``weights[k]`` is k!(d-k-1)!/d!.
    """
    d = len(zero)
    phi = np.zeros(d)
    for i in range(d):
        coeff = np.zeros(d)
        coeff[0] = 1.0
        for j in range(d):
            if j == i:
                continue
            shifted = np.concatenate(([0.0], coeff[:-1]))
            coeff = coeff * zero[j] + shifted * one[j]
        phi[i] = value * (one[i] - zero[i]) * float(np.dot(coeff, weights[:d]))
    return phi


def add_pattern_tables(compiled: list[dict]) -> list[dict]:
    """Adds ``table`` (L, 2^D, D): each leaf's contributions for every pattern of
    satisfied path features.  Done once per model; trees deeper than
    ``MAX_TABLE_DEPTH``, and trees past the ``MAX_TABLE_ENTRIES`` budget, are
    walked for each block of rows instead.

    Trees with few splits also get ``outcomes`` (2^S, M): the whole tree's contributions
    for every combination of ways that a row can go at its S ``splits``."""
    budget = MAX_TABLE_ENTRIES
    for tree in compiled:
        n_leaves, depth = tree["feature"].shape
        size = n_leaves * (1 << depth) * depth
        if depth > MAX_TABLE_DEPTH or size > budget:
            continue
        budget -= size
        table = np.zeros((n_leaves, 1 << depth, depth))
        for li in range(n_leaves):
            d = int((tree["feature"][li] >= 0).sum())
            for pattern in range(1 << d):
                one = np.array([(pattern >> p) & 1 for p in range(d)], dtype=float)
                table[li, pattern, :d] = _leaf_phi(tree["leaf_value"][li], tree["zero"][li, :d],
                                                   one, tree["weights"][li])
        tree["table"] = table
        conditions = list(zip(*(tree[f"cond_{c}"].tolist() for c in ("feature", "threshold", "default_left"))))
        splits = list(dict.fromkeys(conditions))
        size = tree["features"] << len(splits)
        if len(splits) <= MAX_TABLE_SPLITS and size <= budget:
            budget -= size
            bits = np.array([splits.index(c) for c in conditions], dtype=np.int64)
            went_left = (np.arange(1 << len(splits))[:, None] >> bits & 1).astype(bool)
            tree |= {"splits": splits, "outcomes": _contributions(went_left, tree)}
    return compiled


def _path_outcomes(went_left: np.ndarray, tree: dict) -> np.ndarray:
    """(n, L, D) 0/1: the row satisfies every split on that path feature."""
    n = len(went_left)
    n_leaves, depth = tree["feature"].shape
    if not tree["cond_slot"].size:
        return np.ones((n, n_leaves, depth))
    failed = (went_left != tree["cond_left"][None, :]).astype(np.float32)
    slots = np.zeros((tree["cond_slot"].size, n_leaves * depth), dtype=np.float32)
    slots[np.arange(tree["cond_slot"].size), tree["cond_slot"]] = 1.0
    one = (failed @ slots) == 0
    valid = (tree["feature"] >= 0).reshape(-1)
    return (one & valid[None, :]).reshape(n, n_leaves, depth).astype(float)


def shap_values(x: np.ndarray, compiled: list[dict]) -> np.ndarray:
    """Path-dependent TreeSHAP for a batch: ``x`` is (n, M) with NaN for missing.

    Per leaf, the tree's expectation given a feature subset S is a product over
    the leaf's path features j of ``o_j`` (the row satisfies every split on j
    along the path) when j is in S, else ``z_j`` (the cover share of the path
    through j's splits).  The Shapley value of such a product game for feature
    i is ``(o_i - z_i)`` times the weighted sum of elementary symmetric
    polynomials of the other factors, which is what Algorithm 2 of Lundberg,
    Erion and Lee (2018) accumulates while walking the tree.  As each ``o_j``
    is 0 or 1, a leaf's contributions depend only on the pattern of satisfied
    path features, so in shallow trees they are looked up in the leaf's pattern
    table, or for all leaves at once by the ways the row goes at the tree's splits;
    deep trees are walked once.  Either way rows are taken in blocks, so
    memory doesn't grow with rows times leaves.

    With many rows a larger tree is cut into parts, each walked once for every combination
    of its choices instead of for every row.
    """
    out = np.zeros(x.shape)
    columns = np.ascontiguousarray(x.T)
    by_parts = np.zeros(columns.shape)
    for tree in compiled:
        if "outcomes" in tree:
            out += tree["outcomes"][_ways(columns, tree["splits"])]
            continue
        if tree["parts"] and len(x) >= 1 << PART_CHOICES:
            _add_parts(by_parts, columns, tree)
            continue
        n_leaves, depth = tree["feature"].shape
        cells = n_leaves * depth if "table" in tree else tree["points"] * tree["levels"]
        step = max(1, BLOCK_CELLS // cells)
        for start in range(0, len(x), step):
            rows = slice(start, start + step)
            out[rows] += _looked_up(x[rows], tree) if "table" in tree else _carried(x[rows], tree)
    return out + by_parts.T


def gathered(batches, size: int = GATHERED_ROWS):
    """Lists of consecutive batches that have at least ``size`` rows together, but for the last."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= size:
            yield held
            held, rows = [], 0
    if rows:
        yield held


def _ways(columns: np.ndarray, splits: list[tuple]) -> np.ndarray:
    """Per row a number whose i-th bit tells that the row goes left at the i-th split."""
    return _numbers([_goes_left(columns, *split) for split in splits])


def _goes_left(columns: np.ndarray, feature: int, threshold: float, default_left: bool) -> np.ndarray:
    value = columns[feature]
    # NaN compares as false, so that it goes the default way.
    return ~(value > threshold) if default_left else value <= threshold


def _numbers(choices: list[np.ndarray]) -> np.ndarray:
    """Per row the number whose i-th bit is the row's i-th choice."""
    numbers = np.zeros(len(choices[0]) if choices else 1, dtype=np.uint16)
    for i, choice in enumerate(choices):
        numbers |= choice.astype(np.uint16) << np.uint16(i)
    return numbers.astype(np.intp)


def _looked_up(x: np.ndarray, tree: dict) -> np.ndarray:
    """Contributions of a shallow tree from its pattern table."""
    value = x[:, tree["cond_feature"]]
    went_left = np.where(np.isnan(value), tree["cond_default_left"], value <= tree["cond_threshold"])
    return _contributions(went_left, tree)


def _contributions(went_left: np.ndarray, tree: dict) -> np.ndarray:
    """Contributions of a tree with a pattern table, given the way at every path condition."""
    n_leaves, depth = tree["feature"].shape
    one = _path_outcomes(went_left, tree)
    pattern = (one * (1 << np.arange(depth))[None, None, :]).sum(axis=2).astype(np.int64)
    phi = tree["table"][np.arange(n_leaves)[None, :], pattern]
    feats = tree["feature"].reshape(-1)
    onehot = np.zeros((n_leaves * depth, tree["features"]))
    valid = feats >= 0
    onehot[np.nonzero(valid)[0], feats[valid]] = 1.0
    return phi.reshape(len(went_left), n_leaves * depth) @ onehot


def _steps(leaves: list, index: dict[str, int]) -> list[tuple]:
    """A walk through the tree: ``("down", feature, threshold, left, default left, cover
    share of all splits on the feature so far, level of the one before or -1)``,
    ``("leaf", value)`` and ``("up",)``.  Leaves come in the order of the walk, so
    neighbours share the beginning of their paths."""
    steps, held, shares = [], [], []
    for value, path in leaves:
        shared = next((i for i, (a, b) in enumerate(zip(held, path)) if a != b), min(len(held), len(path)))
        steps += [("up",)] * (len(held) - shared)
        held, shares = held[:shared], shares[:shared]
        for feature, threshold, left, default_left, share in path[shared:]:
            before = max((i for i, e in enumerate(held) if e[0] == feature), default=-1)
            # Nodes without cover get a share too small to matter that can be divided by.
            shares.append(max(share, LEAST_SHARE) * (shares[before] if before >= 0 else 1.0))
            steps.append(("down", index[feature], threshold, left, default_left, shares[-1], before))
            held.append((feature, threshold, left, default_left, share))
        steps.append(("leaf", value))
    return steps + [("up",)] * len(held)


def _parts(steps: list[tuple], path: tuple = ()) -> list[tuple]:
    """The tree as subtrees, each with the path to it, that are as large as ``PART_CHOICES``
    allows; none if a leaf's path alone has more features than that."""
    downs = [s for s in steps if s[0] == "down"]
    if len({s[1] for s in path}) + len({s[1:3] + s[4:5] for s in downs}) <= PART_CHOICES:
        return [(path, steps)]
    parts, start, level = [], 0, 0
    for i, step in enumerate(steps):
        level += {"down": 1, "up": -1, "leaf": 0}[step[0]]
        if level == 0:
            below = _parts(steps[start + 1:i], (*path, steps[start])) if downs else []
            if not below:
                return []
            parts += below
            start = i + 1
    return parts


def _part(path: tuple, steps: list[tuple]) -> dict:
    """A subtree whose contributions depend on ``held``, whether a row satisfies all splits on
    each feature of the path, and on the way it goes at each of its own ``splits``."""
    held: dict[int, list[tuple]] = {}
    for _, feature, threshold, left, default_left, _, _ in path:
        held.setdefault(feature, []).append(((feature, threshold, default_left), left))
    shares = {s[1]: s[5] for s in path}
    level = {feature: i for i, feature in enumerate(held)}
    top = [("down", feature, None, True, None, shares[feature], -1) for feature in held]
    own = [(*s[:6], s[6] if s[6] < 0 else level[s[1]] if s[6] < len(path) else s[6] - len(path) + len(held))
           if s[0] == "down" else s for s in steps]
    return {"held": list(held.values()), "steps": [*top, *own, *[("up",)] * len(top)],
            "choices": list(dict.fromkeys(s[1:3] + s[4:5] for s in [*top, *own] if s[0] == "down"))}


def _add_parts(phi: np.ndarray, columns: np.ndarray, tree: dict) -> None:
    """Adds a tree's contributions, looked up part by part, to ``phi`` (features, rows)."""
    splits = {choice for part in tree["parts"] for choice in part["choices"] if choice[1] is not None}
    splits |= {split for part in tree["parts"] for passed in part["held"] for split, _ in passed}
    left = {split: _goes_left(columns, *split) for split in splits}
    for part in tree["parts"]:
        choices, held = part["choices"], part["held"]
        rows = _numbers([np.logical_and.reduce([left[s] if way else ~left[s] for s, way in passed]) for passed in held]
                        + [left[s] for s in choices[len(held):]])
        every = np.arange(1 << len(choices))
        ways = {choice: (every >> i & 1).astype(bool) for i, choice in enumerate(choices)}
        table = _walked(part["steps"], tree["points"], lambda *split: ways[split], (len(every), len(columns)))
        for feature in {choice[0] for choice in choices}:
            phi[feature] += np.ascontiguousarray(table[:, feature])[rows]


def _carried(x: np.ndarray, tree: dict) -> np.ndarray:
    """Contributions of a tree of any depth, in one walk through it."""
    return _walked(tree["steps"], tree["points"], lambda *split: _goes_left(x.T, *split), x.shape)


def _walked(steps: list[tuple], points: int, goes_left, shape: tuple[int, int]) -> np.ndarray:
    """Contributions (rows, features) from one walk; ``goes_left`` tells which rows go left at a split.

    A Shapley value's weights are integrals of t^k (1-t)^(d-k-1), so a leaf gives feature i
    its value times ``o_i - z_i`` times the integral over t of the other features'
    ``o_j t + z_j (1-t)``.  That polynomial is summarized by its values at the points of a
    Gauss-Legendre rule that integrates it exactly.  On the way down the summary gains a
    factor per feature; on the way up the leaves' summaries are added, and each split takes
    its feature's part of the sum, less what the split before it on that feature takes.
    """
    at, weight = np.polynomial.legendre.leggauss(points)
    at, weight = (at[:, None] + 1) / 2, weight[:, None] / 2
    phi = np.zeros(shape)
    path: list[tuple] = []  # feature, satisfied so far, factor, part, product, level before
    sums = [np.zeros((len(at), shape[0]))]
    for kind, *step in steps:
        product = path[-1][4] if path else np.broadcast_to(weight, sums[0].shape)
        if kind == "down":
            feature, threshold, left, default_left, share, before = step
            satisfied = goes_left(feature, threshold, default_left) == left
            if before >= 0:
                satisfied = satisfied & path[before][1]
                product = product / path[before][2]
            factor = satisfied * at + share * (1 - at)
            path.append((feature, satisfied, factor, (satisfied - share) / factor, product * factor, before))
            sums.append(np.zeros_like(sums[0]))
        elif kind == "leaf":
            sums[-1] += step[0] * product
        else:
            feature, _, _, part, _, before = path.pop()
            below = sums.pop()
            sums[-1] += below
            phi[:, feature] += ((part - path[before][3] if before >= 0 else part) * below).sum(axis=0)
    return phi

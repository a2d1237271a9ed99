"""A cover tree over the rows of one integer matrix, with the sums of its subtrees.

Every node holds a point and a radius that covers all points below it; below a
node, points are gathered around centres half as far apart, and so on.
The points of a subtree lie side by side, so a subtree is a range of rows and
its sum a difference of cumulative sums.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Subtrees of at most this many points are not divided further.
LEAF = 8


class CoverTree(NamedTuple):
    """``order`` lists the rows; node k covers ``order[first[k]:last[k]]`` within ``radius[k]`` of row ``centre[k]``.

    The children of node k are ``child[k]`` to ``child[k] + children[k]``.
    """

    order: np.ndarray
    first: np.ndarray
    last: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    child: np.ndarray
    children: np.ndarray


def squared_distances(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer rows: one column per row of ``to``."""
    out = np.zeros((len(points), len(to)), np.int64)
    for k in range(points.shape[1]):
        step = points[:, k, None] - to[None, :, k]
        out += step * step
    return out


def build(points: np.ndarray) -> CoverTree:
    """Gather the rows of ``points`` (at least one) around centres, level by level."""
    order = np.arange(len(points))
    nodes = [[0, len(points), 0, float(_away(points, order, 0).max()), 0, 0]]
    for node in nodes:
        at, last, centre, radius = node[:4]
        if last - at <= LEAF or radius == 0:
            continue
        node[4] = len(nodes)
        left = order[at:last].copy()
        while len(left):
            away = _away(points, left, centre)
            near = away <= radius / 2
            end = at + int(near.sum())
            order[at:end] = left[near]
            nodes.append([at, end, centre, float(away[near].max()), 0, 0])
            left, at = left[~near], end
            centre = int(left[0]) if len(left) else centre
        node[5] = len(nodes) - node[4]
    return CoverTree(order, *(np.array(column) for column in zip(*nodes, strict=True)))


def _away(points: np.ndarray, rows: np.ndarray, centre: int) -> np.ndarray:
    return np.sqrt(squared_distances(points[rows], points[centre:centre + 1])[:, 0])


def _settle(tree: CoverTree, points: np.ndarray, to: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(nodes assigned whole, the row of ``to`` that each goes to, places of other points in ``order``, theirs)."""
    ask, whole, rows_of_whole, leaves = np.zeros(1, np.int64), [], [], []
    while len(ask):
        away = np.sqrt(squared_distances(points[tree.centre[ask]], to))
        best = away.argmin(axis=1)
        least = away.min(axis=1)
        away[np.arange(len(ask)), best] = np.inf
        # The margin is far above the rounding of a square root, so ties are never settled here.
        sure = away.min(axis=1) - least > 2 * tree.radius[ask] + 1e-6 * (1 + least)
        whole.append(ask[sure])
        rows_of_whole.append(best[sure])
        ask = ask[~sure]
        is_leaf = tree.children[ask] == 0
        leaves.append(ask[is_leaf])
        ask = _ranges(tree.child[ask[~is_leaf]], tree.children[ask[~is_leaf]])
    ends = np.concatenate(leaves)
    single = _ranges(tree.first[ends], tree.last[ends] - tree.first[ends])
    return (np.concatenate(whole), np.concatenate(rows_of_whole), single,
            squared_distances(points[tree.order[single]], to).argmin(axis=1))


def nearest(tree: CoverTree, points: np.ndarray, to: np.ndarray) -> np.ndarray:
    """For every row of ``points`` the nearest row of ``to``, the lower one of equals.

    A whole subtree is assigned when the triangle inequality leaves no other
    row of ``to`` to any of its points; others are asked node by node below,
    and at the leaves point by point.
    """
    whole, rows_of_whole, single, rows_of_single = _settle(tree, points, to)
    found = np.empty(len(points), np.int64)
    sizes = tree.last[whole] - tree.first[whole]
    found[tree.order[_ranges(tree.first[whole], sizes)]] = np.repeat(rows_of_whole, sizes)
    found[tree.order[single]] = rows_of_single
    return found


def sums(tree: CoverTree, points: np.ndarray, to: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many points are nearest to each row of ``to``, and their sums; whole subtrees count at once."""
    whole, rows_of_whole, single, rows_of_single = _settle(tree, points, to)
    upto = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points[tree.order], axis=0)])
    counts, totals = np.zeros(len(to), np.int64), np.zeros(to.shape, np.int64)
    np.add.at(counts, rows_of_whole, tree.last[whole] - tree.first[whole])
    np.add.at(totals, rows_of_whole, upto[tree.last[whole]] - upto[tree.first[whole]])
    np.add.at(counts, rows_of_single, 1)
    np.add.at(totals, rows_of_single, points[tree.order[single]])
    return counts, totals


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for every start, ``size`` numbers each."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)

"""A hierarchical navigable small-world graph over one block of vectors, in plain arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Graph:
    """``vectors`` have one length after :func:`lifted`; levels go from the widest up.

    ``levels[i]`` has the nodes of a level, ``links[i]`` their neighbours: for each node of
    the graph as many places as the level allows, -1 where there is none.
    """

    vectors: np.ndarray
    levels: list[np.ndarray]
    links: list[np.ndarray]


def lifted(vectors: np.ndarray) -> np.ndarray:
    """One more dimension that makes all lengths equal, so that nearness is the inner product."""
    square = (vectors**2).sum(1)
    return np.column_stack([vectors, np.sqrt(np.maximum(square.max(initial=0) - square, 0))]).astype("f4")


def _diverse(vectors: np.ndarray, nodes: np.ndarray, pool: np.ndarray, near: np.ndarray, width: int) -> np.ndarray:
    """From each node's pool, nearest first, those nearer to the node than to any chosen before."""
    order = np.argsort(-near, axis=1, kind="stable")
    pool, near = np.take_along_axis(pool, order, 1), np.take_along_axis(near, order, 1)
    among = np.einsum("nid,njd->nij", vectors[pool], vectors[pool])
    chosen, count = np.zeros(pool.shape, bool), np.zeros(len(nodes), int)
    for i in range(pool.shape[1]):
        rival = np.where(chosen, among[:, i], -np.inf).max(1)
        take = (near[:, i] > rival) & (count < width) & np.isfinite(near[:, i])
        chosen[:, i], count = take, count + take
    for i in range(pool.shape[1]):  # places left go to the nearest of the others
        take = ~chosen[:, i] & (count < width) & np.isfinite(near[:, i])
        chosen[:, i], count = chosen[:, i] | take, count + take
    return np.where(chosen, pool, -1)


def _link(vectors: np.ndarray, nodes: np.ndarray, width: int, pool: int, rng: np.random.Generator) -> np.ndarray:
    """Neighbours of the nodes of one level: ``width`` of their own and as many that chose them."""
    links = np.full((len(vectors), 2 * width), -1, "i4")
    if len(nodes) < 2:
        return links
    pool, pairs = min(pool, len(nodes) - 1), []
    for at in range(0, len(nodes), 512):
        own = nodes[at:at + 512]
        near = vectors[own] @ vectors[nodes].T
        near[np.arange(len(own)), np.arange(at, at + len(own))] = -np.inf
        best = np.argpartition(-near, pool - 1, axis=1)[:, :pool]
        # Some far nodes keep tight clusters in touch with the rest.
        best = np.column_stack([best, rng.integers(0, len(nodes), (len(own), 8))])
        best.sort(1)
        near = np.take_along_axis(near, best, 1)
        near[:, 1:][best[:, 1:] == best[:, :-1]] = -np.inf
        found = _diverse(vectors, own, nodes[best], near, width)
        row, col = np.nonzero(found >= 0)
        pairs.append(np.column_stack([own[row], found[row, col]]))
    pairs = np.concatenate(pairs)
    pairs = np.unique(np.concatenate([pairs * 2, pairs[:, ::-1] * 2 + [0, 1]]), axis=0)  # odd: chosen by the other
    node, other, back = pairs[:, 0] // 2, pairs[:, 1] // 2, pairs[:, 1] % 2
    near = np.einsum("nd,nd->n", vectors[node], vectors[other])
    order = np.lexsort([-near, back, node])
    node, other = node[order], other[order]
    again = np.unique(node * np.int64(len(vectors)) + other, return_index=True)[1]
    keep = np.zeros(len(node), bool)
    keep[again] = True
    node, other = node[keep], other[keep]
    place = np.arange(len(node)) - np.searchsorted(node, node)
    fits = place < 2 * width
    links[node[fits], place[fits]] = other[fits]
    return links


def build(vectors: np.ndarray, width: int = 16, pool: int = 40, seed: int = 7) -> Graph:
    """A graph over ``vectors``; each level has about one in ``width`` nodes of the one below."""
    rng, vectors = np.random.default_rng(seed), lifted(vectors)
    height = np.floor(-np.log(1 - rng.random(len(vectors))) / np.log(width)).astype(int)
    levels = [np.flatnonzero(height >= h) for h in range(max(height.max(initial=0), 0) + 1)]
    return Graph(vectors, levels, [_link(vectors, nodes, width, pool, rng) for nodes in levels])


def _beam(graph: Graph, links: np.ndarray, queries: np.ndarray, start: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` nearest nodes found for each query by following links from ``start``."""
    n, q = len(graph.vectors), np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), n + 1), bool)
    seen[:, n] = True  # where a link is missing
    near_of = lambda ids: np.einsum("qcd,qd->qc", graph.vectors[np.minimum(ids, n - 1)], queries)
    ids = np.where(start < 0, n, start)
    near = np.where(ids < n, near_of(ids), -np.inf)
    seen[q, ids] = True
    done = ids == n
    while not done.all():
        open_ = np.where(done, -np.inf, near)
        step = min(4, ids.shape[1])
        pick = np.argpartition(-open_, step - 1, axis=1)[:, :step]
        fresh = np.isfinite(np.take_along_axis(open_, pick, 1))
        picked = np.take_along_axis(ids, pick, 1)
        np.put_along_axis(done, pick, True, 1)
        more = np.where(fresh[:, :, None], links[np.minimum(picked, n - 1)], -1).reshape(len(queries), -1)
        more = np.sort(np.where(more < 0, n, more), 1)
        more[:, 1:][more[:, 1:] == more[:, :-1]] = n
        more[seen[q, more]] = n
        seen[q, more] = True
        ids = np.column_stack([ids, more])
        near = np.column_stack([near, np.where(more < n, near_of(more), -np.inf)])
        done = np.column_stack([done, more == n])
        if ids.shape[1] > size:
            best = np.argpartition(-near, size - 1, axis=1)[:, :size]
            ids, near, done = (np.take_along_axis(x, best, 1) for x in (ids, near, done))
    return np.where(np.isfinite(near), ids, -1)


def search(graph: Graph, queries: np.ndarray, size: int = 100) -> np.ndarray:
    """Up to ``size`` near nodes for each query (-1: none), in no order."""
    if not len(graph.vectors):
        return np.full((len(queries), 0), -1)
    queries = np.column_stack([queries, np.zeros(len(queries))]).astype("f4")
    found = []
    for at in range(0, len(queries), 256):
        block = queries[at:at + 256]
        start = np.repeat(graph.levels[-1][:1][None], len(block), 0)
        for links in graph.links[:0:-1]:
            start = _beam(graph, links, block, start, 8)
        rows = _beam(graph, graph.links[0], block, start, size)
        found.append(np.pad(rows, ((0, 0), (0, size - rows.shape[1])), constant_values=-1))
    return np.concatenate(found) if found else np.full((0, size), -1)

"""Hierarchical navigable small-world graphs over unit vectors, searched for many queries at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LINKS = 16
BUILD_BEAM = 48
BUILD_BATCH = 1024
QUERY_BATCH = 512
EXPANDED = 4


@dataclass
class Graph:
    """``layers[i]`` lists the neighbours of the first ``len(layers[i])`` vectors, -1 where there are fewer.

    Layer 0 holds all vectors; each higher layer holds the first few of the one
    below. ``beam`` is the width at which searches passed their audit, or 0 if
    none did and queries must be compared with all vectors.
    """
    vectors: np.ndarray
    layers: list[np.ndarray]
    beam: int = BUILD_BEAM


def best_first(layer: np.ndarray, vectors: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int,
               size: int) -> tuple[np.ndarray, np.ndarray]:
    """Beam search from ``entry`` among the first ``size`` vectors: positions and similarities, best first, -1 if none.

    Each step expands the few best unexpanded entries of every query's beam. A
    query ends when its whole beam is expanded.
    """
    n = len(queries)
    ids = np.full((n, beam), -1)
    sims = np.full((n, beam), -np.inf, np.float32)
    todo = np.zeros((n, beam), bool)
    seen = np.zeros((n, size + 1), bool)  # the last column stands for missing neighbours
    seen[:, size] = True
    ids[:, 0], todo[:, 0] = entry, True
    sims[:, 0] = np.einsum("ij,ij->i", queries, vectors[entry])
    seen[np.arange(n), entry] = True
    active = np.arange(n)
    step = min(EXPANDED, beam)
    while len(active):
        rank = np.where(todo[active], sims[active], -np.inf)
        pick = np.argpartition(-rank, step - 1, axis=1)[:, :step]
        rows = np.arange(len(active))[:, None]
        open_ = todo[active[:, None], pick]
        near = layer[np.where(open_, ids[active[:, None], pick], 0)]
        near = np.where(open_[:, :, None], near, -1).reshape(len(active), -1)
        todo[active[:, None], pick] = False
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near = np.where(seen[active[:, None], near], -1, near)
        seen[active[:, None], near] = True
        found = np.einsum("ij,ikj->ik", queries[active], vectors[near]).astype(np.float32)
        found[near < 0] = -np.inf
        all_ids = np.concatenate([ids[active], near], axis=1)
        all_sims = np.concatenate([sims[active], found], axis=1)
        all_todo = np.concatenate([todo[active], near >= 0], axis=1)
        keep = np.argpartition(-all_sims, beam - 1, axis=1)[:, :beam]
        ids[active], sims[active], todo[active] = all_ids[rows, keep], all_sims[rows, keep], all_todo[rows, keep]
        active = active[todo[active].any(axis=1)]
    order = np.argsort(-sims, axis=1, kind="stable")
    rows = np.arange(n)[:, None]
    return ids[rows, order], sims[rows, order]


def diverse(ids: np.ndarray, sims: np.ndarray, vectors: np.ndarray, links: int) -> np.ndarray:
    """Of each row's candidates, best first, up to ``links`` that are closer to the row than to one chosen before.

    Places left over go to the best of the others, so that dense groups stay reachable.
    """
    n, width = ids.shape
    between = np.einsum("ijk,ilk->ijl", vectors[ids], vectors[ids])
    chosen = np.zeros((n, width), bool)
    for j in range(width):
        blocked = (chosen[:, :j] & (between[:, j, :j] > sims[:, j, None])).any(axis=1)
        chosen[:, j] = ~blocked & (ids[:, j] >= 0) & (chosen.sum(axis=1) < links)
    order = np.argsort(np.where(ids < 0, 2, ~chosen), axis=1, kind="stable")[:, :links]
    return ids[np.arange(n)[:, None], order]


def connect(layer: np.ndarray, vectors: np.ndarray, new: np.ndarray, chosen: np.ndarray) -> None:
    """Link ``new`` vectors to their ``chosen`` neighbours and back; a full list keeps a diverse choice."""
    most = layer.shape[1]
    layer[new, :chosen.shape[1]] = chosen
    target, source = chosen.ravel(), np.repeat(new, chosen.shape[1])
    target, source = target[target >= 0], source[target >= 0]
    order = np.argsort(target, kind="stable")
    target, source = target[order], source[order]
    nodes, start, count = np.unique(target, return_index=True, return_counts=True)
    width = min(int(count.max(initial=0)), 2 * most)
    slot = np.arange(len(target)) - np.repeat(start, count)
    back = np.full((len(nodes), width), -1)
    fits = slot < width
    back[np.repeat(np.arange(len(nodes)), count)[fits], slot[fits]] = source[fits]
    merged = np.sort(np.concatenate([layer[nodes], back], axis=1), axis=1)[:, ::-1]
    merged[:, 1:][merged[:, 1:] == merged[:, :-1]] = -1
    for at in range(0, len(nodes), BUILD_BATCH):
        own, part = nodes[at:at + BUILD_BATCH], merged[at:at + BUILD_BATCH]
        crowded = (part >= 0).sum(axis=1) > most
        order = np.argsort(part < 0, axis=1, kind="stable")
        layer[own] = part[np.arange(len(own))[:, None], order][:, :most]
        if crowded.any():
            own, part = own[crowded], part[crowded]
            sims = np.where(part < 0, -np.inf, np.einsum("ij,ikj->ik", vectors[own], vectors[part]))
            best = np.argsort(-sims, axis=1)
            rows = np.arange(len(own))[:, None]
            layer[own] = diverse(part[rows, best], sims[rows, best], vectors, most)


def descend(graph: Graph, queries: np.ndarray, floor: int) -> np.ndarray:
    """The nearest vector found for each query in the layers above ``floor``."""
    at = np.zeros(len(queries), np.int64)
    for layer in reversed(graph.layers[floor + 1:]):
        at = best_first(layer, graph.vectors, queries, at, 1, len(layer))[0][:, 0]
    return at


def build(vectors: np.ndarray) -> Graph:
    """A graph over the rows of ``vectors``, which should be in random order.

    Layers are built from the top. Vectors join in growing batches: each batch
    searches the graph so far, and its members are compared with each other, so
    near duplicates that arrive together are linked as well.
    """
    sizes = [len(vectors)]
    while sizes[-1] > 4 * LINKS:
        sizes.append(sizes[-1] // LINKS)
    graph = Graph(vectors, [np.zeros((0, 0))] * len(sizes))
    for level in range(len(sizes) - 1, -1, -1):
        layer = np.full((sizes[level], 2 * LINKS), -1)
        graph.layers[level] = layer
        start = 1
        while start < sizes[level]:
            new = np.arange(start, min(sizes[level], 2 * start, start + BUILD_BATCH))
            queries = vectors[new]
            entry = descend(graph, queries, level)
            entry = np.where(entry < start, entry, 0)
            ids, sims = best_first(layer, vectors, queries, entry, min(BUILD_BEAM, start), start)
            within = queries @ queries.T
            np.fill_diagonal(within, -np.inf)
            own = np.argsort(-within, axis=1)[:, :min(LINKS, len(new) - 1)]
            ids = np.concatenate([ids, new[own]], axis=1)
            sims = np.concatenate([sims, np.take_along_axis(within, own, axis=1)], axis=1)
            best = np.argsort(-sims, axis=1)[:, :BUILD_BEAM]
            connect(layer, vectors, new, diverse(np.take_along_axis(ids, best, axis=1),
                                                 np.take_along_axis(sims, best, axis=1), vectors, LINKS))
            start = new[-1] + 1
    return graph


def search(graph: Graph, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and similarities of up to ``beam`` near vectors for each query, best first."""
    beam = min(beam, len(graph.vectors))
    found = [best_first(graph.layers[0], graph.vectors, part, descend(graph, part, 0), beam, len(graph.vectors))
             for part in (queries[i:i + QUERY_BATCH] for i in range(0, len(queries), QUERY_BATCH))]
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def audit(graph: Graph, least: float, target: float, sample: int = 512, enough: int = 500) -> None:
    """Widen ``graph.beam`` until searches find ``target`` of what a full comparison finds at ``least`` similarity.

    Vectors are compared with all others, about ``sample`` at a time, until they
    have ``enough`` neighbours or none is left; a vector is no neighbour of its
    own. Where a search would cost as much as a full comparison and still misses
    too many, ``graph.beam`` becomes 0.
    """
    n = len(graph.vectors)
    stride = max(1, n // sample)
    probes, counts, total = [], [], 0
    for first in range(stride):
        own = np.arange(first, n, stride)
        near = graph.vectors[own] @ graph.vectors.T >= least
        near[np.arange(len(own)), own] = False
        count = near.sum(axis=1)
        probes.append(own[count > 0])
        counts.append(count[count > 0])
        total += np.minimum(count, graph.beam - 1).sum()
        if total >= enough:
            break
    own, count = np.concatenate(probes), np.concatenate(counts)
    while len(own):
        ids, sims = search(graph, graph.vectors[own], graph.beam)
        found = ((sims >= least) & (ids != own[:, None])).sum(axis=1)
        true = np.minimum(count, graph.beam - 1)
        if np.minimum(found, true).sum() >= target * true.sum():
            return
        if 2 * LINKS * graph.beam >= n:
            graph.beam = 0
            return
        graph.beam *= 2

"""A navigable small-world graph in layers, built and searched for many vectors at a time.

Upper layers hold ever fewer vectors and lead a search near its target; the lowest holds all. A search
keeps a beam of the best vectors seen and follows their links until none of them is left unopened.
"""

from __future__ import annotations

import numpy as np

WIDTH = 32
_CANDIDATES = 48
_PAIRS = 1 << 19


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one, for quick comparisons."""
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(1, keepdims=True)
    return (wide / np.linalg.norm(wide, axis=1, keepdims=True)).astype(np.float32)


def _best(scores: np.ndarray, width: int) -> np.ndarray:
    """Places of the best ``width`` entries in each row."""
    if scores.shape[1] > width:
        return np.argpartition(-scores, width - 1, axis=1)[:, :width]
    return np.broadcast_to(np.arange(scores.shape[1]), scores.shape)


class NeighbourGraph:
    """``links[layer]`` has a row per vector, filled up with -1; ``tops`` is each vector's top layer.

    ``packed`` links, as ``packed_links`` gives them, save building the graph again.
    """

    def __init__(self, vectors: np.ndarray, packed: np.ndarray | None = None, seed: int = 7):
        self.vectors = vectors
        draws = np.random.default_rng(seed).random(len(vectors))
        self.tops = np.minimum(-np.log(np.maximum(draws, 1e-12)) / np.log(WIDTH / 2), 6).astype(int)
        self.entry = int(self.tops.argmax()) if len(vectors) else -1
        self.links = [np.full((len(vectors), WIDTH), -1, np.int32) for _ in range(self.tops.max(initial=0) + 1)]
        if packed is None:
            self._build()
            return
        for layer, links in enumerate(self.links):
            held = self.tops >= layer
            links[held], packed = packed[: held.sum()], packed[held.sum() :]

    def packed_links(self) -> np.ndarray:
        """The links of all layers below one another, each layer with only the vectors that it holds."""
        return np.concatenate([links[self.tops >= layer] for layer, links in enumerate(self.links)])

    def _build(self) -> None:
        count = len(self.vectors)
        order = np.concatenate([[self.entry], np.delete(np.arange(count), self.entry)]) if count else []
        start, size = 1, 1
        while start < count:
            self._insert(order[start : start + size])
            start += size
            size = min(start, 512)

    def _insert(self, new: np.ndarray) -> None:
        among = self.vectors[new] @ self.vectors[new].T
        entries = np.full((len(new), 1), self.entry, np.int32)
        for layer in range(len(self.links) - 1, -1, -1):
            ids, scores = self.search(self.vectors[new], _CANDIDATES if layer == 0 else 16, layer, entries)
            entries = ids
            here = np.flatnonzero(self.tops[new] >= layer)
            if not len(here):
                continue
            peers = among[np.ix_(here, here)].copy()
            np.fill_diagonal(peers, -np.inf)
            near = _best(peers, 16)
            ids = np.hstack([ids[here], new[here][near]])
            scores = np.hstack([scores[here], np.take_along_axis(peers, near, 1)])
            chosen = self._choose(ids, scores, WIDTH // 2)
            self.links[layer][new[here], : chosen.shape[1]] = chosen
            self._link_back(layer, new[here], chosen)

    def _choose(self, ids: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
        """Pick neighbours in all directions: near ones first, and none nearer to one picked before."""
        order = np.argsort(-scores, axis=1)
        ids, scores = np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)
        ids = np.where(np.isfinite(scores), ids, -1)
        near = self.vectors[ids]
        between = near @ near.transpose(0, 2, 1)
        picked = np.zeros(ids.shape, bool)
        for k in range(ids.shape[1]):
            covered = np.where(picked, between[:, k], -np.inf).max(1)
            picked[:, k] = (ids[:, k] >= 0) & (scores[:, k] > covered) & (picked.sum(1) < most)
        rank = np.where(ids < 0, 2, ~picked) * ids.shape[1] + np.arange(ids.shape[1])
        best = np.argsort(rank, axis=1)[:, :most]
        return np.take_along_axis(ids, best, 1)

    def _link_back(self, layer: int, new: np.ndarray, chosen: np.ndarray) -> None:
        """Add the reverse of new links, choosing again where a vector has too many."""
        rows, cols = np.nonzero(chosen >= 0)
        targets, sources = chosen[rows, cols], new[rows]
        while len(targets):
            order = np.argsort(targets, kind="stable")
            targets, sources = targets[order], sources[order]
            unique, first = np.unique(targets, return_index=True)
            place = np.arange(len(targets)) - np.repeat(first, np.diff([*first, len(targets)]))
            now = place < WIDTH
            added = np.full((len(unique), WIDTH), -1, np.int32)
            added[np.searchsorted(unique, targets[now]), place[now]] = sources[now]
            old = self.links[layer][unique]
            added[(added[:, :, None] == old[:, None, :]).any(2)] = -1
            for start in range(0, len(unique), 1024):
                part = slice(start, start + 1024)
                ids = np.hstack([old[part], added[part]])
                scores = np.einsum("nd,nkd->nk", self.vectors[unique[part]], self.vectors[ids])
                self.links[layer][unique[part]] = self._choose(ids, np.where(ids >= 0, scores, -np.inf), WIDTH)
            targets, sources = targets[~now], sources[~now]

    def search(self, queries: np.ndarray, beam: int, layer: int = 0, entries: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids and cosines of the best ``beam`` vectors found for each query, padded with -1."""
        count = len(queries)
        if entries is None:
            entries = np.full((count, 1), self.entry, np.int32)
            for upper in range(len(self.links) - 1, 0, -1):
                entries = self.search(queries, 8, upper, entries)[0]
        seen = np.zeros((count, len(self.vectors) + 1), bool)
        seen[:, -1] = True
        ids, scores = np.full((count, beam), -1, np.int32), np.full((count, beam), -np.inf, np.float32)
        opened = np.zeros((count, beam), bool)
        fresh, rows, steps = entries[:, :beam], np.arange(count), max(1, beam // 16)
        while True:
            fresh = np.sort(fresh, axis=1)
            fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = -1
            at, col = np.nonzero(~seen[rows[:, None], fresh])
            found = fresh[at, col]
            seen[rows[at], found] = True
            sims = np.empty(len(at), np.float32)
            for start in range(0, len(at), _PAIRS):
                part = slice(start, start + _PAIRS)
                sims[part] = np.einsum("nd,nd->n", queries[rows[at[part]]], self.vectors[found[part]])
            width = np.bincount(at, minlength=len(rows))
            place = np.arange(len(at)) - np.repeat(np.cumsum(width) - width, width)
            more_ids = np.full((len(rows), width.max(initial=0)), -1, np.int32)
            more = np.full(more_ids.shape, -np.inf, np.float32)
            more_ids[at, place], more[at, place] = found, sims
            all_ids, all_scores = np.hstack([ids[rows], more_ids]), np.hstack([scores[rows], more])
            all_opened = np.hstack([opened[rows], np.zeros(more.shape, bool)])
            best = _best(all_scores, beam)
            ids[rows], scores[rows] = np.take_along_axis(all_ids, best, 1), np.take_along_axis(all_scores, best, 1)
            now_opened = np.take_along_axis(all_opened, best, 1)
            waiting = np.where(now_opened | (ids[rows] < 0), -np.inf, scores[rows])
            going = waiting.max(1) > -np.inf
            opened[rows] = now_opened
            rows, waiting = rows[going], waiting[going]
            if not len(rows):
                break
            next_ones = _best(waiting, steps)
            usable = np.take_along_axis(waiting, next_ones, 1) > -np.inf
            opened[rows[:, None], next_ones] |= usable
            nodes = np.where(usable, ids[rows[:, None], next_ones], -1)
            fresh = np.where(nodes[:, :, None] >= 0, self.links[layer][nodes], -1).reshape(len(rows), -1)
        return ids, scores

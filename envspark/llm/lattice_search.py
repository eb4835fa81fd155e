"""Sample lattice paths without replacement using perturbed A* search.

Adding Gumbel noise to every path's log probability and taking the top k gives a sample without
replacement. The noise can be drawn lazily: the maximum over any set of paths is itself a Gumbel
variable located at the set's total log mass, which the lattice provides exactly. The search
therefore keeps a priority queue of such sets. It pops the best set, descends to its best path, and
pushes the sets that branch off that path, with their values truncated at the path's value. See
Maddison, Tarlow and Minka, "A* Sampling" (2014), and Kool, van Hoof and Welling, "Stochastic Beams
and Where to Find Them" (2019).

A perturbed value G is stored as the *arrival time* exp(-G), so truncation amounts to adding an
exponential delay. A *path* stores, for each byte of a text, the edge that starts there, or -1.
"""

from __future__ import annotations

import heapq
import math
from bisect import insort
from collections.abc import Sequence
from random import Random
from typing import NamedTuple

import numpy as np

from envspark.llm.arrays import to_unit_interval
from envspark.llm.piece_model import Lattice

_WORDS_PER_BATCH = 1 << 14

# PRNG multiplier for draws within a word; has good spectral test scores (Steele and Vigna, 2021).
_NEXT_SEED = np.uint64(0xF1357AEA2E62A9C5)


class _Branch(NamedTuple):
    """The paths that match sample ``parent`` up to byte ``place``, then avoid ``banned`` edges."""

    time: float
    parent: int
    place: int
    prefix_chance: float
    banned: tuple[int, ...]


class LatticeSearch:
    """Path sampling and search over a single lattice."""

    def __init__(self, lattice: Lattice) -> None:
        self.lattice = lattice
        # Each node's last edge absorbs any probability mass left over by rounding error.
        self._share = np.where(lattice.is_last, np.inf, np.exp(lattice.log_chance))

    def descend(
        self, nodes: np.ndarray, offsets: np.ndarray, seeds: np.ndarray
    ) -> np.ndarray:
        """Sample one path across all words at once, given their start nodes and byte offsets.

        The best path within a set follows this same distribution, so the search uses these
        vectorized samples for long descents instead of enqueuing one node at a time.
        """
        path = np.full(offsets[-1], -1, np.int32)
        starts = offsets[:-1]
        for batch_start in range(0, len(nodes), _WORDS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WORDS_PER_BATCH)
            self._descend_words(path, nodes[batch], starts[batch], seeds[batch])
        return path

    def top_paths(self, paths: Sequence[np.ndarray], rng: Random) -> tuple[int, float]:
        """Convert independently sampled paths through one text into distinct samples, in place.

        Returns the sample count, which is less than ``len(paths)`` if the text has too few
        segmentations, and the inclusion threshold: the arrival time of the best unsampled path.
        """
        if not len(paths[0]):
            return 1, math.inf
        queue = [_Branch(rng.expovariate(1), 0, 0, 1.0, ())]
        for sample_idx, path in enumerate(paths):
            branch = heapq.heappop(queue)
            if branch.banned:
                path[: branch.place] = paths[branch.parent][: branch.place]
                self._turn_off(path, branch, rng)
            for child in self._branch_out(
                path, sample_idx, branch, len(paths) - sample_idx, rng
            ):
                heapq.heappush(queue, child)
            if not queue:
                return sample_idx + 1, math.inf
        return len(paths), queue[0].time

    def _descend_words(
        self,
        path: np.ndarray,
        nodes: np.ndarray,
        positions: np.ndarray,
        seeds: np.ndarray,
    ) -> None:
        while len(positions):
            edges = nodes.astype(np.intp)
            residual = to_unit_interval(seeds) - self._share.take(edges)
            pending = (residual >= 0).nonzero()[0]
            residual = residual.take(pending)
            candidates = edges.take(pending)
            while len(pending):
                candidates += 1
                edges[pending] = candidates
                residual -= self._share.take(candidates)
                remaining = (residual >= 0).nonzero()[0]
                pending = pending.take(remaining)
                residual = residual.take(remaining)
                candidates = candidates.take(remaining)
            path[positions] = edges
            nodes = self.lattice.target.take(edges)
            active = (nodes >= 0).nonzero()[0]
            nodes = nodes.take(active)
            positions = (positions + self.lattice.length.take(edges)).take(active)
            seeds = seeds.take(active) * _NEXT_SEED

    def _turn_off(self, path: np.ndarray, branch: _Branch, rng: Random) -> None:
        """Sample an allowed edge at the branch point, then resample until rejoining ``path``."""
        position = branch.place
        edge = branch.banned[0]
        banned = branch.banned
        while edge >= 0 and (banned or path[position] < 0):
            edge_probs = self._options(edge, banned)
            (edge,) = rng.choices(list(edge_probs), edge_probs.values())
            length = self.lattice.length.item(edge)
            path[position], path[position + 1 : position + length] = edge, -1
            position = position + length
            edge = self.lattice.target.item(edge)
            banned = ()

    def _branch_out(
        self, path: np.ndarray, sample_idx: int, branch: _Branch, k: int, rng: Random
    ) -> list[_Branch]:
        """Return the top ``k`` sub-branches of ``branch`` that diverge from the sampled path.

        ``time`` is the earliest arrival among the paths that have not yet diverged. At each fork,
        one side inherits it with probability proportional to its mass and the other arrives later,
        so it is a lower bound for every subsequent fork.
        """
        time, _, position, prefix_prob, banned = branch
        allowed_prob = sum(self._options(banned[0], banned).values()) if banned else 1
        time += rng.expovariate(prefix_prob * allowed_prob)
        top_branches: list[_Branch] = []
        while position < len(path) and (
            len(top_branches) < k or time < top_branches[k - 1].time
        ):
            edge = path.item(position)
            log_prob = self.lattice.log_chance.item(edge)
            excluded = (*banned, edge)
            follow_prob = prefix_prob * math.exp(log_prob)
            sibling_prob = (
                sum(self._options(edge, excluded).values())
                if banned
                else -math.expm1(log_prob)
            )
            if diverge_prob := prefix_prob * sibling_prob:
                if rng.random() * (follow_prob + diverge_prob) < diverge_prob:
                    fork_time = time
                    time = time + rng.expovariate(follow_prob)
                else:
                    fork_time = time + rng.expovariate(diverge_prob)
                insort(
                    top_branches,
                    _Branch(fork_time, sample_idx, position, prefix_prob, excluded),
                )
            position = position + self.lattice.length.item(edge)
            prefix_prob = follow_prob
            banned = ()
        return top_branches[:k]

    def _options(self, edge: int, banned: tuple[int, ...]) -> dict[int, float]:
        """Map each non-banned edge leaving the source node of ``edge`` to its probability."""
        first = last = edge
        while not self.lattice.is_last.item(first - 1):
            first -= 1
        while not self.lattice.is_last.item(last):
            last += 1
        edges = (edge for edge in range(first, last + 1) if edge not in banned)
        return {edge: math.exp(self.lattice.log_chance.item(edge)) for edge in edges}


def log_inclusion(log_prob: np.ndarray, threshold_time: np.ndarray) -> np.ndarray:
    """Return the log probability that a path is sampled, i.e. arrives before ``threshold_time``."""
    log_hazard = log_prob + np.log(threshold_time)
    # Outside these bounds, the result equals log_hazard or 0 to within double precision.
    exact = np.log(-np.expm1(-np.exp(np.clip(log_hazard, -37, 4))))
    return np.where(log_hazard < -37, log_hazard, exact)

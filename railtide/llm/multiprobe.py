"""P-stable LSH tables (Datar et al., 2004) with query-directed multi-probe search (Lv et al., 2007)."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import islice

import numpy as np

_MAX_HASHES = 20
# Slot width as a multiple of the 90th-percentile distance between queries and their true neighbours.
_RELATIVE_WIDTH = 2.5


@dataclass(frozen=True)
class HashTables:
    """``n_tables`` LSH tables, each bucketing vectors by ``n_hashes`` Gaussian projections quantised into slots.

    Vectors are divided by ``max_norm`` and augmented with one coordinate to give them unit norm, and queries are
    normalised. This reduces maximum inner product search to Euclidean distance, which the hashes preserve.
    With ``n_hashes=0`` there is a single bucket, so the search is exhaustive.
    """

    dimensions: int
    max_norm: float
    seed: int
    n_tables: int = 1
    n_hashes: int = 0
    n_probes: int = 1
    width: float = 1.0

    def buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return the bucket id of each vector."""
        positions, multipliers = self._project(self._lifted(vectors), table)
        return np.floor(positions).astype(np.int64) @ multipliers

    def probes(self, queries: np.ndarray, table: int) -> np.ndarray:
        """Return each query's probe sequence: its own bucket, then adjacent buckets, most promising first."""
        positions, multipliers = self._project(_normalize_queries(queries), table)
        slots = np.floor(positions)
        boundary_order = np.argsort(
            np.hstack([positions - slots, slots + 1 - positions]), axis=1, kind="stable"
        )
        deltas = np.concatenate([-multipliers, multipliers])[boundary_order]
        return (slots.astype(np.int64) @ multipliers)[
            :, None
        ] + deltas @ self._crossings

    def tuned(
        self, queries: np.ndarray, neighbours: np.ndarray, recall: float
    ) -> "HashTables":
        """Return the most selective tables that reach ``recall`` on the true neighbours within ``n_probes`` probes."""
        flattened = neighbours.reshape(-1, self.dimensions)
        distances = np.linalg.norm(
            self._lifted(flattened)
            - np.repeat(_normalize_queries(queries), neighbours.shape[1], 0),
            axis=1,
        )
        width = _RELATIVE_WIDTH * max(float(np.quantile(distances, 0.9)), 1e-3)
        for n_hashes in range(_MAX_HASHES, 0, -1):
            tables = replace(self, n_hashes=n_hashes, width=width)
            first_hit = np.full(neighbours.shape[:2], self.n_probes)
            for table in range(self.n_tables):
                target_buckets = tables.buckets(flattened, table).reshape(
                    *first_hit.shape, 1
                )
                hits = tables.probes(queries, table)[:, None, :] == target_buckets
                first_hit = np.where(
                    hits.any(axis=2),
                    np.minimum(first_hit, hits.argmax(axis=2)),
                    first_hit,
                )
            required_probes = int(np.quantile(first_hit, recall, method="higher")) + 1
            if required_probes <= self.n_probes:
                return replace(tables, n_probes=required_probes)
        return HashTables(self.dimensions, self.max_norm, self.seed)

    def _lifted(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.max_norm
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def _project(self, points: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
        """Return projections in slot units, and random multipliers that combine slot indices into a bucket id."""
        rng = np.random.default_rng([self.seed, table])
        directions = rng.standard_normal((self.dimensions + 1, self.n_hashes))
        positions = points @ directions / self.width + rng.random(self.n_hashes)
        return positions, rng.integers(1, 2**63, self.n_hashes)

    @cached_property
    def _crossings(self) -> np.ndarray:
        """Indicator matrix of the slot boundaries (rows, nearest first) crossed by each probe (columns)."""
        perturbation_sets = list(islice(perturbations(self.n_hashes), self.n_probes))
        crossings = np.zeros((2 * self.n_hashes, len(perturbation_sets)), np.int64)
        for probe, boundaries in enumerate(perturbation_sets):
            crossings[list(boundaries), probe] = 1
        return crossings


def perturbations(n_hashes: int) -> Iterator[tuple[int, ...]]:
    """Yield all valid sets of slot boundaries to cross, by increasing total expected squared distance from a query.

    Boundaries are indexed from nearest to farthest, so ``j`` and ``2 * n_hashes - 1 - j`` bound the same slot.
    """
    costs = expected_squared_distances(n_hashes)
    yield ()
    heap = [(costs[0], (0,))] if n_hashes else []
    while heap:
        cost, boundaries = heapq.heappop(heap)
        *prefix, last = boundaries
        is_valid = len(costs) - 1 - last not in prefix
        if is_valid:
            yield boundaries
        if last + 1 < len(costs):
            heapq.heappush(
                heap, (cost - costs[last] + costs[last + 1], (*prefix, last + 1))
            )
            if is_valid:
                heapq.heappush(heap, (cost + costs[last + 1], (*boundaries, last + 1)))


def expected_squared_distances(n_hashes: int) -> list[float]:
    """Return expected squared query-to-boundary distances, nearest first, from uniform order statistics."""
    rank = np.arange(1, n_hashes + 1)
    near = rank * (rank + 1) / (4 * (n_hashes + 1) * (n_hashes + 2))
    far = 1 - rank / (n_hashes + 1) + near
    return [*near.tolist(), *far[::-1].tolist()]


def _normalize_queries(queries: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            queries / np.linalg.norm(queries, axis=1, keepdims=True),
            np.zeros(len(queries)),
        ]
    )

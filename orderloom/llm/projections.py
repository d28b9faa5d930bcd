"""Task-level steps of a collision-counting LSH search: sketch vectors, count collisions per tile, verify pairs.

Vectors with high cosine similarity have similar values under almost any random projection. Each
projection is sorted, a window is centred on each query, and every vector in that window collides
with the query (Huang et al., 2015). The directions are Gaussian and independent, so a pair's
collision count is binomial, and the minimum count for a candidate follows from the target recall.

Even unrelated vectors collide on a third of the projections, so counting over a whole table would touch
every pair. Collisions are therefore counted within cells (LSH buckets). Each vector is assigned one cell
in each of several independent hash tables by cross-polytope hashing (Andoni et al., 2015).
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.arrays import cut, label_connected_components, build_list_array, utf8
from orderloom.llm.vectors import iter_unit_vectors, iter_matrices, rescale_rows

NO_CLUSTER = -1

# A projection of a unit vector is standard normal, and is quantized to one byte with this many steps per unit.
_QUANTIZATION_STEPS = 32
# Window radius as a multiple of the distance at the threshold, chosen to best separate matches from unrelated pairs.
_WINDOW_RADIUS = 1.6
# Fraction of the false-negative budget (1 - recall) given to collision counting; bucketing gets the rest.
_COUNT_MISS_FRACTION = 0.1
_MOST_LINES = 1024
_TRIALS = 4096
_ROWS_AT_ONCE = 1024


class LshGrid(NamedTuple):
    """LSH layout: ``tables`` hash tables, each keyed by ``depth`` cross-polytope hashes of ``lines`` projections."""

    tables: int
    depth: int
    lines: int


SINGLE_CELL_GRID = LshGrid(tables=1, depth=0, lines=1)


@dataclass(frozen=True)
class CollisionCounting:
    """Match vectors of equal dimension whose double-precision cosine similarity is at least ``threshold``.

    A pair exactly at the threshold is found with probability ``recall``, and closer pairs with much higher
    probability. A sketch has one byte for each of ``projections``, and a cell holds about ``cell_rows`` vectors.
    """

    threshold: float = 0.9
    recall: float = 0.99
    projections: int = 64
    cell_rows: int = 192
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold < 1
            and 0 < self.recall < 1
            and 0 < self.projections < 256
        ):
            raise ValueError(
                "Expected a threshold and a recall between 0 and 1, and 1 to 255 projections."
            )

    @property
    def _distance(self) -> float:
        """Euclidean distance between two unit vectors at the threshold, in quantization steps."""
        return _QUANTIZATION_STEPS * math.sqrt(2 - 2 * self.threshold)

    @property
    def window(self) -> int:
        """Radius of the collision window around a query, in quantization steps."""
        return math.ceil(_WINDOW_RADIUS * self._distance)

    @cached_property
    def least_collisions(self) -> int:
        """Minimum collision count for a candidate pair: the highest cutoff that still meets the target recall."""
        p = math.erf(self.window / self._distance / math.sqrt(2))
        n = self.projections
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(
            cdf <= _COUNT_MISS_FRACTION * (1 - self.recall) for cdf in accumulate(pmf)
        )

    def grid(self, num_rows: int) -> LshGrid:
        """Size a grid for ``num_rows`` vectors, with enough hash tables to meet the target recall."""
        num_cells = max(num_rows / self.cell_rows, 2)
        depth = math.ceil(math.log(num_cells, 2 * _MOST_LINES))
        num_projections = math.ceil(num_cells ** (1 / depth) / 2)
        miss_rate = (1 - _COUNT_MISS_FRACTION) * (1 - self.recall)
        num_tables = math.ceil(
            math.log(miss_rate)
            / math.log1p(-self._same_extreme(num_projections) ** depth)
        )
        return (
            LshGrid(num_tables, depth, num_projections)
            if num_tables < num_rows / self.cell_rows
            else SINGLE_CELL_GRID
        )

    def _same_extreme(self, num_projections: int) -> float:
        """Estimate the hash collision probability at the threshold by simulation, minus two standard errors."""
        base, noise = np.random.default_rng(self.seed).standard_normal(
            (2, _TRIALS, num_projections), np.float32
        )
        perturbed = self.threshold * base + math.sqrt(1 - self.threshold**2) * noise
        matches = np.count_nonzero(
            _cross_polytope_hash(base) == _cross_polytope_hash(perturbed)
        )
        return (
            max(matches - 2 * math.sqrt(matches * (1 - matches / _TRIALS) + 1), 1)
            / _TRIALS
        )

    def _project(
        self, unit_vectors: np.ndarray, num_projections: int, *seed_keys: int
    ) -> np.ndarray:
        return unit_vectors @ np.random.default_rng(
            [self.seed, *seed_keys]
        ).standard_normal((unit_vectors.shape[1], num_projections))

    def _cells(self, unit_vectors: np.ndarray, grid: LshGrid) -> np.ndarray:
        """Return each vector's cell ID in each hash table. IDs are unique across tables and vector dimensions."""
        cells = np.tile(
            unit_vectors.shape[1] * grid.tables + np.arange(grid.tables),
            (len(unit_vectors), 1),
        )
        for table, level in np.ndindex(grid.tables, grid.depth):
            hashes = _cross_polytope_hash(
                self._project(unit_vectors, grid.lines, 1 + table, level)
            )
            cells[:, table] = cells[:, table] * 2 * grid.lines + hashes
        return cells

    def crowd_centres(
        self, sample: pa.Array, min_size: int
    ) -> list[tuple[int, np.ndarray]]:
        """Return the size and unit centroid of each cluster of at least ``min_size`` vectors that all match one member."""
        centroids = []
        for _, unit_vectors in iter_unit_vectors(sample):
            adjacency = unit_vectors @ unit_vectors.T >= self.threshold
            while (
                members := adjacency[adjacency.sum(axis=1).argmax()].copy()
            ).sum() >= min_size:
                total = unit_vectors[members].sum(axis=0)
                centroids.append((int(members.sum()), total / np.linalg.norm(total)))
                adjacency[members] = adjacency[:, members] = False
        return centroids

    def in_crowd(self, vectors: pa.Array, centroids: pa.Array) -> np.ndarray:
        """Return whether each vector is within half the threshold angle of its centroid.

        Any two such vectors are guaranteed to match. A vector and its centroid must be normalizable
        and have the same dimension.
        """
        cosines = np.zeros(len(vectors))
        for (indices, unit_vectors), (_, unit_centroids) in zip(
            iter_unit_vectors(vectors), iter_unit_vectors(centroids), strict=True
        ):
            cosines[indices] = np.einsum("ij,ij->i", unit_vectors, unit_centroids)
        return cosines >= math.sqrt((1 + self.threshold) / 2) + 1e-9

    def sketch(self, vectors: pa.Array, grid: LshGrid) -> tuple[pa.Array, pa.Array]:
        """Return each vector's quantized projections and cell IDs. Vectors that cannot be normalized get no cells."""
        sketches = np.zeros((len(vectors), self.projections), np.int8)
        cells = np.zeros((len(vectors), grid.tables), np.int64)
        for indices, unit_vectors in iter_unit_vectors(vectors):
            for start in range(0, len(indices), _ROWS_AT_ONCE):
                batch_indices = indices[start : start + _ROWS_AT_ONCE]
                batch = unit_vectors[start : start + _ROWS_AT_ONCE]
                sketches[batch_indices] = np.floor(
                    _QUANTIZATION_STEPS * self._project(batch, self.projections)
                ).clip(-128, 127)
                cells[batch_indices] = self._cells(batch, grid)
        offsets = self.projections * np.arange(len(vectors) + 1)
        return cut(sketches.reshape(-1), offsets), build_list_array(
            cells[cells != 0], cells.nonzero()[0], len(vectors)
        )

    def collisions(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """For each pair of query and target sketches, count the projections where the target is in the query's window."""
        # Ranks are unsigned and wrap around on subtraction, so one comparison checks both window bounds.
        rank_dtype = np.min_scalar_type(len(targets))
        centres = queries.T.astype(np.int16, order="C")
        order = np.argsort(targets.T, axis=1, kind="stable")
        ranks = np.empty(order.shape, rank_dtype)
        np.put_along_axis(ranks, order, np.arange(len(targets)), axis=1)
        sorted_projections = np.take_along_axis(targets.T, order, axis=1).astype(
            np.int16
        )
        window_bounds = np.stack(
            [centres - self.window, centres + self.window + 1], axis=1
        )
        counts = np.zeros((len(queries), len(targets)), np.uint8)
        for projection, rank, window in zip(sorted_projections, ranks, window_bounds):
            start, stop = projection.searchsorted(window).astype(rank_dtype)[:, :, None]
            counts += (rank - start < stop - start).view(np.uint8)
        return counts

    def candidates(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs of rows from the tile's low and high blocks that reach the minimum collision count.

        To avoid duplicates, a pair is emitted only in the first cell it shares. Pairs within the same
        dense cluster (``crowd``) are skipped.
        """
        low, high = (
            np.flatnonzero(pc.equal(tile["block"], tile[column]))
            for column in ("low_block", "high_block")
        )
        sketches = (
            utf8(tile["sketch"].combine_chunks())[0]
            .view(np.int8)
            .reshape(len(tile), -1)
        )
        pair_indices = np.nonzero(
            self.collisions(sketches[low], sketches[high]) >= self.least_collisions
        )
        left = low[pair_indices[0]]
        right = high[pair_indices[1]]
        blocks = tile["block"].to_numpy()
        clusters = tile["crowd"].to_numpy()
        is_new = (left < right) | (blocks[left] != blocks[right])
        is_new &= (clusters[left] != clusters[right]) | (clusters[left] == NO_CLUSTER)
        for cells in (
            pc.list_flatten(tile["earlier_cells"]).to_numpy().reshape(len(tile), -1).T
        ):
            left, right = left[is_new], right[is_new]
            is_new = cells[left] != cells[right]
        return left[is_new], right[is_new]

    def links(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Verify a tile's candidate pairs by exact cosine similarity.

        Return each matched node, the smallest node in its connected component, and its degree, all
        local to the tile. An edge to a node is weighted by that node's ``copies``.
        """
        tile = tile.sort_by("node")
        left, right = self.candidates(tile)
        [(_, matrix)] = iter_matrices(tile["vector"].combine_chunks())
        matrix = rescale_rows(matrix)
        gram = matrix @ matrix.T
        is_match = (
            gram[left, right] / np.sqrt(gram[left, left] * gram[right, right])
            >= self.threshold
        )
        left = left[is_match]
        right = right[is_match]
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        degrees = np.zeros(len(tile), np.int64)
        np.add.at(degrees, left, copies[right])
        np.add.at(degrees, right, copies[left])
        return (
            nodes[degrees > 0],
            nodes[label_connected_components(len(tile), left, right)[degrees > 0]],
            degrees[degrees > 0],
        )


def _cross_polytope_hash(projected: np.ndarray) -> np.ndarray:
    """Hash each row to the index and sign of its largest-magnitude projection."""
    max_indices = np.abs(projected).argmax(axis=1)
    return 2 * max_indices + (projected[np.arange(len(max_indices)), max_indices] < 0)

"""Range joins in low-dimensional blocks of rotated vectors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby

import numpy as np
import pyarrow as pa

from wickwatch.llm.kernels.arrays import mix64
from wickwatch.llm.kernels.batches import gather, pack_by_shard, iter_sorted_groups
from wickwatch.llm.kernels.forests import find_component_roots

# Rotated unit vectors are quantised to multiples of 1 / _GRID, so distances are exact in float32 and consistent
# across tasks. Both matrix operands are first quantised to 1 / _FINE, which makes the rotation exact too.
_GRID, _FINE = 2.0**10, 2.0**24
_PAIRS_PER_BATCH = 1 << 20
_QUERY_BATCH_BYTES = 8 << 20

# Maximum leaf (tile) size of a cell's local k-d tree. Each tile is compared with twice this many queries at a time.
_TILE_ROWS = 512

# Prefilter candidates on this many axes outside their block, where most already exceed the total distance bound.
_PROBE_AXES = 16


def random_rotation(dimension: int, seed: int) -> np.ndarray:
    """Return a random orthogonal matrix, scaled by `_FINE` and rounded to integers."""
    return np.rint(
        np.linalg.qr(np.random.default_rng(seed).normal(size=(dimension, dimension)))[0]
        * _FINE
    )


@dataclass
class SubspacePartitioner:
    """Rotates vectors of a given dimension, splits them into blocks, and partitions each block into cells.

    `splits[block][level]` holds the medians of a k-d tree whose split axis cycles with the level. Each leaf is
    hash-partitioned into `shares` cells.
    """

    rotation: np.ndarray
    block_width: int
    threshold: float
    precision: str
    shares: int
    splits: list[list[np.ndarray]]

    @property
    def record(self) -> np.dtype:
        return np.dtype(
            [
                ("node", "i8"),
                ("copies", "i8"),
                ("vector", self.precision, (len(self.rotation),)),
            ]
        )

    def records(self, batch: pa.RecordBatch) -> np.ndarray:
        vectors = (
            batch["vector"].flatten().to_numpy().reshape(len(batch), len(self.rotation))
        )
        return np.rec.fromarrays(
            [batch["node"].to_numpy(), batch["copies"].to_numpy(), vectors], self.record
        )

    def project(
        self, records: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Return float64 vectors (scaled by powers of two to avoid overflow), their norms and their rotated blocks."""
        vectors = records["vector"].astype(np.float64)
        vectors = np.ldexp(
            vectors, -np.frexp(abs(vectors).max(axis=1, keepdims=True))[1]
        )
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        rotated = np.rint(vectors * (_FINE / norms[:, None])) @ self.rotation
        points = np.rint(rotated * (_GRID / _FINE**2)).astype(np.float32)
        return (
            vectors,
            norms,
            np.split(
                points,
                range(self.block_width, len(self.rotation), self.block_width),
                axis=1,
            ),
        )

    def budget(self, width: int) -> float:
        """Return a block's share of the maximum squared distance between matching unit vectors, padded for rounding."""
        squared_radius = 2 * (1 - self.threshold) * width / len(self.rotation)
        return float(
            np.ceil((np.sqrt(squared_radius) * _GRID + 1.1 * np.sqrt(width)) ** 2)
        )

    def fit(self, sample: np.ndarray, depth: int) -> None:
        """Fit each block's k-d tree by splitting the sample at its medians."""
        for points, levels in zip(self.project(sample)[2], self.splits):
            groups = [points + _jitter(sample)[:, None]]
            for level in range(depth):
                axis = level % points.shape[1]
                groups = [group[np.argsort(group[:, axis])] for group in groups]
                levels.append(
                    np.array(
                        [
                            group[len(group) // 2, axis] if len(group) else 0
                            for group in groups
                        ]
                    )
                )
                groups = [
                    half
                    for group in groups
                    for half in np.split(group, [len(group) // 2])
                ]

    def leaves_in_range(
        self, block: int, points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's home leaf, plus (row, leaf) index arrays for the lower-numbered leaves within range."""
        rows = np.arange(len(points))
        squared_gaps = np.zeros(points.shape)
        squared_radius = self.budget(points.shape[1])
        home_leaves = leaves = np.zeros(len(points), np.int64)
        for level, medians in enumerate(self.splits[block]):
            axis = level % points.shape[1]
            home_leaves = 2 * home_leaves + (points[:, axis] >= medians[home_leaves])
            deltas = points[rows, axis] - medians[leaves]
            far_squared_gaps = squared_gaps.copy()
            far_squared_gaps[:, axis] = np.maximum(
                squared_gaps[:, axis], np.maximum(abs(deltas) - 1, 0) ** 2
            )
            rows = np.tile(rows, 2)
            squared_gaps = np.vstack([squared_gaps, far_squared_gaps])
            leaves = np.concatenate(
                [2 * leaves + (deltas >= 0), 2 * leaves + (deltas < 0)]
            )
            in_range = (leaves <= home_leaves[rows]) & (
                squared_gaps.sum(axis=1) <= squared_radius
            )
            rows = rows[in_range]
            leaves = leaves[in_range]
            squared_gaps = squared_gaps[in_range]
        is_other_leaf = leaves != home_leaves[rows]
        return home_leaves, rows[is_other_leaf], leaves[is_other_leaf]


def route(
    batches: Iterable[pa.RecordBatch], layouts: dict[int, dict]
) -> Iterator[pa.RecordBatch]:
    """For each block, route every vector to its home cell and replicate it as a query to earlier cells in range."""
    for batch in batches:
        for dimension, layout in layouts.items():
            partitioner = SubspacePartitioner(**layout)
            records = partitioner.records(
                batch.filter(batch["vector"].value_lengths().to_numpy() == dimension)
            )
            chunk_size = max(
                1,
                8
                * _PAIRS_PER_BATCH
                // (dimension * partitioner.shares << len(partitioner.splits[0])),
            )
            for start in range(0, len(records), chunk_size):
                for block, is_query, packed in _assign_to_cells(
                    partitioner, records[start : start + chunk_size]
                ):
                    for name, value in {
                        "dimension": dimension,
                        "block": block,
                        "visiting": is_query,
                    }.items():
                        packed = packed.append_column(
                            name, pa.array(np.full(len(packed), value, np.int32))
                        )
                    yield packed


def join_cells(
    batches: Iterable[pa.RecordBatch], layouts: dict[int, dict]
) -> Iterator[pa.RecordBatch]:
    """Join each cell's own vectors (the build side) with its streamed query vectors, then self-join them."""
    groups = iter_sorted_groups(batches, "dimension", "block", "shard", "visiting")
    for (dimension, block, _), sides in groupby(groups, lambda group: group[0][:3]):
        partitioner = SubspacePartitioner(**layouts[dimension])
        (*_, is_query), build_batches = next(sides)
        if not is_query:
            cell = _Cell(
                partitioner,
                block,
                np.concatenate(
                    [
                        gather(batch["payload"], partitioner.record)
                        for batch in build_batches
                    ]
                ),
            )
            for queries in _iter_record_chunks(
                chain.from_iterable(side for _, side in sides), partitioner.record
            ):
                yield from cell.receive(queries)
            yield cell.finish()


def _iter_record_chunks(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype
) -> Iterator[np.ndarray]:
    """Unpack records into chunks large enough to amortise a traversal of a cell's k-d tree."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for start in range(0, len(batch), 8):
            buffer.append(gather(batch["payload"][start : start + 8], dtype))
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= _QUERY_BATCH_BYTES:
                yield np.concatenate(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield np.concatenate(buffer)


def _jitter(records: np.ndarray) -> np.ndarray:
    """Return a per-vector offset below one grid step, so median splits can separate identical quantised points."""
    return (mix64(records["node"].copy()) >> np.uint64(40)) / 2.0**24


def _assign_to_cells(
    partitioner: SubspacePartitioner, records: np.ndarray
) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    buckets = np.arange(partitioner.shares)
    home_buckets = (mix64(~records["node"]) >> np.uint64(32)).view(
        np.int64
    ) % partitioner.shares
    for block, points in enumerate(partitioner.project(records)[2]):
        home_leaves, rows, leaves = partitioner.leaves_in_range(
            block, points + _jitter(records)[:, None]
        )
        home_cells = home_leaves * partitioner.shares + home_buckets
        rows = np.repeat(np.append(rows, np.arange(len(records))), partitioner.shares)
        cells = (
            np.append(leaves, home_leaves)[:, None] * partitioner.shares + buckets
        ).ravel()
        is_earlier = cells < home_cells[rows]
        yield block, 0, pack_by_shard(records, home_cells)
        yield block, 1, pack_by_shard(records.take(rows[is_earlier]), cells[is_earlier])


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)


def _kd_tree_order(points: np.ndarray) -> np.ndarray:
    """Return indices in k-d tree order, splitting at the median of the highest-variance axis down to tile size."""
    if len(points) <= _TILE_ROWS:
        return np.arange(len(points))
    middle = len(points) // 2
    halves = np.split(
        np.argpartition(points[:, points.var(axis=0).argmax()], middle), [middle]
    )
    return np.concatenate([half[_kd_tree_order(points[half])] for half in halves])


class _JoinSide:
    """Precomputed vectors, norms and projections for one side of a block's range join."""

    def __init__(
        self, partitioner: SubspacePartitioner, block: int, records: np.ndarray
    ) -> None:
        self.nodes = records["node"].copy()
        self.copies = records["copies"].copy()
        self.vectors, self.norms, self.blocks = partitioner.project(records)
        self.points = self.blocks[block] = np.ascontiguousarray(self.blocks[block])
        self.probes = np.hstack(self.blocks[block + 1 :] + self.blocks[: block + 1])[
            :, :_PROBE_AXES
        ].copy()


class _Cell:
    """Join state for one cell: its build side (`residents`), match counts and a spanning forest of matches so far."""

    def __init__(
        self, partitioner: SubspacePartitioner, block: int, records: np.ndarray
    ) -> None:
        self.space, self.block = partitioner, block
        self.residents = _JoinSide(
            partitioner,
            block,
            records[_kd_tree_order(partitioner.project(records)[2][block])],
        )
        self.budgets = [
            partitioner.budget(points.shape[1]) for points in self.residents.blocks
        ]
        self.whole_budget = partitioner.budget(len(partitioner.rotation))
        self.labels = np.arange(len(records))
        self.links = np.zeros(len(records))

    def receive(self, records: np.ndarray) -> Iterator[pa.RecordBatch]:
        queries = _JoinSide(self.space, self.block, records)
        build_size = len(self.labels)
        for query_idx, build_idx in self._links_of(queries):
            self.links += np.bincount(build_idx, queries.copies[query_idx], build_size)
            labels = find_component_roots(
                build_size + len(records),
                build_size + query_idx,
                self.labels[build_idx],
            )
            self.labels = labels[self.labels]
            yield self._linked(
                queries,
                np.bincount(query_idx, self.residents.copies[build_idx], len(records)),
                labels[build_size:],
            )

    def finish(self) -> pa.RecordBatch:
        for query_idx, build_idx in self._links_of(self.residents):
            query_idx, build_idx = (
                query_idx[build_idx < query_idx],
                build_idx[build_idx < query_idx],
            )
            self.links += np.bincount(
                query_idx, self.residents.copies[build_idx], len(self.links)
            )
            self.links += np.bincount(
                build_idx, self.residents.copies[query_idx], len(self.links)
            )
            self.labels = find_component_roots(
                len(self.labels), self.labels[query_idx], self.labels[build_idx]
            )[self.labels]
        return self._linked(self.residents, self.links, self.labels)

    def _links_of(self, queries: _JoinSide) -> Iterator[np.ndarray]:
        """Yield bounded batches of matching (query, build) indices that are in range in this block but no earlier one."""
        buffer, num_pairs = [], 0
        for rows, tile in self._tiles_in_range(queries):
            candidates = self._in_range(queries, rows, tile, self.block)
            is_dense = np.count_nonzero(candidates) * _PROBE_AXES > candidates.size
            buffer.append(
                (self._verify_tile if is_dense else self._verify_each)(
                    queries, rows, tile, candidates
                )
            )
            num_pairs += buffer[-1].shape[1]
            if num_pairs >= _PAIRS_PER_BATCH:
                yield np.hstack(buffer)
                buffer, num_pairs = [], 0
        if num_pairs:
            yield np.hstack(buffer)

    def _tiles_in_range(self, queries: _JoinSide) -> Iterator[tuple[np.ndarray, slice]]:
        """Yield each tile with the query rows in range of its bounding box. Self-joins search only preceding rows."""
        stack = [(np.arange(len(queries.points)), 0, len(self.labels))]
        while stack:
            rows, start, end = stack.pop()
            rows = rows[rows > start] if queries is self.residents else rows
            query_points = queries.points.take(rows, axis=0)
            build_points = self.residents.points[start:end]
            gaps = query_points - query_points.clip(
                build_points.min(axis=0), build_points.max(axis=0)
            )
            rows = rows[_squared_norms(gaps) <= self.budgets[self.block]]
            if end - start <= _TILE_ROWS:
                for offset in range(0, len(rows), 2 * _TILE_ROWS):
                    yield rows[offset : offset + 2 * _TILE_ROWS], slice(start, end)
            elif len(rows):
                stack += [
                    (rows, start, (start + end) // 2),
                    (rows, (start + end) // 2, end),
                ]

    def _in_range(
        self, queries: _JoinSide, rows: np.ndarray, tile: slice, block: int
    ) -> np.ndarray:
        """Return a mask of the (query row, tile row) pairs within the block's squared distance bound."""
        query_points = queries.blocks[block][rows]
        build_points = self.residents.blocks[block][tile]
        left = np.column_stack(
            [
                query_points,
                _squared_norms(query_points),
                np.ones(len(query_points), np.float32),
            ]
        )
        right = np.vstack(
            [
                -2 * build_points.T,
                np.ones(len(build_points), np.float32),
                _squared_norms(build_points),
            ]
        )
        return left @ right <= self.budgets[block]

    def _verify_each(
        self, queries: _JoinSide, rows: np.ndarray, tile: slice, candidates: np.ndarray
    ) -> np.ndarray:
        build_side = self.residents
        query_idx, build_idx = np.divmod(
            np.flatnonzero(candidates), candidates.shape[1]
        )
        query_idx = rows[query_idx]
        build_idx = build_idx + tile.start
        in_range = (
            _squared_norms(
                queries.probes.take(query_idx, axis=0)
                - build_side.probes.take(build_idx, axis=0)
            )
            <= self.whole_budget
        )
        query_idx = query_idx[in_range]
        build_idx = build_idx[in_range]
        dot_products = np.einsum(
            "ij,ij->i", queries.vectors[query_idx], build_side.vectors[build_idx]
        )
        is_match = (
            dot_products / (queries.norms[query_idx] * build_side.norms[build_idx])
            >= self.space.threshold
        )
        for query_points, build_points, squared_radius in zip(
            queries.blocks[: self.block], build_side.blocks, self.budgets
        ):
            is_match &= (
                _squared_norms(query_points[query_idx] - build_points[build_idx])
                > squared_radius
            )
        return np.stack([query_idx[is_match], build_idx[is_match]])

    def _verify_tile(
        self, queries: _JoinSide, rows: np.ndarray, tile: slice, candidates: np.ndarray
    ) -> np.ndarray:
        """Like `_verify_each`, but uses matrix products, which are faster when near-duplicates make candidates dense."""
        for earlier_block in range(self.block):
            candidates &= ~self._in_range(queries, rows, tile, earlier_block)
            if not candidates.any():
                return np.zeros((2, 0), np.int64)
        dot_products = queries.vectors[rows] @ self.residents.vectors[tile].T
        cosines = dot_products / np.outer(
            queries.norms[rows], self.residents.norms[tile]
        )
        query_idx, build_idx = np.nonzero(
            candidates & (cosines >= self.space.threshold)
        )
        return np.stack([rows[query_idx], build_idx + tile.start])

    def _linked(
        self, side: _JoinSide, match_counts: np.ndarray, roots: np.ndarray
    ) -> pa.RecordBatch:
        has_matches = match_counts > 0
        nodes = side.nodes[has_matches]
        parents = self.residents.nodes[roots[has_matches]]
        return pa.record_batch(
            {
                "node": nodes,
                "parent": parents,
                "links": match_counts[has_matches].astype(np.int64),
            }
        )

"""Spatiotemporal grid that groups nearby events into cells and finds neighbouring cells.

Events are shuffled once, partitioned by blocks of many cells. Events near a block boundary are
replicated to the adjacent blocks, so each task can find all neighbours of its own cells locally.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringdesk.functions.geo import AXES
from ringdesk.operators.rows import repartition_by_keys

DIMENSIONS = ("second", *AXES)
# Per dimension: the block size in cells, and the neighbour search range before and after a cell.
BLOCK_CELLS = (16, 256, 256, 256)
PADDING_BEFORE = (0, 2, 2, 2)
PADDING_AFTER = (1, 2, 2, 2)
# Block shape including padding, so that neighbour offsets do not wrap into the next row of cells.
PADDED_SHAPE = tuple(map(sum, zip(BLOCK_CELLS, PADDING_BEFORE, PADDING_AFTER)))

BLOCK_COLUMNS = [f"block_{name}" for name in DIMENSIONS]
ENDPOINT_COLUMNS = {
    endpoint: [f"{endpoint}_{name}" for name in DIMENSIONS]
    for endpoint in ("one", "other")
}

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Grid:
    """A grid sized so that any two events in a cell are within `radius` metres and `seconds`."""

    radius: float
    seconds: int

    @property
    def sides(self) -> tuple[float, ...]:
        return self.seconds + 1, *[self.radius / math.sqrt(3) * (1 - 1e-9)] * len(AXES)

    def numbers(self) -> list[Column]:
        """Return an event's cell index along each of the `DIMENSIONS`."""
        return [
            F.floor(F.col(name) / side) for name, side in zip(DIMENSIONS, self.sides)
        ]

    def cell(self) -> Column:
        """Return an event's cell ID."""
        return F.concat_ws(":", *self.numbers())

    def locate(self, events: np.ndarray) -> np.ndarray:
        """Return cell indices, as in `numbers`, for a matrix with one event per row."""
        return np.floor(events / self.sides).astype("int64")


def find_neighbouring_cells(events: DataFrame, grid: Grid) -> DataFrame:
    """Return cell pairs (`one`, `other`) whose bounding boxes are within the grid's thresholds.

    `linked` is true if the cells are known to be connected. `one` starts no later than `other`.
    A cell with multiple events is linked to itself.
    """
    events = events.select(*DIMENSIONS)
    boundary_events = events.mapInArrow(
        partial(_select_boundary_events, grid), events.schema
    )
    for name, index, size, before, after in zip(
        BLOCK_COLUMNS, grid.numbers(), BLOCK_CELLS, PADDING_BEFORE, PADDING_AFTER
    ):
        blocks = F.sequence(
            F.floor((index - after) / size), F.floor((index + before) / size)
        )
        boundary_events = boundary_events.withColumn(name, F.explode(blocks))
    index_schema = ", ".join(
        f"{name} bigint" for columns in ENDPOINT_COLUMNS.values() for name in columns
    )
    return (
        repartition_by_keys(boundary_events, *BLOCK_COLUMNS)
        .sortWithinPartitions(F.xxhash64(*BLOCK_COLUMNS), *BLOCK_COLUMNS)
        .mapInArrow(partial(_pair_by_block, grid), f"{index_schema}, linked boolean")
        .select(
            *(
                F.concat_ws(":", *columns).alias(endpoint)
                for endpoint, columns in ENDPOINT_COLUMNS.items()
            ),
            "linked",
        )
    )


def _select_boundary_events(grid: Grid, batches: Batches) -> Batches:
    """Keep the events that define each cell's bounding box, capping dense cells at eight per batch."""
    for batch in filter(len, batches):
        events = _to_matrix(batch, DIMENSIONS)
        cells = grid.locate(events)
        order = np.lexsort(cells.T)
        first, last = _find_run_bounds(cells[order])
        run_ids = np.repeat(first, last - first + 1)
        is_boundary = np.zeros(len(batch), dtype=bool)
        for values in events[order].T:
            ranked = order[np.lexsort((values, run_ids))]
            is_boundary[ranked[first]] = is_boundary[ranked[last]] = True
        yield batch.filter(is_boundary)


def _pair_by_block(grid: Grid, batches: Batches) -> Batches:
    """Yield cell pairs from batches sorted by block, buffering rows until their block is complete."""
    buffer = []
    for batch in filter(len, batches):
        last_block_start = _find_run_bounds(_to_matrix(batch, BLOCK_COLUMNS))[0][-1]
        if last_block_start:
            yield from _generate_cell_pairs(
                grid, pa.Table.from_batches([*buffer, batch[:last_block_start]])
            )
            buffer = []
        buffer.append(batch[last_block_start:])
    if buffer:
        yield from _generate_cell_pairs(grid, pa.Table.from_batches(buffer))


def _generate_cell_pairs(grid: Grid, table: pa.Table) -> Batches:
    events = _to_matrix(table, DIMENSIONS)
    blocks = _to_matrix(table, BLOCK_COLUMNS)
    cells, (first, last) = grid.locate(events), _find_run_bounds(blocks)
    local_coords = cells - blocks * BLOCK_CELLS
    keys = np.repeat(first, last - first + 1) * math.prod(PADDED_SHAPE) + _linear_index(
        local_coords + PADDING_BEFORE
    )
    order = np.lexsort((events[:, 0], keys))
    events, (first, last) = events[order], _find_run_bounds(keys[order, None])
    keys, cells, local_coords = (
        values[order[first]] for values in (keys, cells, local_coords)
    )
    bbox_min = np.minimum.reduceat(events, first)
    bbox_max = np.maximum.reduceat(events, first)
    owned_cells = np.flatnonzero(
        ((local_coords >= 0) & (local_coords < BLOCK_CELLS)).all(axis=1)
    )

    multi_event_cells = owned_cells[first[owned_cells] < last[owned_cells]]
    pairs = [
        (
            multi_event_cells,
            multi_event_cells,
            np.ones(len(multi_event_cells), dtype=bool),
        )
    ]
    for src, dst in _find_adjacent_cells(keys, owned_cells):
        gap = np.maximum(
            np.maximum(bbox_min[dst] - bbox_max[src], bbox_min[src] - bbox_max[dst]), 0
        )
        in_range = (gap[:, 0] <= grid.seconds) & (
            np.linalg.norm(gap[:, 1:], axis=1) <= grid.radius
        )
        src, dst = np.where(
            bbox_min[src, 0] <= bbox_min[dst, 0], (src, dst), (dst, src)
        )[:, in_range]
        distance = np.linalg.norm(
            events[last[src], 1:] - events[first[dst], 1:], axis=1
        )
        pairs.append((src, dst, distance <= grid.radius))
    src, dst, linked = map(np.concatenate, zip(*pairs))
    columns = [*ENDPOINT_COLUMNS["one"], *ENDPOINT_COLUMNS["other"], "linked"]
    yield pa.record_batch([*cells[src].T, *cells[dst].T, linked], columns)


def _find_adjacent_cells(
    keys: np.ndarray, owned_cells: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index arrays pairing `owned_cells` with their neighbours later in the sorted `keys`."""
    *outer_ranges, inner_range = (
        range(-before, after + 1)
        for before, after in zip(PADDING_BEFORE, PADDING_AFTER)
    )
    src_keys = keys[owned_cells]
    keys_with_sentinel = np.append(keys, np.iinfo("int64").max)
    for offset in _linear_index(np.array(list(product(*outer_ranges, [0])))):
        if offset < 0:
            continue
        src = owned_cells
        max_keys = src_keys + offset + inner_range[-1]
        dst = (
            np.searchsorted(keys, src_keys + offset + inner_range[0])
            if offset
            else owned_cells + 1
        )
        while (in_range := keys_with_sentinel[dst] <= max_keys).any():
            src = src[in_range]
            dst = dst[in_range]
            max_keys = max_keys[in_range]
            yield src, dst
            dst = dst + 1


def _linear_index(cells: np.ndarray) -> np.ndarray:
    """Convert cell coordinates to row-major indices in a block of `PADDED_SHAPE`."""
    return cells @ [
        math.prod(PADDED_SHAPE[axis + 1 :]) for axis in range(len(PADDED_SHAPE))
    ]


def _find_run_bounds(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of equal rows."""
    run_ends = np.flatnonzero((rows[1:] != rows[:-1]).any(axis=1))
    return np.append(0, run_ends + 1), np.append(run_ends, len(rows) - 1)


def _to_matrix(table: pa.RecordBatch | pa.Table, columns: tuple | list) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in columns])

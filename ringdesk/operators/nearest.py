"""Nearest-neighbour search from points to sites, with no distance limit and no cross join.

The sites are sorted along a Z-order curve and split at cell boundaries into tiles of bounded
size, so that their bounding boxes barely overlap. Each point is joined to the few tiles whose
bounding box is no farther away than the nearest site found so far, so points and sites are
shuffled the same few times regardless of their density.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringdesk.functions.geo import AXES, euclidean_distance_metres
from ringdesk.operators.joins import ROW_COUNT, salted_join
from ringdesk.session import get_shuffle_partitions
from ringdesk.sources.scratch import materialize

SITES_PER_TILE = 4096
# Number of sites broadcast per tile to give each point an initial bound on its search distance.
LANDMARKS_PER_TILE = 8
# Branching factor of the bounding box hierarchy, and the number of points searched per batch.
FAN_OUT = 4
POINTS_PER_SEARCH = 1024
# Margin that prevents floating-point rounding from pruning a valid bounding box.
TOLERANCE_METRES = 1e-6
# Side length of a Z-order cell; at this size, 21 bits per axis span the earth.
Z_ORDER_CELL_METRES = 8
# Shifts and masks that spread 21 bits to every third position (Morton encoding).
BIT_INTERLEAVE_MASKS = {
    0: 0x1FFFFF,
    32: 0x1F00000000FFFF,
    16: 0x1F0000FF0000FF,
    8: 0x100F00F00F00F00F,
    4: 0x10C30C30C30C30C3,
    2: 0x1249249249249249,
}

Batches = Iterator[pa.RecordBatch]


def find_nearest_sites(
    points: DataFrame, sites: DataFrame, label: str, slack: float = 0.0
) -> DataFrame:
    """Pair each `point` with every `site` at most `slack` metres farther than its nearest site.

    Both DataFrames must have the `AXES` columns, and the points must be distinct. Sites with the
    same coordinates are deduplicated, keeping the smallest `label`. Only each tile's bounding box
    and `LANDMARKS_PER_TILE` landmark sites are broadcast.
    """
    sites = sites.select(label, *AXES)
    margin = slack + TOLERANCE_METRES
    tiles = materialize(
        _sort_by_z_order(sites)
        .mapInArrow(
            partial(_split_into_tiles, SITES_PER_TILE),
            _fields(sites, "site", "array<{}>"),
        )
        .withColumn("tile", F.monotonically_increasing_id())
    )
    route = partial(
        _route_points_to_tiles,
        points.sparkSession.sparkContext.broadcast(_build_tile_index(tiles)),
        margin,
    )
    point_fields = _fields(points, "point", "array<{}>")
    routed_points = materialize(
        _sort_by_z_order(points)
        .drop("_curve")
        .mapInArrow(route, f"tile bigint, bounds array<double>, {point_fields}")
    )
    profile = routed_points.select("tile", F.size("bounds").alias(ROW_COUNT))
    sides = {"point": points, "site": sites}
    pairs = salted_join(
        routed_points, tiles, ["tile"], "inner", profile=profile
    ).mapInArrow(
        partial(_search_tiles, margin),
        ", ".join(_fields(sides[side], side) for side in sides),
    )
    structs = (
        F.struct(*(F.col(f"{side}_{name}").alias(name) for name in rows.columns)).alias(
            side
        )
        for side, rows in sides.items()
    )
    distance = euclidean_distance_metres("point", "site")
    return (
        pairs.select(*structs)
        .withColumn("bound", F.min(distance).over(Window.partitionBy("point")) + slack)
        .filter(distance <= F.col("bound"))
        .select("point", "site.*")
        .groupBy("point", *AXES)
        .agg(F.min(label).alias(label))
        .select("point", F.struct(label, *AXES).alias("site"))
    )


def _sort_by_z_order(rows: DataFrame) -> DataFrame:
    """Add the Z-order value as `_curve` and sort by it, which mostly keeps nearby rows together."""
    names = [f"_curve_{axis}" for axis in AXES]
    cell_coords = (F.floor(F.col(axis) / Z_ORDER_CELL_METRES) + 2**20 for axis in AXES)
    keyed = rows.withColumns(dict(zip(names, cell_coords)))
    for shift, mask in BIT_INTERLEAVE_MASKS.items():
        spread_bits = (
            F.shiftleft(name, shift).bitwiseOR(F.col(name)).bitwiseAND(mask)
            for name in names
        )
        keyed = keyed.withColumns(dict(zip(names, spread_bits)))
    z_value = sum(F.shiftleft(name, offset) for offset, name in enumerate(names))
    return (
        keyed.select(*rows.columns, z_value.alias("_curve"))
        .repartitionByRange(get_shuffle_partitions(rows.sparkSession), "_curve", *AXES)
        .sortWithinPartitions("_curve", *AXES)
    )


def _split_into_tiles(size: int, batches: Batches) -> Batches:
    """Emit one row per tile of at most `size` consecutive sites, with a list for each column."""
    for sites in batches:
        starts = _find_tile_starts(
            sites["_curve"].to_numpy(), min(size, len(sites) // 2 + 1)
        )
        columns = sites.select(
            [name for name in sites.schema.names if name != "_curve"]
        )
        yield pa.record_batch(_to_list_columns(columns, "site", np.array(starts)))


def _find_tile_starts(z_values: np.ndarray, size: int) -> list[int]:
    """Return tile offsets, splitting at the coarsest cell boundary until each tile fits `size`."""
    if len(z_values) <= size:
        return [0]
    bit = int(z_values[0] ^ z_values[-1]).bit_length() - 1
    split = (
        len(z_values) // 2
        if bit < 0
        else int(np.searchsorted(z_values, z_values[-1] >> bit << bit))
    )
    right_starts = (
        split + start for start in _find_tile_starts(z_values[split:], size)
    )
    return [*_find_tile_starts(z_values[:split], size), *right_starts]


def _build_tile_index(
    tiles: DataFrame,
) -> tuple[np.ndarray, list[tuple], list[np.ndarray]]:
    """Build a spatial index of tile IDs, their bounding box hierarchy and their landmark sites."""
    coord_cols = [f"site_{axis}" for axis in AXES]
    fractions = [(i + 0.5) / LANDMARKS_PER_TILE for i in range(LANDMARKS_PER_TILE)]
    landmark_cols = (
        F.get(name, (F.size(name) * fraction).cast("int"))
        for fraction in fractions
        for name in coord_cols
    )
    boxes = tiles.select(
        "tile",
        *map(F.array_min, coord_cols),
        *map(F.array_max, coord_cols),
        *landmark_cols,
    )
    tile_ids, *columns = (
        column.to_numpy() for column in boxes.toArrow().sort_by("tile").columns
    )
    low, high, *landmarks = np.hsplit(np.column_stack(columns), 2 + LANDMARKS_PER_TILE)
    return (
        tile_ids,
        _build_box_hierarchy(low, high, landmarks[LANDMARKS_PER_TILE // 2]),
        landmarks,
    )


def _route_points_to_tiles(
    outlines: Broadcast, slack: float, batches: Batches
) -> Batches:
    """Emit, per tile, the points whose nearest site it may contain and their distance bounds."""
    tile_ids, hierarchy, landmarks = outlines.value
    low, high, _ = hierarchy[-1]
    for points in batches:
        coords = np.column_stack([points[axis] for axis in AXES])
        bounds = np.full(len(points), np.inf)
        candidates = list(_find_candidate_boxes(coords, bounds, hierarchy, slack))
        if candidates:
            point, box = map(np.concatenate, zip(*candidates))
            for site in landmarks:
                point, box = _tighten_bounds(
                    coords, bounds, point, box, (low, high, site), slack
                )
            order = np.argsort(box, kind="stable")
            point, (unique_boxes, starts) = point[order], np.unique(
                box[order], return_index=True
            )
            tile_columns = {
                "tile": tile_ids[unique_boxes],
                "bounds": _to_list_array(bounds[point], starts),
            }
            yield pa.record_batch(
                tile_columns | _to_list_columns(points.take(point), "point", starts)
            )


def _search_tiles(slack: float, batches: Batches) -> Batches:
    """Pair each point routed to a tile with its nearest sites in that tile."""
    for batch in batches:
        names = [
            name for name in batch.schema.names if name.startswith(("point_", "site_"))
        ]
        for row in range(len(batch)):
            values = {name: batch[name][row].values for name in names}
            points, sites = (
                np.column_stack([values[f"{side}_{axis}"] for axis in AXES])
                for side in ("point", "site")
            )
            bounds = np.array(batch["bounds"][row].values)
            for point, site in _find_candidate_boxes(
                points, bounds, _build_box_hierarchy(sites, sites, sites), slack
            ):
                indices = (
                    point if name.startswith("point_") else site for name in names
                )
                yield pa.record_batch(
                    [values[n].take(idx) for n, idx in zip(names, indices)], names
                )


def _build_box_hierarchy(
    low: np.ndarray, high: np.ndarray, site: np.ndarray
) -> list[tuple]:
    """Build a bounding box hierarchy, from the coarsest level down to the given leaf boxes.

    Each level holds the low and high corners of its boxes and one representative site per box.
    """
    levels = [(low, high, site)]
    while len(site) > FAN_OUT:
        starts = np.arange(0, len(site), FAN_OUT)
        low = np.minimum.reduceat(low, starts)
        high = np.maximum.reduceat(high, starts)
        site = site[np.minimum(starts + FAN_OUT // 2, len(site) - 1)]
        levels.insert(0, (low, high, site))
    return levels


def _find_candidate_boxes(
    coords: np.ndarray, bounds: np.ndarray, levels: list[tuple], slack: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (point, leaf box) index pairs within `bounds`, which are tightened in place."""
    for start in range(0, len(coords), POINTS_PER_SEARCH):
        point = np.arange(start, min(start + POINTS_PER_SEARCH, len(coords)))
        box = np.zeros_like(point)
        for low, high, site in levels:
            children = (box[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
            point = np.repeat(point, FAN_OUT)[children < len(site)]
            box = children[children < len(site)]
            point, box = _tighten_bounds(
                coords, bounds, point, box, (low, high, site), slack
            )
        if len(point):
            yield point, box


def _tighten_bounds(
    coords: np.ndarray,
    bounds: np.ndarray,
    point: np.ndarray,
    box: np.ndarray,
    level: tuple,
    slack: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Tighten `bounds` in place using each box's site; return the index pairs still within them."""
    point_coords, (low, high, site) = coords[point], level
    np.minimum.at(bounds, point, _vector_norms(point_coords - site[box]) + slack)
    in_range = (
        _vector_norms(point_coords - np.clip(point_coords, low[box], high[box]))
        <= bounds[point]
    )
    return point[in_range], box[in_range]


def _vector_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _to_list_array(values: pa.Array | np.ndarray, starts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype("int32"), values
    )


def _to_list_columns(
    rows: pa.RecordBatch, side: str, starts: np.ndarray
) -> dict[str, pa.ListArray]:
    return {
        f"{side}_{name}": _to_list_array(rows[name], starts)
        for name in rows.schema.names
    }


def _fields(rows: DataFrame, side: str, type_template: str = "{}") -> str:
    return ", ".join(
        f"`{side}_{name}` {type_template.format(dtype)}" for name, dtype in rows.dtypes
    )

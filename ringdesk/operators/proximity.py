"""Spatiotemporal proximity search and clustering without a cross join.

Events are rows with the columns `x`, `y` and `z` of `ringdesk.functions.geo.position` and an
integer column `second`.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringdesk.functions.columns import alias_columns
from ringdesk.functions.geo import (
    AXES,
    chord_metres,
    euclidean_distance_metres,
    within_metres,
)
from ringdesk.operators.cells import Grid, find_neighbouring_cells
from ringdesk.operators.components import connected_components
from ringdesk.operators.joins import lookup, salted_join
from ringdesk.operators.rows import union_by_name
from ringdesk.session import run_concurrently
from ringdesk.sources.scratch import (
    materialize,
    materialize_table,
    get_materialised_bytes,
)

EVENT_COLUMNS = [*AXES, "second"]
BLOCK_COLUMNS = ["_slot", *(f"_block_{axis}" for axis in AXES)]
# Maximum number of events per block for a direct join with the block's followers.
MAX_DIRECT_EVENTS = 64
# Followers are aggregated into cubic cells, with this many cell widths per search radius.
CELLS_PER_RADIUS = 2
# Growth factor of the time horizon between iterations of a forward search.
HORIZON_FACTOR = 150
# Maximum number of point pairs for a brute-force comparison of two cells.
DIRECT_PAIRS = 16_384


@dataclass(frozen=True)
class _BlockGrid:
    """A grid of blocks, `side` metres wide and `span` seconds long, used as join keys.

    Larger blocks mean less row replication but more comparisons per replicated row.
    """

    side: float
    span: int

    def holding(self, rows: DataFrame, point: str) -> DataFrame:
        """Add the `BLOCK_COLUMNS` of the block that contains `point`."""
        return rows.withColumns(dict(zip(BLOCK_COLUMNS, self._numbers(point, 0, 0))))

    def around(
        self,
        rows: DataFrame,
        low: str,
        high: str,
        metres: tuple[float, float],
        seconds: int,
    ) -> DataFrame:
        """Explode each row into one row per block that overlaps its padded bounding box.

        The box is padded by `metres` below and above on each axis, and by `seconds` after its end.
        """
        starts = self._numbers(low, -metres[0], 0)
        ends = self._numbers(high, metres[1], seconds)
        for name, start, end in zip(BLOCK_COLUMNS, starts, ends):
            rows = rows.withColumn(name, F.explode(F.sequence(start, end)))
        return rows

    def _numbers(self, point: str, metres: float, seconds: int) -> list[Column]:
        time_bucket = F.floor((F.col(f"{point}.second") + seconds) / self.span)
        return [
            time_bucket,
            *(
                F.floor((F.col(f"{point}.{axis}") + metres) / self.side)
                for axis in AXES
            ),
        ]


def find_first_follower(
    events: DataFrame, followers: DataFrame, label_col: str, metres: float, seconds: int
) -> DataFrame:
    """Find the earliest follower within `metres` and `seconds` of each event.

    `events` must be distinct. Returns each matched event with the follower's `label_col` and its
    `delay`, which is at least one second. Ties are broken by the smallest label.

    Events are replicated to every block that their search range overlaps, and followers are
    shuffled once to join on the block key. Only dense blocks, where this would need many
    comparisons per follower, are searched iteratively.
    """
    radius = chord_metres(metres)
    if radius <= 0:
        raise ValueError("the distance must be positive")
    grid = _BlockGrid(side=10 * radius, span=3 * (seconds + 1))
    # Hash collisions are harmless: colliding blocks are treated as one block.
    join_keys = ["block"]
    block_hash = F.xxhash64(*BLOCK_COLUMNS).alias("block")
    events = materialize(_pack_as_struct(events, "event"))
    event_blocks = grid.around(events, "event", "event", (radius, radius), seconds)
    event_blocks = event_blocks.select("event", block_hash)
    follower_blocks = grid.holding(
        _pack_as_struct(followers.select(*EVENT_COLUMNS, label_col), "next"), "next"
    )
    follower_blocks = follower_blocks.select("next", block_hash)
    dense_blocks = materialize(
        event_blocks.groupBy(join_keys)
        .count()
        .filter(F.col("count") > MAX_DIRECT_EVENTS)
    )
    dense_matches = []
    if get_materialised_bytes(dense_blocks):
        dense_events = (
            lookup(event_blocks, dense_blocks, join_keys, "left_semi")
            .select("event")
            .distinct()
        )
        dense_followers = materialize(
            lookup(follower_blocks, dense_blocks, join_keys, "left_semi").select(
                "next.*"
            )
        )
        dense_matches = _find_first_in_dense_blocks(
            dense_events, dense_followers, label_col, metres, seconds
        )
        event_blocks, follower_blocks = (
            lookup(df, dense_blocks, join_keys, "left_anti")
            for df in (event_blocks, follower_blocks)
        )
    delay = F.col("next.second") - F.col("event.second")
    direct_matches = (
        salted_join(follower_blocks, event_blocks, join_keys, "inner")
        .filter(delay.between(1, seconds) & within_metres("event", "next", metres))
        .select(
            "event", F.struct(delay.alias("delay"), f"next.{label_col}").alias("first")
        )
    )
    first_matches = (
        union_by_name(direct_matches, *dense_matches)
        .groupBy("event")
        .agg(F.min("first").alias("first"))
    )
    return first_matches.select("event.*", "first.*")


def with_clusters(events: DataFrame, metres: float, seconds: int) -> DataFrame:
    """Add a `cluster` label for each connected component of events within `metres` and `seconds`.

    The label is null for isolated events. `events` is read up to three times and should be stored
    or materialised.

    Space and time are bucketed into cells small enough that all events in a cell are within range
    of each other, so the graph's nodes are cells rather than events. Most neighbouring cells are
    either linked by one representative event from each or pruned by their bounding boxes. The
    remaining cells, unless already connected transitively, are bisected until these checks are
    conclusive or few enough points remain to compare directly.
    """
    if chord_metres(metres) <= 0:
        raise ValueError("the distance must be positive")
    grid = Grid(chord_metres(metres), seconds)
    neighbours = materialize_table(find_neighbouring_cells(events, grid))
    events = events.withColumn("cell", grid.cell())
    clusters = materialize(
        connected_components(neighbours.filter("linked").select("one", "other"))
    )

    unresolved_pairs = neighbours.filter("NOT linked")
    for cell_col, cluster_col in (("one", "one_cluster"), ("other", "other_cluster")):
        unresolved_pairs = _relabel(
            unresolved_pairs.withColumn(cluster_col, F.col(cell_col)),
            cluster_col,
            clusters,
        )
    unresolved_pairs = materialize(
        unresolved_pairs.filter("one_cluster != other_cluster")
    )
    labels = clusters.toDF("cell", "cluster")
    if get_materialised_bytes(unresolved_pairs):
        edges = _find_linked_clusters(unresolved_pairs, events, metres, seconds)
        merged = materialize(connected_components(edges))
        newly_linked = lookup(merged, clusters, ["node"], "left_anti")
        labels = union_by_name(
            _relabel(labels, "cluster", merged), newly_linked.toDF(*labels.columns)
        )
    return salted_join(events, labels, ["cell"]).drop("cell")


def _find_first_in_dense_blocks(
    events: DataFrame, followers: DataFrame, label_col: str, metres: float, seconds: int
) -> list[DataFrame]:
    """Return DataFrames whose union pairs each `event` with its `first` follower, at any density.

    The search starts with a short time horizon and widens it only for unmatched events, so long
    horizons are used only where followers are sparse.

    Followers in the same second and cell are represented by the one with the smallest label, which
    bounds the comparisons per event. The others are checked only when the search boundary
    intersects their cell and one of them could still be the best match.
    """
    cell_size = chord_metres(metres) / CELLS_PER_RADIUS
    cell_key = F.struct(
        "second", *(F.floor(F.col(axis) / cell_size).alias(axis) for axis in AXES)
    )
    followers = followers.select(*EVENT_COLUMNS, label_col, cell_key.alias("cell"))
    extent = F.sqrt(sum((F.max(axis) - F.min(axis)) ** 2 for axis in AXES))
    representative = F.min(F.struct(label_col, *EVENT_COLUMNS))
    cells = followers.groupBy("cell").agg(
        *alias_columns(lead=representative, extent=extent)
    )
    unmatched, representatives = run_concurrently(
        events.sparkSession,
        lambda: materialize(events),
        lambda: materialize(
            _pack_as_struct(cells.select("cell", "extent", "lead.*"), "next")
        ),
    )
    matches = []
    for horizon in _search_horizons(seconds):
        if matches:
            unmatched = unmatched.join(matches[-1], "event", "left_anti")
        matches.append(
            _find_first_within_horizon(
                unmatched, representatives, followers, label_col, metres, horizon
            )
        )
    return matches


def _find_first_within_horizon(
    events: DataFrame,
    representatives: DataFrame,
    followers: DataFrame,
    label_col: str,
    metres: float,
    horizon: int,
) -> DataFrame:
    """Return each `event` with its `first` follower within `horizon` seconds.

    This is one iteration of `_find_first_in_dense_blocks`.
    """
    radius = chord_metres(metres)
    distance = euclidean_distance_metres("event", "next")
    delay = F.col("next.second") - F.col("event.second")
    sort_key = F.struct(delay.alias("delay"), f"next.{label_col}")
    first_match = F.min(F.when(distance <= radius, sort_key)).alias("first")
    grid = _BlockGrid(side=5 * radius, span=horizon + 1)
    candidates = lookup(
        grid.holding(representatives, "next"),
        grid.around(events, "event", "event", (radius, radius), horizon),
        BLOCK_COLUMNS,
        "inner",
        where=delay.between(1, horizon) & (distance <= radius + F.col("next.extent")),
    )
    best_matches = materialize(
        candidates.groupBy("event").agg(first_match, F.min(sort_key).alias("possible"))
    )
    unresolved = best_matches.filter(~F.col("first").eqNullSafe(F.col("possible")))
    if not unresolved.isEmpty():
        boundary_cells = (
            candidates.join(unresolved, "event")
            .filter(F.isnull("first") | (sort_key < F.col("first")))
            .select("event", "next.cell")
        )
        members = followers.groupBy("cell", *EVENT_COLUMNS).agg(
            F.min(label_col).alias(label_col)
        )
        members = _pack_as_struct(members, "next").select("next", "next.cell")
        boundary_matches = (
            lookup(members, boundary_cells, ["cell"], "inner")
            .groupBy("event")
            .agg(first_match)
        )
        best_matches = materialize(
            union_by_name(best_matches, boundary_matches)
            .groupBy("event")
            .agg(F.min("first").alias("first"))
        )
    return best_matches.select("event", "first").dropna(subset="first")


def _find_linked_clusters(
    pairs: DataFrame, events: DataFrame, metres: float, seconds: int
) -> DataFrame:
    """Return the cluster pairs for which a cell pair in `pairs` has two events within range."""
    cluster_cols = ["one_cluster", "other_cluster"]
    points = events.withColumns({"first": F.col("second"), "last": F.col("second")})
    edge_dfs = []
    while True:
        candidate_cells = pairs.select(
            F.explode(F.array("one", "other")).alias("cell")
        ).distinct()
        points = materialize_table(
            lookup(points, candidate_cells, ["cell"], "left_semi")
            .groupBy("cell", *AXES)
            .agg(*alias_columns(first=F.min("first"), last=F.max("last")))
        )
        boxes = materialize(_compute_bounding_boxes(points))
        for side in ("one", "other"):
            side_boxes = boxes.select(
                F.col("cell").alias(side), F.struct("*").alias("box")
            )
            pairs = (
                lookup(pairs, side_boxes, [side], "inner")
                .withColumn(side, F.col("box"))
                .drop("box")
            )
        in_time_range = (
            F.col("other.earliest.first") - F.col("one.latest.last") <= seconds
        )
        pairs = materialize_table(
            pairs.filter(_boxes_within(metres) & in_time_range).select(
                *cluster_cols,
                *alias_columns(one=F.col("one.cell"), other=F.col("other.cell")),
                within_metres("one.latest", "other.earliest", metres).alias("linked"),
                (F.col("one.places") * F.col("other.places") <= DIRECT_PAIRS).alias(
                    "small"
                ),
            )
        )
        close_pairs = _filter_close_cell_pairs(
            pairs.filter("small AND NOT linked"), points, metres, seconds
        )
        edge_dfs.append(
            materialize(
                union_by_name(pairs.filter("linked"), close_pairs)
                .select(*cluster_cols)
                .distinct()
            )
        )
        pairs = lookup(
            pairs.filter("NOT small"), edge_dfs[-1], cluster_cols, "left_anti"
        )
        if pairs.isEmpty():
            return union_by_name(*edge_dfs)
        points, pairs = _bisect_boxes(points, boxes, pairs)


def _compute_bounding_boxes(points: DataFrame) -> DataFrame:
    return points.groupBy("cell").agg(
        F.count("*").alias("places"),
        F.struct(*(F.min(axis).alias(axis) for axis in AXES)).alias("low"),
        F.struct(*(F.max(axis).alias(axis) for axis in AXES)).alias("high"),
        *alias_columns(
            earliest=F.min(F.struct("first", *AXES)),
            latest=F.max(F.struct("last", *AXES)),
        ),
    )


def _bisect_boxes(
    points: DataFrame, boxes: DataFrame, pairs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split each bounding box into octants and expand each cell pair into all its octant pairs."""

    def upper_half_bit(axis: str) -> Column:
        coord = F.col(axis)
        return (coord - F.col(f"low.{axis}") > F.col(f"high.{axis}") - coord).cast(
            "int"
        )

    octant = sum(upper_half_bit(axis) * 2**bit for bit, axis in enumerate(AXES))
    subdivided = lookup(points, boxes, ["cell"]).withColumn(
        "cell", F.concat_ws("/", "cell", octant)
    )
    for side in ("one", "other"):
        child_cells = (
            F.concat_ws("/", side, F.lit(index)) for index in range(2 ** len(AXES))
        )
        pairs = pairs.withColumn(side, F.explode(F.array(*child_cells)))
    return subdivided.select(*points.columns), pairs


def _filter_close_cell_pairs(
    pairs: DataFrame, points: DataFrame, metres: float, seconds: int
) -> DataFrame:
    """Keep cell pairs with two points within range. The semi join stops at each row's first match."""
    points = points.select("cell", F.struct(*AXES, "first", "last"))
    in_time_range = F.col("there.first") - F.col("here.last") <= seconds
    left_points = lookup(points.toDF("one", "here"), pairs, ["one"], "inner")
    is_close = in_time_range & within_metres("here", "there", metres)
    return lookup(
        left_points,
        points.toDF("other", "there"),
        ["other"],
        "left_semi",
        where=is_close,
    )


def _axis_gap(name: str) -> Column:
    """Return the distance between the bounding boxes `one` and `other` along one axis."""
    gap_above = F.col(f"other.low.{name}") - F.col(f"one.high.{name}")
    gap_below = F.col(f"one.low.{name}") - F.col(f"other.high.{name}")
    return F.greatest(gap_above, gap_below, F.lit(0))


def _boxes_within(metres: float) -> Column:
    return F.sqrt(sum(_axis_gap(axis) ** 2 for axis in AXES)) <= chord_metres(metres)


def _relabel(rows: DataFrame, column: str, components: DataFrame) -> DataFrame:
    labelled = lookup(rows, components.withColumnRenamed("node", column), [column])
    return labelled.withColumn(column, F.coalesce("component", column)).drop(
        "component"
    )


def _search_horizons(seconds: int) -> list[int]:
    horizons = [seconds]
    while horizons[0] > HORIZON_FACTOR:
        horizons.insert(0, math.ceil(horizons[0] / HORIZON_FACTOR))
    return horizons


def _pack_as_struct(rows: DataFrame, name: str) -> DataFrame:
    return rows.select(F.struct(*rows.columns).alias(name))

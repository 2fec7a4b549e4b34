"""Exact k-nearest-neighbour search for low-dimensional data, using only equi-joins.

Points are recursively partitioned into cells with equal point counts, as in a k-d tree: each level
splits every cell along its widest axis. A point's own cell provides a search radius guaranteed to
contain its neighbours. The search then descends the tree, visiting only cells whose bounding box
is within that radius.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.operators.joins import join_lookup
from statloom.operators.layout import with_column_computed_once
from statloom.operators.ranking import top_n_per_group
from statloom.operators.sequences import with_ordinal
from statloom.sources.scratch import checkpointed

# A higher fan-out per level would make cells so thin that a search radius overlaps too many.
MAX_SLICES = 8

# Cells with more points than this use a distributed sort.
MAX_POINTS_PER_WINDOW = 32_768

# Levels with at most this many cells are broadcast; each bounding box takes about 100 bytes.
MAX_BROADCAST_CELLS = 300_000

# Allow for floating-point error when comparing a distance with a radius.
_TOLERANCE_FACTOR = 1 + 1e-9


def nearest_neighbours(
    df: DataFrame, row_id: str, coordinates: Sequence[str], k: int, cell_size: int = 32
) -> DataFrame:
    """Find each row's ``k`` nearest other rows: ``rank`` from 1, ``neighbour`` and ``distance``.

    Coordinates must be finite doubles. Ties are broken by the lower id.
    """
    axes = [f"x{i}" for i in range(len(coordinates))]
    points = df.select(row_id, *coordinates).toDF("id", *axes)

    # Among rows with identical coordinates, only the k + 1 lowest ids can be neighbours,
    # and they can all share a single search.
    candidates = checkpointed(top_n_per_group(points, axes, ["id"], k + 1, "copy_no"))
    n_points = candidates.count()
    fanouts = _slices_per_level(n_points / max(cell_size, 4 * (k + 1)))
    indexed = checkpointed(_partition_into_cells(candidates, axes, n_points, fanouts))
    probes = _find_cells_within_radius(
        _with_search_radius(indexed, axes, k + 1), indexed, axes, fanouts
    )

    targets = indexed.select(
        "cell", F.col("id").alias("neighbour"), *_alias_as_other(axes)
    )
    within_radius = (
        probes.join(targets, "cell")
        .withColumn("distance", _distance_to_other(axes))
        .filter("distance <= radius")
        .select(*axes, "distance", "neighbour")
    )
    nearest = (
        top_n_per_group(within_radius, axes, ["distance", "neighbour"], k + 1)
        .groupBy(*axes)
        .agg(
            F.sort_array(F.collect_list(F.struct("distance", "neighbour"))).alias(
                "nearest"
            )
        )
    )
    neighbours = F.slice(
        F.filter("nearest", lambda x: x["neighbour"] != F.col("id")), 1, k
    )
    return (
        join_lookup(points, nearest, axes, "inner")
        .select("id", F.posexplode(neighbours).alias("place", "found"))
        .selectExpr("id", "place + 1L AS rank", "found.neighbour", "found.distance")
        .withColumnRenamed("id", row_id)
    )


def _slices_per_level(n_cells: float) -> list[int]:
    """Return the fan-out of each tree level needed to produce about ``n_cells`` leaf cells."""
    n_levels = math.ceil(math.log(n_cells, MAX_SLICES)) if n_cells >= 2 else 0
    fanouts = []
    for levels_left in range(n_levels, 0, -1):
        fanouts.append(round((n_cells / math.prod(fanouts)) ** (1 / levels_left)))
    return fanouts


def _partition_into_cells(
    points: DataFrame, axes: Sequence[str], n_points: int, fanouts: Sequence[int]
) -> DataFrame:
    """Assign each point a ``cell``. Slice ``i`` of ``n`` in cell ``c`` gets id ``c * n + i``."""
    indexed, depth = _assign_root_cell(points), 0
    while (
        depth < len(fanouts)
        and n_points / math.prod(fanouts[:depth]) > MAX_POINTS_PER_WINDOW
    ):
        n_cells = math.prod(fanouts[:depth])
        extents = F.array(*(F.max(axis) - F.min(axis) for axis in axes)).alias("sides")
        with_extents = _join_cells(
            indexed, indexed.groupBy("cell").agg(extents), n_cells
        )
        order = ["cell", _widest_axis_coordinate(axes), "id"]
        cell_sql = (
            f"CAST(place AS DECIMAL(38, 0)) * {n_cells * fanouts[depth]} DIV {n_points}"
        )
        indexed = with_ordinal(with_extents, order, "place").withColumn(
            "cell", F.expr(cell_sql)
        )
        indexed = indexed.drop("sides", "place")
        depth = depth + 1

    # Each cell now fits in one task, so the remaining levels need no shuffle after this one.
    indexed = indexed.withColumn("home", F.col("cell")).repartition("home")
    window = Window.partitionBy("home", "cell")
    extents = F.array(
        *(F.max(axis).over(window) - F.min(axis).over(window) for axis in axes)
    )
    for n_slices in fanouts[depth:]:
        slice_id = (
            F.ntile(n_slices).over(window.orderBy(_widest_axis_coordinate(axes), "id"))
            - 1
        )
        indexed = indexed.withColumn("sides", extents)
        indexed = indexed.withColumn("cell", F.col("cell") * n_slices + slice_id)
    return indexed.drop("home", "sides")


def _with_search_radius(
    points: DataFrame, axes: Sequence[str], min_points: int
) -> DataFrame:
    """Return each distinct position with a ``radius`` covering ``min_points``, or all, points.

    Each cell's points are assigned to buckets round-robin. The buckets are disjoint, so their
    minimum distances give a safe upper bound on the radius without sorting all distances.
    """
    n_buckets = 2 * min_points
    bucket = (
        F.row_number().over(Window.partitionBy("cell").orderBy(*axes, "id")) % n_buckets
    )
    bucketed = points.select("cell", bucket.alias("hand"), *_alias_as_other(axes))
    pairs = points.filter("copy_no = 1").join(bucketed, "cell")

    minima = (f"min(if(hand = {i}, distance, double('inf')))" for i in range(n_buckets))
    radius = (
        F.expr(f"sort_array(array({', '.join(minima)}))[{min_points - 1}]")
        * _TOLERANCE_FACTOR
    )
    distances = pairs.withColumn("distance", _distance_to_other(axes))
    coords = (F.first(axis).alias(axis) for axis in axes)
    return (
        distances.groupBy("cell", "id")
        .agg(*coords, radius.alias("radius"))
        .drop("cell", "id")
    )


def _find_cells_within_radius(
    queries: DataFrame, points: DataFrame, axes: Sequence[str], fanouts: Sequence[int]
) -> DataFrame:
    """Pair each query point with every ``cell`` whose bounding box overlaps its search radius."""
    bounds = [(f"{agg}_{axis}", agg, axis) for axis in axes for agg in ("min", "max")]
    leaf_aggs = (F.expr(f"{agg}({axis}) AS {bound}") for bound, agg, axis in bounds)
    leaf_boxes = checkpointed(points.groupBy("cell").agg(*leaf_aggs))
    merge_aggs = [F.expr(f"{agg}({bound}) AS {bound}") for bound, agg, _ in bounds]
    dist = _euclidean_norm(
        f"greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0D)" for axis in axes
    )

    probes = _assign_root_cell(queries)
    for depth, n_slices in enumerate(fanouts, start=1):
        node_id = F.expr(f"cell DIV {math.prod(fanouts[depth:])} AS part")
        boxes = leaf_boxes.groupBy(node_id).agg(*merge_aggs)
        boxes = boxes.selectExpr("*", f"part DIV {n_slices} AS cell")
        pairs = _join_cells(probes, boxes, math.prod(fanouts[:depth]))
        probes = pairs.filter(dist <= F.col("radius")).selectExpr(
            *queries.columns, "part AS cell"
        )
    return probes


def _assign_root_cell(rows: DataFrame) -> DataFrame:
    # Catalyst would plan a join on a plain literal as a nested loop join.
    return with_column_computed_once(rows, "cell", F.lit(0).cast("bigint"))


def _join_cells(rows: DataFrame, cells: DataFrame, n_cells: int) -> DataFrame:
    if n_cells <= MAX_BROADCAST_CELLS:
        cells = F.broadcast(cells)
    return join_lookup(rows, cells, ["cell"], "inner")


def _widest_axis_coordinate(axes: Sequence[str]) -> Column:
    widest_index = "int(array_position(sides, array_max(sides)))"
    return F.expr(f"element_at(array({', '.join(axes)}), {widest_index})")


def _alias_as_other(axes: Sequence[str]) -> list[Column]:
    return [F.col(axis).alias(f"other_{axis}") for axis in axes]


def _distance_to_other(axes: Sequence[str]) -> Column:
    return _euclidean_norm(f"({axis} - other_{axis})" for axis in axes)


def _euclidean_norm(deltas: Iterable[str]) -> Column:
    return F.expr(f"sqrt({' + '.join(f'{delta} * {delta}' for delta in deltas)})")

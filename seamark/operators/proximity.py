"""Spatiotemporal proximity: find nearby pairs of points and cluster them into connected components.

Points are bucketed into grid cells small enough that all points in a cell are within the threshold of each other.
Cells are grouped into larger blocks. Each point or cell is compared only with the few blocks within its threshold, so
all joins are equi-joins. The spatial grid is 3D, which avoids discontinuities at the poles and the antimeridian.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamark.functions.sphere import (
    AXES,
    km_to_chord_length,
    distance_km,
    with_unit_vector,
)
from seamark.operators.components import connected_components
from seamark.operators.joins import lookup
from seamark.operators.shape import union_all
from seamark.operators.sizing import min_slice_rows, shuffle_partitions
from seamark.sources.tables import materialize

_COORDINATES = (*AXES, "t")
_BLOCK = [f"block_{axis}" for axis in _COORDINATES]
_CELL = [f"cell_{axis}" for axis in _COORDINATES]
_PAIR = ["one", "other"]
_POINT = "struct(latitude, longitude, t)"

# Safety margin for rounding errors: slightly shrinks the cells and slightly widens the search radius.
_MARGIN = 1 + 1e-6


@dataclass(frozen=True)
class ProximityThreshold:
    """Maximum great-circle distance and time difference between two points. Both bounds are inclusive."""

    km: float
    seconds: int

    def along(self, axis: str) -> str:
        """Return the threshold along one axis as a SQL literal."""
        return (
            f"{self.seconds * 1_000_000}L"
            if axis == "t"
            else f"{km_to_chord_length(self.km) * _MARGIN!r}D"
        )

    def cell(self, axis: str, value: str) -> str:
        """Build SQL for a coordinate's cell index. A cell's spatial diagonal is the distance threshold."""
        if axis == "t":
            return (
                f"({value} - pmod({value}, {self.along(axis)})) div {self.along(axis)}"
            )
        return f"floor(({value}) / {km_to_chord_length(self.km) / math.sqrt(3) / _MARGIN!r}D)"

    def block(self, axis: str, value: str) -> str:
        """Build SQL for a coordinate's block index. A block spans two cells in time and eight per spatial axis."""
        return f"shiftright({self.cell(axis, value)}, {1 if axis == 't' else 3})"

    def links(self, left: str, right: str) -> str:
        """Build a SQL predicate that checks whether two points are within the threshold."""
        return f"abs({left}.t - {right}.t) <= {self.along('t')} and {distance_km(left, right)} <= {float(self.km)!r}D"

    def may_link(self, left: str, right: str) -> str:
        """Build a SQL predicate that prunes bounding boxes (`low` and `high` corners) too far apart to match."""
        gaps = {
            a: f"greatest({left}.low.{a} - {right}.high.{a}, {right}.low.{a} - {left}.high.{a}, 0)"
            for a in "xyzt"
        }
        squared_distance = " + ".join(f"pow({gaps[axis]}, 2)" for axis in AXES)
        return f"{gaps['t']} <= {self.along('t')} and sqrt({squared_distance}) <= {self.along('x')}"


def to_points(df: DataFrame, id_col: str, timestamp_col: str) -> DataFrame:
    """Return rows with a timestamp and valid coordinates as `id`, `latitude`, `longitude`, `t`, `x`, `y` and `z`."""
    points = df.selectExpr(
        f"{id_col} as id", "latitude", "longitude", f"unix_micros({timestamp_col}) as t"
    )
    return with_unit_vector(points.filter("t is not null"))


def find_nearby_pairs(points: DataFrame, threshold: ProximityThreshold) -> DataFrame:
    """Return each nearby pair once, as `first_id` (the lower ID), `second_id`, `gap_seconds` and `distance_km`."""
    points = points.selectExpr(
        "struct(id, latitude, longitude, t) as point", *_COORDINATES
    )
    targets = points.selectExpr("point as other", *_block_key_exprs(threshold, ""))
    probes = _replicate_to_nearby_blocks(points, threshold, "", "").selectExpr(
        "point as one", *_BLOCK
    )
    pairs = _salted_block_join(probes, targets)
    pairs = pairs.filter(
        f"(one.t < other.t or one.t = other.t and one.id < other.id) and {threshold.links('one', 'other')}"
    )
    return pairs.selectExpr(
        "least(one.id, other.id) as first_id",
        "greatest(one.id, other.id) as second_id",
        "(other.t - one.t) div 1000000 as gap_seconds",
        f"{distance_km('one', 'other')} as distance_km",
    )


def cluster_by_proximity(points: DataFrame, threshold: ProximityThreshold) -> DataFrame:
    """Return `id`, `group_id` (the cluster's lowest ID) and `group_size` for each point that has a neighbour.

    The graph's nodes are cells rather than points, so the cost of a dense cluster is linear in its number of points,
    whereas enumerating its pairs would be quadratic.
    """
    points = points.selectExpr(
        "*", *(f"{threshold.cell(axis, axis)} as cell_{axis}" for axis in _COORDINATES)
    )
    cells = materialize(_summarize_points(points, _CELL), "cells")
    components = connected_components(_find_cell_edges(points, cells, threshold))

    cells = cells.select(*_CELL, "node", "size").join(components, "node", "left")
    cells = cells.filter("size > 1 or component is not null").withColumn(
        "component", F.coalesce("component", "node")
    )
    groups = cells.groupBy("component").agg(
        F.min("node").alias("group_id"), F.sum("size").alias("group_size")
    )
    cells = lookup(cells, groups, ["component"], like=components).select(
        *_CELL, "group_id", "group_size"
    )
    return lookup(
        points.select("id", *_CELL), cells, _CELL, "inner", expect_few=True
    ).drop(*_CELL)


def _block_key_exprs(threshold: ProximityThreshold, prefix: str) -> list[str]:
    return [
        f"{threshold.block(axis, prefix + axis)} as block_{axis}"
        for axis in _COORDINATES
    ]


def _replicate_to_nearby_blocks(
    df: DataFrame, threshold: ProximityThreshold, low: str, high: str
) -> DataFrame:
    """Replicate each row to the blocks within the threshold of its bounding box.

    Only searches forward in time, since each pair is found from its earlier row.
    """
    for axis in _COORDINATES:
        first = threshold.block(
            axis,
            low + axis if axis == "t" else f"{low}{axis} - {threshold.along(axis)}",
        )
        last = threshold.block(axis, f"{high}{axis} + {threshold.along(axis)}")
        df = df.selectExpr("*", f"explode(sequence({first}, {last})) as block_{axis}")
    return df


def _points_per_task(df: DataFrame) -> int:
    """Return the number of points per task in dense regions, where each point is compared with many others."""
    return max(min_slice_rows(df.sparkSession) // 25, 2)


def _salted_block_join(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Join on the block key. In skewed blocks, salt the targets and replicate the probes to every salt value."""
    salt_count = F.expr(f"ceil(count(*) / {_points_per_task(targets)}) as shares")
    skewed_blocks = targets.groupBy(_BLOCK).agg(salt_count).filter("shares > 1")
    if skewed_blocks.isEmpty():
        return probes.join(targets.hint("merge"), _BLOCK)
    skewed_blocks = materialize(skewed_blocks, "crowds")
    join_keys = [*_BLOCK, "share"]
    num_partitions = shuffle_partitions(targets.sparkSession)

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        df = lookup(df, skewed_blocks, _BLOCK).selectExpr(
            "* except (shares)", f"{salt_expr} as share"
        )
        return df.repartition(num_partitions, *join_keys)

    targets = add_salt(targets, "pmod(xxhash64(other.id), coalesce(shares, 1))")
    return add_salt(probes, "explode(sequence(0L, coalesce(shares, 1) - 1))").join(
        targets.hint("merge"), join_keys
    )


def _summarize_points(points: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate each group to its lowest ID (`node`), size, bounding box, and earliest and latest points."""

    def corner_sql(agg_func: str) -> str:
        return f"struct({', '.join(f'{agg_func}({axis}) as {axis}' for axis in _COORDINATES)})"

    def point_sql(agg_func: str) -> str:
        position = ", ".join(
            f"{agg_func}_by({coord}, t) as {coord}"
            for coord in ("latitude", "longitude")
        )
        return f"struct({position}, {agg_func}(t) as t)"

    aggregations = {
        "node": "min(id)",
        "size": "count(*)",
        "low": corner_sql("min"),
        "high": corner_sql("max"),
        "earliest": point_sql("min"),
        "latest": point_sql("max"),
    }
    return points.groupBy(keys).agg(
        *(F.expr(f"{expr} as {column}") for column, expr in aggregations.items())
    )


def _find_cell_edges(
    points: DataFrame, cells: DataFrame, threshold: ProximityThreshold
) -> DataFrame:
    """Return enough edges to connect all cells that have a pair of points within the threshold.

    The number of cells per block is bounded, so the join cannot be skewed. Most neighbours are pruned by bounding box
    or confirmed by comparing one point from each cell. Only the remaining candidates need further verification.
    """
    targets = cells.selectExpr("struct(*) as b", *_block_key_exprs(threshold, "low."))
    probes = _replicate_to_nearby_blocks(
        cells.selectExpr("struct(*) as a"), threshold, "a.low.", "a.high."
    )
    is_ordered = "(a.low.t < b.low.t or a.low.t = b.low.t and a.node < b.node)"
    neighbours = probes.join(targets.hint("merge"), _BLOCK).filter(
        f"{is_ordered} and {threshold.may_link('a', 'b')}"
    )
    is_linked = f"{threshold.links('a.latest', 'b.earliest')} as is_linked"
    neighbours = materialize(
        neighbours.selectExpr("a.node as one", "b.node as other", is_linked, "a", "b"),
        "neighbours",
    )

    edges = neighbours.filter("is_linked").select("one", "other")
    candidates = neighbours.filter("not is_linked and a.size + b.size > 2")
    return (
        edges
        if candidates.isEmpty()
        else edges.unionByName(_verify_candidate_pairs(points, candidates, threshold))
    )


def _verify_candidate_pairs(
    points: DataFrame, candidates: DataFrame, threshold: ProximityThreshold
) -> DataFrame:
    """Return the candidate cell pairs that have at least one pair of points within the threshold.

    Boxes with few points are compared pairwise. Larger ones are repeatedly bisected and their child pairs pruned,
    until a match is found or no candidates remain. Dense clusters are thus ruled out by their bounding boxes, and an
    outlier is compared with the other cluster on its own.
    """

    def box_id_sql(prefix: str) -> str:
        return f"concat_ws(' ', {', '.join(prefix + column for column in _CELL)}, '') as box"

    box_exprs = (
        f"struct({box_id_sql(f'{side}.')}, {side}.size, {side}.low, {side}.high) as {side}"
        for side in "ab"
    )
    pairs = candidates.selectExpr("one", "other", *box_exprs)
    points = points.selectExpr(
        box_id_sql(""), "id", "latitude", "longitude", *_COORDINATES
    )
    num_comparisons = " * ".join(
        f"if({side}.low = {side}.high, 1d, {side}.size)" for side in "ab"
    )
    is_small = f"{num_comparisons} <= {_points_per_task(points)}"
    edge_dfs = []
    while True:
        edge_dfs.append(
            materialize(
                _compare_points(points, pairs.filter(is_small), threshold), "links"
            )
        )
        pairs = pairs.filter(f"not ({is_small})").join(edge_dfs[-1], _PAIR, "left_anti")
        if pairs.isEmpty():
            return union_all(edge_dfs)
        points = materialize(
            _bisect_boxes(
                points, pairs.selectExpr("inline(array(a, b))").distinct(), threshold
            ),
            "points",
        )
        child_pairs = materialize(
            _child_box_pairs(pairs, _summarize_points(points, ["box"]), threshold),
            "halves",
        )
        edge_dfs.append(child_pairs.filter("is_linked").select(_PAIR).distinct())
        pairs = child_pairs.drop("is_linked").join(edge_dfs[-1], _PAIR, "left_anti")


def _bisect_boxes(
    points: DataFrame, boxes: DataFrame, threshold: ProximityThreshold
) -> DataFrame:
    """Bisect the boxes along their longest axes and return their points with the child index appended to `box`."""
    extents = {
        axis: f"((high.{axis} - low.{axis}) / {threshold.along(axis)})"
        for axis in _COORDINATES
    }
    child_bits = (
        f"""if({extent} > 0 and 2 * {extent} >= greatest({", ".join(extents.values())})
            and {axis} - low.{axis} > high.{axis} - {axis}, {1 << bit}, 0)"""
        for bit, (axis, extent) in enumerate(extents.items())
    )
    box_points = lookup(points, boxes, ["box"], "inner", expect_few=True)
    return box_points.withColumn(
        "box", F.expr(f"concat(box, hex({' + '.join(child_bits)}))")
    ).select(points.columns)


def _child_box_pairs(
    pairs: DataFrame, child_boxes: DataFrame, threshold: ProximityThreshold
) -> DataFrame:
    """Return candidate child box pairs, with `is_linked` set where one point from each box confirms a match."""
    child_boxes = child_boxes.selectExpr("left(box, length(box) - 1)", "struct(*)")
    pairs = pairs.selectExpr(*_PAIR, "a.box as whole_a", "b.box as whole_b")
    for side in "ab":
        pairs = pairs.join(child_boxes.toDF(f"whole_{side}", side), f"whole_{side}")
    box_exprs = (
        f"struct({side}.box, {side}.size, {side}.low, {side}.high) as {side}"
        for side in "ab"
    )
    candidates = pairs.filter(threshold.may_link("a", "b"))
    return candidates.selectExpr(
        *_PAIR, *box_exprs, f"{threshold.links('a.latest', 'b.earliest')} as is_linked"
    )


def _compare_points(
    points: DataFrame, pairs: DataFrame, threshold: ProximityThreshold
) -> DataFrame:
    """Compare each box pair's points, deduplicated by position and time, and return the cell pairs that match."""
    boxes = pairs.selectExpr("explode(array(a.box, b.box)) as box").distinct()
    unique_points = (
        lookup(points, boxes, ["box"], "left_semi", expect_few=True)
        .selectExpr("box", _POINT)
        .distinct()
    )
    pairs = pairs.selectExpr(*_PAIR, "a.box as box_a", "b.box as box_b")
    for side in "ab":
        pairs = pairs.join(unique_points.toDF(f"box_{side}", side), f"box_{side}")
    return pairs.filter(threshold.links("a", "b")).select(_PAIR).distinct()

"""Exact geospatial nearest-neighbour search within a radius, at any point density.

Points are indexed in an Earth-centred grid of cubes, which avoids a discontinuity at the date line
and singularities at the poles. Each query point is compared with all points in the sparse cubes
within its search radius. Dense cubes are subdivided recursively, pruning subcubes that cannot
contain a point closer than one already found.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    least,
    lit,
    struct,
    when,
)

from stationload.operators.joins import Lookup
from stationload.operators.lineage import materialize
from stationload.operators.ranking import first_per_key
from stationload.operators.unions import union_all

EARTH_RADIUS_M = 6_371_000
_AXES = ("x", "y", "z")
_SPLITS_PER_AXIS = 4
_POINTS_PER_CUBE = 32
# Distances below this tolerance, in metres, are treated as rounding error.
_TOLERANCE_M = 1e-7


def great_circle_m(a: str, b: str) -> Column:
    """Return the haversine distance in metres between two `latitude`/`longitude` structs."""
    haversine = (
        f"pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2)"
        f" + cos(radians({a}.latitude)) * cos(radians({b}.latitude))"
        f" * pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2)"
    )
    return expr(f"2 * {EARTH_RADIUS_M} * asin(sqrt(least({haversine}, 1D)))")


def nearest_within(
    queries: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    radius_m: float,
    points_per_cube: int = _POINTS_PER_CUBE,
) -> DataFrame:
    """Find each query's nearest point with the same `keys`, breaking ties by lowest `id`.

    Both inputs must have the keys, `id`, `latitude` and `longitude`. Returns one row per query with
    the keys, `id`, `distance_m` and `nearest`, a struct of the point's non-key columns. The last
    two are null if no point is within the radius.
    """
    cube_size = 2.0 * max(radius_m, 1.0)
    cube_keys = [*keys, "cube"]
    point_cols = [name for name in points.columns if name not in keys]
    candidates = first_per_key(points, [*keys, "latitude", "longitude"], ["id"])
    candidates = candidates.select(*keys, _cartesian_point(point_cols).alias("point"))
    frontier = queries.select(
        *keys,
        "id",
        _cartesian_point(["latitude", "longitude"]).alias("seeker"),
        lit(float(radius_m)).alias("reach"),
    )
    # Include an unpaired row per query so that unmatched queries appear in the result.
    pairs = [frontier]
    frontier = _expand_to_candidate_cubes(frontier, cube_size)
    in_radius = _box_distance("point.{a}", "point.{a}") <= col("reach") + _TOLERANCE_M
    while True:
        candidates = candidates.withColumn("cube", _cube_index(cube_size))
        if cube_size < _TOLERANCE_M:
            candidates = first_per_key(candidates, cube_keys, ["point.id"])
        indexed = Lookup(candidates)
        dense = _find_dense_cubes(indexed.table, cube_keys, cube_size, points_per_cube)
        sparse = (
            Lookup(dense.join(indexed.table, cube_keys, "left_anti"))
            if dense
            else indexed
        )
        pairs.append(sparse.join(frontier, cube_keys, "inner").filter(in_radius))
        if not dense:
            return _select_nearest(union_all(*pairs), keys, point_cols, radius_m)
        candidates = dense.join(indexed.table, cube_keys, "left_semi")
        cube_size /= _SPLITS_PER_AXIS
        frontier = materialize(
            _descend_to_subcubes(
                dense.join(frontier, cube_keys, "inner"), keys, cube_size
            )
        )


def _cartesian_point(columns: Sequence[str]) -> Column:
    """Build a struct of `columns` plus Earth-centred Cartesian coordinates in metres."""
    xy_radius = f"{EARTH_RADIUS_M} * cos(radians(latitude))"
    return struct(
        *columns,
        expr(f"{xy_radius} * cos(radians(longitude))").alias("x"),
        expr(f"{xy_radius} * sin(radians(longitude))").alias("y"),
        expr(f"{EARTH_RADIUS_M} * sin(radians(latitude))").alias("z"),
    )


def _struct_per_axis(template: str) -> Column:
    return expr(
        f"struct({', '.join(f'{template.format(a=axis)} AS {axis}' for axis in _AXES)})"
    )


def _cube_index(cube_size: float) -> Column:
    return _struct_per_axis(f"floor(point.{{a}} / {cube_size}D)")


def _box_distance(low: str, high: str) -> Column:
    """Return the Euclidean distance from the query point to a box with per-axis SQL bounds."""
    squared_gap = f"pow(greatest({low} - seeker.{{a}}, seeker.{{a}} - {high}, 0D), 2)"
    return expr(f"sqrt({' + '.join(squared_gap.format(a=axis) for axis in _AXES)})")


def _is_cube_in_radius(cube_size: float) -> Column:
    distance = _box_distance(
        f"cube.{{a}} * {cube_size}D", f"(cube.{{a}} + 1) * {cube_size}D"
    )
    return distance <= col("reach") + _TOLERANCE_M


def _expand_to_candidate_cubes(queries: DataFrame, cube_size: float) -> DataFrame:
    for axis in _AXES:
        bounds = (
            f"floor((seeker.{axis} {sign} (reach + {_TOLERANCE_M}D)) / {cube_size}D)"
            for sign in "-+"
        )
        queries = queries.withColumn(
            axis, expr(f"explode(sequence({', '.join(bounds)}))")
        )
    return (
        queries.withColumn("cube", struct(*_AXES))
        .drop(*_AXES)
        .filter(_is_cube_in_radius(cube_size))
    )


def _find_dense_cubes(
    points: DataFrame, cube_keys: Sequence[str], cube_size: float, points_per_cube: int
) -> Lookup | None:
    """Return any dense cubes, each with its bounding box, a sample point and non-empty subcubes."""
    cubes = points.groupBy(*cube_keys).agg(
        count("*").alias("n"),
        _struct_per_axis("min(point.{a})").alias("low"),
        _struct_per_axis("max(point.{a})").alias("high"),
        F.min(_struct_per_axis("point.{a}")).alias("sample"),
        collect_set(_cube_index(cube_size / _SPLITS_PER_AXIS)).alias("pieces"),
    )
    dense = cubes.filter(col("n") > points_per_cube).drop("n")
    return None if dense.isEmpty() else Lookup(dense)


def _descend_to_subcubes(
    frontier: DataFrame, keys: Sequence[str], cube_size: float
) -> DataFrame:
    """Shrink each query's radius to its nearest sample point and return the subcubes within it."""
    min_dist = F.min(_box_distance("sample.{a}", "sample.{a}")).over(
        Window.partitionBy(*keys, "id")
    )
    return (
        frontier.withColumn("reach", least("reach", min_dist))
        .filter(_box_distance("low.{a}", "high.{a}") <= col("reach") + _TOLERANCE_M)
        .select(*keys, "id", "seeker", "reach", explode("pieces").alias("cube"))
        .filter(_is_cube_in_radius(cube_size))
    )


def _select_nearest(
    pairs: DataFrame, keys: Sequence[str], point_cols: Sequence[str], radius_m: float
) -> DataFrame:
    distance = when(col("point").isNotNull(), great_circle_m("seeker", "point"))
    nearest = struct(*(f"point.{name}" for name in point_cols)).alias("nearest")
    candidate = when(
        col("distance_m") <= radius_m, struct("distance_m", "point.id", nearest)
    )
    return (
        pairs.withColumn("distance_m", distance)
        .groupBy(*keys, "id")
        .agg(F.min(candidate).alias("best"))
        .select(*keys, "id", "best.distance_m", "best.nearest")
    )

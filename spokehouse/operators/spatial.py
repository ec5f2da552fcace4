"""Distance joins that are exact anywhere on the globe.

Points have ``latitude`` and ``longitude``, sites ``site_latitude`` and ``site_longitude``; all must
be valid coordinates. Space is partitioned into a grid of cubes two search radii wide. Each site is
replicated to the eight cubes covering its search radius, and each point is assigned only to its own
cube, so an equi-join finds every pair exactly once.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.geo import distance_m, to_ecef
from spokehouse.operators.joins import lookup, union_all
from spokehouse.storage.scratch import materialize

POINT_COLUMNS = ("latitude", "longitude")
SITE_COLUMNS = ("site_latitude", "site_longitude")

_CUBE_COLUMNS = ("_cube_x", "_cube_y", "_cube_z")
_SUBCUBE_COLUMNS = ("_subcube_x", "_subcube_y", "_subcube_z")
# A power of two, so that dividing by it is exact and each subcube lies within one cube.
_SUBCUBES_PER_EDGE = 4
# Tolerance well above the floating-point error of any distance.
_MARGIN_M = 0.001


def pairs_within(points: DataFrame, sites: DataFrame, radius_m: float) -> DataFrame:
    """Pair each point with every site at most ``radius_m`` away, adding ``distance_m``."""
    return _join_within_radius(*_assign_cubes(points, sites, radius_m), radius_m)


def nearest_within(
    points: DataFrame,
    sites: DataFrame,
    name_col: str,
    radius_m: float,
    crowd: int = 128,
) -> DataFrame:
    """Return ``name_col`` and ``distance_m`` of the nearest site within ``radius_m`` of each distinct point.

    Unmatched points are omitted, and ties go to the smallest name. Cubes whose point and site counts
    both exceed ``crowd`` are subdivided until none is dense, each subcube keeping only the sites that
    can be nearest to one of its points. This avoids all-pairs comparison even in dense clusters.
    """
    sites = materialize(
        sites.groupBy(*SITE_COLUMNS).agg(F.min(name_col).alias(name_col))
    )
    points, sites = _assign_cubes(
        points.select(*POINT_COLUMNS).distinct(), sites, radius_m
    )
    width, pair_dfs = 2 * (radius_m + _MARGIN_M), []
    while width > _MARGIN_M and not _find_dense_cubes(sites, crowd).isEmpty():
        dense_cubes = materialize(
            _find_dense_cubes(sites, crowd).intersect(_find_dense_cubes(points, crowd))
        )
        pair_dfs.append(
            _join_within_radius(
                points, lookup(sites, dense_cubes, _CUBE_COLUMNS, "left_anti"), radius_m
            )
        )
        width /= _SUBCUBES_PER_EDGE
        points, sites = _subdivide(
            lookup(points, dense_cubes, _CUBE_COLUMNS, "left_semi"), sites, width
        )
    pairs = union_all([*pair_dfs, _join_within_radius(points, sites, radius_m)])
    nearest = pairs.groupBy(*POINT_COLUMNS).agg(
        F.min(F.struct("distance_m", name_col)).alias("nearest")
    )
    return nearest.select(*POINT_COLUMNS, f"nearest.{name_col}", "nearest.distance_m")


def _to_cartesian(coordinate_cols: tuple[str, str]) -> tuple[Column, Column, Column]:
    return to_ecef(*map(F.col, coordinate_cols))


def _assign_cubes(
    points: DataFrame, sites: DataFrame, radius_m: float
) -> tuple[DataFrame, DataFrame]:
    padded_radius = radius_m + _MARGIN_M
    for axis, point_coord, site_coord in zip(
        _CUBE_COLUMNS, _to_cartesian(POINT_COLUMNS), _to_cartesian(SITE_COLUMNS)
    ):
        first_cube = F.floor((site_coord - padded_radius) / (2 * padded_radius))
        sites = sites.withColumn(axis, F.explode(F.array(first_cube, first_cube + 1)))
        points = points.withColumn(axis, F.floor(point_coord / (2 * padded_radius)))
    return points, sites


def _join_within_radius(
    points: DataFrame, sites: DataFrame, radius_m: float
) -> DataFrame:
    pairs = lookup(points, sites, _CUBE_COLUMNS, "inner").drop(*_CUBE_COLUMNS)
    return pairs.withColumn(
        "distance_m", distance_m(*map(F.col, POINT_COLUMNS + SITE_COLUMNS))
    ).where(F.col("distance_m") <= radius_m)


def _find_dense_cubes(df: DataFrame, crowd: int) -> DataFrame:
    return (
        df.groupBy(*_CUBE_COLUMNS).count().where(F.col("count") > crowd).drop("count")
    )


def _subdivide(
    points: DataFrame, sites: DataFrame, width: float
) -> tuple[DataFrame, DataFrame]:
    """Reassign the points to cubes of ``width`` and select each cube's nearest-site candidates.

    A site is a candidate if its distance to the cube's centre is within one cube diagonal of the minimum.
    """
    subcube = {
        axis: F.floor(coord / width)
        for axis, coord in zip(_SUBCUBE_COLUMNS, _to_cartesian(POINT_COLUMNS))
    }
    points = materialize(points.withColumns(subcube))
    occupied = materialize(points.select(*_CUBE_COLUMNS, *_SUBCUBE_COLUMNS).distinct())
    squared_diffs = (
        ((F.col(axis) + 0.5) * width - coord) ** 2
        for axis, coord in zip(_SUBCUBE_COLUMNS, _to_cartesian(SITE_COLUMNS))
    )
    distances = (
        lookup(sites, occupied, _CUBE_COLUMNS, "inner")
        .drop(*_CUBE_COLUMNS)
        .withColumn("_gap", F.sqrt(sum(squared_diffs)))
    )
    distances = lookup(
        distances,
        materialize(
            distances.groupBy(*_SUBCUBE_COLUMNS).agg(F.min("_gap").alias("_least"))
        ),
        _SUBCUBE_COLUMNS,
        "inner",
    )
    candidates = distances.where(
        F.col("_gap") <= F.col("_least") + (math.sqrt(3) * width + _MARGIN_M)
    )
    column_mapping = dict(zip(_SUBCUBE_COLUMNS, _CUBE_COLUMNS))
    sites = materialize(
        candidates.drop("_gap", "_least").withColumnsRenamed(column_mapping)
    )
    return points.drop(*_CUBE_COLUMNS).withColumnsRenamed(column_mapping), sites

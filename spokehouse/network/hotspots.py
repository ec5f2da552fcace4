"""Detect areas with a high density of dockless trip starts and ends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.components import with_components
from spokehouse.storage.scratch import materialize

# (row, column) offsets for four of a cell's eight neighbours; the other four are covered by symmetry.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def find_hotspots(
    points: DataFrame, cells_per_degree: int = 1_000, min_points: int = 5
) -> DataFrame:
    """Return one row per connected component of grid cells that each contain at least ``min_points`` points.

    Each hotspot is identified by its lowest-numbered cell and has a cell count, point count and centroid.
    """
    axes = {"latitude": "cell_row", "longitude": "cell_column"}
    cells = points.groupBy(
        *(
            F.floor(F.col(axis) * cells_per_degree).alias(index)
            for axis, index in axes.items()
        )
    )
    cells = cells.agg(
        F.count("*").alias("points"), *(F.sum(axis).alias(axis) for axis in axes)
    )
    # Number cells in row-major order, with padding so the end of one row is not adjacent to the start of the next.
    row_width = 360 * cells_per_degree + 2
    node_id = F.col("cell_row") * row_width + F.col("cell_column")
    dense_cells = materialize(
        cells.where(F.col("points") >= min_points).withColumn("node", node_id)
    )

    neighbours = F.array(
        *(
            F.col("node") + (row_offset * row_width + col_offset)
            for row_offset, col_offset in _FORWARD_NEIGHBOUR_OFFSETS
        )
    )
    edges = dense_cells.select(
        F.col("node").alias("src"), F.explode(neighbours).alias("dst")
    )
    edges = edges.join(dense_cells.selectExpr("node as dst"), "dst", "left_semi")
    return (
        with_components(dense_cells, edges)
        .groupBy("component")
        .agg(
            *(F.min_by(index, "node").alias(index) for index in axes.values()),
            F.count("*").alias("cell_count"),
            F.sum("points").alias("point_count"),
            *((F.sum(axis) / F.sum("points")).alias(axis) for axis in axes),
        )
        .drop("component")
    )

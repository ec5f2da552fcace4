"""Entry points that run network analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.models import inputs
from spokehouse.network.hotspots import find_hotspots
from spokehouse.network.station_graph import (
    assign_catchments,
    divide_into_zones,
    rank_by_flow,
)
from spokehouse.stations.places import get_dockless_endpoints


def station_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute station PageRank on the trip graph. Scores are high where bikes accumulate without rebalancing."""
    return rank_by_flow(inputs.trips(spark, data_dir))


def station_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each station to the hub that can supply it fastest, based on observed trip durations."""
    return assign_catchments(inputs.trips(spark, data_dir))


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into zones with few cross-zone trips, as a basis for service areas."""
    return divide_into_zones(inputs.trips(spark, data_dir))


def dockless_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find areas with frequent dockless pickups and drop-offs, which may need a docking station."""
    return find_hotspots(get_dockless_endpoints(inputs.trips(spark, data_dir)))

"""Name-based station matching. ``names`` is the output of ``aggregate_name_observations``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.text import normalize_name
from spokehouse.models.station_dimension import named_snapshot
from spokehouse.operators.components import with_components
from spokehouse.operators.joins import lookup, with_group_aggregates
from spokehouse.operators.similarity import edit_distance_join
from spokehouse.storage.scratch import materialize

STATION_PAIR_KEY = ("historical_station_id", "gbfs_station_id")


def list_aliases(names: DataFrame) -> DataFrame:
    """List all observed names per station id, flagging the one used in the dimension with ``is_latest``."""
    recency_window = Window.partitionBy("historical_station_id").orderBy(
        F.desc_nulls_last("last_seen"), "station_name"
    )
    return names.where("station_name is not null").select(
        "historical_station_id",
        "station_name",
        normalize_name(F.col("station_name")).alias("normalized_name"),
        "observation_count",
        "first_seen",
        "last_seen",
        (F.row_number().over(recency_window) == 1).alias("is_latest"),
    )


def match_by_shared_names(names: DataFrame, staged_stations: DataFrame) -> DataFrame:
    """Join trip stations to snapshot stations on normalized name and count each pair's ``shared_names``."""
    matches = lookup(
        _normalize_names(names),
        _snapshot_names(staged_stations),
        ["normalized_name"],
        "inner",
    )
    return matches.groupBy(*STATION_PAIR_KEY).agg(F.count("*").alias("shared_names"))


def with_candidate_counts(pairs: DataFrame) -> DataFrame:
    """Add the number of candidate pairs per trip station and per snapshot station."""
    pairs = result = materialize(pairs)
    for key_col, count_col in zip(STATION_PAIR_KEY, ("candidate_count", "claimed_by")):
        result = lookup(
            result, pairs.groupBy(key_col).agg(F.count("*").alias(count_col)), [key_col]
        )
    return result


def suggest_fuzzy_matches(names: DataFrame, staged_stations: DataFrame) -> DataFrame:
    """For station ids with no exact name match, rank snapshot stations within edit distance 2 of any alias."""
    aliases = materialize(_normalize_names(names).dropna())
    snapshot = materialize(_snapshot_names(staged_stations))
    matched = lookup(
        aliases,
        snapshot.select("normalized_name").distinct(),
        ["normalized_name"],
        "left_semi",
    )
    unmatched = lookup(
        aliases,
        matched.select("historical_station_id").distinct(),
        STATION_PAIR_KEY[:1],
        "left_anti",
    )
    similar_names = edit_distance_join(
        unmatched.selectExpr("normalized_name as text"),
        snapshot.selectExpr("normalized_name as text"),
    )
    pairs = (
        similar_names.join(
            unmatched.withColumnRenamed("normalized_name", "wanted"), "wanted"
        )
        .join(snapshot.withColumnRenamed("normalized_name", "known"), "known")
        .groupBy(*STATION_PAIR_KEY)
        .agg(F.min("edit_distance").alias("edit_distance"))
    )
    rank_window = Window.partitionBy("historical_station_id").orderBy(
        "edit_distance", "gbfs_station_id"
    )
    return pairs.withColumn(
        "suggestion_rank", F.row_number().over(rank_window).cast("long")
    )


def resolve_station_identities(names: DataFrame) -> DataFrame:
    """Group station ids into connected components by shared name, for example to link renumbered stations.

    Ids that share a name are linked to the smallest of those ids rather than pairwise, so a common
    name adds only one edge per id.
    """
    station_id = F.col("historical_station_id")
    name = F.col("normalized_name")
    aliases = materialize(_normalize_names(names))
    min_station_id = F.min(F.when(name != "", station_id)).alias("first_bearer")
    edges = with_group_aggregates(aliases, ["normalized_name"], min_station_id)
    nodes = edges.groupBy(station_id.alias("node")).agg(
        F.count_if(station_id == F.col("first_bearer")).alias("names")
    )
    components = with_components(
        nodes, edges.select(station_id.alias("src"), F.col("first_bearer").alias("dst"))
    )
    groups = with_group_aggregates(
        materialize(components),
        ["component"],
        F.min("node").alias("group_id"),
        F.count("*").alias("group_size"),
        F.sum("names").alias("group_name_count"),
    )
    return groups.withColumnRenamed("node", "historical_station_id").drop(
        "names", "component"
    )


def _normalize_names(names: DataFrame) -> DataFrame:
    name = normalize_name(F.col("station_name")).alias("normalized_name")
    return names.select("historical_station_id", name).distinct()


def _snapshot_names(staged_stations: DataFrame) -> DataFrame:
    return (
        named_snapshot(staged_stations)
        .select("gbfs_station_id", "normalized_name")
        .distinct()
    )

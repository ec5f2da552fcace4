"""Station attribute history (SCD Type 2), built from successive feed snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.models.staging import with_station_attributes
from spokehouse.operators.joins import lookup, salted_lookup, union_all
from spokehouse.operators.periods import resolve_overlapping_periods, join_as_of
from spokehouse.operators.ranking import first_per_group
from spokehouse.sources.feeds import inspect_feeds, explode_station_objects
from spokehouse.storage.scratch import materialize

SYSTEM_STATION_KEY = ("system_id", "station_id")
TRACKED_ATTRIBUTES = (
    "station_name",
    "latitude",
    "longitude",
    "capacity",
    "has_kiosk",
    "station_type",
)


def extract_station_listings(inspected_feeds: DataFrame) -> DataFrame:
    """Return the tracked attributes, source feed and array position of each station object with an id."""
    listings = with_station_attributes(explode_station_objects(inspected_feeds)).where(
        "station_id is not null"
    )
    return listings.select(
        *SYSTEM_STATION_KEY,
        *TRACKED_ATTRIBUTES,
        "fetched_at",
        "feed_id",
        "object_number"
    )


def build_station_history(feeds: DataFrame) -> DataFrame:
    """Build one version per run of consecutive feeds that list a station with the same attributes.

    A version is valid from its first feed until the system's next feed after its last. ``ended_by``
    records whether the station changed or was removed. Invalid feeds are skipped. Feeds with the same
    fetch time, and objects with the same id within a feed, are deduplicated by keeping the last.
    """
    valid_feeds = materialize(inspect_feeds(feeds).where("status = 'ok'"))
    # This window processes one narrow row per fetch time, regardless of the system's station count.
    system_window = Window.partitionBy("system_id").orderBy("fetched_at")
    next_fetches = (
        valid_feeds.groupBy("system_id", "fetched_at")
        .agg(F.max("feed_id").alias("feed_id"))
        .select("feed_id", F.lead("fetched_at").over(system_window).alias("next_fetch"))
    )
    listings = lookup(
        extract_station_listings(valid_feeds), next_fetches, ["feed_id"], "inner"
    )
    listings = first_per_group(
        listings, ["feed_id", "station_id"], [F.desc("object_number")]
    )

    station_window = Window.partitionBy(*SYSTEM_STATION_KEY).orderBy("fetched_at")
    state, expected_next = (
        F.struct(F.col(time_col).alias("time"), *TRACKED_ATTRIBUTES)
        for time_col in ("fetched_at", "next_fetch")
    )
    is_in_next_feed = F.lead("fetched_at").over(station_window) == F.col("next_fetch")
    ended_by = F.when(is_in_next_feed, "changed").when(
        F.isnotnull("next_fetch"), "removed"
    )
    flagged = listings.withColumns(
        {
            "continues": F.lag(expected_next).over(station_window).eqNullSafe(state),
            "ended_by": ended_by,
        }
    )
    versioned = flagged.withColumn(
        "version_number",
        F.count_if(~F.col("continues")).over(station_window).cast("int"),
    )
    return versioned.groupBy(
        *SYSTEM_STATION_KEY, "version_number", *TRACKED_ATTRIBUTES
    ).agg(
        F.min("fetched_at").alias("valid_from"),
        F.max_by("next_fetch", "fetched_at").alias("valid_to"),
        F.max_by("ended_by", "fetched_at").alias("ended_by"),
    )


def start_stations_as_of(
    trips: DataFrame, matches: DataFrame, history: DataFrame
) -> DataFrame:
    """Look up the name and capacity of each trip's matched start station as of the trip's start time.

    Both are null if the station was not listed at that time. If several systems list the same id, the
    smallest ``system_id`` takes precedence. Unmatched trips, including all dockless ones, bypass the as-of join.
    """
    crosswalk = matches.selectExpr(
        "station_key as start_station_key", "gbfs_station_id"
    )
    starts = trips.select("ride_id", "source_file", "started_at", "start_station_key")
    starts = materialize(
        salted_lookup(starts, crosswalk, ["start_station_key"], F.col("ride_id"))
    )
    versions = history.selectExpr(
        "station_id as gbfs_station_id",
        "system_id",
        "valid_from",
        "valid_to",
        "struct(valid_from, station_name, capacity) as version",
    )
    timeline = materialize(
        resolve_overlapping_periods(versions, ["gbfs_station_id"], [F.asc("system_id")])
    )
    is_matched = F.isnotnull("gbfs_station_id")
    enriched = join_as_of(
        starts.where(is_matched), timeline, ["gbfs_station_id"], "started_at"
    )
    return union_all(
        [enriched.select(*starts.columns, "version.*"), starts.where(~is_matched)]
    )

"""Streaming jobs that maintain station matches from trips and a station catalog from feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokehouse.models.staging import stage_trips
from spokehouse.models.station_dimension import (
    decide_matches,
    find_name_matches,
    aggregate_name_observations,
)
from spokehouse.operators.evaluation import repartition_small_scan
from spokehouse.operators.joins import lookup
from spokehouse.operators.ranking import first_per_group
from spokehouse.sources.feeds import inspect_feeds, newest_feeds
from spokehouse.stations.history import (
    SYSTEM_STATION_KEY,
    TRACKED_ATTRIBUTES,
    extract_station_listings,
)
from spokehouse.storage.upserts import cached, upsert_by_hash
from spokehouse.storage.warehouse import Update, Warehouse
from spokehouse.streaming.sink import start_stream

MATCHES = "live_station_matches"
CATALOG = "live_station_catalog"
LATEST_FEEDS = f"{CATALOG}.newest_feeds"
DEFECTIVE_FEEDS = "defective_feeds"


def start_station_match_stream(
    raw_trips: DataFrame,
    staged_stations: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts each station's name and match, using the same rules as the station dimension."""

    def apply_batch(update: Update, batch_df: DataFrame) -> None:
        candidate_matches = find_name_matches(
            aggregate_name_observations(stage_trips(batch_df)), staged_stations
        )
        upsert_by_hash(
            update, MATCHES, candidate_matches, decide_matches, "historical_station_id"
        )

    return start_stream("station_matches", raw_trips, warehouse, apply_batch, interval)


def start_station_catalog_stream(
    feeds: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that tracks the latest listing per station and latest feed per system, and logs invalid feeds."""

    def get_latest_listings(listings: DataFrame) -> DataFrame:
        return first_per_group(
            listings,
            SYSTEM_STATION_KEY,
            [*map(F.desc, ("fetched_at", "feed_id", "object_number"))],
        )

    def apply_batch(update: Update, batch_df: DataFrame) -> None:
        with cached(inspect_feeds(repartition_small_scan(batch_df))) as parsed_feeds:
            invalid_feeds = parsed_feeds.where("status != 'ok'").drop(
                "stations", "last_updated"
            )
            if DEFECTIVE_FEEDS in update:
                invalid_feeds = lookup(
                    invalid_feeds,
                    update.read(DEFECTIVE_FEEDS),
                    ["feed_id"],
                    "left_anti",
                )
            update.append(DEFECTIVE_FEEDS, invalid_feeds)

            upsert_by_hash(
                update,
                CATALOG,
                extract_station_listings(parsed_feeds),
                get_latest_listings,
                "system_id",
            )

            valid_feeds = parsed_feeds.where("status = 'ok'").select(
                "system_id", "fetched_at", "feed_id"
            )
            if LATEST_FEEDS in update:
                valid_feeds = valid_feeds.unionByName(update.read(LATEST_FEEDS))
            update.replace(LATEST_FEEDS, newest_feeds(valid_feeds))

    return start_stream("station_catalog", feeds, warehouse, apply_batch, interval)


def read_station_catalog(warehouse: Warehouse) -> DataFrame:
    """Return every known station as of ``last_seen``, flagging whether it is in its system's latest feed."""
    snapshot = warehouse.current()
    latest_feeds = snapshot.read(LATEST_FEEDS).selectExpr(
        "system_id", "feed_id as newest_feed_id"
    )
    return lookup(snapshot.read(CATALOG), latest_feeds, ["system_id"]).selectExpr(
        *SYSTEM_STATION_KEY,
        *TRACKED_ATTRIBUTES,
        "fetched_at as last_seen",
        "feed_id = newest_feed_id as is_listed",
    )

"""Input table schemas. Schemas are always declared explicitly, never inferred."""

# The columns that every published trip file must have, in their usual order.
TRIP_FIELDS = (
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
)
LINEAGE_COLUMNS = ("source_month", "source_file")
RAW_TRIP_COLUMNS = TRIP_FIELDS + LINEAGE_COLUMNS
RAW_STATION_COLUMNS = ("station_json", "source_snapshot", "snapshot_last_updated")

RAW_TRIP_SCHEMA = ", ".join(f"{column} string" for column in RAW_TRIP_COLUMNS)

INPUT_SCHEMAS = {
    "raw_trips": RAW_TRIP_SCHEMA,
    "raw_stations": "station_json string, source_snapshot string, snapshot_last_updated bigint",
    "trip_archives": "archive_id bigint, system_id string, source_month string, source_file string, content binary",
    "station_feeds": (
        "feed_id bigint, system_id string, source_snapshot string, fetched_at timestamp_ntz, payload string"
    ),
    "trip_reissues": f"{RAW_TRIP_SCHEMA}, delivery_id bigint, issued_at timestamp_ntz",
    "station_reviews": (
        "review_id bigint, historical_station_id string, gbfs_station_id string, is_same boolean, "
        "reviewed_at timestamp_ntz"
    ),
}

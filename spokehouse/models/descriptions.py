"""Model and column descriptions, stored alongside the models on every build."""

# Key for the model-level description in each model's mapping of column descriptions.
MODEL_DESCRIPTION_KEY = ""

_TRIP_DESCRIPTIONS = {
    "ride_id": "The publisher's id of the trip.",
    "rideable_type": "The kind of bike, normally classic_bike or electric_bike.",
    "member_casual": "The rider segment, normally member or casual.",
    "started_at": "When the trip began, on the local wall clock.",
    "ended_at": "When the trip ended, on the local wall clock; null if missing or unreadable.",
    "start_station_name": "The start station's name as this trip gives it.",
    "end_station_name": "The end station's name as this trip gives it.",
    "start_latitude": "Degrees north of the start, not checked for range.",
    "start_longitude": "Degrees east of the start, not checked for range.",
    "end_latitude": "Degrees north of the end, not checked for range.",
    "end_longitude": "Degrees east of the end, not checked for range.",
    "source_month": "The YYYYMM label of the file, which need not be the month of the trip.",
    "source_file": "The name of the archive that the row came from.",
}
_SNAPSHOT_DESCRIPTIONS = {
    "latitude": "Degrees north of the station, according to the snapshot.",
    "longitude": "Degrees east of the station, according to the snapshot.",
    "capacity": "The number of docks.",
    "has_kiosk": "Whether a ride can be paid for at the station.",
    "station_type": "The kind of station, in the publisher's words.",
}
_WEEKDAY_DESCRIPTIONS = {
    "day_of_week": "The weekday, from 0 for Sunday to 6 for Saturday.",
    "day_name": "The English name of the weekday.",
}
_MART_DESCRIPTIONS = {
    "mart_key": "The columns of the grain joined by a vertical bar; null if any of them is.",
    "member_casual": _TRIP_DESCRIPTIONS["member_casual"],
    "trip_count": "All trips of the group, whatever their duration.",
    "valid_duration_trip_count": "The group's trips that have a valid duration.",
    "avg_valid_duration_seconds": "The mean of the valid durations; null if there are none.",
}

DESCRIPTIONS = {
    "stg_trips": {
        MODEL_DESCRIPTION_KEY: "One received trip record, typed and trimmed. Repeats and unusable records are still there.",
        **_TRIP_DESCRIPTIONS,
        "start_station_id": "The start station's id in the trip files; null for a dockless start.",
        "end_station_id": "The end station's id in the trip files; null for a dockless end.",
    },
    "stg_stations": {
        MODEL_DESCRIPTION_KEY: "One station object of the current snapshot, with its typed attributes.",
        "station_json": "The whole object as it was received.",
        "station_id": "The station's id in the snapshot, which is unrelated to the ids of trips.",
        "station_name": "The station's name in the snapshot, by which trips are matched to it.",
        "short_name": "The code that is shown to riders.",
        "external_id": "The station's id in the operator's other systems.",
        **_SNAPSHOT_DESCRIPTIONS,
        "source_snapshot": "The name of the document that the object came from.",
        "snapshot_last_updated": "The document's own time, in seconds since 1970 UTC.",
        "snapshot_updated_at": "The document's own time as an instant.",
    },
    "fct_trips": {
        MODEL_DESCRIPTION_KEY: "One distinct trip that has a ride id and a start time.",
        **_TRIP_DESCRIPTIONS,
        "start_date_key": "The day of the start in dim_date.",
        "start_station_key": "The start station in dim_station; unknown for a dockless start.",
        "end_station_key": "The end station in dim_station; unknown for a dockless end.",
        "duration_seconds": "Whole wall-clock seconds from start to end, possibly negative.",
        "duration_is_valid": "Whether the duration is above zero and at most 24 hours.",
        "valid_duration_seconds": "The duration if it is valid, and otherwise null.",
    },
    "dim_date": {
        MODEL_DESCRIPTION_KEY: "One day between the earliest and the latest readable trip time.",
        "date_key": "The day as the integer YYYYMMDD.",
        "date_day": "The day as a date.",
        "calendar_year": "The year.",
        "calendar_month": "The month, from 1 to 12.",
        "day_of_month": "The day of the month, from 1.",
        **_WEEKDAY_DESCRIPTIONS,
    },
    "dim_station": {
        MODEL_DESCRIPTION_KEY: "One station id that trips carry, or the unknown station. Only a match has snapshot attributes.",
        "station_key": "The key that the fact uses: historical: and the id, or unknown.",
        "historical_station_id": "The station's id in the trip files.",
        "historical_station_name": "The name that trips gave the station most recently.",
        "matching_status": "Whether its names lead to one snapshot station (matched), none or several (ambiguous).",
        "gbfs_station_id": "The id of the matched snapshot station.",
        "gbfs_station_name": "The name of the matched snapshot station.",
        **_SNAPSHOT_DESCRIPTIONS,
        "gbfs_snapshot_updated_at": "The time of the snapshot that the attributes come from.",
    },
    "mart_station_demand": {
        MODEL_DESCRIPTION_KEY: "The trips of one rider segment from one start station.",
        **_MART_DESCRIPTIONS,
        "station_key": "The start station in dim_station, unknown included.",
    },
    "mart_usage_patterns": {
        MODEL_DESCRIPTION_KEY: "The trips of one rider segment that start in one hour of the week.",
        **_MART_DESCRIPTIONS,
        **_WEEKDAY_DESCRIPTIONS,
        "start_hour": "The hour of the start, from 0 to 23.",
    },
    "mart_bike_mix": {
        MODEL_DESCRIPTION_KEY: "The trips of one rider segment on one kind of bike.",
        **_MART_DESCRIPTIONS,
        "rideable_type": _TRIP_DESCRIPTIONS["rideable_type"],
        "trip_share_within_segment": "The group's share of all trips of its rider segment.",
    },
}

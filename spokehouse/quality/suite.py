"""The data quality checks that every warehouse build must pass."""

from spokehouse.models.marts import MART_GRAINS
from spokehouse.quality.checks import (
    AcceptedValues,
    Check,
    Grain,
    NotNull,
    Reconciliation,
    Relationship,
    Unique,
    ValidDuration,
)

# Accepted values for categorical columns in the published data.
BIKE_TYPES = ("classic_bike", "electric_bike")
RIDER_SEGMENTS = ("member", "casual")
MATCHING_STATUSES = ("matched", "unmatched", "ambiguous", "unknown")

# Primary key column of each model.
KEYS = {
    "stg_stations": "station_id",
    "dim_station": "station_key",
    "dim_date": "date_key",
    "fct_trips": "ride_id",
    **dict.fromkeys(MART_GRAINS, "mart_key"),
}
_REQUIRED_COLUMNS = {
    "dim_station": ("matching_status",),
    "fct_trips": (
        "rideable_type",
        "member_casual",
        "start_station_key",
        "end_station_key",
        "start_date_key",
        "duration_is_valid",
    ),
    **MART_GRAINS,
}

CHECKS: tuple[Check, ...] = (
    *(
        check_type(model, key)
        for model, key in KEYS.items()
        for check_type in (NotNull, Unique)
    ),
    *(
        NotNull(model, column)
        for model, columns in _REQUIRED_COLUMNS.items()
        for column in columns
    ),
    *(Grain(mart, columns=grain) for mart, grain in MART_GRAINS.items()),
    AcceptedValues("dim_station", "matching_status", values=MATCHING_STATUSES),
    AcceptedValues("fct_trips", "rideable_type", values=BIKE_TYPES),
    AcceptedValues("fct_trips", "member_casual", values=RIDER_SEGMENTS),
    AcceptedValues("fct_trips", "duration_is_valid", values=(True, False)),
    Relationship(
        "fct_trips", "start_station_key", parent="dim_station", key="station_key"
    ),
    Relationship(
        "fct_trips", "end_station_key", parent="dim_station", key="station_key"
    ),
    Relationship("fct_trips", "start_date_key", parent="dim_date", key="date_key"),
    Relationship(
        "mart_station_demand", "station_key", parent="dim_station", key="station_key"
    ),
    ValidDuration("fct_trips"),
    Reconciliation("fct_trips"),
)


def get_checks_by_type(*check_types: type[Check]) -> list[Check]:
    """Return the warehouse checks of the given types."""
    return [check for check in CHECKS if isinstance(check, check_types)]

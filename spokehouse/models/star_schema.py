"""Build the full star schema and load its models by name."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from spokehouse.models.calendar import build_calendar_from_observations
from spokehouse.models.descriptions import DESCRIPTIONS
from spokehouse.models.facts import build_trip_fact
from spokehouse.models.marts import (
    MART_GRAINS,
    build_marts,
    compute_grain_totals,
    build_marts_from_totals,
)
from spokehouse.models.staging import stage_stations, stage_trips
from spokehouse.models.station_dimension import (
    aggregate_endpoint_observations,
    build_stations_from_observations,
)
from spokehouse.operators.evaluation import shared
from spokehouse.session import run_concurrently
from spokehouse.storage.scratch import materialize
from spokehouse.storage.warehouse import Update, Warehouse

RAW_TABLES = ("raw_trips", "raw_stations")
STAGING_VIEWS = ("stg_trips", "stg_stations")
MODEL_TABLES = ("fct_trips", "dim_date", "dim_station", *MART_GRAINS)


def rebuild_models(
    warehouse: Warehouse, raw_trips: DataFrame, raw_stations: DataFrame
) -> dict[str, DataFrame]:
    """Atomically replace the six model tables, and return the raw tables and all models keyed by name.

    No quality checks run here: duplicate keys and unexpected values are written as is.
    """
    with warehouse.update() as update:
        return write_models(update, raw_trips, raw_stations)


def rebuild_from_stored(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Rebuild the models from the warehouse's raw tables, and record the source table versions used."""
    with warehouse.update() as update:
        models = write_models(update, *map(update.read, RAW_TABLES))
        update.record_sources(MODEL_TABLES, RAW_TABLES)
    return models


def write_models(
    update: Update, raw_trips: DataFrame, raw_stations: DataFrame
) -> dict[str, DataFrame]:
    """Build all models within an update, scanning raw trips once for the fact table and once for both dimensions."""
    models = _build_staging_models(raw_trips, raw_stations)

    def write_fact() -> dict[str, DataFrame]:
        return {
            "fct_trips": update.replace(
                "fct_trips", build_trip_fact(models["stg_trips"]), "source_month"
            )
        }

    def write_dimensions() -> dict[str, DataFrame]:
        observations = materialize(aggregate_endpoint_observations(models["stg_trips"]))
        return replace_tables(
            update, build_dimensions(observations, models["stg_stations"])
        )

    fact, dimensions = run_concurrently(
        update.spark, lambda write: write(), [write_fact, write_dimensions]
    )
    marts = replace_tables(
        update, build_marts(fact["fct_trips"], dimensions["dim_date"])
    )
    update.descriptions |= DESCRIPTIONS
    return models | fact | dimensions | marts


def derive_models(
    raw_trips: DataFrame, raw_stations: DataFrame
) -> dict[str, DataFrame]:
    """Return the raw tables and all models keyed by name, without writing them, for use in a single query."""
    models = _build_staging_models(raw_trips, raw_stations)
    models["fct_trips"] = shared(build_trip_fact(models["stg_trips"]))
    models |= build_dimensions(
        shared(aggregate_endpoint_observations(models["stg_trips"])),
        models["stg_stations"],
    )
    return models | build_marts_from_totals(compute_grain_totals(models["fct_trips"]))


def build_dimensions(
    observations: DataFrame, staged_stations: DataFrame
) -> dict[str, DataFrame]:
    """Build both dimensions, keyed by name, from the output of ``aggregate_endpoint_observations``."""
    stations = build_stations_from_observations(observations, staged_stations)
    return {
        "dim_date": build_calendar_from_observations(observations),
        "dim_station": stations,
    }


def replace_tables(
    update: Update, tables: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite several unpartitioned tables concurrently, and return the stored tables keyed by name."""
    return dict(
        zip(
            tables,
            run_concurrently(
                update.spark, lambda name: update.replace(name, tables[name]), tables
            ),
        )
    )


class StoredModels(dict):
    """Lazily loaded mapping of a warehouse's raw tables and models, keyed by name.

    Descriptions are attached as column comments. Accessing a missing table raises ``MissingTable``.
    """

    _VIEWS = {
        "stg_trips": (stage_trips, "raw_trips"),
        "stg_stations": (stage_stations, "raw_stations"),
    }

    def __init__(self, warehouse: Warehouse):
        super().__init__()
        self._tables = warehouse.current()
        self.descriptions = self._tables.descriptions

    def __missing__(self, name: str) -> DataFrame:
        transform, source_table = self._VIEWS.get(name, (lambda df: df, name))
        return self.setdefault(
            name,
            _with_column_comments(
                transform(self._tables.read(source_table)),
                self.descriptions.get(name, {}),
            ),
        )


def register_models(models: dict[str, DataFrame]) -> None:
    """Register the eight models as temporary views for use in SQL and ``spark.table``."""
    for name in STAGING_VIEWS + MODEL_TABLES:
        models[name].createOrReplaceTempView(name)


def _build_staging_models(
    raw_trips: DataFrame, raw_stations: DataFrame
) -> dict[str, DataFrame]:
    return {
        "raw_trips": raw_trips,
        "raw_stations": raw_stations,
        "stg_trips": stage_trips(raw_trips),
        "stg_stations": stage_stations(raw_stations),
    }


def _with_column_comments(df: DataFrame, descriptions: dict[str, str]) -> DataFrame:
    column_metadata = {
        name: {"comment": description} for name, description in descriptions.items()
    }
    fields = [
        StructField(field.name, field.dataType, True, column_metadata.get(field.name))
        for field in df.schema
    ]
    return df.to(StructType(fields))

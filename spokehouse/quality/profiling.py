"""Input data profiling and schema drift detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.json_text import object_fields
from spokehouse.functions.text import trim_spaces
from spokehouse.models.staging import STATION_CLEANING, TRIP_CLEANING, stage_trips
from spokehouse.schemas import TRIP_FIELDS
from spokehouse.sources.archives import missing_columns


def profile_csv_headers(raw_trips: DataFrame) -> DataFrame:
    """Count null, blank, unparseable and distinct cleaned values by month and column.

    All columns are profiled in one scan. Each is pre-aggregated by value, so that only distinct
    values are shuffled.
    """
    staged = stage_trips(raw_trips.withColumn("raw", F.struct(*TRIP_FIELDS)), "raw")
    dtypes = dict(staged.dtypes)
    value_types = sorted({dtypes[name] for name, _ in TRIP_CLEANING.values()})

    def build_value_struct(position: int, field: str) -> Column:
        staged_column = TRIP_CLEANING[field][0]
        values = {dtype: F.lit(None).cast(dtype) for dtype in value_types} | {
            dtypes[staged_column]: F.col(staged_column)
        }
        values = [value.alias(dtype) for dtype, value in values.items()]
        return F.struct(
            F.lit(position).alias("position"),
            F.col(f"raw.{field}").alias("raw"),
            *values,
        )

    def count_rows_in_state(state: str) -> Column:
        return F.sum(
            F.when(F.col("state") == state, F.col("count")).otherwise(0)
        ).alias(f"{state}_count")

    unpivoted = staged.select(
        "source_month",
        F.inline(
            F.array(*(build_value_struct(*field) for field in enumerate(TRIP_FIELDS)))
        ),
    )
    state = (
        F.when(F.greatest(*map(F.isnotnull, value_types)), "readable")
        .when(F.isnull("raw"), "null")
        .when(trim_spaces(F.col("raw")) == "", "blank")
        .otherwise("unreadable")
    )
    column_name = F.get(F.lit(list(TRIP_FIELDS)), "position").alias("column_name")
    return (
        unpivoted.groupBy(
            "source_month", "position", state.alias("state"), *value_types
        )
        .count()
        .groupBy("source_month", column_name)
        .agg(
            F.sum("count").alias("row_count"),
            *map(count_rows_in_state, ("null", "blank", "unreadable")),
            F.count_if(F.col("state") == "readable").alias("distinct_count"),
        )
    )


def header_layouts(inspected_archives: DataFrame) -> DataFrame:
    """Return one row per distinct CSV header, with its month range and how it differs from the required columns."""
    names = F.col("names")
    required = F.lit(list(TRIP_FIELDS))
    extra_columns = F.filter(names, lambda name: ~F.array_contains(required, name))
    is_reordered = F.array_intersect(names, required) != F.array_intersect(
        required, names
    )
    return (
        inspected_archives.withColumnRenamed("header", "names")
        .where(names.isNotNull())
        .groupBy(_as_csv(names).alias("header"))
        .agg(
            F.count("*").alias("archive_count"),
            F.min("source_month").alias("first_month"),
            F.max("source_month").alias("last_month"),
            F.min(_as_csv(extra_columns)).alias("extra_columns"),
            F.min(missing_columns(names)).alias("missing_columns"),
            F.min(is_reordered).alias("reordered"),
        )
    )


def profile_station_fields(station_objects: DataFrame) -> DataFrame:
    """Profile each station field and JSON type: occurrence counts, first and last seen, and whether it is staged."""
    with_fields = station_objects.withColumn(
        "last_first", F.reverse(object_fields(F.col("station_json")))
    )
    with_fields = with_fields.withColumn("names", F.col("last_first.name"))
    # If an object has duplicate keys, keep the last occurrence.
    deduplicated_fields = F.filter(
        "last_first",
        lambda field, index: F.array_position("names", field["name"]) == index + 1,
    )
    return (
        with_fields.select("system_id", "fetched_at", F.inline(deduplicated_fields))
        .groupBy(F.col("name").alias("field_name"), "json_type")
        .agg(
            F.count("*").alias("object_count"),
            F.count_distinct("system_id").alias("system_count"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .withColumn("is_staged", F.col("field_name").isin(*STATION_CLEANING))
    )


def _as_csv(names: Column) -> Column:
    """Format an array of names as a CSV line, quoting any that contain a comma or a quote."""

    def quote_if_needed(name: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(name, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(name.rlike('[,"]'), quoted).otherwise(name)

    return F.array_join(F.transform(names, quote_if_needed), ",")

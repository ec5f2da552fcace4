"""The data dictionary of a warehouse."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.models.descriptions import MODEL_DESCRIPTION_KEY
from spokehouse.models.star_schema import MODEL_TABLES, STAGING_VIEWS, StoredModels
from spokehouse.operators.joins import union_all
from spokehouse.quality.suite import CHECKS


def data_dictionary(models: StoredModels) -> DataFrame:
    """Return one row per model column with its type, descriptions, checks and null count, scanning each model once."""
    model_names = STAGING_VIEWS + MODEL_TABLES
    descriptions = models.descriptions
    entries = [
        {
            "model": model,
            "column_name": column,
            "column_number": position,
            "data_type": data_type,
            "model_description": descriptions.get(model, {}).get(MODEL_DESCRIPTION_KEY),
            "column_description": descriptions.get(model, {}).get(column),
            "checks": ",".join(
                sorted(
                    check.name
                    for check in CHECKS
                    if (check.model, check.column) == (model, column)
                )
            ),
        }
        for model in model_names
        for position, (column, data_type) in enumerate(models[model].dtypes, start=1)
    ]
    schema = ", ".join(
        f"{field} {'int' if field == 'column_number' else 'string'}"
        for field in entries[0]
    )
    null_counts = union_all(
        _null_counts(models[model]).withColumn("model", F.lit(model))
        for model in model_names
    )
    column_metadata = null_counts.sparkSession.createDataFrame(
        pa.Table.from_pylist(entries), schema
    )
    return column_metadata.join(null_counts, ["model", "column_name"]).orderBy(
        "model", "column_number"
    )


def _null_counts(df: DataFrame) -> DataFrame:
    counts = df.agg(
        *(F.count_if(F.isnull(column)).alias(column) for column in df.columns)
    )
    return counts.unpivot([], df.columns, "column_name", "null_count")

"""Mix data sources into a single training order using time-varying weights.

A source's ``schedule`` is an array of weights at evenly spaced points from the start to the end of
training, linearly interpolated in between. This module uses only built-in Spark functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.corpus import WORD_PATTERN, store
from spokehouse.operators.joins import lookup
from spokehouse.operators.ranking import first_per_group, with_running_total


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return a materialized table of ``doc_id``, ``source`` and ``size`` (word count, 0 for null text).

    Rows with a null ``doc_id`` are dropped. The rest are deduplicated by ``doc_id``, keeping the largest
    size and breaking ties by ascending source. Other columns are ignored.
    """
    size = F.coalesce(
        F.regexp_count(F.col("text").cast("string"), F.lit(WORD_PATTERN)), F.lit(0)
    ).cast("long")
    sizes = docs.where(F.col("doc_id").isNotNull()).select(
        "doc_id", F.col("source").cast("string"), size.alias("size")
    )
    return store(
        first_per_group(sizes, ["doc_id"], [F.desc("size"), F.asc_nulls_last("source")])
    )


def compute_source_targets(
    sizes: DataFrame, schedules: DataFrame, fraction: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Return a materialized table of each source's ``source_size``, ``schedule`` and ``target``.

    ``fraction`` of the total size is allocated to sources in proportion to their schedule integrals.
    Targets use the same unit as ``sizes`` and are capped at ``max_epochs`` times the source size; any
    excess is redistributed by weight until every target is within its cap.
    A null source is treated like any other. Null weights, negative weights and missing schedules count
    as 0. If a source has multiple schedules, the maximum is used.
    """
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_schedules = schedules.groupBy("source").agg(
        F.max(F.col("schedule").cast("array<double>")).alias("schedule")
    )
    weights = F.transform(
        "schedule", lambda weight: F.greatest(F.nanvl(weight, F.lit(0.0)), F.lit(0.0))
    )
    constant_schedule = F.array_repeat(F.coalesce(F.get(weights, 0), F.lit(0.0)), 2)
    sources = lookup(source_sizes, source_schedules, ["source"]).withColumn(
        "schedule", F.when(F.size("schedule") > 1, weights).otherwise(constant_schedule)
    )
    weight = F.col("weight")
    cap = F.col("source_size") * max_epochs
    sources = store(
        sources.withColumn(
            "weight",
            F.element_at(_cumulative_schedule_areas(), -1) / (F.size("schedule") - 1),
        )
    )

    # Water-filling: sources hit their caps in order of cap / weight. For each source, assume only the earlier
    # ones are capped and compute the size per unit weight for the rest. The true level is the maximum of these.
    cap_order = [cap / weight, F.col("source")]
    cumulative = with_running_total(
        sources.where(weight > 0), [], cap_order, cap, "caps_so_far"
    )
    cumulative = with_running_total(
        cumulative,
        [],
        [column.desc() for column in cap_order],
        weight,
        "weight_from_here",
    )
    budget = fraction * sources.agg(F.sum("source_size")).scalar()
    levels = cumulative.select(
        ((budget - F.col("caps_so_far") + cap) / F.col("weight_from_here")).alias(
            "level"
        )
    )
    size_per_weight = levels.agg(F.max("level")).first()[0] or 0.0
    target = F.least(cap.cast("double"), weight * size_per_weight)
    return store(
        sources.select("source", "source_size", "schedule", target.alias("target"))
    )


def build_curriculum(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Build the training order, with one row per document sample, range-sorted by ``position``.

    Each source is read in epochs, shuffled per epoch by a hash of ``seed``, the epoch and ``doc_id``. A
    document is sampled if its midpoint falls within the target, so documents are never split and a
    source misses its target by at most half a document. The schedule's CDF gives the fraction of the
    target consumed at any point in training, and its inverse gives each sample's ``progress``, from 0
    to 1. ``position`` is the total size of all preceding samples; ties in progress are broken by ``doc_id``.

    Returns ``doc_id, source, size, epoch, progress, position``. Documents of size 0 are excluded, and
    empty input returns no rows. Running totals are computed in slices to handle skewed sources.
    """
    size, epoch = F.col("size"), F.col("epoch")
    active_targets = targets.where(F.col("target") > 0).withColumn(
        "areas", _cumulative_schedule_areas()
    )
    epochs = F.sequence(
        F.lit(0), (F.ceil(F.col("target") / F.col("source_size")) - 1).cast("int")
    )
    samples = lookup(
        sizes.where(size > 0),
        active_targets.select("source", epochs.alias("epoch")),
        ["source"],
        "inner",
    )
    samples = samples.select(
        "doc_id", "source", "size", F.explode(epoch).alias("epoch")
    )
    sample_order = [epoch, F.xxhash64(F.lit(seed), epoch, "doc_id"), F.col("doc_id")]
    samples = lookup(
        with_running_total(samples, ["source"], sample_order, size, "read"),
        active_targets,
        ["source"],
        "inner",
    )

    quantile = (F.col("read") - size / 2) / F.col("target")
    scheduled = store(
        samples.where(quantile <= 1).select(
            "doc_id",
            "source",
            "size",
            "epoch",
            _inverse_schedule_cdf(quantile).alias("progress"),
        )
    )
    ordered = with_running_total(
        scheduled, [], [F.col("progress"), F.col("doc_id"), epoch], size, "position"
    )
    return ordered.withColumn("position", F.col("position") - size).orderBy("position")


def _cumulative_schedule_areas() -> Column:
    """Return the cumulative area under ``schedule`` at each point, using the trapezoidal rule with unit spacing."""
    schedule = F.col("schedule")

    def append_area(areas: Column, index: Column) -> Column:
        return F.array_append(
            areas, F.element_at(areas, -1) + (schedule[index - 1] + schedule[index]) / 2
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.size(schedule) - 1), F.array(F.lit(0.0)), append_area
    )


def _inverse_schedule_cdf(quantile: Column) -> Column:
    """Return the earliest training progress at which the normalized area under ``schedule`` reaches ``quantile``."""
    schedule = F.col("schedule")
    areas = F.col("areas")
    target_area = quantile * F.element_at(areas, -1)
    segment = F.size(F.filter(areas, lambda area: area < target_area)) - 1
    weight = schedule[segment]
    slope = schedule[segment + 1] - schedule[segment]
    remaining_area = target_area - areas[segment]
    # Solve weight * x + slope * x^2 / 2 = remaining_area, using a form that is also valid when slope is 0.
    segment_offset = (
        2
        * remaining_area
        / (
            weight
            + F.sqrt(
                F.greatest(weight * weight + 2 * slope * remaining_area, F.lit(0.0))
            )
        )
    )
    return (segment + F.least(segment_offset, F.lit(1.0))) / (F.size(schedule) - 1)

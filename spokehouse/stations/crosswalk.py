"""Reconcile automatic station matches with manual reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.joins import union_all
from spokehouse.operators.ranking import first_per_group
from spokehouse.stations.names import STATION_PAIR_KEY


def review_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``verdict`` for each pair, with its ``reviewed_at`` and ``review_id``."""
    verdicts = reviews.where("is_same is not null").withColumnRenamed(
        "is_same", "verdict"
    )
    return first_per_group(
        verdicts, STATION_PAIR_KEY, [F.desc("reviewed_at"), F.desc("review_id")]
    )


def combine_match_evidence(
    name_matches: DataFrame, geo_matches: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return one row per station pair with its ``by_name`` and ``by_geo`` match flags and review verdict.

    A station that a method cannot match appears as a pair with a null ``gbfs_station_id``.
    """
    evidence = union_all(
        [
            name_matches.select(*STATION_PAIR_KEY, F.lit(True).alias("by_name")),
            geo_matches.select(*STATION_PAIR_KEY, F.lit(True).alias("by_geo")),
            review_verdicts(reviews),
        ]
    )
    return evidence.groupBy(*STATION_PAIR_KEY).agg(
        *((F.count(method) > 0).alias(method) for method in ("by_name", "by_geo")),
        *(
            F.max(column).alias(column)
            for column in ("verdict", "reviewed_at", "review_id")
        ),
    )


def method_error_rates(evidence: DataFrame) -> DataFrame:
    """Compute proposed, confirmed, refuted and missed pair counts and error rates for name, geo and both."""
    verdict = F.col("verdict")
    by_name = F.col("by_name")
    by_geo = F.col("by_geo")

    def build_metrics(method: str, is_proposed: Column) -> Column:
        confirmed = F.count_if(is_proposed & verdict)
        refuted = F.count_if(is_proposed & ~verdict)
        return F.struct(
            F.lit(method).alias("match_method"),
            F.count_if(is_proposed).alias("proposed_pairs"),
            confirmed.alias("confirmed_pairs"),
            refuted.alias("refuted_pairs"),
            F.count_if(~is_proposed & verdict).alias("missed_pairs"),
            F.try_divide(refuted, confirmed + refuted).alias("error_rate"),
        )

    metrics = F.array(
        build_metrics("name", by_name),
        build_metrics("geo", by_geo),
        build_metrics("both", by_name & by_geo),
    )
    return evidence.where("gbfs_station_id is not null").agg(F.inline(metrics))


def curate_crosswalk(evidence: DataFrame) -> DataFrame:
    """Map each trip station to its latest confirmed snapshot station, else an unrefuted name match, then geo match."""
    station_id = F.col("gbfs_station_id")
    is_unrefuted = F.coalesce("verdict", F.lit(True))
    confirmation_order = F.when(F.col("verdict"), F.struct("reviewed_at", "review_id"))
    candidates = {
        "review": F.max_by(station_id, confirmation_order),
        "name": F.max(F.when(F.col("by_name") & is_unrefuted, station_id)),
        "geo": F.max(F.when(F.col("by_geo") & is_unrefuted, station_id)),
    }
    method = F.coalesce(
        *(
            F.when(candidate.isNotNull(), name)
            for name, candidate in candidates.items()
        ),
        F.lit("none"),
    )
    crosswalk = evidence.groupBy("historical_station_id").agg(
        F.coalesce(*candidates.values()).alias("gbfs_station_id"),
        method.alias("match_method"),
        F.bool_or("by_name").alias("has_trips"),
    )
    return crosswalk.where("has_trips").drop("has_trips")

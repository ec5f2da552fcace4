"""Point-in-time matching of captured URLs against blocklists and allowlists, as of each page's fetch time.

A list is a change log of entries with a ``pattern``, a ``changed_at`` timestamp and an ``action``. A pattern
is a domain, which also matches its subdomains, and an optional path, which also matches its subpaths.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.llm.corpus import store
from spokehouse.operators.joins import lookup

# Valid actions in ascending priority, which breaks ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

# Captures the host and path of a URL. The scheme is optional.
_URL_PATTERN = r"^\s*(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build ``[valid_from, valid_to)`` intervals for each pattern, with a null ``valid_to`` for the current one.

    Also returns the normalized ``pattern`` and the ``action``; removals only close an interval.
    Entries without a host, a timestamp or a known action are ignored, and duplicates are dropped.
    Entries are partitioned by pattern and day, so no task sorts the full history of a frequently changed pattern.
    """
    labels, segments = _parts(F.col("pattern"))
    priority = F.array_position(F.lit(list(ACTIONS)), F.lower(F.trim("action")))
    changes = (
        entries.where(
            (F.size(labels) > 0) & F.col("changed_at").isNotNull() & (priority > 0)
        )
        .groupBy(
            _format_pattern(labels, segments).alias("pattern"),
            F.col("changed_at").alias("valid_from"),
        )
        .agg(
            F.element_at(F.lit(list(ACTIONS)), F.max(priority).cast("int")).alias(
                "action"
            )
        )
        .withColumn("day", F.to_date("valid_from"))
    )
    days = changes.groupBy("pattern", "day").agg(
        F.min("valid_from").alias("next_change")
    )
    days = days.withColumn(
        "next_change",
        F.lead("next_change").over(Window.partitionBy("pattern").orderBy("day")),
    )
    next_same_day = F.lead("valid_from").over(
        Window.partitionBy("pattern", "day").orderBy("valid_from")
    )
    return (
        lookup(
            changes.withColumn("valid_to", next_same_day),
            days,
            ["pattern", "day"],
            "inner",
        )
        .where(F.col("action") != "remove")
        .select(
            "pattern",
            "action",
            "valid_from",
            F.coalesce("valid_to", "next_change").alias("valid_to"),
        )
    )


def apply_url_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Annotate each capture with a ``blocked`` flag and the entry matching its ``url`` as of ``fetched_at``.

    Among the active entries, the longest domain takes precedence, followed by the longest path. The match
    is returned as ``list_pattern``, ``list_action`` and ``listed_since``. Hosts are case-insensitive and paths
    are case-sensitive; both match only on whole labels and segments. An entry is effective from its timestamp,
    inclusive. Captures with no active match, no host or no timestamp get nulls and are not blocked.
    All rows are preserved, including duplicates, as are other columns unless their names conflict with
    an added column. Either table may be empty.

    Each URL is expanded into candidate patterns, capped at the depth of the deepest entry so that even
    very long URLs produce few rows. The join key is pattern and day, which spreads a hot host across
    dates to reduce skew. The list is broadcast only if Spark measures it as small.
    """
    intervals = store(build_validity_intervals(entries))
    max_depths = intervals.agg(
        *(
            F.coalesce(F.max(F.size(part)), F.lit(0))
            for part in _parts(F.col("pattern"))
        )
    ).first()
    fetches = captures.select("url", "fetched_at").dropna().distinct()
    candidates = _expand_candidate_patterns(fetches, *max_depths).withColumn(
        "day", F.to_date("fetched_at")
    )

    fetched_at = F.col("fetched_at")
    valid_to = F.col("valid_to")
    is_active = (F.col("valid_from") <= fetched_at) & (
        valid_to.isNull() | (fetched_at < valid_to)
    )
    daily_intervals = _bucket_intervals_by_day(
        intervals, candidates.select("pattern", "day")
    )
    active_matches = lookup(
        candidates, daily_intervals, ["pattern", "day"], "inner", is_active
    )
    most_specific = F.max(
        F.struct("labels", "segments", "pattern", "action", "valid_from")
    )
    best_matches = active_matches.groupBy("url", "fetched_at").agg(
        most_specific.alias("entry")
    )

    # Wrap the match in a struct named after a column that is overwritten anyway, to avoid name collisions.
    best_match = F.col("blocked")
    join_condition = F.col("url").eqNullSafe(best_match["url"]) & fetched_at.eqNullSafe(
        best_match["fetched_at"]
    )
    joined = captures.drop("blocked").join(
        best_matches.select(F.struct("*").alias("blocked")), join_condition, "left"
    )
    entry = best_match["entry"]
    return joined.withColumns(
        {
            "blocked": entry["action"].eqNullSafe("block"),
            "list_pattern": entry["pattern"],
            "list_action": entry["action"],
            "listed_since": entry["valid_from"],
        }
    )


def _bucket_intervals_by_day(intervals: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Bucket intervals by start day, and forward-fill the latest earlier interval into each requested day."""
    interval = F.struct("valid_from", "valid_to", "action").alias("interval")
    by_start_day = intervals.select(
        "pattern", F.to_date("valid_from").alias("day"), interval
    )
    days = by_start_day.unionByName(lookup_keys.distinct(), allowMissingColumns=True)
    days = days.groupBy("pattern", "day").agg(F.max("interval").alias("interval"))
    earlier_days = (
        Window.partitionBy("pattern")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    forward_filled = days.withColumn(
        "interval", F.last("interval", ignorenulls=True).over(earlier_days)
    )
    return by_start_day.union(
        forward_filled.where(F.col("interval").isNotNull())
    ).select("pattern", "day", "interval.*")


def _expand_candidate_patterns(
    fetches: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    host, path = F.col("host"), F.col("path")
    labels = F.col("labels")
    segments = F.col("segments")
    return (
        fetches.withColumns(dict(zip(("host", "path"), _parts(F.col("url")))))
        .withColumn(
            "labels",
            F.explode(F.sequence(F.lit(0), F.least(F.size(host), F.lit(max_labels)))),
        )
        .where(labels > 0)
        .withColumn(
            "segments",
            F.explode(F.sequence(F.lit(0), F.least(F.size(path), F.lit(max_segments)))),
        )
        .withColumn(
            "pattern",
            _format_pattern(F.slice(host, -labels, labels), F.slice(path, 1, segments)),
        )
        .drop("host", "path")
    )


def _parts(url: Column) -> tuple[Column, Column]:
    """Split a URL into host labels and path segments."""
    host = F.lower(F.regexp_extract(url, _URL_PATTERN, 1))
    path = F.regexp_extract(url, _URL_PATTERN, 2)
    return F.array_remove(F.split(host, r"\."), ""), F.array_remove(
        F.split(path, "/"), ""
    )


def _format_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)

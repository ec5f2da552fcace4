"""Data quality check types.

Every check follows the same pattern: it selects a value from each relevant row and flags violations
based on each value's occurrence count. Any number of checks can therefore share one scan of each
model and one shuffle.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.models.facts import is_valid_duration
from spokehouse.operators.joins import lookup
from spokehouse.operators.multisets import find_duplicate_keys
from spokehouse.storage.scratch import materialize

# Table name that checks use to reference the output of ``reconcile_trips`` alongside the models.
TRIP_ACCOUNTS = "trip_accounts"

Models = Mapping[str, DataFrame]


class ValueSelector(NamedTuple):
    """An expression that selects the value to count from each row of a table, or null to skip the row.

    If ``excuses`` is set, the selected values act as an allowlist: matching values are not violations.
    If ``is_rare`` is set, the expression is non-null only for rows that fail the check.
    """

    table: str
    value: Column
    excuses: bool = False
    is_rare: bool = False


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a check on one model. ``column`` is empty unless the check targets a single column."""

    name: ClassVar[str]
    # Maximum number of times a value may occur before it is a violation.
    tolerated_rows: ClassVar[int] = 0
    # Whether failures are counted per row or per distinct violating value.
    fails_per_row: ClassVar[bool] = False

    model: str
    column: str = ""

    @abstractmethod
    def picks(self) -> list[ValueSelector]:
        """Return the selectors for the values this check counts."""

    @abstractmethod
    def offenders(self, models: Models) -> DataFrame:
        """Return the full rows that fail the check, including duplicates."""


class RowCheck(Check):
    """Base class for checks that evaluate each row independently."""

    fails_per_row = True

    @abstractmethod
    def is_broken(self) -> Column:
        """Return a predicate that is true for rows that fail the check."""

    def picks(self) -> list[ValueSelector]:
        return [ValueSelector(self.model, F.when(self.is_broken(), ""), is_rare=True)]

    def offenders(self, models: Models) -> DataFrame:
        return models[self.model].where(self.is_broken())


class NotNull(RowCheck):
    name = "not_null"

    def is_broken(self) -> Column:
        return F.isnull(self.column)


class ValidDuration(RowCheck):
    """Check that a trip's validity flag and valid duration are both consistent with its duration."""

    name = "valid_duration"

    def is_broken(self) -> Column:
        duration = F.col("duration_seconds")
        is_valid = is_valid_duration(duration)
        flag_matches = F.equal_null("duration_is_valid", is_valid)
        return ~(
            flag_matches
            & F.equal_null("valid_duration_seconds", F.when(is_valid, duration))
        )


class Unique(Check):
    """Check that non-null values are unique."""

    name = "unique"
    tolerated_rows = 1

    def picks(self) -> list[ValueSelector]:
        return [ValueSelector(self.model, F.col(self.column))]

    def offenders(self, models: Models) -> DataFrame:
        non_null_rows = models[self.model].dropna(subset=self.column)
        return _filter_by_keys(
            non_null_rows,
            find_duplicate_keys(non_null_rows, [self.column]).drop("row_count"),
        )


@dataclass(frozen=True, kw_only=True)
class AcceptedValues(Check):
    """Check that every non-null value is one of ``values``."""

    name = "accepted_values"

    values: tuple

    def picks(self) -> list[ValueSelector]:
        value = F.col(self.column)
        return [
            ValueSelector(
                self.model, F.when(~value.isin(*self.values), value), is_rare=True
            )
        ]

    def offenders(self, models: Models) -> DataFrame:
        return models[self.model].where(~F.col(self.column).isin(*self.values))


@dataclass(frozen=True, kw_only=True)
class Relationship(Check):
    """Check referential integrity: every non-null value must exist in the ``key`` column of ``parent``."""

    name = "relationships"
    fails_per_row = True

    parent: str
    key: str

    def picks(self) -> list[ValueSelector]:
        return [
            ValueSelector(self.model, F.col(self.column)),
            ValueSelector(self.parent, F.col(self.key), excuses=True),
        ]

    def offenders(self, models: Models) -> DataFrame:
        non_null_rows = models[self.model].dropna(subset=self.column)
        orphan_keys = (
            non_null_rows.select(self.column)
            .distinct()
            .subtract(models[self.parent].select(self.key))
        )
        return _filter_by_keys(non_null_rows, orphan_keys)


@dataclass(frozen=True, kw_only=True)
class Grain(Check):
    """Check that ``columns`` form a unique composite key, treating nulls as equal. Keys are reported as JSON."""

    name = "grain"
    tolerated_rows = 1

    columns: tuple[str, ...]

    def picks(self) -> list[ValueSelector]:
        return [ValueSelector(self.model, F.to_json(F.struct(*self.columns)))]

    def offenders(self, models: Models) -> DataFrame:
        return _filter_by_keys(
            models[self.model],
            find_duplicate_keys(models[self.model], self.columns).drop("row_count"),
        )


class Reconciliation(Check):
    """Check that every raw trip is accounted for as a removed duplicate, an excluded row or a fact row."""

    name = "reconciliation"

    def picks(self) -> list[ValueSelector]:
        return [
            ValueSelector(
                TRIP_ACCOUNTS,
                F.when(F.isnull("source_month") & ~F.col("is_balanced"), "total"),
            )
        ]

    def offenders(self, models: Models) -> DataFrame:
        """Return the reconciliation rows whose counts do not balance."""
        return models[TRIP_ACCOUNTS].where(~F.col("is_balanced"))


def _filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys``, materializing the keys first to avoid a shuffle when, as usual, they are few."""
    return lookup(df, materialize(keys), keys.columns, "left_semi")

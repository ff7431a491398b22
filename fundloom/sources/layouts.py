"""Partitioning schemes for stored tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from fundloom.schemas import TableSpec

GRAINS = ("day", "month", "year")
# The directory name Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning by date ``grain``, by ticker hash ``buckets``, or both.

    Jobs read and rewrite whole partitions, so choose values that keep each one to a few hundred megabytes
    at most. Tables without a date column are small and are not partitioned.
    """

    grain: str | None = None
    buckets: int | None = None

    def __post_init__(self) -> None:
        if self.grain not in (*GRAINS, None):
            raise ValueError(f"grain must be one of {GRAINS}, not {self.grain!r}")
        if self.buckets is not None and self.buckets < 1:
            raise ValueError(f"buckets must be positive, not {self.buckets}")

    def fitted_to(self, spec: TableSpec) -> PartitionLayout:
        """Drop partition levels that do not apply. A bucketed table updated per fund needs no date partitions."""
        if not spec.date_column:
            return PartitionLayout()
        return (
            PartitionLayout(buckets=self.buckets)
            if spec.by_fund and self.buckets
            else self
        )

    def levels(self, spec: TableSpec) -> dict[str, tuple[str, str]]:
        """Map each partition column to its source column and the SQL expression that derives it."""
        levels = {}
        if self.grain:
            period_expr = (
                spec.date_column
                if self.grain == "day"
                else f"trunc({spec.date_column}, '{self.grain}')"
            )
            levels["period"] = (spec.date_column, period_expr)
        if self.buckets:
            # Shuffles use the same hash, so each task writes to few buckets when data is partitioned by ticker.
            levels["bucket"] = ("ticker", f"pmod(hash(ticker), {self.buckets})")
        return levels

    def period_of(self, day: date) -> date:
        return {"year": day.replace(month=1, day=1), "month": day.replace(day=1)}.get(
            self.grain, day
        )


def parse_partition_path(path: str) -> dict[str, str | None]:
    """Parse a Hive-style partition path into a mapping of partition column to value."""
    pairs = (part.split("=") for part in path.split("/") if "=" in part)
    return {name: None if value == NULL_PARTITION else value for name, value in pairs}

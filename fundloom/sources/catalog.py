"""Register stored tables in the SQL catalog so that date filters benefit from partition pruning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from fundloom.schemas import TableSpec
from fundloom.sources.layouts import parse_partition_path


def sql_text(text: str | None) -> str:
    """Return an escaped SQL string literal, or NULL, for statements that do not support parameters."""
    return (
        "NULL"
        if text is None
        else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def register_external_partitions(
    spark: SparkSession,
    database: str,
    spec: TableSpec,
    grain: str | None,
    root: str,
    partition_dirs: Sequence[str],
) -> str:
    """Register ``partition_dirs`` under ``root`` as external table partitions and return a query over only those.

    At daily grain, the query's date column is the partition column itself. Coarser periods are joined to a
    list of their days, whose size is bounded by the calendar. A date filter then applies to that list, and
    dynamic partition pruning skips periods with no matching days. In both cases the query exposes no extra columns.
    """
    table_name = f"`{database}`.`{spec.name}_{'periods' if grain else 'files'}`"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({spec.ddl}) USING parquet "
        f"PARTITIONED BY (folder string{', period date' if grain else ''}) LOCATION {sql_text(root)}"
    )
    period_by_dir = {
        folder: parse_partition_path(folder).get("period") for folder in partition_dirs
    }
    if partition_dirs:
        partition_clauses = (
            f"PARTITION (folder = {sql_text(folder)}{f', period = {sql_text(period)}' if grain else ''}) "
            f"LOCATION {sql_text(f'{root}/{folder}')}"
            for folder, period in period_by_dir.items()
        )
        spark.sql(
            f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partition_clauses)}"
        )

    def build_select_list(date_expr: str | None = spec.date_column) -> str:
        return ", ".join(
            f"{date_expr} AS `{name}`" if name == spec.date_column else f"`{name}`"
            for name in spec.columns
        )

    partition_filter = (
        f"folder IN ({', '.join(map(sql_text, partition_dirs))})"
        if partition_dirs
        else "false"
    )
    if grain == "day":
        return f"SELECT {build_select_list('period')} FROM {table_name} WHERE {partition_filter}"
    if not partition_dirs or None in period_by_dir.values():
        return (
            f"SELECT {build_select_list()} FROM {table_name} WHERE {partition_filter}"
        )
    period_starts = ", ".join(
        f"DATE '{period}'" for period in sorted(set(period_by_dir.values()))
    )
    period_end = f"start + INTERVAL 1 {grain} - 1"
    days_sql = f"SELECT start, explode(sequence(start, {period_end})) AS day FROM VALUES {period_starts} periods(start)"
    return (
        f"SELECT /*+ BROADCAST(days) */ {build_select_list('days.day')} FROM {table_name} JOIN ({days_sql}) days "
        f"ON period = days.start AND {spec.date_column} = days.day WHERE {partition_filter}"
    )

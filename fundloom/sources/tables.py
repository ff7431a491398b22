"""Versioned, copy-on-write Parquet tables that remain readable during writes.

Overwriting a Parquet directory deletes the old data before the new data is complete, and is not
possible when the new data is derived from the old. Each write therefore goes to a new directory
under ``data/`` and is committed by a numbered manifest under ``versions/`` that lists the table's
directories. A run that fails before the commit changes nothing. Assumes a single writer per table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    pmod,
    substring_index,
    xxhash64,
)

from fundloom.operators.skew import BROADCAST_ROWS
from fundloom.schemas import TableSpec, to_ddl
from fundloom.sources.catalog import register_external_partitions
from fundloom.sources.files import HadoopDirectory
from fundloom.sources.layouts import PartitionLayout, parse_partition_path

LOAD_MODES = ("replace", "append")

# Number of ticker hash slices per partition. Rows in the same slice are colocated in the output files.
_SLICES = 32
# Small updates add small files. A partition that exceeds this file count is compacted by its next update.
_FILES_PER_PARTITION = 2 * _SLICES

Transform = Callable[[DataFrame], DataFrame]


def check_load_mode(mode: str) -> None:
    if mode not in LOAD_MODES:
        raise ValueError(f"mode must be one of {LOAD_MODES}, not {mode!r}")


@dataclass(frozen=True)
class _TableVersion:
    """Manifest of a table version. ``whole_writes`` lists the write IDs whose ``folders`` are all still active."""

    layout: PartitionLayout
    number: int = 0
    folders: list[str] = field(default_factory=list)
    whole_writes: list[str] = field(default_factory=list)
    adopted: str | None = None
    load_ids: list[str] = field(default_factory=list)


class Table:
    """A versioned table with a declared schema. :meth:`register` exposes it in the catalog ``database``.

    ``layout`` applies only at creation. It is persisted in the manifest, so later jobs need not specify it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        database: str | None = None,
        layout: PartitionLayout = PartitionLayout(),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.spec = spec
        self.database = database
        self._first_layout = layout.fitted_to(spec)
        self._versions = HadoopDirectory(spark, f"{self.path}/versions")
        self._data = HadoopDirectory(spark, f"{self.path}/data")

    @property
    def sql_name(self) -> str:
        return f"`{self.database}`.`{self.spec.name}`"

    def exists(self) -> bool:
        return self._current().number > 0

    def create(self, adopt: str | None = None) -> Table:
        """Create the table if it does not exist.

        ``adopt`` is the path of existing Parquet data to initialize from. It is read in place and never
        modified. The first rewrite copies it into the table's own layout.
        """
        if not self.exists():
            self._publish(
                _TableVersion(
                    self._first_layout,
                    adopted=adopt and HadoopDirectory(self.spark, adopt).path,
                )
            )
        return self

    def read(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Read the current rows from ``start`` to ``end`` inclusive, pruning partitions before file listing."""
        current = self._existing()
        if not (start or end):
            return self._scan(current.folders, current.adopted).drop(*self.spec.marks)
        start, end = start or date.min, end or date.max
        lower = str(current.layout.period_of(start))
        upper = str(end)
        folders = [
            folder
            for folder in current.folders
            if lower <= (parse_partition_path(folder).get("period") or lower) <= upper
        ]
        df = self._scan(folders, current.adopted).drop(*self.spec.marks)
        return df.filter(col(self.spec.date_column).between(str(start), upper))

    def read_funds(self, tickers: DataFrame) -> DataFrame:
        """Read the current rows for the given tickers, scanning only their buckets."""
        current = self._existing()
        df = self._scan(self._locate(current, tickers)[0], current.adopted).drop(
            *self.spec.marks
        )
        return df.join(tickers, "ticker", "left_semi")

    def replace(self, rows: DataFrame, clustered: bool = False) -> None:
        """Overwrite the table with ``rows``. ``clustered`` keeps their partitioning to avoid a shuffle."""
        current = self._current()
        self._swap(replace(current, adopted=None), current.folders, rows, clustered)

    def append(self, rows: DataFrame, load_id: str | None = None) -> None:
        """Append ``rows``. This is a no-op if ``load_id`` has already been committed."""
        current = self._current()
        if load_id not in current.load_ids:
            self._swap(
                replace(
                    current, load_ids=current.load_ids + ([load_id] if load_id else [])
                ),
                [],
                rows,
            )

    def load(
        self, rows: DataFrame, mode: str = "replace", load_id: str | None = None
    ) -> None:
        check_load_mode(mode)
        if mode == "replace":
            self.replace(rows)
        else:
            self.append(rows, load_id)

    def rewrite(
        self,
        transform: Transform,
        near: DataFrame | None = None,
        clustered: bool = False,
    ) -> None:
        """Replace the stored rows with the output of ``transform``, whose input includes the metadata columns.

        If ``near`` is given, only the partitions for its tickers and dates are read and rewritten. The
        caller must ensure that no other partition is affected.
        """
        current = self._existing()
        folders, count = (
            (current.folders, None) if near is None else self._locate(current, near)
        )
        if count != 0:
            self._rewrite(current, folders, transform, clustered)

    def update(self, keys: DataFrame, transform: Transform) -> int:
        """Apply a ``transform`` that updates or inserts only rows with these distinct ``keys``. Return the key count.

        If the keys are small enough to broadcast and match a minority of their partitions' rows, ``transform`` gets
        only the matching rows. Only directories with a match are rewritten, and their other rows are not shuffled.
        Otherwise ``transform`` gets the full partitions. Its output should be clustered by ticker.
        """
        current = self._existing()
        folders, count = self._locate(current, keys)
        if not count:
            return 0
        can_patch = count <= BROADCAST_ROWS and not current.adopted
        matched_folders = (
            self._folders_with_few_matches(folders, broadcast(keys), count)
            if can_patch
            else None
        )
        if matched_folders is None:
            self._rewrite(current, folders, transform, clustered=True)
        else:
            existing_df = self._scan(matched_folders)
            matched_df, unmatched_df = (
                existing_df.join(broadcast(keys), keys.columns, how)
                for how in ("left_semi", "left_anti")
            )
            self._swap(
                current,
                matched_folders,
                unmatched_df.unionByName(transform(matched_df)),
                clustered=True,
            )
        return count

    def rearrange(self, layout: PartitionLayout) -> None:
        """Rewrite the table with a new partition layout, e.g. to add buckets as it grows."""
        current = self._existing()
        self._rewrite(
            replace(current, layout=layout.fitted_to(self.spec)),
            current.folders,
            lambda rows: rows,
        )

    def register(self) -> str:
        """Register the table in the catalog and return its SQL name. Later writes refresh the registration.

        It is registered as a view over the active directories, so SQL readers also switch versions atomically.
        """
        current = self._existing()
        grain = current.layout.grain
        query = register_external_partitions(
            self.spark,
            self.database,
            self.spec,
            grain,
            self._data.path,
            current.folders,
        )
        if current.adopted:
            columns = ", ".join(f"`{name}`" for name in self.spec.columns)
            query += f" UNION ALL SELECT {columns} FROM parquet.`{current.adopted.replace('`', '``')}`"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.sql_name} AS {query}")
        return self.sql_name

    def unused_folders(self) -> list[str]:
        """Return the directories orphaned by older versions and failed runs, for a retention job to expire."""
        active_folders = set(self._existing().folders)
        data_dir = self._data
        folders_per_write = (
            data_dir.below(write_id, 2) or data_dir.below(write_id, 1) or [write_id]
            for write_id in data_dir.names("*")
        )
        return [
            f"{data_dir.path}/{folder}"
            for folders in folders_per_write
            for folder in folders
            if folder not in active_folders
        ]

    def _current(self) -> _TableVersion:
        if not (filename := self._versions.last_name("*.json")):
            return _TableVersion(self._first_layout)
        manifest = self._versions.read_json(filename)
        return _TableVersion(
            **manifest | {"layout": PartitionLayout(**manifest["layout"])}
        )

    def _existing(self) -> _TableVersion:
        current = self._current()
        if not current.number:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return current

    def _publish(self, version: _TableVersion) -> None:
        version = replace(version, number=version.number + 1)
        self._versions.publish_json(f"{version.number:012d}.json", asdict(version))
        if self.database and self.spark.catalog.tableExists(self.sql_name):
            self.register()

    def _locate(self, version: _TableVersion, rows: DataFrame) -> tuple[list[str], int]:
        """Return the partition directories for the tickers or dates in ``rows``, and the row count of ``rows``.

        The result collected to the driver is bounded by the number of date periods and buckets.
        """
        input_columns = rows.columns
        levels = {
            name: sql
            for name, (column, sql) in version.layout.levels(self.spec).items()
            if column in input_columns
        }
        counts = (
            rows.groupBy(*(expr(sql).cast("string") for sql in levels.values()))
            .count()
            .collect()
        )
        partition_counts = {tuple(values): count for *values, count in counts if count}
        folders = [
            folder
            for folder in version.folders
            if tuple(map(parse_partition_path(folder).get, levels)) in partition_counts
        ]
        return folders, sum(partition_counts.values())

    def _folders_with_few_matches(
        self, folders: list[str], keys: DataFrame, count: int
    ) -> list[str] | None:
        """Return the directories containing any of the keys, or None if the partitions should be fully rewritten."""
        existing_df = self._scan(folders)
        partitions = {folder.partition("/")[2] for folder in folders}
        if len(existing_df.inputFiles()) > _FILES_PER_PARTITION * len(partitions):
            return None
        if len(keys.columns) < len(self.spec.keys):
            # A partial key (ticker) matches many rows. Counting them is far cheaper than resolving each row's directory.
            count = max(
                count, existing_df.join(keys, keys.columns, "left_semi").count()
            )
        if 2 * count > existing_df.count():
            return None
        depth = folders[0].count("/") + 1
        folder_col = substring_index(
            substring_index("_metadata.file_path", "/", -depth - 1), "/", depth
        )
        key_folders_df = existing_df.select(*keys.columns, folder_col.alias("folder"))
        flagged_df = key_folders_df.join(
            keys.withColumn("matches", lit(True)), keys.columns, "left"
        )
        counts = (
            flagged_df.groupBy("folder").agg(F.count("matches"), F.count("*")).collect()
        )
        is_minority = (
            sum(2 * match_count - row_count for _, match_count, row_count in counts)
            <= 0
        )
        return (
            [name for name, match_count, _ in counts if match_count]
            if is_minority
            else None
        )

    def _scan(self, folders: Collection[str], adopted: str | None = None) -> DataFrame:
        paths = ([adopted] if adopted else []) + [
            f"{self._data.path}/{root}" for root in self._roots(folders)
        ]
        columns = {**self.spec.columns, **self.spec.marks}
        if not paths:
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
            )
            return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
        return self.spark.read.schema(to_ddl(columns)).parquet(
            *paths, recursiveFileLookup=bool(folders)
        )

    def _roots(self, folders: Collection[str]) -> list[str]:
        """Return the fewest paths covering exactly these directories, as Spark lists a few paths without a job."""
        current = self._current()
        active_counts, requested_counts = (
            Counter(map(_get_write_id, paths)) for paths in (current.folders, folders)
        )
        covered_writes = {
            write_id
            for write_id in current.whole_writes
            if requested_counts[write_id] == active_counts[write_id]
        }
        return sorted(
            {
                (
                    _get_write_id(folder)
                    if _get_write_id(folder) in covered_writes
                    else folder
                )
                for folder in folders
            }
        )

    def _rewrite(
        self,
        version: _TableVersion,
        folders: list[str],
        transform: Transform,
        clustered: bool = False,
    ) -> None:
        self._swap(
            replace(version, adopted=None),
            folders,
            transform(self._scan(folders, version.adopted)),
            clustered,
        )

    def _swap(
        self,
        version: _TableVersion,
        old_folders: Collection[str],
        rows: DataFrame,
        clustered: bool = False,
    ) -> None:
        """Write ``rows`` and commit a new version in which they replace ``old_folders``."""
        new_folders = self._write(rows, version.layout, clustered)
        whole_writes = {*version.whole_writes, *map(_get_write_id, new_folders)} - set(
            map(_get_write_id, old_folders)
        )
        folders = {*version.folders, *new_folders} - set(old_folders)
        self._publish(
            replace(version, folders=sorted(folders), whole_writes=sorted(whole_writes))
        )

    def _write(
        self, rows: DataFrame, layout: PartitionLayout, clustered: bool
    ) -> list[str]:
        spec = self.spec
        levels = layout.levels(self.spec)
        input_columns = rows.columns
        rows = rows.selectExpr(
            *(f"CAST(`{name}` AS {dtype})" for name, dtype in spec.columns.items()),
            *(name for name in spec.marks if name in input_columns),
            *(f"{sql} AS {name}" for name, (_, sql) in levels.items()),
        )
        if not clustered:
            # Rebalancing coalesces small slices and splits skewed ones, producing evenly sized files.
            sliced_df = rows.withColumn(
                "slice",
                pmod(xxhash64(spec.keys[0]), lit(1 if layout.buckets else _SLICES)),
            )
            rows = sliced_df.hint("rebalance", *levels, "slice").drop("slice")
        write_id = self._data.fresh_name()
        writer = rows.sortWithinPartitions(*levels, *spec.keys).write.option(
            "maxRecordsPerFile", 0
        )
        writer.parquet(f"{self._data.path}/{write_id}", partitionBy=list(levels))
        return self._data.below(write_id, len(levels))


def _get_write_id(folder: str) -> str:
    return folder.partition("/")[0]

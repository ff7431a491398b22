"""The three data lake layers: the store, and the warehouse's raw and analytics layers."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundloom.schemas import FUND_UNIVERSE, LATEST_METRICS, STORE_TABLES, TableSpec
from fundloom.session import new_scratch_dir
from fundloom.sources.catalog import sql_text
from fundloom.sources.files import HadoopDirectory
from fundloom.sources.layouts import PartitionLayout
from fundloom.sources.tables import Table

# Sized for roughly 10,000 funds. See :class:`PartitionLayout` for sizing guidance.
DEFAULT_LAYOUT = PartitionLayout(grain="year", buckets=8)

# Replaces the lake name in persisted view definitions, so they can be restored under any name.
_LAKE_PREFIX_PLACEHOLDER = "`{lake}_"


@dataclass(frozen=True)
class Layer:
    """A directory of tables, with a catalog database that exposes them as SQL views."""

    spark: SparkSession
    root: str
    lake_name: str
    name: str
    layout: PartitionLayout

    @property
    def path(self) -> str:
        return f"{self.root}/{self.name}"

    @property
    def database(self) -> str:
        return f"{self.lake_name}_{self.name}"

    def table(self, spec: TableSpec) -> Table:
        return Table(
            self.spark, f"{self.path}/{spec.name}", spec, self.database, self.layout
        )

    def read(
        self, spec: TableSpec, start: date | None = None, end: date | None = None
    ) -> DataFrame:
        return self.table(spec).read(start, end)

    def create(self) -> Layer:
        """Create the layer's database if it does not exist."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {sql_text(self.path)}"
        )
        return self

    def ensure_tables(self, specs: tuple[TableSpec, ...] = STORE_TABLES) -> list[Table]:
        """Create the layer and any missing tables. Existing data is not modified."""
        self.create()
        return [self.table(spec).create() for spec in specs]

    def replace_view(self, name: str, query: str) -> None:
        """Create or replace a catalog view and persist its definition for later sessions."""
        self._define_view(name, query)
        version, definitions = self._view_definitions()
        updated_definitions = definitions | {
            name: query.replace(f"`{self.lake_name}_", _LAKE_PREFIX_PLACEHOLDER)
        }
        if updated_definitions != definitions:
            self._views().publish_json(f"{version + 1:012d}.json", updated_definitions)

    def has_view(self, name: str) -> bool:
        """Return whether any session has persisted a definition for this view."""
        return name in self._view_definitions()[1]

    def view(self, name: str) -> DataFrame:
        return self.spark.table(f"`{self.database}`.`{name}`")

    def restore_views(self) -> list[str]:
        """Register the layer's current tables and views in this session's catalog and return their names."""
        tables = [
            table
            for table in map(self.table, (*STORE_TABLES, LATEST_METRICS, FUND_UNIVERSE))
            if table.exists()
        ]
        definitions = self._view_definitions()[1]
        self.create()
        for table in tables:
            table.register()
        for name, query in definitions.items():
            self._define_view(
                name, query.replace(_LAKE_PREFIX_PLACEHOLDER, f"`{self.lake_name}_")
            )
        return [
            f"{self.database}.{name}"
            for name in (*(table.spec.name for table in tables), *definitions)
        ]

    def replace_table(self, spec: TableSpec, df: DataFrame) -> Table:
        """Create or replace a table from a DataFrame and register it in the catalog."""
        table = self.table(spec)
        table.replace(df, clustered=True)
        table.register()
        return table

    def unused_folders(self) -> list[str]:
        """Return the data directories no longer referenced by any table in the layer."""
        tables = (
            self.table(TableSpec(name, {}))
            for name in HadoopDirectory(self.spark, self.path).names("*")
        )
        return [
            folder
            for table in tables
            if table.exists()
            for folder in table.unused_folders()
        ]

    def _define_view(self, name: str, query: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW `{self.database}`.`{name}` AS {query}")

    def _views(self) -> HadoopDirectory:
        return HadoopDirectory(self.spark, f"{self.path}/_views")

    def _view_definitions(self) -> tuple[int, dict[str, str]]:
        """Return the latest version number and its view definitions, in creation order."""
        filename = self._views().last_name("*.json")
        return (
            (int(filename.removesuffix(".json")), self._views().read_json(filename))
            if filename
            else (0, {})
        )


class Lake:
    """The layers of one deployment under a root directory. ``name`` prefixes their database names.

    New tables use ``layout``. The raw layer is read by date, so its tables use only the date grain.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str = "funds",
        layout: PartitionLayout = DEFAULT_LAYOUT,
    ):
        self.spark = spark
        self.root = HadoopDirectory(spark, root).path
        self.name = name
        self.store = Layer(spark, self.root, name, "store", layout)
        self.raw = Layer(spark, self.root, name, "raw", PartitionLayout(layout.grain))
        self.analytics = Layer(spark, self.root, name, "analytics", layout)
        self.layers = (self.store, self.raw, self.analytics)

    @classmethod
    def scratch(
        cls, spark: SparkSession, layout: PartitionLayout = DEFAULT_LAYOUT
    ) -> Lake:
        """Create an empty lake in the session's shared scratch directory, for trial runs."""
        root = new_scratch_dir(spark)
        return cls(spark, root, root.rsplit("/", 1)[-1], layout)

    def restore_views(self) -> list[str]:
        """Register all views defined by earlier sessions in the current one. No data is written."""
        return [name for layer in self.layers for name in layer.restore_views()]

"""Readers for input tables, each stored as a ``NAME.parquet`` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundloom.schemas import DIVIDENDS, FEEDS, FUNDS, PRICES, Feed, TableSpec
from fundloom.session import get_shuffle_partitions
from fundloom.sources.lake import DEFAULT_LAYOUT, Lake, Layer
from fundloom.sources.layouts import PartitionLayout


class Inputs:
    """Reads the tables in an input directory with their declared schemas.

    If ``store`` is set, prices and dividends are read from its current table versions instead.

    Parsing a response costs far more than shuffling it, so landing tables are first repartitioned evenly
    across the shuffle partitions. Disable ``spread_landings`` if they already have many evenly sized files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        store: Layer | None = None,
        spread_landings: bool = True,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.store = store
        self.spread_landings = spread_landings

    @classmethod
    def of(cls, spark: SparkSession, tables: Tables) -> Inputs:
        return tables if isinstance(tables, cls) else cls(spark, tables)

    def path(self, spec: TableSpec) -> str:
        return f"{self.folder}/{spec.name}.parquet"

    def read(self, spec: TableSpec) -> DataFrame:
        if self.store and spec in (PRICES, DIVIDENDS):
            return self.store.read(spec)
        return self.spark.read.schema(spec.ddl).parquet(self.path(spec))

    def stream(self, spec: TableSpec, files_per_batch: int = 1000) -> DataFrame:
        """Read the table's directory as a streaming file source."""
        reader = self.spark.readStream.schema(spec.ddl).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(self.path(spec))

    @property
    def funds(self) -> DataFrame:
        return self.read(FUNDS)

    @property
    def prices(self) -> DataFrame:
        return self.read(PRICES)

    @property
    def dividends(self) -> DataFrame:
        return self.read(DIVIDENDS)

    def landing(self, feed: Feed) -> DataFrame:
        """Read all responses from a feed's landing table."""
        responses_df = self.read(feed.landing)
        return (
            responses_df.repartition(get_shuffle_partitions(responses_df), "batch_seq")
            if self.spread_landings
            else responses_df
        )

    def landings(self) -> list[tuple[Feed, DataFrame]]:
        return [(feed, self.landing(feed)) for feed in FEEDS]

    def seed(self, layer: Layer) -> None:
        """Initialize a layer's missing price and dividend tables from these inputs, which are never modified."""
        for spec in (PRICES, DIVIDENDS):
            table = layer.table(spec)
            if not self.store:
                table.create(adopt=self.path(spec))
            elif not self.store.table(spec).exists():
                table.create()
            elif not table.exists():
                table.replace(self.read(spec))

    def working_lake(self, layout: PartitionLayout = DEFAULT_LAYOUT) -> Lake:
        """Create a scratch lake whose store is seeded with the input prices and dividends."""
        lake = Lake.scratch(self.spark, layout)
        self.seed(lake.store)
        return lake


# Query input: a directory path, or an Inputs instance that may also reference a store.
Tables = str | Inputs

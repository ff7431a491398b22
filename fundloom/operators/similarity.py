"""Find funds with highly correlated returns.

Each fund's recent returns become a centred unit vector, so that a correlation is a dot product.
Funds are partitioned into tiles of bounded size. Each task multiplies a pair of tiles and keeps only
the requested results. Fund pairs are never materialized as rows unless they are part of the result,
and a large group of identical funds is spread over as many tiles as needed. Tiles are built from
clusters, so that tile pairs too far apart to affect the result can be pruned.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    aggregate,
    array_max,
    array_min,
    array_repeat,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    row_number,
    sequence,
    split,
    sqrt,
    stack,
    struct,
    transform,
    try_element_at,
    xxhash64,
    zip_with,
)

from fundloom.functions import tiles
from fundloom.functions.finance import TRADING_DAYS_PER_YEAR
from fundloom.operators.components import find_component_roots
from fundloom.operators.metrics import filter_valid_returns
from fundloom.operators.skew import broadcast_if_small, salted_join
from fundloom.session import checkpoint

LOOKALIKE_CORRELATION = 0.98

# Funds per matrix multiplication, and maximum funds per tile: about 32 MB of correlations or of series.
BLOCK_SIZE = 2048
MAX_TILE_SIZE = 16_384

# Every task holds all centroids. Beyond this many tiles, a cluster is split into several tiles.
_MAX_CENTROIDS = 1024
_BUCKETS_PER_TILE = 16
_ROUNDING_TOLERANCE = 1e-8
_PAIR_SCHEMA = "ticker string, peer string, correlation double"


def build_return_vectors(
    returns: DataFrame, days: int = TRADING_DAYS_PER_YEAR, min_returns: int = 200
) -> DataFrame:
    """Return each eligible fund's ``series`` over the last ``days`` trading dates, as a centred unit vector.

    Missing or invalid returns are filled with 0. A fund is eligible if it has at least ``min_returns``
    valid returns in that period and its series is not constant.
    """
    latest_dates = (
        returns.select("trade_date").distinct().orderBy(desc("trade_date")).limit(days)
    )
    dates = sorted(str(row.trade_date) for row in latest_dates.collect())
    returns_by_date = map_from_entries(
        collect_list(struct("trade_date", "daily_return_tri"))
    )
    calendar = split(lit(",".join(dates)), ",").try_cast("array<date>")
    filled = transform(
        calendar, lambda day: coalesce(try_element_at("by_date", day), lit(0.0))
    )
    values = col("series")
    return checkpoint(
        filter_valid_returns(returns)
        .filter(col("trade_date") >= array_min(calendar))
        .groupBy("ticker")
        .agg(returns_by_date.alias("by_date"))
        .filter(F.size("by_date") >= min_returns)
        .select("ticker", filled.alias("series"))
        .filter(array_min("series") < array_max("series"))
        .withColumn(
            "series",
            _map_with_scalar(
                values,
                _array_sum(values) / F.size(values),
                lambda value, mean: value - mean,
            ),
        )
        .withColumn(
            "series",
            _map_with_scalar(
                values, sqrt(_dot(values, values)), lambda value, norm: value / norm
            ),
        )
    )


def correlated_peers(
    series: DataFrame,
    count: int = 5,
    tile_size: int | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each fund's exact top ``count`` peers by correlation. Ties are broken by ascending ticker.

    Each tile is compared with itself first, then with the tiles that could hold a better peer for one of its funds.
    """
    tiling = Tiling(series, tile_size)
    rank_window = Window.partitionBy("ticker").orderBy(desc("correlation"), "peer")

    def find_peers(tile_assignments: DataFrame) -> DataFrame:
        return _meet(
            tile_assignments,
            lambda funds: tiles.find_top_peers(funds, count, block_size),
            _PAIR_SCHEMA,
        )

    def select_top_peers(pairs: DataFrame) -> DataFrame:
        ranked = pairs.select(
            "ticker",
            row_number().over(rank_window).alias("place"),
            "peer",
            "correlation",
        )
        return ranked.filter(col("place") <= count)

    local_peers = find_peers(tiling.funds.withColumn("partner", col("tile")))
    if tiling.tile_count == 1:
        return select_top_peers(local_peers)
    local_peers = checkpoint(select_top_peers(local_peers))
    funds_with_cutoff = tiling.funds.join(
        local_peers.filter(col("place") == count), "ticker", "left"
    )
    candidates = tiling.meetings(
        funds_with_cutoff, coalesce("correlation", lit(-1.0))
    ).filter("tile != partner")
    symmetric_pairs = candidates.select(
        stack(lit(2), "tile", "partner", "partner", "tile").alias("tile", "partner")
    )
    cross_tile_peers = find_peers(
        tiling.funds.join(broadcast_if_small(symmetric_pairs.distinct()), "tile")
    )
    return select_top_peers(local_peers.drop("place").unionByName(cross_tile_peers))


def lookalike_groups(
    series: DataFrame,
    threshold: float = LOOKALIKE_CORRELATION,
    tile_size: int | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Group funds into exact connected components, linking pairs with a correlation of at least ``threshold``.

    A group is identified by its smallest ticker. ``links`` counts a fund's direct neighbours.
    """
    tiling = Tiling(series, tile_size)
    local_components = checkpoint(
        _meet(
            tiling.meetings(tiling.funds, lit(threshold)),
            lambda funds: tiles.find_local_components(funds, threshold, block_size),
            "ticker string, anchor string, links bigint",
        )
    )
    roots = find_component_roots(
        local_components.select("ticker", "anchor")
    ).withColumnRenamed("node", "ticker")
    members = checkpoint(
        series.select("ticker", lit(0).alias("links"))
        .unionByName(local_components.drop("anchor"))
        .unionByName(roots, allowMissingColumns=True)
        .groupBy("ticker")
        .agg(
            coalesce(F.min("root"), "ticker").alias("group_ticker"),
            F.sum("links").alias("links"),
        )
    )
    sizes = members.groupBy("group_ticker").agg(F.count("*").alias("group_size"))
    return salted_join(members, sizes, "group_ticker", "ticker").select(
        "ticker", "group_ticker", "group_size", "links"
    )


def approx_lookalike_pairs(
    series: DataFrame,
    threshold: float = LOOKALIKE_CORRELATION,
    miss_rate: float = 0.005,
    seed: int = 0,
    tile_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find nearly all pairs with a correlation of at least ``threshold``, using locality-sensitive hashing (LSH).

    Funds are compared if they share a random-hyperplane signature in any band (Charikar, 2002).
    Signature length grows with the fund count, and bands are added until a pair exactly at the
    threshold is missed with probability at most ``miss_rate``. Rare signatures share a bucket to
    amortize the overhead of each matrix product. Every returned pair is verified.
    """
    fund_count = max(1, series.count())
    bits = max(8, round(1.25 * math.log2(fund_count)))
    collision_probability = (1 - _max_angle(threshold) / math.pi) ** bits
    bands = math.ceil(math.log(miss_rate) / math.log1p(-collision_probability))
    buckets_per_band = math.ceil(_BUCKETS_PER_TILE * fund_count / tile_size)

    @arrow_udf("array<bigint>")
    def compute_signatures(vectors: pa.Array) -> pa.Array:
        return tiles.compute_hyperplane_signatures(vectors, bands, bits, seed)

    buckets = transform(
        compute_signatures("series"),
        lambda signature: pmod(xxhash64(signature), buckets_per_band),
    )
    hashed = checkpoint(series.withColumn("buckets", buckets))
    bucket_key = ["band", "bucket"]
    bucketed = hashed.select("*", posexplode("buckets").alias(*bucket_key))
    with_bucket_counts = bucketed.join(
        broadcast_if_small(bucketed.groupBy(*bucket_key).count()), bucket_key
    )
    tile_assignments = _replicate_to_all_tiles(
        with_bucket_counts, ceil(col("count") / tile_size)
    )
    pairs = _meet(
        tile_assignments,
        lambda funds: tiles.find_new_correlated_pairs(funds, threshold, tile_size),
        _PAIR_SCHEMA,
        *bucket_key,
    )
    return pairs.select(
        least("ticker", "peer").alias("ticker_a"),
        greatest("ticker", "peer").alias("ticker_b"),
        "correlation",
    )


class Tiling:
    """Assign each of ``funds`` to a ``tile`` of at most about ``tile_size`` funds, all from one cluster.

    Clustering affects only how many tile pairs are pruned, never the results.
    """

    def __init__(self, series: DataFrame, tile_size: int | None = None):
        fund_count = series.count()
        tile_size = tile_size or _choose_tile_size(series, fund_count)
        self.funds = series.withColumn("tile", lit(0))
        self.tile_count = 1
        if fund_count <= tile_size:
            return

        kmeans = KMeans(
            k=min(math.ceil(fund_count / tile_size), _MAX_CENTROIDS),
            seed=0,
            initSteps=3,
            maxIter=5,
        )
        model = kmeans.fit(series.select(array_to_vector("series").alias("features")))
        # Drop very small clusters, whose funds would find too few local peers to prune any other tile.
        sizes = np.array(model.summary.clusterSizes[: len(model.clusterCenters())])
        centroids = np.array(model.clusterCenters())[4 * sizes >= tile_size]
        centroids /= np.maximum(
            np.linalg.norm(centroids, axis=1, keepdims=True), np.finfo(float).tiny
        )

        @arrow_udf("cluster bigint, angle double")
        def assign_cluster(vectors: pa.Array) -> pa.Array:
            return tiles.assign_nearest_centroids(vectors, centroids)

        clustered = checkpoint(
            series.withColumn("nearest", assign_cluster("series")).select(
                *series.columns, "nearest.*"
            )
        )
        radii = np.zeros(len(centroids))
        tile_counts = np.zeros(len(centroids), int)
        for cluster, size, radius in (
            clustered.groupBy("cluster").agg(F.count("*"), F.max("angle")).collect()
        ):
            radii[cluster], tile_counts[cluster] = radius, math.ceil(size / tile_size)
        tiles_in_cluster = get(lit(tile_counts.tolist()), "cluster")
        first_tile = (
            get(lit(tile_counts.cumsum().tolist()), "cluster") - tiles_in_cluster
        )
        self.funds = clustered.select(
            *series.columns,
            (first_tile + pmod(xxhash64("ticker"), tiles_in_cluster)).alias("tile"),
        )
        self.tile_count = int(tile_counts.sum())
        self._clusters = (centroids, radii, tile_counts)

    def meetings(self, funds: DataFrame, correlation: Column) -> DataFrame:
        """Replicate each fund to every ``partner`` tile that may hold a peer reaching ``correlation`` after rounding."""
        if self.tile_count == 1:
            return funds.withColumn("partner", lit(0))
        clusters = self._clusters

        @arrow_udf("array<bigint>")
        def find_partner_tiles(vectors: pa.Array, max_angle: pa.Array) -> pa.Array:
            return tiles.find_candidate_tiles(vectors, max_angle, *clusters)

        max_angle = acos(greatest(correlation - _ROUNDING_TOLERANCE, lit(-1.0)))
        return funds.withColumn(
            "partner", explode(find_partner_tiles("series", max_angle))
        )


def _choose_tile_size(series: DataFrame, fund_count: int) -> int:
    """Choose the largest tile size that leaves about four tile pairs per core, as funds are shuffled once per tile."""
    cores = series.sparkSession.sparkContext.defaultParallelism
    return min(
        MAX_TILE_SIZE, max(BLOCK_SIZE, math.ceil(fund_count / math.sqrt(8 * cores)))
    )


def _meet(
    tile_assignments: DataFrame,
    compare: Callable[[pa.Table], pa.Table],
    schema: str,
    *scope: str,
) -> DataFrame:
    """Run ``compare`` once for each unordered pair of ``tile`` and ``partner``."""
    keyed = tile_assignments.withColumns(
        {"lesser": least("tile", "partner"), "greater": greatest("tile", "partner")}
    )
    return keyed.groupBy(*scope, "lesser", "greater").applyInArrow(compare, schema)


def _replicate_to_all_tiles(series: DataFrame, tile_count: Column) -> DataFrame:
    """Hash-partition funds into ``tile_count`` tiles, and replicate each fund to every tile."""
    tiled = series.withColumn("tile", pmod(xxhash64("ticker"), tile_count))
    return tiled.withColumn("partner", explode(sequence(lit(0), tile_count - 1)))


def _max_angle(threshold: float) -> float:
    """Return the maximum angle between two series whose correlation still rounds to ``threshold``."""
    return math.acos(threshold - _ROUNDING_TOLERANCE)


def _map_with_scalar(
    values: Column, number: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine each array element with a scalar. Using ``transform`` would recompute the scalar per element."""
    return zip_with(values, array_repeat(number, F.size(values)), combine)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _dot(left: Column, right: Column) -> Column:
    return _array_sum(zip_with(left, right, lambda x, y: x * y))

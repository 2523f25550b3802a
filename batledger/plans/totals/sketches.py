"""Approximate aggregates from fixed-size sketches, computed in one pass with minimal shuffle."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    xxhash64,
)

from batledger.functions.columns import all_not_null
from batledger.functions.eras import decade
from batledger.functions.rates import RATE_NAMES, row_rates
from batledger.operators.shaping import filter_regulars
from batledger.sources.datasets import Datasets
from batledger.sources.scratch import create_scratch_folder

# 2**14 HyperLogLog buckets give a standard error of 0.8%.
HLL_BUCKET_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# A frequent-items sketch with this many counters has a count error below 0.05% of the rows.
FREQUENT_ITEM_COUNTERS = 10_000
KEY_COLUMNS = ["playerid", "teamid", "yearid", "lgid"]


def build_player_sketches(records: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of player IDs for each league and decade."""
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("playerid"), HLL_BUCKET_BITS)
    return (
        records.filter(all_not_null(["playerid", "yearid", "lgid"]))
        .groupBy("lgid", decade().alias("decade"))
        .agg(sketch.alias("sketch"))
    )


def append_player_sketches(records: DataFrame, folder: str) -> DataFrame:
    """Append sketches to `folder` and return all stored ones. Duplicates do not inflate counts."""
    sketches = build_player_sketches(records)
    sketches.write.mode("append").parquet(folder)
    return records.sparkSession.read.schema(sketches.schema).parquet(folder)


def estimate_distinct_players(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct players per league and decade, with all subtotals."""
    player_count = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.cube("lgid", "decade").agg(player_count.alias("players"))


def estimate_rate_quantiles(seasons: DataFrame) -> DataFrame:
    """Estimate yearly quantiles of each rate among regular players, without interpolation."""
    estimates = percentile_approx("rate", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        filter_regulars(seasons)
        .withColumns(row_rates())
        .unpivot("yearid", RATE_NAMES, "metric", "rate")
        .filter(col("rate").isNotNull())
        .groupBy("yearid", "metric")
        .agg(
            count("*").alias("seasons"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_frequent_keys(records: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Find all key values with a frequency of at least `min_support`, and none below half of it."""
    if min_support < 20 / FREQUENT_ITEM_COUNTERS:
        raise ValueError("The sketch is too coarse for so small a share.")
    threshold = 0.75 * min_support
    max_items = math.ceil(1 / threshold)
    top_k_exprs = (
        expr(
            f"approx_top_k(string({name}), {max_items}, {FREQUENT_ITEM_COUNTERS})"
        ).alias(name)
        for name in KEY_COLUMNS
    )
    return (
        records.agg(count("*").alias("rows"), *top_k_exprs)
        .unpivot("rows", KEY_COLUMNS, "column_name", "top")
        .select("rows", "column_name", inline("top").alias("key_value", "row_estimate"))
        .filter(col("key_value").isNotNull())
        .filter(col("row_estimate") >= threshold * col("rows"))
        .drop("rows")
    )


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct player counts per league and decade from stored sketches."""
    folder = create_scratch_folder(spark, "sketches").path
    return estimate_distinct_players(
        append_player_sketches(Datasets(spark, data_dir).records, folder)
    )


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of the three rates among each season's regular players."""
    return estimate_rate_quantiles(Datasets(spark, data_dir).seasons)


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-frequency key values in the batting feed, such as placeholder IDs."""
    return find_frequent_keys(Datasets(spark, data_dir).records)

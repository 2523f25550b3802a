"""Cell-level corrections to the season table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from batledger.functions.columns import all_not_null
from batledger.functions.rates import row_rates
from batledger.operators.keys import get_latest_per_key
from batledger.operators.upsert import RangePartitioning, upsert_cells
from batledger.schemas import CELL_KEY, COUNTS, SEASON_KEY

# For each cell, the patch that sorts highest by these columns applies, regardless of arrival order.
WRITE_ORDER = ["written_at", "patch_id"]


def _rejection_reason() -> Column:
    is_valid_stat = coalesce(col("stat").isin(COUNTS), lit(False))
    return when(~all_not_null(SEASON_KEY), "key").when(~is_valid_stat, "stat")


def filter_valid_patches(patches: DataFrame) -> DataFrame:
    """Keep patches with a non-null key whose `stat` exactly matches a count column; drop `note`."""
    return patches.filter(_rejection_reason().isNull()).drop("note")


def filter_invalid_patches(patches: DataFrame) -> DataFrame:
    """Return invalid patches with their rejection `reason`: `key` or `stat`."""
    return patches.withColumn("reason", _rejection_reason()).filter(
        col("reason").isNotNull()
    )


def get_latest_patches(patches: DataFrame) -> DataFrame:
    """Return the latest valid patch for each cell."""
    return get_latest_per_key(filter_valid_patches(patches), CELL_KEY, WRITE_ORDER)


def apply_patches(
    seasons: DataFrame,
    latest_patches: DataFrame,
    ranges: RangePartitioning | None = None,
) -> DataFrame:
    """Upsert the latest patches into `seasons`, inserting a row for each new season key."""
    return upsert_cells(seasons, latest_patches, SEASON_KEY, COUNTS, ranges=ranges)


def apply_patches_and_rates(seasons: DataFrame, latest_patches: DataFrame) -> DataFrame:
    """Like `apply_patches`, but also recompute rates for the patched seasons."""
    return upsert_cells(
        seasons, latest_patches, SEASON_KEY, COUNTS, derived=row_rates()
    )

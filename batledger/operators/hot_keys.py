"""Data skew handling: a single shuffle for regular keys and a separate path for hot keys.

A per-player transformation needs only one shuffle once rows are partitioned by player, regardless
of how many steps it has. However, a placeholder id with a third of all rows would then land in one
task. Hot keys are therefore detected first, and only they use the skew-safe path, where each step
aggregates and shuffles by its own finer-grained key.

On the regular path, all steps hold their rows in the same task at once. The partition count is
therefore derived from the row count, not from session settings or the compressed shuffle size. The
same applies to the tasks that sort hot players' stints, whose number also grows with the data.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from batledger.functions.columns import all_not_null
from batledger.operators.keys import get_current_stints
from batledger.operators.sizing import repartition_by_key
from batledger.schemas import PLAYER_KEY, STINT_KEY

# Approximate row count above which a key is considered hot.
HOT_KEY_ROWS = 30_000

# Maximum number of hot keys to list individually. Above this, all keys are treated as hot.
MOST_HOT_KEYS = 1000

# Target rows per task for regular keys. Sorting and aggregating them takes a few hundred MB.
ROWS_PER_TASK = 250_000

_SAMPLED_PER_HOT_KEY = 100


def transform_with_skew_split(
    rows: DataFrame, key: list[str], transform: Callable[[DataFrame, bool], DataFrame]
) -> DataFrame:
    """Apply `transform(df, is_hot)`, which must process each key independently, to all rows.

    Rows with regular keys are passed in partitioned by `key`. Hot keys are estimated from a
    sample; the estimate only selects each key's execution path and does not affect the result.
    """
    key_hash = xxhash64(*key)
    hot_hashes, regular_count = _estimate_hot_values(rows, key_hash)
    if len(hot_hashes) > MOST_HOT_KEYS:
        return transform(rows, True)
    if not hot_hashes:
        return transform(
            repartition_by_key(rows, key, regular_count, ROWS_PER_TASK), False
        )
    is_hot = key_hash.isin(hot_hashes)
    regular_df = transform(
        repartition_by_key(rows.filter(~is_hot), key, regular_count, ROWS_PER_TASK),
        False,
    )
    return regular_df.unionByName(transform(rows.filter(is_hot), True))


def aggregate_per_player(
    records: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `aggregate`, which must process each player independently, to the current stints."""

    def aggregate_stints(df: DataFrame, is_hot: bool) -> DataFrame:
        return aggregate(
            _repartition_current_stints(df) if is_hot else get_current_stints(df)
        )

    return transform_with_skew_split(records, PLAYER_KEY, aggregate_stints)


def _repartition_current_stints(records: DataFrame) -> DataFrame:
    """Return current stints in bounded partitions, deduplicating hot stints before the shuffle."""
    valid_df = records.filter(all_not_null(STINT_KEY))
    return transform_with_skew_split(
        valid_df, STINT_KEY, lambda df, _: get_current_stints(df)
    )


def _estimate_hot_values(rows: DataFrame, value: Column) -> tuple[list[int], int]:
    """Estimate the hot values of a non-null column and the number of rows with other values."""
    fraction = min(1.0, _SAMPLED_PER_HOT_KEY / HOT_KEY_ROWS)
    counts = (
        rows.select(value.alias("value"))
        .sample(fraction, seed=0)
        .rollup("value")
        .count()
    )
    frequent = counts.filter(col("count") > fraction * HOT_KEY_ROWS).orderBy("value")
    sample_counts = dict(frequent.take(MOST_HOT_KEYS + 2))
    sample_size = sample_counts.pop(None, 0)
    return list(sample_counts), round(
        (sample_size - sum(sample_counts.values())) / fraction
    )

"""Top-N selection, deduplication and validation by key."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    count,
    desc_nulls_last,
    lit,
    max_by,
    rank,
    row_number,
    struct,
    when,
)

from batledger.functions.columns import ColumnOrName, all_not_null
from batledger.schemas import STINT_KEY

# The current version of a stint is the one that sorts highest by these columns.
REVISION_ORDER = ["revised_at", "record_id"]


def top_n_by_row_number(
    df: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first `n` rows per key, with the row number in `place`.

    Spark applies a row number filter within each task before the shuffle, so each task shuffles
    at most `n` rows per key, even for skewed keys.
    """
    return _top_n_per_key(df, key, order, row_number(), n)


def top_n_by_rank(
    df: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Like `top_n_by_row_number`, but tied rows share a rank and are all kept."""
    return _top_n_per_key(df, key, order, rank(), n)


def _top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[ColumnOrName],
    rank_expr: Column,
    n: int,
) -> DataFrame:
    ranked_df = df.withColumn(
        "place", rank_expr.over(Window.partitionBy(*key).orderBy(*order))
    )
    return ranked_df.filter(col("place") <= n)


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts highest by `order`. Nulls sort lowest."""
    return top_n_by_row_number(
        df, key, [desc_nulls_last(name) for name in order], 1
    ).drop("place")


def get_current_stints(records: DataFrame) -> DataFrame:
    """Return the latest version of each stint, dropping records with a null key column."""
    return get_latest_per_key(
        records.filter(all_not_null(STINT_KEY)), STINT_KEY, REVISION_ORDER
    )


def get_stint_changes(
    records: DataFrame, stats: Column, is_existing: Column
) -> DataFrame:
    """Return each stint's latest `stats` among existing records (`old`) and all records (`new`).

    `old` is null for a stint with no existing record. Stints with unchanged stats are dropped.
    A single aggregation selects both versions, which avoids a join.
    """
    revision = struct(*REVISION_ORDER)
    return (
        records.filter(all_not_null(STINT_KEY))
        .groupBy(*STINT_KEY)
        .agg(
            max_by(stats, when(is_existing, revision)).alias("old"),
            max_by(stats, revision).alias("new"),
        )
        .filter(~col("old").eqNullSafe(col("new")))
    )


def require_non_null_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return `df` with a lazy assertion that fails the job if any key column is null."""
    check = assert_true(
        all_not_null(key), f"A row has a null in its key ({', '.join(key)})."
    )
    return df.filter(check.isNull())


def require_unique_keys(
    df: DataFrame, key: Sequence[str], per: Column | None = None
) -> Counter:
    """Raise on duplicate keys. In the same pass, count rows by `per`, a coarser key grouping."""
    key_counts = df.groupBy(*key).count()
    grouped = key_counts.groupBy(lit(per).alias("part"))
    group_stats = grouped.agg(
        count("*").alias("rows"), F.max("count").alias("copies")
    ).collect()
    if any(row.copies > 1 for row in group_stats):
        duplicate_key = key_counts.filter(col("count") > 1).select(*key).first()
        raise ValueError(f"A key occurs more than once: {duplicate_key.asDict()}")
    return Counter({row.part: row.rows for row in group_stats})

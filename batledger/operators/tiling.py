"""A many-to-many equi-join that distributes skewed keys across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

TILE_ROWS = 1000


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: list[str],
    size: str,
    tile_rows: int | None = None,
    same_rows: bool = False,
) -> DataFrame:
    """Inner join on `key`. Both sides must have the per-key row count in the `size` column.

    Adaptive query execution detects skew by input size, so it misses keys with small input and
    huge output. This join salts each large key into a grid of tiles, each joining about
    `tile_rows` rows from either side. Small keys have one tile and are not replicated.

    Set `same_rows` for a self-join whose sides differ only in column names. Tiles (i, j) and (j, i)
    then share a task, so both sides are partitioned identically and Spark reuses one shuffle.
    """
    num_salts = ceil(col(size) / (tile_rows or TILE_ROWS))

    def salt_and_replicate(
        rows: DataFrame, salt_col: str, replica_col: str
    ) -> DataFrame:
        salted = rows.withColumn(salt_col, pmod(xxhash64(*rows.columns), num_salts))
        return salted.withColumn(
            replica_col, explode(sequence(lit(0), num_salts - 1))
        ).drop(size)

    left = salt_and_replicate(left, "_row", "_column")
    right = salt_and_replicate(right, "_column", "_row")
    if same_rows:
        left = _fold_tile_grid(left, "_row", "_left")
        right = _fold_tile_grid(right, "_column", "_right")
    # Force a sort-merge join, since a broadcast join would not redistribute the tiles.
    joined = left.join(right.hint("merge"), [*key, "_row", "_column"])
    if same_rows:
        joined = joined.filter("_left != _right OR _row = _column").drop(
            "_left", "_right"
        )
    return joined.drop("_row", "_column")


def _fold_tile_grid(rows: DataFrame, salt_col: str, name: str) -> DataFrame:
    """Map tiles (i, j) and (j, i) to the same coordinates, preserving `salt_col` as `name`."""
    return rows.select(
        *rows.drop("_row", "_column").columns,
        col(salt_col).alias(name),
        least("_row", "_column").alias("_row"),
        greatest("_row", "_column").alias("_column"),
    )

"""Write conflicts: patches that set one cell to different values within a day of each other."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    struct,
    unix_micros,
)

from batledger.functions.eras import MICROS_PER_DAY, utc_day_number
from batledger.operators.tiling import tiled_join
from batledger.schemas import CELL_KEY, INT, LONG, TEXT, layout
from batledger.sources.scratch import materialize

CONFLICT_SCHEMA = layout(
    (LONG, "first_patch_id second_patch_id"),
    (TEXT, "playerid"),
    (INT, "yearid"),
    (TEXT, "stat"),
    (INT, "first_new_value second_new_value"),
)


def find_new_conflicts(patches: DataFrame, is_new: Column) -> DataFrame:
    """Find conflicting pairs of distinct, valid patches where at least one satisfies `is_new`.

    A burst is a group of patches that write the same value to the same cell on the same day.
    Bursts from the same or adjacent days are paired first. Patches are joined only when their
    bursts differ in value, so repeated identical writes or a long cell history add no pairs.
    """
    burst = struct(
        *CELL_KEY,
        utc_day_number("written_at").alias("day"),
        "new_value",
        is_new.alias("is_new"),
    )
    write = struct(unix_micros("written_at").alias("at"), "patch_id", "new_value")
    writes = materialize(patches.select(burst.alias("burst"), write.alias("write")))
    bursts = writes.groupBy("burst").agg(
        count("*").alias("size"),
        F.min("write.at").alias("start"),
        F.max("write.at").alias("end"),
    )
    burst_pairs = materialize(_find_candidate_burst_pairs(materialize(bursts)))
    write_pairs = tiled_join(
        burst_pairs.join(writes.toDF("one", "a"), "one"),
        burst_pairs.join(writes.toDF("other", "b"), "other"),
        ["one", "other"],
        "size",
    )
    first = least("a", "b")
    second = greatest("a", "b")
    key_cols = (col("one")[name] for name in CELL_KEY)
    return (
        write_pairs.filter(second.at - first.at <= MICROS_PER_DAY)
        .select(
            first.patch_id,
            second.patch_id,
            *key_cols,
            first.new_value,
            second.new_value,
        )
        .toDF(*CONFLICT_SCHEMA.names)
    )


def _find_candidate_burst_pairs(bursts: DataFrame) -> DataFrame:
    """Find burst pairs `one` < `other` that may contain a new conflict, with the larger `size`."""
    key_cols = [f"burst.{name}" for name in CELL_KEY]
    day = col("burst.day")
    row = struct(*bursts.columns)
    left = bursts.select(
        *key_cols, explode(array(day, day + 1)).alias("day"), row.alias("a")
    )
    right = bursts.select(*key_cols, day, row.alias("b"))
    join_key = [*CELL_KEY, "day"]
    counts = materialize(left.groupBy(*join_key).agg(count("*").alias("crowd")))
    a, b = col("a"), col("b")
    return (
        tiled_join(
            left.join(counts, join_key), right.join(counts, join_key), join_key, "crowd"
        )
        .filter((a.burst < b.burst) & (a.burst.is_new | b.burst.is_new))
        .filter(~a.burst.new_value.eqNullSafe(b.burst.new_value))
        .filter(b.start - a.end <= MICROS_PER_DAY)
        .select(a.burst, b.burst, greatest(a.size, b.size))
        .toDF("one", "other", "size")
    )

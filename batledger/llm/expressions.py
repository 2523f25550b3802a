"""Column expression helpers for arrays and binary data."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    exp,
    floor,
    lit,
    log2,
    sequence,
    size,
    substring,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, even if `body` uses it per array element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in log(n) passes, doubling the stride on each pass."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def prefix_scan(array: Column) -> Column:
        max_level = floor(log2(size(array) + 1))
        return aggregate(sequence(lit(0), max_level), array, scan_step)

    return let(values, prefix_scan)


def between(data: Column, start: Column, end: Column) -> Column:
    """Return the zero-based byte range `[start, end)`. Unlike a string slice, it needs no scan."""
    return substring(data, (start + 1).cast("int"), (end - start).cast("int"))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))

"""Small general-purpose column helpers."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, percentile

from batledger.schemas import COUNTS

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def as_long(count: ColumnOrName) -> Column:
    """Cast a count to long, so that adding 32-bit counts cannot overflow."""
    return as_column(count).cast("long")


def zero_if_null(count: ColumnOrName) -> Column:
    """Replace a null count with 0."""
    return coalesce(count, lit(0))


def total(count: ColumnOrName) -> Column:
    """Sum a count over a group, returning 0 when there are no non-null values."""
    return zero_if_null(F.sum(count))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR."""
    return reduce(or_, conditions)


def all_not_null(columns: Iterable[ColumnOrName]) -> Column:
    """Return true where none of the columns is null."""
    return all_of(as_column(column).isNotNull() for column in columns)


def outlier_threshold(magnitude: ColumnOrName) -> Column:
    """Return a group's 95th percentile of absolute values, for use with `robust_weight`."""
    return percentile(F.abs(as_long(magnitude)), 0.95)


def robust_weight(magnitude: ColumnOrName, threshold: Column) -> Column:
    """Return a sample weight near 1 for typical rows that decays smoothly far beyond `threshold`.

    The weight decays faster than the squared magnitude grows, so outliers cannot dominate a
    least-squares fit and no row has to be dropped or clipped.
    """
    return 1 / (1 + zero_if_null(as_column(magnitude) / (4 * (threshold + 1))) ** 4)


def record_magnitude() -> Column:
    """Return the sum of the absolute values of a batting record's counts, treating nulls as 0."""
    return expr(" + ".join(f"coalesce(abs(bigint({name})), 0)" for name in COUNTS))

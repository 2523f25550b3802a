"""Display formatting for batting averages: three decimals, and 0 for a batter without hits."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    format_string,
    lit,
    nullifzero,
    regexp_replace,
    rint,
    signum,
    try_divide,
    when,
)

from batledger.functions.columns import ColumnOrName, as_column, zero_if_null, as_long

# Report line fields: player, year, hits, at-bats, labeled hits, labeled at-bats, average.
REPORT_LINE_FORMAT = "\t%s\t%s\t%s\t%s\t Hits = %s\t At Bats = %s\t%s"


def batting_avg_rounded(hits: ColumnOrName = "hits", ab: ColumnOrName = "ab") -> Column:
    """Return the single-precision batting average, rounded half-even to three decimals.

    Null counts are treated as 0. Zero hits give 0 even without at-bats; hits without at-bats give
    null. Float error affects rounding near ties: 17/80 gives 0.213 but 23/80 gives 0.287.
    """
    hits, ab = zero_if_null(hits), zero_if_null(ab)
    quotient = try_divide(hits.cast("float"), ab.cast("float")).cast("float")
    # A float times 1000 is exact as a double, so no extra rounding error is added before rint.
    thousandths = rint(quotient.cast("double") * 1000).cast("long")
    return when(hits == 0, 0.0).otherwise(thousandths / 1000)


def batting_avg_half_up(hits: ColumnOrName = "hits", ab: ColumnOrName = "ab") -> Column:
    """Round the exact average to three decimals, ties away from zero, per scoring convention."""
    numerator = F.abs(as_long(hits))
    denominator = nullifzero(F.abs(as_long(ab)))
    thousandths = call_function("div", 2000 * numerator + denominator, 2 * denominator)
    return signum(hits) * signum(ab) * thousandths / 1000


def format_avg(average: ColumnOrName) -> Column:
    """Format with up to three decimals and no trailing zeros, in any locale: 0, 0.25, 0.312, 1."""
    decimal_str = as_column(average).cast("decimal(18,3)").cast("string")
    return regexp_replace(decimal_str, r"\.?0+$", "")


def report_line() -> Column:
    """Format a season as a batting report line. An undefined average leaves its field empty."""
    hits = zero_if_null("hits")
    ab = zero_if_null("ab")
    average = coalesce(format_avg(batting_avg_rounded()), lit(""))
    return format_string(
        REPORT_LINE_FORMAT, "playerid", "yearid", hits, ab, hits, ab, average
    )

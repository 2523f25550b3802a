"""Column expressions for player biographies."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, lit, nullif, trim, try_subtract, when

from batledger.functions.columns import ColumnOrName

BATTING_HANDS = ["L", "R", "B"]
THROWING_HANDS = ["L", "R"]


def trimmed_or_null(column: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(column), lit(""))


def display_name() -> Column:
    """Join the non-blank first and last names with a space; return null if both are missing."""
    name = concat_ws(" ", trimmed_or_null("namefirst"), trimmed_or_null("namelast"))
    return nullif(name, lit(""))


def season_age() -> Column:
    """Return the player's age on June 30 of the season. A null birth month counts as Jan-Jun."""
    age_adjustment = when(col("birthmonth") > 6, 1).otherwise(0)
    return try_subtract(try_subtract("yearid", "birthyear"), age_adjustment)

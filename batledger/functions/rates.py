"""Batting average, slugging and on-base percentage (OBP).

Rates are unrounded doubles. A null operand or a zero denominator gives null: a null count is
never treated as zero. Arguments default to the columns of a batting record.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from batledger.functions.columns import ColumnOrName, all_not_null, as_column, as_long
from batledger.functions.eras import is_early_era, is_modern_era

RATE_NAMES = ["batting_avg", "slg", "obp"]

# The count columns that the three rates are computed from.
RATE_OPERANDS = ["ab", "hits", "doubles", "triples", "hr", "bb", "hbp", "sf"]


def total_bases(
    hits: ColumnOrName = "hits",
    doubles: ColumnOrName = "doubles",
    triples: ColumnOrName = "triples",
    hr: ColumnOrName = "hr",
) -> Column:
    """Count one base per hit, plus the extra bases from doubles, triples and home runs."""
    return as_long(hits) + as_long(doubles) + 2 * as_long(triples) + 3 * as_long(hr)


def times_on_base(
    hits: ColumnOrName = "hits", bb: ColumnOrName = "bb", hbp: ColumnOrName = "hbp"
) -> Column:
    """Return the sum of hits, walks and times hit by a pitch."""
    return as_long(hits) + as_long(bb) + as_long(hbp)


def obp_denominator(
    yearid: ColumnOrName = "yearid",
    bb: ColumnOrName = "bb",
    hbp: ColumnOrName = "hbp",
    ab: ColumnOrName = "ab",
    sf: ColumnOrName = "sf",
) -> Column:
    """Return the OBP denominator. Early-era seasons exclude sacrifice flies, even if recorded."""
    effective_sf = when(is_modern_era(yearid), as_column(sf)).when(
        is_early_era(yearid), 0
    )
    return obp_denominator_without_sf(bb, hbp, ab) + effective_sf


def obp_denominator_without_sf(
    bb: ColumnOrName = "bb", hbp: ColumnOrName = "hbp", ab: ColumnOrName = "ab"
) -> Column:
    """Return the sum of at-bats, walks and times hit by a pitch."""
    return as_long(ab) + as_long(bb) + as_long(hbp)


def batting_avg(hits: ColumnOrName = "hits", ab: ColumnOrName = "ab") -> Column:
    """Return hits per at-bat."""
    return try_divide(hits, ab)


def has_valid_average() -> Column:
    """Return true for records with at least one at-bat and an average between 0 and 1."""
    return (col("ab") > 0) & col("hits").between(0, col("ab"))


def slugging(
    hits: ColumnOrName = "hits",
    doubles: ColumnOrName = "doubles",
    triples: ColumnOrName = "triples",
    hr: ColumnOrName = "hr",
    ab: ColumnOrName = "ab",
) -> Column:
    """Return total bases per at-bat."""
    return try_divide(total_bases(hits, doubles, triples, hr), ab)


def obp_modern(
    hits: ColumnOrName = "hits",
    bb: ColumnOrName = "bb",
    hbp: ColumnOrName = "hbp",
    ab: ColumnOrName = "ab",
    sf: ColumnOrName = "sf",
) -> Column:
    """Return on-base percentage with sacrifice flies included in the denominator."""
    return try_divide(
        times_on_base(hits, bb, hbp),
        obp_denominator_without_sf(bb, hbp, ab) + as_long(sf),
    )


def obp_early(
    hits: ColumnOrName = "hits",
    bb: ColumnOrName = "bb",
    hbp: ColumnOrName = "hbp",
    ab: ColumnOrName = "ab",
) -> Column:
    """Return on-base percentage without sacrifice flies."""
    return try_divide(
        times_on_base(hits, bb, hbp), obp_denominator_without_sf(bb, hbp, ab)
    )


def obp_all_eras(
    yearid: ColumnOrName = "yearid",
    hits: ColumnOrName = "hits",
    bb: ColumnOrName = "bb",
    hbp: ColumnOrName = "hbp",
    ab: ColumnOrName = "ab",
    sf: ColumnOrName = "sf",
) -> Column:
    """Return on-base percentage using the formula for each row's era."""
    return try_divide(
        times_on_base(hits, bb, hbp), obp_denominator(yearid, bb, hbp, ab, sf)
    )


def ops_plus(
    obp: ColumnOrName, slg: ColumnOrName, lg_obp: ColumnOrName, lg_slg: ColumnOrName
) -> Column:
    """Return on-base plus slugging relative to the league, where 100 is league average."""
    return 100 * (try_divide(obp, lg_obp) + try_divide(slg, lg_slg) - 1)


def row_rates(prefix: str = "") -> dict[str, Column]:
    """Return the three row-level rate expressions as a mapping for `withColumns`."""
    rates = (batting_avg(), slugging(), obp_all_eras())
    return {prefix + name: rate for name, rate in zip(RATE_NAMES, rates)}


def _rate_terms() -> dict[str, tuple[Column, Column]]:
    """Return each rate's numerator and denominator."""
    return {
        "batting_avg": (as_long("hits"), as_long("ab")),
        "slg": (total_bases(), as_long("ab")),
        "obp": (times_on_base(), obp_denominator()),
    }


def pooled_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return sum(numerator) / sum(denominator) over a group's rows where both are non-null."""
    both_not_null = all_not_null([numerator, denominator])
    return try_divide(
        F.sum(when(both_not_null, as_column(numerator))),
        F.sum(when(both_not_null, as_column(denominator))),
    )


def pooled_slugging() -> Column:
    """Return the aggregate slugging of a group of records."""
    return pooled_ratio(total_bases(), "ab")


def pooled_obp() -> Column:
    """Return a group's aggregate on-base percentage, using the formula for each record's era."""
    return pooled_ratio(times_on_base(), obp_denominator())


def pooled_rates() -> list[Column]:
    """Return aggregate expressions for the three rates, aliased to `RATE_NAMES`."""
    return [pooled_ratio(*terms).alias(name) for name, terms in _rate_terms().items()]


def rate_components() -> dict[str, Column]:
    """Return each pooled rate's row-level numerator and denominator, for partial aggregation."""
    return {
        f"{name}_{component}": when(all_not_null(terms), term)
        for name, terms in _rate_terms().items()
        for component, term in zip(("numerator", "denominator"), terms)
    }


def rates_from_components() -> dict[str, Column]:
    """Compute the pooled rates from the summed `rate_components` columns."""
    return {
        name: try_divide(f"{name}_numerator", f"{name}_denominator")
        for name in RATE_NAMES
    }

"""Row-level validation rules for batting records and biographies. Comparisons with null pass."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last_day, least, lit, make_date, when

from batledger.functions.columns import all_not_null, as_long
from batledger.functions.eras import is_modern_era
from batledger.functions.people import BATTING_HANDS, THROWING_HANDS
from batledger.operators.shaping import broken_rules
from batledger.schemas import COUNTS, STINT_KEY
from batledger.sources.datasets import Datasets


def count_rules() -> dict[str, Column]:
    """Return predicates that flag invalid or inconsistent counting stats, keyed by rule name."""
    return {
        "negative_count": least(*COUNTS) < 0,
        "hits_over_ab": col("hits") > col("ab"),
        "extra_bases_over_hits": as_long("doubles") + as_long("triples") + as_long("hr")
        > col("hits"),
        "strikeouts_over_outs": as_long("so") + as_long("hits") > col("ab"),
        "hr_over_runs": col("hr") > col("runs"),
        "ibb_over_bb": col("ibb") > col("bb"),
    }


def check_records(records: DataFrame) -> DataFrame:
    """Return one row per record and violated rule. Deduplicates last, when few rows remain."""
    rules = {
        "missing_key": ~all_not_null(STINT_KEY),
        **count_rules(),
        "sf_missing": is_modern_era() & col("sf").isNull(),
    }
    violations = broken_rules(records, ["record_id", *STINT_KEY], rules)
    return violations.select("record_id", "rule", *STINT_KEY).distinct()


def check_biographies(people: DataFrame) -> DataFrame:
    """Return one row per biography and violated rule."""
    rules = {
        "bad_birth_date": _is_invalid_date("birthyear", "birthmonth", "birthday"),
        "bad_death_date": _is_invalid_date("deathyear", "deathmonth", "deathday"),
        "death_before_birth": col("deathyear") < col("birthyear"),
        "debut_after_final": col("debut") > col("finalgame"),
        "bad_height": ~col("height").rlike(r"\A[0-9]{2}\z"),
        "bad_weight": ~col("weight").between(50, 500),
        "bad_bats": ~col("bats").isin(BATTING_HANDS),
        "bad_throws": ~col("throws").isin(THROWING_HANDS),
        "no_last_name": col("namelast").isNull() | ~col("namelast").rlike(r"[^ \t]"),
    }
    return broken_rules(people, ["playerid"], rules)


def _is_invalid_date(*date_cols: str) -> Column:
    year, month, day = map(col, date_cols)
    is_valid_year_month = year.between(1, 9999) & month.between(1, 12)
    days_in_month = when(
        is_valid_year_month, F.day(last_day(make_date(year, month, lit(1))))
    )
    return all_not_null(date_cols) & ~(
        is_valid_year_month & day.between(1, days_in_month)
    )


def batting_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag source records with missing keys, impossible counts or missing rate inputs."""
    return check_records(Datasets(spark, data_dir).records)


def biography_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag biographies with impossible dates, invalid measurements or unknown codes."""
    return check_biographies(Datasets(spark, data_dir).people)

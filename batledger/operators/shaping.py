"""Projections and filters over batting records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, when
from pyspark.sql.types import StructType

from batledger.functions.eras import is_early_era, is_modern_era
from batledger.schemas import SEASON_KEY

# Minimum at-bats for a season's rate stats to be meaningful.
REGULAR_AT_BATS = 100


def project_metric(seasons: DataFrame, name: str, metric: Column) -> DataFrame:
    """Select the season key and one computed column, as a patch for `upsert_columns`."""
    return seasons.select(*SEASON_KEY, metric.alias(name))


def filter_modern_era(seasons: DataFrame) -> DataFrame:
    """Keep seasons from 1954 onward. Enables partition pruning on the season table."""
    return seasons.filter(is_modern_era())


def filter_early_era(seasons: DataFrame) -> DataFrame:
    """Keep seasons through 1953. Enables partition pruning on the season table."""
    return seasons.filter(is_early_era())


def filter_regulars(seasons: DataFrame) -> DataFrame:
    """Keep seasons with at least `REGULAR_AT_BATS` at-bats."""
    return seasons.filter(col("ab") >= REGULAR_AT_BATS)


def zero_fill_counts(
    seasons: DataFrame, count_cols: Sequence[str] = ("hits", "ab")
) -> DataFrame:
    """Replace nulls with 0 in the given count columns."""
    return seasons.fillna(0, subset=list(count_cols))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match `schema`, filling missing columns with nulls."""
    existing_cols = set(df.columns)
    null_exprs = [
        f"NULL AS {name}" for name in schema.names if name not in existing_cols
    ]
    return df.selectExpr("*", *null_exprs).to(schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so it can eliminate joins and unions."""
    columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) {field.name}"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(columns)} LIMIT 0")


def broken_rules(
    df: DataFrame, columns: Sequence[str], rules: Mapping[str, Column]
) -> DataFrame:
    """Return `columns` and the `rule` name for each violation, i.e. each true rule condition."""
    names = array(*(when(is_violated, name) for name, is_violated in rules.items()))
    return df.select(*columns, explode(names).alias("rule")).filter(
        col("rule").isNotNull()
    )

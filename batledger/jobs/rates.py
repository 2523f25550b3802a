"""Jobs that write rate statistics to the season table."""

from pyspark.sql import DataFrame, SparkSession

from batledger.functions.rates import (
    RATE_NAMES,
    obp_all_eras,
    ops_plus,
    row_rates,
    slugging,
)
from batledger.plans.totals.leagues import compute_league_baselines
from batledger.schemas import BATTING_SCHEMA, LEAGUE_SEASON_KEY, SEASON_KEY
from batledger.sources.datasets import Datasets
from batledger.sources.scratch import materialize
from batledger.sources.tables import KeyedTable
from batledger.sources.warehouse import Warehouse


def write_rates(table: KeyedTable) -> None:
    """Update each season's `batting_avg`, `slg` and `obp` from its counting stats in one pass."""
    table.update(row_rates())


def write_ops(table: KeyedTable) -> DataFrame:
    """Update `ops` and `ops_plus` for every season and return the league baselines used."""
    table.recover()
    baselines_df = materialize(compute_league_baselines(table.scan()))
    obp, slg = obp_all_eras(), slugging()
    ops_columns = {"ops": obp + slg, "ops_plus": ops_plus(obp, slg, "lg_obp", "lg_slg")}
    table.rewrite(
        lambda df: df.join(baselines_df, LEAGUE_SEASON_KEY, "left").withColumns(
            ops_columns
        )
    )
    return baselines_df


def yearly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored season with the three rates populated by `write_rates`."""
    table = Warehouse.temporary(spark, Datasets(spark, data_dir).seasons).seasons
    write_rates(table)
    return table.scan().select(*BATTING_SCHEMA.names, *RATE_NAMES)


def season_ops_plus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored season's OPS and OPS+ from `write_ops`, along with their inputs."""
    table = Warehouse.temporary(spark, Datasets(spark, data_dir).seasons).seasons
    baselines_df = write_ops(table)
    return (
        table.scan()
        .withColumns(row_rates())
        .join(baselines_df, LEAGUE_SEASON_KEY, "left")
        .select(
            *SEASON_KEY, "lgid", "obp", "slg", "ops", "lg_obp", "lg_slg", "ops_plus"
        )
    )

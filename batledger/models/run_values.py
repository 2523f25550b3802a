"""Estimate the run value of each batting event (linear weights) from team run totals."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from batledger.functions.columns import all_of, zero_if_null, as_long
from batledger.operators.hot_keys import aggregate_per_player
from batledger.schemas import DOUBLE, SEASON_KEY, TEAM_SEASON_KEY, TEXT, layout
from batledger.sources.datasets import Datasets
from batledger.sources.scratch import materialize
from batledger.sources.tables import TableSpec
from batledger.sources.warehouse import Warehouse

RUN_VALUES_TABLE = TableSpec(
    "run_values", layout((TEXT, "event"), (DOUBLE, "runs")), ["event"]
)

EVENTS = ["singles", "doubles", "triples", "hr", "walks", "sb", "outs"]

# Weight of the L2 penalty on the run values, relative to the sum of squared errors.
RIDGE_PENALTY = 1.0


def estimate_batting_runs(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Fit run values, write them to the `run_values` table and return batting runs per season.

    Uses only current stints whose runs and events are all non-null and non-negative. Each season
    has its plate appearances (`trips`), the total run value of its events (`batting_runs`) and the
    runs an average batter would produce that year in as many plate appearances (`average_runs`).
    """
    event_totals = materialize(aggregate_per_player(records, _aggregate_events))
    run_values = fit_run_values(event_totals)
    run_values_df = warehouse.spark.createDataFrame(
        list(run_values.items()), RUN_VALUES_TABLE.schema
    )
    warehouse.open_table(RUN_VALUES_TABLE).rewrite(
        lambda _: run_values_df.repartition(1)
    )

    batting_runs = sum(F.sum(event) * value for event, value in run_values.items())
    seasons = event_totals.groupBy(*SEASON_KEY).agg(
        F.sum("trips").alias("trips"), batting_runs.alias("batting_runs")
    )
    yearly_rates = event_totals.groupBy("yearid").agg(
        try_divide(batting_runs, F.sum("trips")).alias("per_trip")
    )
    average_runs = (col("trips") * col("per_trip")).alias("average_runs")
    return seasons.join(materialize(yearly_rates), "yearid").select(
        *seasons.columns, average_runs
    )


def fit_run_values(event_totals: DataFrame) -> dict[str, float]:
    """Fit a ridge regression of team-season `runs` on `EVENTS`, without an intercept."""
    columns = [*EVENTS, "runs"]
    team_totals = (
        event_totals.filter(col("teamid").isNotNull())
        .groupBy(*TEAM_SEASON_KEY)
        .agg(*(F.sum(name).cast("double").alias(name) for name in columns))
    )
    product_sums = team_totals.agg(
        *(zero_if_null(F.sum(col(a) * col(b))) for a in EVENTS for b in columns)
    )
    cross_products = np.reshape(product_sums.first(), (len(EVENTS), -1))
    coefficients = np.linalg.solve(
        cross_products[:, :-1] + RIDGE_PENALTY * np.eye(len(EVENTS)),
        cross_products[:, -1],
    )
    return dict(zip(EVENTS, coefficients.tolist()))


def _event_counts() -> dict[str, Column]:
    return {
        "singles": as_long("hits")
        - as_long("doubles")
        - as_long("triples")
        - as_long("hr"),
        "walks": as_long("bb") + as_long("hbp"),
        "outs": as_long("ab") - as_long("hits"),
        "trips": as_long("ab") + as_long("bb") + as_long("hbp"),
    }


def _aggregate_events(stints: DataFrame) -> DataFrame:
    """Sum runs, events and plate appearances by player, year and team."""
    return (
        stints.withColumns(_event_counts())
        .filter(all_of(col(name) >= 0 for name in ("runs", *EVENTS)))
        .groupBy(*SEASON_KEY, "teamid")
        .agg(*(F.sum(name).alias(name) for name in ("runs", *EVENTS, "trips")))
    )


def batting_run_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's batting runs per season, with an average-batter baseline."""
    return estimate_batting_runs(
        Warehouse.temporary(spark), Datasets(spark, data_dir).records
    )

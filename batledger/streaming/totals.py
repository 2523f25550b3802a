"""Season totals and leaderboards, updated incrementally from a stream of stints and corrections.

Each batch adjusts a season's totals by the delta between the new and old versions of the affected
stints. The season's other stints are never re-aggregated, and only the current version of each
stint is stored. Each totals row records the last batch applied to it, so a batch that is retried
after a failure is not double-counted.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from batledger.functions.columns import all_not_null, zero_if_null, as_long
from batledger.functions.eras import decade
from batledger.functions.rates import (
    RATE_NAMES,
    RATE_OPERANDS,
    rate_components,
    rates_from_components,
)
from batledger.operators.keys import (
    REVISION_ORDER,
    get_current_stints,
    top_n_by_row_number,
)
from batledger.schemas import (
    DOUBLE,
    TIMESTAMP,
    INT,
    LONG,
    SEASON_KEY,
    STINT_KEY,
    TEXT,
    layout,
)
from batledger.sources.datasets import Datasets
from batledger.sources.scratch import materialize
from batledger.sources.tables import TableSpec
from batledger.sources.warehouse import Warehouse
from batledger.streaming.runtime import await_all, replay_as_stream, start

HOME_RUN_BOARD_TABLE = TableSpec(
    "home_run_board",
    layout((INT, "yearid place"), (TEXT, "playerid"), (LONG, "hr")),
    ["yearid", "place"],
)

_TOTALS_KEY = ["decade", *SEASON_KEY]


class SeasonTotals:
    """A table of per-season sums of `measures` over current stints, with derived `rates`."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        measures: dict[str, Column],
        rates: dict[str, Column],
    ):
        totals_schema = layout(
            (TEXT, "playerid"),
            (INT, "yearid decade"),
            (LONG, " ".join([*measures, "last_batch"])),
            (DOUBLE, " ".join(rates)),
        )
        self.table = warehouse.open_table(
            TableSpec(name, totals_schema, _TOTALS_KEY, partition_by="decade")
        )
        stints_schema = layout(
            (TEXT, "playerid"),
            (INT, "yearid stint decade"),
            (TIMESTAMP, "revised_at"),
            (LONG, " ".join(["record_id", *measures])),
        )
        self._stints = warehouse.open_table(
            TableSpec(
                f"{name}_stints",
                stints_schema,
                ["decade", *STINT_KEY],
                partition_by="decade",
            )
        )
        self._amounts, self._rates = measures, rates

    def versions_of(self, records: DataFrame) -> DataFrame:
        """Drop null-key records and select the key, revision and measures for `add_batch`."""
        measure_cols = (
            zero_if_null(as_long(measure)).alias(name)
            for name, measure in self._amounts.items()
        )
        valid_df = records.filter(all_not_null(STINT_KEY))
        return valid_df.select(
            *STINT_KEY, decade().alias("decade"), *REVISION_ORDER, *measure_cols
        )

    def add_batch(self, batch_id: int, batch_df: DataFrame) -> DataFrame:
        """Apply a batch of stint versions to the totals and return its latest row per stint."""
        incoming_df = materialize(get_current_stints(batch_df))
        updates_df = self._newer(incoming_df)
        # Write the totals first: the deltas cannot be recomputed once the stints are overwritten.
        self.table.amend(
            self._added(
                self.table.lookup(updates_df), self._changes(updates_df), batch_id
            )
        )
        self._stints.amend(updates_df)
        return incoming_df

    def _newer(self, incoming_df: DataFrame) -> DataFrame:
        """Return new stints and newer revisions, with any previously stored measures in `old`."""
        if self._stints.is_empty():
            return incoming_df.withColumn(
                "old", when(lit(False), struct(*self._amounts))
            )
        existing_df = self._stints.lookup(incoming_df).select(
            *STINT_KEY,
            struct(*REVISION_ORDER).alias("revision"),
            struct(*self._amounts).alias("old"),
        )
        is_newer = col("old").isNull() | (struct(*REVISION_ORDER) > col("revision"))
        return materialize(
            incoming_df.join(existing_df, STINT_KEY, "left").filter(is_newer)
        )

    def _changes(self, updates_df: DataFrame) -> DataFrame:
        delta_exprs = (
            f"sum({name} - coalesce(old.{name}, 0)) AS {name}" for name in self._amounts
        )
        return updates_df.groupBy(*SEASON_KEY).agg(
            struct(*map(expr, delta_exprs)).alias("change")
        )

    def _added(
        self, existing_df: DataFrame, deltas_df: DataFrame, batch_id: int
    ) -> DataFrame:
        needs_update = ~col("last_batch").eqNullSafe(batch_id)
        columns = {
            name: zero_if_null(name)
            + when(needs_update, col("change")[name]).otherwise(0)
            for name in self._amounts
        }
        columns["last_batch"] = lit(batch_id)
        columns["decade"] = decade()
        totals_df = deltas_df.join(existing_df, SEASON_KEY, "left").withColumns(columns)
        return totals_df.withColumns(self._rates)


def _season_rate_totals(warehouse: Warehouse) -> SeasonTotals:
    """Open `season_rates`: stints, at-bats, hits, and rates with numerators and denominators."""
    measures = {
        "stints": lit(1),
        "ab": col("ab"),
        "hits": col("hits"),
        **rate_components(),
    }
    return SeasonTotals(warehouse, "season_rates", measures, rates_from_components())


def start_season_rates_stream(
    warehouse: Warehouse, records: DataFrame, interval: str | None = None
) -> list[StreamingQuery]:
    """Incrementally update season totals and rates from a stream of batting records."""
    totals = _season_rate_totals(warehouse)
    versions_df = totals.versions_of(records)
    return [start(warehouse, "season_rates", versions_df, totals.add_batch, interval)]


def read_season_rates(warehouse: Warehouse) -> DataFrame:
    """Return each season's totals and rates as of the last batch."""
    totals_df = _season_rate_totals(warehouse).table.scan()
    return totals_df.select(*SEASON_KEY, "stints", "ab", "hits", *RATE_NAMES)


def start_home_run_leaders_stream(
    warehouse: Warehouse,
    records: DataFrame,
    interval: str | None = None,
    places: int = 10,
) -> list[StreamingQuery]:
    """Publish each year's home-run leaders to the `home_run_board` table after every batch.

    Totals are stored for all players because a correction can lower a leader's total and move
    another player back onto the leaderboard.
    """
    totals = SeasonTotals(warehouse, "home_run_totals", {"hr": col("hr")}, {})
    leaderboard = warehouse.open_table(HOME_RUN_BOARD_TABLE)

    def update_leaderboard(batch_id: int, batch_df: DataFrame) -> None:
        years_df = (
            totals.add_batch(batch_id, batch_df).select("decade", "yearid").distinct()
        )
        hitters_df = totals.table.scan_partitions(years_df).filter(col("hr") > 0)
        candidates_df = hitters_df.join(years_df, "yearid", "left_semi")
        leaders_df = top_n_by_row_number(
            candidates_df, ["yearid"], [desc("hr"), "playerid"], places
        )
        leaders_df = leaders_df.select(*HOME_RUN_BOARD_TABLE.schema.names)
        leaderboard.rewrite(
            lambda existing_df: existing_df.join(
                years_df, "yearid", "left_anti"
            ).unionByName(leaders_df)
        )

    return [
        start(
            warehouse,
            "home_run_leaders",
            totals.versions_of(records),
            update_leaderboard,
            interval,
        )
    ]


def read_home_run_board(warehouse: Warehouse) -> DataFrame:
    """Return the home-run leaderboard as of the last batch."""
    return warehouse.open_table(HOME_RUN_BOARD_TABLE).scan()


def _replay_records(datasets: Datasets, *count_cols: str) -> DataFrame:
    projected_df = datasets.records.select(
        *STINT_KEY, *REVISION_ORDER, "delivered_at", *count_cols
    )
    return replay_as_stream(projected_df, "delivered_at")


def stream_season_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all batting records and return each season's totals and rates."""
    warehouse = Warehouse.temporary(spark)
    await_all(
        start_season_rates_stream(
            warehouse, _replay_records(Datasets(spark, data_dir), *RATE_OPERANDS)
        )
    )
    return read_season_rates(warehouse)


def stream_home_run_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all batting records and return each year's top ten home-run hitters."""
    warehouse = Warehouse.temporary(spark)
    await_all(
        start_home_run_leaders_stream(
            warehouse, _replay_records(Datasets(spark, data_dir), "hr")
        )
    )
    return read_home_run_board(warehouse)

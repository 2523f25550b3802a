"""A catalog namespace holding the season table, the biography table and their journals."""

import atexit
from contextlib import suppress
from dataclasses import replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from batledger import schemas
from batledger.sources.journal import Journal
from batledger.sources.locations import Location
from batledger.sources.scratch import create_scratch_folder
from batledger.sources.tables import (
    AMENDMENTS,
    REPLACED,
    STAGING,
    KeyedTable,
    TableSpec,
    quote_identifier,
    location_clause,
)

SEASON_TABLE = TableSpec(
    "player_batting_by_year",
    schemas.RATED_BATTING_SCHEMA,
    schemas.SEASON_KEY,
    partition_by="yearid",
)
PEOPLE_TABLE = TableSpec("player_info", schemas.BIOGRAPHY_SCHEMA, schemas.PLAYER_KEY)


class Warehouse:
    """All data and state persisted between job runs, under one directory and catalog namespace.

    Journals and stream offsets are scoped to the directory, so use one per season table.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        location: str,
        season_table: str = SEASON_TABLE.name,
    ):
        self.spark = spark
        self.namespace = namespace
        self.location = Location(spark, str(location)).qualified()
        self._generations = self.location / "generations"
        season_spec = replace(SEASON_TABLE, name=season_table)
        self.seasons = KeyedTable(season_spec, namespace, self.location)
        self.people = KeyedTable(PEOPLE_TABLE, namespace, self.location)

    @classmethod
    def temporary(
        cls,
        spark: SparkSession,
        seasons: DataFrame | None = None,
        people: DataFrame | None = None,
    ) -> "Warehouse":
        """Create a scratch warehouse for running a job on copies of uniquely keyed tables."""
        scratch_dir = create_scratch_folder(spark, "warehouse")
        warehouse = cls(spark, f"batledger_{uuid4().hex}", scratch_dir.path).open()
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(warehouse._leave_catalog)
        if seasons is not None:
            warehouse.seasons.fill(seasons)
        if people is not None:
            warehouse.people.fill(people)
        return warehouse

    def open(self) -> "Warehouse":
        """Create the namespace and both tables if missing. Safe with a concurrent writer."""
        self._ensure_namespace()
        self.seasons.register()
        self.people.register()
        return self

    def ensure(self) -> "Warehouse":
        """Run `open`, recover interrupted writes and compact amendments, without changing rows."""
        self.open()
        self.seasons.fold()
        self.people.fold()
        return self

    def reset(self) -> "Warehouse":
        """Drop both tables and their data, recreate them, and start a new `state` directory."""
        self._ensure_namespace()
        for name in set((self.state / "tables").names()) - {
            STAGING,
            AMENDMENTS,
            REPLACED,
        }:
            self.spark.sql(
                f"DROP TABLE IF EXISTS {quote_identifier(self.namespace)}.{quote_identifier(name)}"
            )
        (
            self._generations / str((self._generations.last_number() or 0) + 1)
        ).make_folder()
        self.seasons.drop()
        self.people.drop()
        return self.open()

    @property
    def state(self) -> Location:
        """The directory for all journals, offsets, stream checkpoints and auxiliary tables.

        This state is tied to the current table contents, so each reset starts a new directory.
        Old directories are retained for auditing, and no job reads them again.
        """
        return self._generations / str(self._generations.last_number() or 0)

    def open_table(self, spec: TableSpec) -> KeyedTable:
        """Return an auxiliary table in this namespace, creating it if missing."""
        table = KeyedTable(spec, self.namespace, self.state / "tables")
        table.register()
        return table

    def journal(self, name: str) -> Journal:
        """Return the journal (log or history) with the given name."""
        return Journal(self.state / "journals" / name)

    def quarantine(self, name: str) -> Journal:
        """Return the quarantine journal for the given kind of rejected input."""
        return Journal(self.state / "quarantine" / name)

    def _ensure_namespace(self) -> None:
        name = quote_identifier(self.namespace)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} {location_clause(self.location)}"
        )

    def _leave_catalog(self) -> None:
        # The session may already be stopped, in which case the catalog is unavailable.
        with suppress(Exception):
            self.spark.sql(
                f"DROP DATABASE IF EXISTS {quote_identifier(self.namespace)} CASCADE"
            )

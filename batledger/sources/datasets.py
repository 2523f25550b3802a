"""Readers for the publisher's Parquet datasets."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from batledger import schemas


@dataclass(frozen=True)
class Datasets:
    """Reader for datasets stored in `folder` as `<name>.parquet` files or directories."""

    spark: SparkSession
    folder: str

    @property
    def records(self) -> DataFrame:
        """All delivered versions of each stint, including duplicates and late-arriving records."""
        return self._read("batting_stints", schemas.STINT_RECORD_SCHEMA)

    @property
    def seasons(self) -> DataFrame:
        """One batting record per player and year."""
        return self._read("player_batting_by_year", schemas.BATTING_SCHEMA)

    @property
    def people(self) -> DataFrame:
        """One biography per player."""
        return self._read("player_info", schemas.BIOGRAPHY_SCHEMA)

    @property
    def batting_lines(self) -> DataFrame:
        """The raw lines of batting CSV files."""
        return self._read("batting_csv_lines", schemas.CSV_LINE_SCHEMA)

    @property
    def people_lines(self) -> DataFrame:
        """The raw lines of biography CSV files."""
        return self._read("people_csv_lines", schemas.CSV_LINE_SCHEMA)

    @property
    def patches(self) -> DataFrame:
        """Cell-level updates to the season table."""
        return self._read("season_patches", schemas.PATCH_SCHEMA)

    @property
    def teams(self) -> DataFrame:
        """One row per team and year."""
        return self._read("team_seasons", schemas.TEAM_SEASON_SCHEMA)

    @property
    def series(self) -> DataFrame:
        """Postseason series results."""
        return self._read("postseason_series", schemas.POSTSEASON_SERIES_SCHEMA)

    @property
    def franchises(self) -> DataFrame:
        """The franchises that teams belong to."""
        return self._read("franchises", schemas.FRANCHISE_SCHEMA)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

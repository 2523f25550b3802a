"""Exports: JSON profiles for player lookup services, and CSV files for downstream loaders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, collect_list, lit, sort_array, struct
from pyspark.sql.types import ArrayType

from batledger.schemas import BATTING_SCHEMA, DATE, INT, TEXT, layout
from batledger.sources.csv_files import read_csv_lines, write_csv_files
from batledger.sources.csv_records import BATTING_CSV, PEOPLE_CSV, accepted, parse_lines
from batledger.sources.datasets import Datasets
from batledger.sources.journal import DEFAULT_ENTRY
from batledger.sources.outputs import overwrite_output
from batledger.sources.scratch import create_scratch_folder
from batledger.sources.warehouse import Warehouse

PROFILE_SEASON_SCHEMA = layout((INT, "yearid"), (TEXT, "teamid"), (INT, "ab hits hr"))
PROFILE_SCHEMA = layout(
    (TEXT, "playerid namefirst namelast birthcity"),
    (DATE, "debut"),
    (ArrayType(PROFILE_SEASON_SCHEMA), "seasons"),
)


def build_player_profiles(people_df: DataFrame, seasons_df: DataFrame) -> DataFrame:
    """Build a profile per player in either table, with a sorted array of one season per year."""
    player_seasons_df = seasons_df.groupBy("playerid").agg(
        sort_array(collect_list(struct(*PROFILE_SEASON_SCHEMA.names))).alias("seasons")
    )
    return (
        people_df.join(player_seasons_df, "playerid", "full")
        .withColumn("seasons", coalesce("seasons", array()))
        .select(*PROFILE_SCHEMA.names)
    )


def export_profiles(
    people_df: DataFrame, seasons_df: DataFrame, output_dir: str
) -> None:
    """Overwrite `output_dir` with one JSON line per player, including null fields."""
    overwrite_output(
        build_player_profiles(people_df, seasons_df),
        output_dir,
        "json",
        ignoreNullFields=False,
    )


def read_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read exported profiles, failing on any malformed line."""
    return spark.read.json(input_dir, schema=PROFILE_SCHEMA, mode="FAILFAST")


def export_csv(warehouse: Warehouse, output_dir: str) -> None:
    """Export to `batting` and `people` under `output_dir`; quarantine rows CSV cannot represent."""
    for table, csv_spec in (
        (warehouse.seasons, BATTING_CSV),
        (warehouse.people, PEOPLE_CSV),
    ):
        rejected_df = write_csv_files(
            table.scan(), csv_spec, f"{output_dir}/{csv_spec.name}"
        )
        warehouse.quarantine(f"{csv_spec.name}_export").write(
            DEFAULT_ENTRY, rejected_df
        )


def player_profile_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all player profiles to JSON and read them back."""
    datasets = Datasets(spark, data_dir)
    output_dir = create_scratch_folder(spark, "profiles").path
    export_profiles(datasets.people, datasets.seasons, output_dir)
    return read_profiles(spark, output_dir)


def batting_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored seasons after a CSV round trip, plus the rows CSV cannot represent."""
    output_dir = create_scratch_folder(spark, "csv").path
    rejected_df = write_csv_files(
        Datasets(spark, data_dir).seasons, BATTING_CSV, output_dir
    )
    reloaded_df = accepted(parse_lines(read_csv_lines(spark, output_dir), BATTING_CSV))
    return reloaded_df.select(
        *BATTING_SCHEMA.names, lit(True).alias("is_exported")
    ).unionByName(rejected_df.withColumn("is_exported", lit(False)))

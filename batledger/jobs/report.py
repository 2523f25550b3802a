"""Jobs that write the tab-separated batting report and backfill the reported batting average."""

from pyspark.sql import DataFrame, SparkSession

from batledger.functions.printing import batting_avg_rounded, report_line
from batledger.operators.shaping import project_metric
from batledger.schemas import BATTING_SCHEMA
from batledger.sources.datasets import Datasets
from batledger.sources.outputs import overwrite_output
from batledger.sources.scratch import create_scratch_folder
from batledger.sources.warehouse import Warehouse


def write_report(seasons_df: DataFrame, report_dir: str) -> DataFrame:
    """Overwrite `report_dir` with one text line per season and return the lines with their keys."""
    lines_df = project_metric(seasons_df, "report_line", report_line())
    overwrite_output(lines_df.select("report_line"), report_dir, "text")
    return lines_df


def backfill_average(warehouse: Warehouse, report_dir: str) -> None:
    """Overwrite every `batting_avg` with its reported three-decimal value and write the report.

    `rates.write_rates` writes unrounded values to the same column; the last write wins.
    """
    table = warehouse.ensure().seasons
    table.update({"batting_avg": batting_avg_rounded()})
    write_report(table.scan(), report_dir)


def batting_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report for all stored seasons and return its lines."""
    return write_report(
        Datasets(spark, data_dir).seasons, create_scratch_folder(spark, "report").path
    )


def backfill_batting_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored season with the batting average populated by `backfill_average`."""
    warehouse = Warehouse.temporary(spark, Datasets(spark, data_dir).seasons)
    backfill_average(warehouse, create_scratch_folder(spark, "report").path)
    return warehouse.seasons.scan().select(*BATTING_SCHEMA.names, "batting_avg")

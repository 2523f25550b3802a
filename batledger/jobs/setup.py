"""Jobs that create, inspect and reset the season and people tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from batledger.sources.datasets import Datasets
from batledger.sources.tables import KeyedTable
from batledger.sources.warehouse import Warehouse


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return one row per catalog column with its data type, row count and non-null count."""
    return _describe(warehouse.seasons).unionByName(_describe(warehouse.people))


def _describe(table: KeyedTable) -> DataFrame:
    df = table.spark.table(table.name)
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count("*").alias("table_rows"),
            count(name).alias("non_null_rows"),
        )
        for name, data_type in df.dtypes
    )
    return df.agg(array(*column_stats).alias("columns")).select(
        lit(table.spec.name).alias("table_name"), inline("columns")
    )


def ensure_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both tables, unregister them from the catalog, rerun setup and describe them."""
    datasets = Datasets(spark, data_dir)
    warehouse = Warehouse.temporary(spark, datasets.seasons, datasets.people)
    warehouse.seasons.unregister()
    warehouse.people.unregister()
    return describe_tables(
        Warehouse(spark, warehouse.namespace, warehouse.location.path).ensure()
    )


def reset_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and reset both tables, then describe them along with their pre-reset row counts."""
    datasets = Datasets(spark, data_dir)
    warehouse = Warehouse.temporary(spark, datasets.seasons, datasets.people)
    is_season_table = col("table_name") == warehouse.seasons.spec.name
    rows_before = when(is_season_table, warehouse.seasons.scan().count()).otherwise(
        warehouse.people.scan().count()
    )
    return describe_tables(warehouse.reset()).withColumn(
        "rows_before", rows_before.cast("long")
    )


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the season table and read all its rows and columns by namespace and name."""
    return Warehouse.temporary(spark, Datasets(spark, data_dir).seasons).seasons.scan()

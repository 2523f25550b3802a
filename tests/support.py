"""Helpers for building small DataFrames and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from batledger.sources.locations import Location
from batledger.sql_definitions import load_sql_definition


def timestamp_at_day(day_offset: float) -> datetime:
    """Return the UTC timestamp `day_offset` days after 2018-01-01."""
    return datetime(2018, 1, 1, tzinfo=UTC) + timedelta(days=day_offset)


def make_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from dictionaries, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame from dictionaries, filling missing columns with nulls."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override Spark session settings and restore them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def inject_failure(
    owner: type, method: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Make a method fail on call number `call` and assert that the block raises.

    The error is raised before the method runs, or after it returns if `after` is true.
    """
    original, calls = getattr(owner, method), []

    def failing_method(*args, **kwargs):
        calls.append(args)
        if len(calls) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the"
    ):
        patch.setattr(owner, method, failing_method)
        yield


def count_scanned_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and count the rows it reads from Parquet, using Spark SQL scan metrics."""
    store = spark._jsparkSession.sharedState().statusStore()

    def get_next_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = store.executionsList()
        return 0 if executions.isEmpty() else executions.last().executionId() + 1

    def to_list(scala_seq) -> list:
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    first_exec_id = get_next_execution_id()
    row_count = 0
    action()
    for exec_id in range(first_exec_id, get_next_execution_id()):
        metrics, nodes = (
            store.executionMetrics(exec_id),
            store.planGraph(exec_id).allNodes(),
        )
        values_by_id = {pair._1(): pair._2() for pair in to_list(metrics.toList())}
        for scan in (
            node for node in to_list(nodes) if node.name().startswith("Scan parquet")
        ):
            for metric in to_list(scan.metrics()):
                if metric.name() == "number of output rows":
                    row_count += int(
                        values_by_id.get(metric.accumulatorId(), "0").replace(",", "")
                    )
    return row_count


def local_path(location: Location) -> Path:
    """Convert a location to a local filesystem path."""
    return Path(location.path.removeprefix("file:"))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB, with each Parquet dataset in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of the named SQL definition."""
    assert_same_table(df.toArrow(), run_sql(load_sql_definition(query_name), data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert _type_names(actual) == _type_names(expected)
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"


def _type_names(table: pa.Table) -> list[str]:
    return [str(dtype).partition("<")[0] for dtype in table.schema.types]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    dtypes = table.schema.types
    scalar_indices = [
        index for index, dtype in enumerate(dtypes) if not pa.types.is_nested(dtype)
    ]
    sort_indices = sorted(
        scalar_indices, key=lambda index: pa.types.is_floating(dtypes[index])
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected

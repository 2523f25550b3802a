"""Intermediate tables materialized in the cluster's shared checkpoint directory.

A materialized table truncates lineage, survives executor loss and has a known size. Spark therefore
broadcasts it only when it really is small, and can otherwise apply skew join optimization, which
is not available when one side of the join ends in an aggregation.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from batledger.sources.locations import Location, OwnFolder

_SCOPE: ContextVar[list[OwnFolder]] = ContextVar("scratch_scope")


def create_scratch_folder(spark: SparkSession, label: str) -> OwnFolder:
    """Create a folder under `spark.checkpoint.dir`.

    It lasts until the end of the enclosing `scratch_scope`, or else of the application.
    """
    folder = Location(spark, _get_scratch_root(spark)).new_subfolder(
        f"batledger-{label}"
    )
    folder.remove_on_exit()
    _SCOPE.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit. Results must be written out before then."""
    folders: list[OwnFolder] = []
    token = _SCOPE.set(folders)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for folder in folders:
            folder.remove()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    # In local mode all tasks run on this machine, so they share its temp directory.
    return Path(tempfile.gettempdir()).as_uri()


@dataclass(frozen=True)
class Snapshot:
    """Materialized rows and the metrics observed during the write. Discarded on `with` exit."""

    rows: DataFrame
    measured: dict[str, Any]
    folder: OwnFolder

    def discard(self) -> None:
        """Delete the snapshot's files; `rows` cannot be read afterwards."""
        self.folder.remove()

    def __enter__(self) -> "Snapshot":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()


def snapshot(rows: DataFrame, **aggregates: Column) -> Snapshot:
    """Write the rows to scratch storage and evaluate the named aggregates in the same pass."""
    folder = create_scratch_folder(rows.sparkSession, "rows")
    observation = Observation()
    if aggregates:
        rows = rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    rows.write.mode("append").parquet(folder.path)
    metrics = observation.get if aggregates else {}
    return Snapshot(folder.read_parquet(rows.schema), metrics, folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write the rows to scratch storage and return a DataFrame backed by those files."""
    return snapshot(rows).rows

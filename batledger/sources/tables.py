"""Parquet-backed catalog tables with one row per key.

Parquet has no MERGE, so changes are copy-on-write at the partition level. New data is written once
to a staging folder with the table's layout and marked ready. The old partitions are then archived
and the new ones moved into place. If the job fails before the marker is written, the table is
unchanged; if it fails after, the next writer completes the moves. No rows are lost or duplicated.

Archived partitions are never read again. Their retention is up to the storage owner.

Rewriting whole partitions is too expensive for frequent small changes, so `amend` is merge-on-read:
it writes only the changed rows to a separate journal, and `scan` merges them with the base table.
Amendments are compacted in batches, and only then become visible to plain SQL on the catalog table.

A table supports one writer at a time. Readers never run recovery, since they cannot distinguish a
failed writer from an active one; scans raise an error until the overwrite is complete.
"""

import re
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from batledger.operators import upsert
from batledger.operators.keys import (
    get_latest_per_key,
    require_non_null_keys,
    require_unique_keys,
)
from batledger.operators.shaping import conform_to_schema, create_empty_df
from batledger.operators.sizing import compute_partition_count
from batledger.sources.journal import Journal
from batledger.sources.locations import Location

# Number of pending amendments that triggers compaction.
FOLD_AFTER = 16

# Maximum existing plus changed rows sorted by one merge task, which takes a few hundred MB.
MAX_MERGE_ROWS_PER_TASK = 1_000_000

_MIN_ROWS_PER_TASK = 1000

# Auxiliary folders stored alongside the tables under the same root.
STAGING = "staging"
AMENDMENTS = "amendments"
REPLACED = "replaced"

_CONTENT = "content"
_READY = "_READY"
_CLEARED = "_CLEARED"
_REPLAYED = "_REPLAYED"


def quote_identifier(name: str) -> str:
    """Validate a namespace or table name and quote it for use in SQL."""
    if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
        raise ValueError(
            f"A name starts with a letter and holds letters, digits, '_': {name!r}"
        )
    return f"`{name}`"


def location_clause(location: Location) -> str:
    """Build the LOCATION clause of a CREATE statement."""
    escaped_path = location.path.replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped_path}'"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and key. Its partition column must be part of the key."""

    name: str
    schema: StructType
    key: list[str]
    partition_by: str | None = None


class KeyedTable:
    """An external table in a namespace, stored at `<root>/<table name>`."""

    def __init__(self, spec: TableSpec, namespace: str, root: Location):
        self.spec = spec
        self.spark = root.spark
        self.name = f"{quote_identifier(namespace)}.{quote_identifier(spec.name)}"
        self.location = root / spec.name
        self._staging = root / STAGING / spec.name
        self._amendments = root / AMENDMENTS / spec.name
        self._replaced = root / REPLACED / spec.name

    def register(self) -> None:
        """Register the table in the catalog if it is missing, preserving any existing data."""
        partition_by = self.spec.partition_by
        self.location.make_folder()
        if self.spark.catalog.tableExists(self.name):
            self._check_registration()
        else:
            partition_clause = (
                f"PARTITIONED BY ({partition_by})" if partition_by else ""
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({self.spec.schema.toDDL()}) "
                f"USING parquet {partition_clause} {location_clause(self.location)}"
            )
        self._refresh()

    def unregister(self) -> None:
        """Remove the table from the catalog but keep its files."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def drop(self) -> None:
        """Discard pending amendments, archive the data and remove the table from the catalog."""
        self.register()
        self.recover()
        self._close_amendments()
        self._set_aside(set(self.location.names()))
        self.unregister()

    def recover(self) -> None:
        """Finish any overwrite that an earlier run staged but did not complete."""
        for staging_dir in self._unfinished():
            self._overwrite(staging_dir)
            (staging_dir / _REPLAYED).touch()

    def scan(self) -> DataFrame:
        """Return all rows with pending amendments applied and columns in schema order."""
        if self._unfinished():
            raise RuntimeError(
                f"{self.name} is being overwritten. If that job has stopped, run it or setup again."
            )
        rows = self.spark.table(self.name)
        amendments = self._amended_rows()
        if amendments is not None:
            has_files = any(self.location.names())
            rows = (
                upsert.upsert_rows(rows, amendments, self.spec.key)
                if has_files
                else amendments
            )
        return rows.to(self.spec.schema)

    def is_empty(self) -> bool:
        """Return whether nothing has been written to the table, without scanning it."""
        has_files = any(self.location.names())
        return not (
            has_files or self._open_amendments().entries() or self._unfinished()
        )

    def scan_partitions(
        self, changes: DataFrame, known_partitions: Collection | None = None
    ) -> DataFrame:
        """Read only the partitions affected by `changes`.

        Pass `known_partitions` to avoid scanning `changes` for its partition values.
        """
        rows = self.scan()
        partition_col = self.spec.partition_by
        if self.is_empty():
            return rows.limit(0)
        if not partition_col:
            return rows
        partitions = (
            self.partitions_of(changes)
            if known_partitions is None
            else known_partitions
        )
        return rows.filter(
            col(partition_col).isin(
                [value for value in partitions if value is not None]
            )
        )

    def partitions_of(self, rows: DataFrame) -> Counter:
        """Return the row count for each partition value that occurs in `rows`."""
        return Counter(
            dict(rows.groupBy(self.partition().alias("part")).count().collect())
        )

    def partition(self) -> Column:
        """Return an expression for a row's partition value, which is null if unpartitioned."""
        col_name = self.spec.partition_by
        return (
            col(col_name).cast(self.spec.schema[col_name].dataType)
            if col_name
            else lit(None)
        )

    def fill(self, rows: DataFrame) -> None:
        """Load rows that are already unique by key into the empty table."""
        if not self.is_empty():
            raise ValueError(f"{self.name} is not empty.")
        self._publish(self.clustered(rows))

    def upsert_rows(self, rows: DataFrame, order_cols: Sequence[str] = ()) -> None:
        """Upsert whole rows; columns missing from `rows` become null.

        Duplicate keys resolve to the row with the highest `order_cols` values. Without
        `order_cols`, the keys must be unique. A null key fails the write.
        """
        key_cols = self.spec.key
        if not order_cols:
            require_unique_keys(rows, key_cols)
        deduplicated = (
            get_latest_per_key(rows, key_cols, order_cols) if order_cols else rows
        )
        deduplicated = conform_to_schema(
            require_non_null_keys(deduplicated, key_cols), self.spec.schema
        )
        self.merge(
            rows, lambda target: upsert.upsert_rows(target, deduplicated, key_cols)
        )

    def upsert_columns(self, patch: DataFrame) -> None:
        """Upsert the columns of `patch` by key, leaving all other columns unchanged.

        Nulls overwrite existing values and new keys are inserted. Null or duplicate keys fail
        the write.
        """
        key_cols = self.spec.key
        row_counts = require_unique_keys(patch, key_cols, per=self.partition())
        validated = require_non_null_keys(patch, key_cols)
        self.merge_in_ranges(
            patch,
            lambda target, ranges: upsert.upsert_columns(
                target, validated, key_cols, ranges
            ),
            row_counts,
        )

    def update(self, assignments: Mapping[str, Column]) -> None:
        """Update columns in all rows from row-level expressions, with one scan and no shuffle."""
        self.rewrite(lambda target: target.withColumns(dict(assignments)))

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite the whole table with `transform`, which must preserve every existing key."""
        self.fold()
        self._publish(transform(self.scan()))

    def merge(
        self, changes: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Like `rewrite`, but only for the partitions affected by `changes`."""
        self.fold()
        if self.is_empty():
            self.fill(transform(create_empty_df(self.spark, self.spec.schema)))
        else:
            self._publish(self.clustered(transform(self.scan_partitions(changes))))

    def merge_in_ranges(
        self,
        changes: DataFrame,
        transform: Callable[[DataFrame, upsert.RangePartitioning], DataFrame],
        known_counts: Counter | None = None,
    ) -> None:
        """Like `merge`, for a `transform` whose output follows the given range partitioning.

        The ranges align with the table partitions, so the write needs no second shuffle.
        Pass a precomputed `partitions_of(changes)` as `known_counts` to save a scan of `changes`.
        """
        self.fold()
        change_counts = (
            self.partitions_of(changes) if known_counts is None else known_counts
        )
        target = self.scan_partitions(changes, change_counts)
        order_cols = sorted(
            self.spec.key, key=lambda name: name != self.spec.partition_by
        )
        row_counts = self.partitions_of(target) + change_counts
        num_tasks = compute_partition_count(
            self.spark, row_counts.total(), MAX_MERGE_ROWS_PER_TASK, _MIN_ROWS_PER_TASK
        )
        self._publish(
            transform(
                target, upsert.RangePartitioning(order_cols, num_tasks, row_counts)
            )
        )

    def amend(self, rows: DataFrame) -> None:
        """Journal whole-row upserts, deferring the rewrite until compaction. Keys must be unique."""
        journal = self._open_amendments()
        entry_number = len(journal.entries()) + 1
        journal.write(entry_number, conform_to_schema(rows, self.spec.schema))
        if entry_number >= FOLD_AFTER:
            self.fold()

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching `keys`, reading only their partitions.

        This runs recovery first, so only the writer may call it.
        """
        self.recover()
        key_cols = self.spec.key
        return self.scan_partitions(keys).join(
            keys.select(*key_cols), key_cols, "left_semi"
        )

    def fold(self) -> None:
        """Recover any interrupted write and compact pending amendments into the base table."""
        self.recover()
        if (amendments := self._amended_rows()) is not None:
            self._publish(self.clustered(self.scan_partitions(amendments)))
            # A failure here is safe because reapplying the amendments is idempotent.
            self._close_amendments()

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by partition column to avoid small files; large partitions are split."""
        partition_col = self.spec.partition_by
        return rows.hint("rebalance", partition_col) if partition_col else rows

    def _open_amendments(self) -> Journal:
        return Journal(self._amendments / str(self._amendments.last_number() or 0))

    def _close_amendments(self) -> None:
        (
            self._amendments / str((self._amendments.last_number() or 0) + 1)
        ).make_folder()

    def _amended_rows(self) -> DataFrame | None:
        journal = self._open_amendments()
        deltas = [
            journal.read(self.spec.schema, entry).withColumn("_layer", lit(int(entry)))
            for entry in journal.entries()
        ]
        if len(deltas) < 2:
            return deltas[0].drop("_layer") if deltas else None
        return get_latest_per_key(
            reduce(DataFrame.union, deltas), self.spec.key, ["_layer"]
        ).drop("_layer")

    def _publish(self, rows: DataFrame) -> None:
        staging_dir = self._staging.new_subfolder("rows")
        try:
            writer = conform_to_schema(rows, self.spec.schema).write
            writer.parquet(
                (staging_dir / _CONTENT).path, partitionBy=self.spec.partition_by
            )
        except Exception:
            staging_dir.remove()
            raise
        (staging_dir / _READY).touch()
        self._overwrite(staging_dir)
        staging_dir.remove(first=_READY)

    def _unfinished(self) -> list[Location]:
        staging_dirs = (self._staging / name for name in self._staging.names())
        ready_dirs = (folder for folder in staging_dirs if (folder / _READY).exists())
        return [folder for folder in ready_dirs if not (folder / _REPLAYED).exists()]

    def _overwrite(self, staging_dir: Location) -> None:
        content_dir = staging_dir / _CONTENT
        # The marker prevents a retry from archiving new partitions that are already in place.
        if not (staging_dir / _CLEARED).exists():
            existing = set(self.location.names())
            self._set_aside(
                existing & set(content_dir.names())
                if self.spec.partition_by
                else existing
            )
            (staging_dir / _CLEARED).touch()
        # A reader may create the table folder concurrently, so move the contents into it instead
        # of renaming the staged folder to that path.
        self.location.make_folder()
        content_dir.move_to(self.location)
        self._refresh()

    def _set_aside(self, names: set[str]) -> None:
        if not names:
            return
        archive_dir = (
            self._replaced.new_subfolder(f"{datetime.now(UTC):%Y%m%dT%H%M%S}")
            / _CONTENT
        )
        if names == set(self.location.names()):
            self.location.move_to(archive_dir)
        else:
            archive_dir.make_folder()
            for name in names:
                (self.location / name).move_to(archive_dir / name)

    def _refresh(self) -> None:
        if self.spec.partition_by:
            self.spark.catalog.recoverPartitions(self.name)
        else:
            self.spark.catalog.refreshTable(self.name)

    def _check_registration(self) -> None:
        metadata = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}")
        location_row = metadata.filter("col_name = 'Location'").first()
        if (
            not location_row
            or Location(self.spark, location_row.data_type).qualified() != self.location
        ):
            raise ValueError(
                f"{self.name} already exists, but not at {self.location.path}."
            )

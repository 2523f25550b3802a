"""Append-only output with idempotent writes."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from batledger.operators.shaping import create_empty_df
from batledger.sources.locations import Location

DEFAULT_ENTRY = "latest"

_ENTRY_COLUMN = "entry"
_COMPLETE_MARKER = "_COMPLETE"
_APPLIED_MARKER = "_APPLIED"


@dataclass(frozen=True)
class Journal:
    """A Parquet folder with one named entry for each load, run or micro-batch.

    A retry after a failure overwrites the same entry, so it adds no duplicates.
    Journals store quarantined records, load logs and the history used by streaming jobs.
    """

    location: Location

    def write(self, entry: str | int, df: DataFrame) -> DataFrame:
        """Write `df` as the given entry and return a DataFrame backed by the written files."""
        folder = self._folder(entry)
        df.write.mode("overwrite").parquet(folder.path)
        (folder / _COMPLETE_MARKER).touch()
        return folder.read_parquet(df.schema)

    def has(self, entry: str | int) -> bool:
        """Return whether the entry was completely written."""
        return (self._folder(entry) / _COMPLETE_MARKER).exists()

    def entries(self) -> list[str]:
        """List the names of all completely written entries."""
        names = (
            name.removeprefix(f"{_ENTRY_COLUMN}=") for name in self.location.names()
        )
        return [name for name in names if self.has(name)]

    @contextmanager
    def logging_ahead(self, entry: str | int, df: DataFrame) -> Iterator[DataFrame]:
        """Record the block's changes in a write-ahead log entry and yield the logged rows.

        A retry of an interrupted run may find the changes already applied and have nothing to
        log. The original entry is therefore preserved until the block has completed once.
        """
        if self.is_applied(entry) or not self.has(entry):
            self.write(entry, df)
        yield self.read(df.schema, entry)
        (self._folder(entry) / _APPLIED_MARKER).touch()

    def is_applied(self, entry: str | int) -> bool:
        """Return whether the `logging_ahead` block for this entry completed."""
        return (self._folder(entry) / _APPLIED_MARKER).exists()

    def read(self, schema: StructType, entry: str | int | None = None) -> DataFrame:
        """Read one entry or all entries with `schema`. The result is empty if nothing was written."""
        folder = self.location if entry is None else self._folder(entry)
        if not folder.exists():
            return create_empty_df(self.location.spark, schema)
        return folder.read_parquet(schema).drop(_ENTRY_COLUMN)

    def _folder(self, entry: str | int) -> Location:
        if not re.fullmatch(r"[\w.-]+", str(entry)):
            raise ValueError(
                f"An entry name holds only letters, digits, '_', '.', '-': {entry!r}"
            )
        return self.location / f"{_ENTRY_COLUMN}={entry}"

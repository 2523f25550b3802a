"""Writer for reports and exports that are overwritten on each run."""

from pyspark.sql import DataFrame

from batledger.sources.locations import Location

_EXTENSIONS = {"text": ".txt", "csv": ".csv", "json": ".json", "parquet": ".parquet"}


def overwrite_output(
    df: DataFrame, folder: str, file_format: str, **options: str | bool
) -> None:
    """Write `df` to a folder that is new or contains only previous output in the same format.

    Spark's overwrite mode clears the whole folder, so raise ValueError if it has unrelated files.
    """
    for name in Location(df.sparkSession, folder).names():
        if not (name.startswith("part-") and _EXTENSIONS[file_format] in name):
            raise ValueError(
                f"{folder} holds {name}, which is not part of an earlier output."
            )
    df.write.save(folder, file_format, "overwrite", **options)

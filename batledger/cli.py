"""Load baseball batting records into keyed tables, compute rates, and run queries."""

import argparse
import hashlib
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from batledger import schemas
from batledger.catalog import QUERIES
from batledger.jobs import (
    column_writes,
    export,
    history,
    loading,
    merging,
    rates,
    refresh,
    report,
    setup,
)
from batledger.jobs.release import load_release
from batledger.models.run_values import estimate_batting_runs
from batledger.session import build_session
from batledger.sources.csv_files import read_csv_lines
from batledger.sources.outputs import overwrite_output
from batledger.sources.warehouse import SEASON_TABLE, Warehouse
from batledger.streaming import feed, ingest, patches, totals
from batledger.streaming.runtime import await_all, read_parquet_stream

Arguments = argparse.Namespace

# Maps each streaming job to its Parquet input schema and the function that starts it.
STREAMS = {
    "batting-load": (schemas.CSV_LINE_SCHEMA, ingest.start_batting_ingest_stream),
    "season-rates": (schemas.STINT_RECORD_SCHEMA, totals.start_season_rates_stream),
    "home-run-leaders": (
        schemas.STINT_RECORD_SCHEMA,
        totals.start_home_run_leaders_stream,
    ),
    "revision-activity": (
        schemas.STINT_RECORD_SCHEMA,
        feed.start_revision_activity_stream,
    ),
    "cell-patches": (schemas.PATCH_SCHEMA, patches.start_patch_stream),
    "patch-conflicts": (schemas.PATCH_SCHEMA, patches.start_patch_conflict_stream),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    args.run(args)


def _cmd_setup(args: Arguments) -> None:
    """Create missing tables, complete interrupted and pending writes, and describe both tables."""
    setup.describe_tables(_open_warehouse(args).ensure()).show(100, truncate=False)


def _cmd_reset(args: Arguments) -> None:
    """Drop and recreate both tables, deleting all their rows."""
    _open_warehouse(args).reset()


def _cmd_load_batting(args: Arguments) -> None:
    """Upsert batting CSV files into the season table."""
    load = loading.load_clean_batting_files if args.strict else loading.load_batting
    load(
        _open_warehouse(args),
        _read_lines(args, args.csv),
        _resolve_load_id(args, args.csv),
    )


def _cmd_load_people(args: Arguments) -> None:
    """Upsert biography CSV files and show row counts by outcome."""
    outcomes_df = merging.merge_people(
        _open_warehouse(args),
        _read_lines(args, args.csv),
        _resolve_load_id(args, args.csv),
    )
    outcomes_df.groupBy("outcome").count().show()


def _cmd_load_release(args: Arguments) -> None:
    """Upsert the CSV files under a folder's batting/ and people/, skipping duplicate files."""
    log_df = load_release(
        _open_warehouse(args), args.folder, _resolve_load_id(args, args.folder)
    )
    log_df.groupBy("source").sum("records", "rejected", "rows_written").show()


def _cmd_check(args: Arguments) -> None:
    """Validate CSV files without loading them; quarantine and count the rejected lines."""
    rejected_df = loading.check_lines(_open_warehouse(args), *_read_release(args))
    rejected_df.groupBy("source", "reason").count().show()


def _cmd_build(args: Arguments) -> None:
    """Load batting and biography CSV files and write the rates."""
    warehouse = _open_warehouse(args)
    release = _read_release(args)
    loading.build_tables(warehouse.reset() if args.replace else warehouse, *release)


def _rates(args: Arguments) -> None:
    """Write batting average, slugging and on-base percentage for every season."""
    rates.write_rates(_open_warehouse(args).seasons)


def _cmd_write_column(args: Arguments) -> None:
    """Upsert one rate column from Parquet rows with a season key, and show change counts."""
    patch_df = _get_spark(args).read.parquet(args.rows)
    write_id = _resolve_load_id(args, args.column, args.rows)
    stats_df = column_writes.write_rate_column(
        _open_warehouse(args), patch_df, args.column, write_id
    )
    stats_df.groupBy("column_name").sum("cells", "filled", "cleared", "changed").show()


def _cmd_run_values(args: Arguments) -> None:
    """Fit the run value of each batting event, and write estimated runs for every season."""
    records_df = (
        _get_spark(args).read.schema(schemas.STINT_RECORD_SCHEMA).parquet(args.records)
    )
    overwrite_output(
        estimate_batting_runs(_open_warehouse(args), records_df), args.output, "parquet"
    )


def _cmd_ops(args: Arguments) -> None:
    """Write OPS and league-relative OPS+ for every season."""
    rates.write_ops(_open_warehouse(args).seasons)


def _cmd_backfill(args: Arguments) -> None:
    """Overwrite every batting average with its three-decimal form, and write the report."""
    report.backfill_average(_open_warehouse(args), args.output)


def _cmd_report(args: Arguments) -> None:
    """Write the tab-separated batting report."""
    report.write_report(_open_warehouse(args).seasons.scan(), args.output)


def _cmd_export_profiles(args: Arguments) -> None:
    """Write one JSON document per player."""
    warehouse = _open_warehouse(args)
    export.export_profiles(
        warehouse.people.scan(), warehouse.seasons.scan(), args.output
    )


def _cmd_export_csv(args: Arguments) -> None:
    """Export both tables as CSV files that round-trip unchanged."""
    export.export_csv(_open_warehouse(args), args.output)


def _cmd_merge(args: Arguments) -> None:
    """Upsert Parquet batting records and show row counts by outcome."""
    records_df = (
        _get_spark(args).read.schema(schemas.STINT_RECORD_SCHEMA).parquet(args.records)
    )
    load_id = _resolve_load_id(args, args.records)
    outcomes_df = merging.merge_records(
        _open_warehouse(args), records_df, load_id, args.keep_rates
    )
    outcomes_df.groupBy("outcome").count().show()


def _patch(args: Arguments) -> None:
    """Apply Parquet cell patches to the season table without recomputing the rates."""
    merging.patch_cells(
        _open_warehouse(args), _read_patches(args), _resolve_load_id(args, args.patches)
    )


def _refresh(args: Arguments) -> None:
    """Apply the patches received since the last refresh, and recompute the affected rates."""
    refresh.refresh_rates(_open_warehouse(args), _read_patches(args), args.until)


def _history(args: Arguments) -> None:
    """Write every version of every stint with its validity period."""
    records_df = (
        _get_spark(args).read.schema(schemas.STINT_RECORD_SCHEMA).parquet(args.records)
    )
    history.write_history(records_df, args.output)


def _cmd_enqueue(args: Arguments) -> None:
    """Append CSV files, as numbered lines, to the inbox of the batting-load stream."""
    _read_lines(args, args.csv).write.mode("append").parquet(args.inbox)


def _cmd_stream(args: Arguments) -> None:
    """Run or resume a streaming job over the Parquet files that land in a folder."""
    schema, start_stream = STREAMS[args.job]
    stream_df = read_parquet_stream(
        _get_spark(args), args.inbox, schema, args.files_per_batch
    )
    await_all(start_stream(_open_warehouse(args), stream_df, args.interval))


def _cmd_enrich(args: Arguments) -> None:
    """Run or resume the stream that deduplicates batting records and enriches them with names."""
    warehouse = _open_warehouse(args)
    records_df = read_parquet_stream(
        warehouse.spark, args.inbox, schemas.STINT_RECORD_SCHEMA, args.files_per_batch
    )
    teams_df = warehouse.spark.read.schema(schemas.TEAM_SEASON_SCHEMA).parquet(
        args.teams
    )
    people_df = warehouse.people.scan()
    await_all(
        feed.start_enrichment_stream(
            warehouse, records_df, people_df, teams_df, args.interval
        )
    )


def _cmd_query(args: Arguments) -> None:
    """Run a named query over a folder of datasets; show its first rows or write all of them."""
    result_df = QUERIES[args.name](_get_spark(args), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _cmd_list(args: Arguments) -> None:
    """List the named queries."""
    for name, query in QUERIES.items():
        print(f"{name:28} {inspect.getdoc(query)}")


def _get_spark(args: Arguments) -> SparkSession:
    return build_session(args.master)


def _open_warehouse(args: Arguments) -> Warehouse:
    return Warehouse(
        _get_spark(args), args.namespace, args.warehouse, args.table
    ).open()


def _read_lines(args: Arguments, path: str) -> DataFrame:
    return read_csv_lines(_get_spark(args), path)


def _read_release(args: Arguments) -> tuple[DataFrame, DataFrame, str]:
    paths = args.batting_csv, args.people_csv
    return (
        _read_lines(args, paths[0]),
        _read_lines(args, paths[1]),
        _resolve_load_id(args, *paths),
    )


def _read_patches(args: Arguments) -> DataFrame:
    return _get_spark(args).read.schema(schemas.PATCH_SCHEMA).parquet(args.patches)


def _resolve_load_id(args: Arguments, *paths: str) -> str:
    return args.load_id or hashlib.sha256("\n".join(paths).encode()).hexdigest()[:16]


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    session, tables, load, stream = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    session.add_argument("--master", help="Spark master; by default spark-submit's")
    tables.add_argument(
        "--warehouse", required=True, help="folder of the tables and journals"
    )
    tables.add_argument(
        "--namespace", default="baseball", help="catalog namespace of the tables"
    )
    tables.add_argument(
        "--table", default=SEASON_TABLE.name, help="name of its one season table"
    )
    load.add_argument(
        "--load-id", help="name of the load in logs; by default made from its paths"
    )
    stream.add_argument(
        "--interval", help="keep running, with a batch every e.g. '1 minute'"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="most files to take into one batch"
    )

    parser = argparse.ArgumentParser(prog="batledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable[[Arguments], None],
        positionals: Sequence[str],
        *parents: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=[session, *parents],
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            choices = {"job": STREAMS, "name": QUERIES}.get(positional)
            subparser.add_argument(positional, choices=choices, metavar=positional)
        return subparser

    add_command("setup", _cmd_setup, [], tables)
    add_command("reset", _cmd_reset, [], tables)
    add_command("load-batting", _cmd_load_batting, ["csv"], tables, load).add_argument(
        "--strict",
        action="store_true",
        help="refuse a whole file for a single bad line",
    )
    add_command("load-people", _cmd_load_people, ["csv"], tables, load)
    add_command("load-release", _cmd_load_release, ["folder"], tables, load)
    add_command("check", _cmd_check, ["batting_csv", "people_csv"], tables, load)
    add_command(
        "build", _cmd_build, ["batting_csv", "people_csv"], tables, load
    ).add_argument(
        "--replace", action="store_true", help="drop what the tables hold first"
    )
    add_command("rates", _rates, [], tables)
    add_command("write-column", _cmd_write_column, ["column", "rows"], tables, load)
    add_command("run-values", _cmd_run_values, ["records", "output"], tables)
    add_command("ops", _cmd_ops, [], tables)
    add_command("backfill", _cmd_backfill, ["output"], tables)
    add_command("report", _cmd_report, ["output"], tables)
    add_command("export-profiles", _cmd_export_profiles, ["output"], tables)
    add_command("export-csv", _cmd_export_csv, ["output"], tables)
    add_command("merge", _cmd_merge, ["records"], tables, load).add_argument(
        "--keep-rates",
        action="store_true",
        help="leave the rates of changed seasons in place",
    )
    add_command("patch", _patch, ["patches"], tables, load)
    add_command("refresh", _refresh, ["patches"], tables).add_argument(
        "--until",
        type=_parse_timestamp,
        help="stop before this ISO time (UTC unless it names a zone)",
    )
    add_command("history", _history, ["records", "output"])
    add_command("enqueue", _cmd_enqueue, ["csv", "inbox"])
    stream_command = add_command(
        "stream", _cmd_stream, ["job", "inbox"], tables, stream
    )
    stream_command.epilog = f"jobs: {', '.join(STREAMS)}"
    add_command("enrich", _cmd_enrich, ["inbox", "teams"], tables, stream)
    add_command("query", _cmd_query, ["name", "data_dir"]).add_argument(
        "--output", help="new folder for the result as Parquet"
    )
    add_command("list", _cmd_list, [])
    return parser

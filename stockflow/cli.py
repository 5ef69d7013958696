"""Command-line interface for the employment stock-and-flow statistics."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from stockflow import files
from stockflow.catalog import get_named_queries
from stockflow.config import STATE_CODES, MonthRange, Run
from stockflow.maintenance.backfill import FlowTable
from stockflow.maintenance.refresh import PanelStore
from stockflow.maintenance.reload import RecordTable
from stockflow.plans.report import (
    ReconciliationMode,
    export_workbooks,
    report_name,
    stock_report,
)
from stockflow.schema import FEEDS
from stockflow.session import build_session
from stockflow.sinks.datasets import (
    FORMAT_OPTIONS,
    write_dataset,
    overwrite_release_partitions,
)
from stockflow.sinks.versioned import superseded
from stockflow.sources.records import LOG_NAME, ingest
from stockflow.sources.summary import summarise_source
from stockflow.sources.tables import Tables, read_table
from stockflow.streaming.archives import ArchiveStream
from stockflow.streaming.cancellations import CancellationStream
from stockflow.streaming.flows import NetFlowStream, PanelStream
from stockflow.workspace import temporary_tables


def _build_run_config(options: Namespace) -> Run:
    return Run(options.run_date or date.today(), options.state)


def _resolve_month_range(options: Namespace) -> MonthRange:
    months = _build_run_config(options).months
    return MonthRange(options.first or months.first, options.last or months.last)


def _audit_source_files(spark: SparkSession, options: Namespace) -> None:
    """Write a summary of all source files and print the count for each status."""
    log_df = spark.read.parquet(files.join(options.output, LOG_NAME))
    summary_df = summarise_source(
        log_df,
        options.source,
        _resolve_month_range(options),
        options.prefix,
        options.connections,
        options.feeds,
    )
    written_df = write_dataset(summary_df, options.output, "source_summary")
    for status, entry_count in sorted(
        written_df.groupBy("status").sum("entries").collect()
    ):
        print(f"{status}: {entry_count}")


def _report(spark: SparkSession, options: Namespace) -> None:
    """Download the archives, build the panel and publish it under a date-stamped name."""
    run = _build_run_config(options)
    links_df = read_table(spark, options.census, "census_links")
    report_df = stock_report(
        links_df,
        run,
        options.source,
        options.output,
        options.mode,
        options.format,
        options.prefix,
        options.connections,
    )
    _audit_source_files(spark, options)
    print(
        f"published {report_name(run.census_year, run.run_date)} with {report_df.count()} rows"
    )
    if options.workbooks:
        print(
            f"wrote {export_workbooks(report_df, options.output, run).count()} workbooks"
        )


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Ingest the archives for a month range into a records table partitioned by release."""
    fetch_args = (
        _resolve_month_range(options),
        options.prefix,
        options.connections,
        options.feeds,
    )
    result = ingest(
        spark,
        options.source,
        options.output,
        *fetch_args,
        _build_run_config(options).state_code,
    )
    overwrite_release_partitions(
        result.records, options.output, "records", options.format
    )
    _audit_source_files(spark, options)


def _reload(spark: SparkSession, options: Namespace) -> None:
    """Sync the selected feeds of a stored records table with the source."""
    if options.state:
        raise SystemExit("the stored records are those of all states")
    table = RecordTable(spark, options.store)
    replaced = table.reload(
        options.source,
        _resolve_month_range(options),
        options.prefix,
        options.connections,
        options.feeds,
    )
    print(f"replaced {len(replaced)} releases")
    if options.output:
        write_dataset(
            table.records.read(replaced), options.output, "reloaded", (), options.format
        )


def _list_superseded(spark: SparkSession, options: Namespace) -> None:
    """List the directories that a table's current version no longer references."""
    for folder in superseded(spark, options.table):
        print(folder)


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Update a stored panel with new or republished releases."""
    store = PanelStore(spark, options.store, _build_run_config(options))
    if options.census:
        store.load_census(read_table(spark, options.census, "census_links"))
    changed = store.refresh(read_table(spark, options.delivery, "movements"))
    print(f"{len(changed)} releases were new or changed")
    if options.output:
        write_dataset(
            store.panel.read(), options.output, "panel", file_format=options.format
        )


def _repair(spark: SparkSession, options: Namespace) -> None:
    """Merge releases into a stored flow table, or withdraw them from it."""
    table = FlowTable(spark, options.store, _build_run_config(options))
    if options.delivery:
        merged = table.merge(
            read_table(spark, options.delivery, "movements"), options.reinstate
        )
        print(f"merged {len(merged)} releases")
    for feed, month in options.withdraw:
        print(
            f"{feed}-{month}",
            "was withdrawn" if table.withdraw(feed, month) else "was not held",
        )
    if options.output:
        write_dataset(
            table.flows.read(), options.output, "flows", file_format=options.format
        )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job that updates a stored result as new files arrive."""
    tables = Tables(spark, options.tables)
    run = _build_run_config(options)
    source = "movements"
    match options.job:
        case "archives" | "cancellations" if options.state:
            raise SystemExit(f"the {options.job} stream takes no state")
        case "archives":
            job = ArchiveStream(spark, options.store, options.prefix)
            source = "release_archives"
        case "flows":
            job = NetFlowStream(spark, options.store, run, options.state_partitions)
        case "panel":
            job = PanelStream(spark, options.store, run)
            job.open_with(tables.census_links)
        case _:
            job = CancellationStream(spark, options.store)
    stream_df = tables.stream(source, options.files_per_batch, options.bytes_per_batch)
    job.start(stream_df, options.every).awaitTermination()
    if options.output:
        write_dataset(
            job.result(), options.output, options.job, file_format=options.format
        )


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query, and show or write its result."""
    query = get_named_queries()[options.name]
    kwargs = {
        name: value
        for name in ("run_date", "state")
        if (value := getattr(options, name))
    }
    parameters = inspect.signature(query).parameters
    if "run" in parameters:
        kwargs = {"run": replace(parameters["run"].default, **kwargs)}
    elif unsupported := [
        name.replace("_", " ") for name in kwargs if name not in parameters
    ]:
        raise SystemExit(f"{options.name} takes no {' or '.join(unsupported)}")
    if "folder" in parameters and options.output:
        kwargs["folder"] = files.join(options.output, f"{options.name}_files")
    result_df = query(spark, options.tables, **kwargs)
    if options.output:
        write_dataset(
            result_df, options.output, options.name, file_format=options.format
        )
    else:
        result_df.show()


def _parse_release_label(label: str) -> tuple[str, int]:
    feed, _, month = label.partition("-")
    if feed not in FEEDS:
        raise ValueError(f"unknown feed {feed!r}")
    return feed, int(month)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="stockflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, action: Callable, output_required: bool = False
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--run-date", type=date.fromisoformat, help="day of the edition"
        )
        subparser.add_argument(
            "--state", choices=STATE_CODES, metavar="XX", help="two-letter state"
        )
        subparser.add_argument(
            "--output", required=output_required, help="folder to write the result into"
        )
        subparser.add_argument("--format", choices=FORMAT_OPTIONS, default="parquet")
        return subparser.add_argument

    table_help = "Parquet file or folder, or catalog:<table>"
    tables_help = "folder of the input tables, or catalog:<database>"
    prefix_help = "what precedes MOV, FOR or EXC in an archive's name"

    def add_fetch_command(
        name: str, action: Callable, output_required: bool = True
    ) -> Callable:
        add_argument = add_command(name, action, output_required)
        add_argument(
            "--source", required=True, help="ftp:// address, folder or mirror table"
        )
        add_argument("--prefix", default="", help=prefix_help)
        add_argument(
            "--connections",
            type=int,
            help="most tasks that may talk to the source at once",
        )
        return add_argument

    def add_release_filters(add_argument: Callable) -> None:
        add_argument(
            "--first",
            type=int,
            metavar="yyyyMM",
            help="first release, if not the run's",
        )
        add_argument(
            "--last", type=int, metavar="yyyyMM", help="last release, if not the run's"
        )
        add_argument(
            "--feeds",
            nargs="+",
            choices=FEEDS,
            default=FEEDS,
            help="all three, if not given",
        )

    parser.set_defaults(first=None, last=None, feeds=FEEDS)
    add_argument = add_fetch_command("report", _report)
    add_argument("--census", required=True, help=table_help)
    add_argument(
        "--mode",
        type=ReconciliationMode,
        choices=list(ReconciliationMode),
        default=ReconciliationMode.CORRECTED,
    )
    add_argument(
        "--workbooks",
        action="store_true",
        help="also write a spreadsheet per municipality",
    )

    add_release_filters(add_fetch_command("ingest", _ingest))

    add_argument = add_fetch_command("reload", _reload, output_required=False)
    add_argument("--store", required=True, help="folder of the stored records")
    add_release_filters(add_argument)

    superseded_parser = subparsers.add_parser(
        "superseded", help=_list_superseded.__doc__
    )
    superseded_parser.set_defaults(action=_list_superseded)
    superseded_parser.add_argument(
        "table", help="folder of one table of a store, such as <store>/panel"
    )

    add_argument = add_command("refresh", _refresh)
    add_argument("--store", required=True, help="folder of the stored panel")
    add_argument(
        "--delivery", required=True, help=f"movements of whole releases: {table_help}"
    )
    add_argument("--census", help=f"needed once per census year: {table_help}")

    add_argument = add_command("repair", _repair)
    add_argument("--store", required=True, help="folder of the stored flows")
    add_argument("--delivery", help=f"movements of whole releases: {table_help}")
    add_argument(
        "--reinstate",
        action="store_true",
        help="merge even releases that were withdrawn",
    )
    add_argument(
        "--withdraw",
        type=_parse_release_label,
        nargs="*",
        default=[],
        metavar="FEED-yyyyMM",
    )

    add_argument = add_command("stream", _stream)
    add_argument("job", choices=("archives", "flows", "panel", "cancellations"))
    add_argument("--tables", required=True, help=tables_help)
    add_argument(
        "--store", required=True, help="folder of the job's tables and checkpoint"
    )
    add_argument(
        "--every", help="keep running and look this often, such as '10 minutes'"
    )
    add_argument(
        "--files-per-batch", type=int, help="most files in a batch; the others wait"
    )
    add_argument("--bytes-per-batch", type=int, help="the same limit in bytes")
    add_argument(
        "--state-partitions",
        type=int,
        help="of the flows stream; one per core if not given",
    )
    add_argument("--prefix", default="", help=prefix_help)

    add_argument = add_command("query", _run_query)
    add_argument(
        "name",
        choices=get_named_queries(),
        metavar="NAME",
        help="see the command 'list'",
    )
    add_argument("--tables", required=True, help=tables_help)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:33}{inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    with temporary_tables():
        options.action(build_session(), options)

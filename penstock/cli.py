"""Run the telemetry jobs from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from penstock.functions.parsing import quoted
from penstock.plans.bronze import MESSAGE_SCHEMA, ingest_csv, with_audit_columns
from penstock.plans.compaction import TARGET_FILE_BYTES, compact
from penstock.plans.daily import DailyPipeline
from penstock.plans.gates import run_quality_gates, build_summary_table
from penstock.plans.incremental import SITE_BUCKETS
from penstock.plans.refresh import run_full_refresh
from penstock.plans.risk import build_hourly_risk
from penstock.plans.silver import DEFAULT_THRESHOLDS, Limits, build_silver
from penstock.plans.star import build_star_schema
from penstock.plans.stations import ingest_stations
from penstock.queries import (
    assets,
    bronze,
    documents,
    feeds,
    gold,
    models,
    quality,
    silver,
    stations,
    upkeep,
)
from penstock.schema import READING_KEY
from penstock.session import configure
from penstock.sources.station_json import RESPONSE_SCHEMA
from penstock.sources.station_service import (
    STATION_LIMIT,
    TIMEOUT_SECONDS,
    fetch_responses,
)
from penstock.sources.tables import (
    overwrite,
    read_parquet,
    read_dataset,
    create_literal_table,
)
from penstock.streaming.alerts import LivePumpAlerts
from penstock.streaming.bronze import LiveBronze, csv_stream
from penstock.streaming.gate import LiveGate
from penstock.streaming.job import parquet_stream
from penstock.streaming.sessions import LiveIncidents, LiveSilences
from penstock.streaming.silver import LiveHourlyRisk, LiveSilver
from penstock.streaming.stations import LiveStationLevels

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

_QUERY_MODULES = (
    assets,
    bronze,
    documents,
    feeds,
    gold,
    models,
    quality,
    silver,
    stations,
    upkeep,
)
QUERIES = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Map each streaming job to its class and the reader for its landing directory.
_message_stream = partial(parquet_stream, schema=MESSAGE_SCHEMA)
_response_stream = partial(parquet_stream, schema=RESPONSE_SCHEMA, may_cut=True)
LIVE_JOBS = {
    "bronze": (LiveBronze, csv_stream),
    "gate": (LiveGate, _message_stream),
    "silver": (LiveSilver, _message_stream),
    "hourly-risk": (LiveHourlyRisk, _message_stream),
    "alerts": (LivePumpAlerts, _message_stream),
    "incidents": (LiveIncidents, _message_stream),
    "silences": (LiveSilences, _message_stream),
    "station-levels": (LiveStationLevels, _response_stream),
}


def _bronze(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest sensor CSV files into the Bronze catalog table."""
    options = {"table_format": args.format, "infer_types": args.infer_types}
    return ingest_csv(spark, args.csv, args.table, args.location, **options)


def _silver(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build the Silver dataset from the Bronze catalog table or a Parquet directory."""
    table = f"parquet.{quoted(args.table)}" if "/" in args.table else args.table
    return build_silver(
        spark, table, args.output, Limits(args.rise_m, args.high_m), args.format
    )


def _gold(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build the star schema from the Silver dataset and the site register."""
    readings_df = read_dataset(spark, args.silver, args.silver_format)
    return build_star_schema(
        readings_df, read_parquet(spark, args.register), args.output
    ).fact_readings


def _risk(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build the hourly risk table from the Silver dataset."""
    return build_hourly_risk(spark, args.silver, args.output, args.silver_format)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild Bronze, Silver and the risk tables. Reuse a run id to resume that run."""
    return run_full_refresh(spark, args.csv, args.lake, args.run_id)


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load each completed day of Parquet messages once into Bronze, Silver and hourly risk."""
    pipeline = DailyPipeline(spark, args.lake, site_buckets=args.site_buckets)
    pipeline.catch_up(
        with_audit_columns(read_parquet(spark, args.messages)), args.today
    )
    return pipeline.bronze.summary()


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Roll back one source system's load for one day in a lake managed by the load command."""
    pipeline = DailyPipeline(spark, args.lake, site_buckets=args.site_buckets)
    return pipeline.withdraw(args.source_system, args.day)


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compact small Bronze files for closed days in a lake managed by the load command."""
    return compact(DailyPipeline(spark, args.lake).bronze, args.target_bytes)


def _live(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job on files arriving in a landing directory."""
    job_class, read_stream = LIVE_JOBS[args.job]
    job = job_class(spark, args.output)
    job.start(read_stream(spark, args.landing), args.every).awaitTermination()
    return job.read()


def _stations(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fetch lists of river stations and write the station table."""
    requests_df = create_literal_table(
        spark, "response_id bigint, url string", enumerate(args.urls)
    )
    return ingest_stations(
        fetch_responses(requests_df, limit=args.limit, timeout=args.timeout),
        args.output,
    )


def _gate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the quality gates on stored readings and, if given, the station table."""
    reports = run_quality_gates(
        spark, args.readings, args.stations, args.output, args.format
    )
    return build_summary_table(spark, reports)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined query on a directory of raw Parquet tables."""
    result_df = QUERIES[args.name](spark, args.data_dir)
    return overwrite(result_df, args.output).rows if args.output else result_df


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="penstock", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, *positionals: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        command.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        for positional in positionals:
            command.add_argument(positional)
        return command

    command = add_command("bronze", _bronze, "csv", "table")
    command.add_argument("--location", help="folder for the table's files")
    command.add_argument(
        "--format", default="parquet", help="of the table, such as orc"
    )
    command.add_argument(
        "--infer-types", action="store_true", help="do not keep fields as text"
    )

    command = add_command("silver", _silver, "table", "output")
    command.add_argument(
        "--format", default="parquet", help="of the output, such as orc"
    )
    command.add_argument("--rise-m", type=float, default=DEFAULT_THRESHOLDS.rise_m)
    command.add_argument("--high-m", type=float, default=DEFAULT_THRESHOLDS.high_m)

    for command in (
        add_command("gold", _gold, "silver", "register", "output"),
        add_command("risk", _risk, "silver", "output"),
    ):
        command.add_argument(
            "--silver-format", default="parquet", help="as it was written"
        )

    add_command("refresh", _refresh, "csv", "lake", "run_id")

    command = add_command("gate", _gate, "readings")
    command.add_argument("stations", nargs="?")
    command.add_argument("--format", default="csv", help="of the readings")
    command.add_argument("--output", help="folder for the passed and the rejected rows")

    load = add_command("load", _load, "messages", "lake")
    load.add_argument(
        "--today", type=date.fromisoformat, default=datetime.now(UTC).date()
    )

    withdraw = add_command("withdraw", _withdraw, "lake", "source_system")
    withdraw.add_argument("day", type=date.fromisoformat, help="UTC date of receipt")
    for command in (load, withdraw):
        command.add_argument(
            "--site-buckets", type=int, default=SITE_BUCKETS, help="per day"
        )

    command = add_command("compact", _compact, "lake")
    command.add_argument(
        "--target-bytes", type=int, default=TARGET_FILE_BYTES, help="per file"
    )

    command = add_command("live", _live)
    command.add_argument("job", choices=LIVE_JOBS)
    command.add_argument("landing")
    command.add_argument("output")
    command.add_argument(
        "--every", help="such as '5 minutes'; by default, catch up and stop"
    )

    command = add_command("stations", _stations, "output")
    command.add_argument("urls", nargs="+")
    command.add_argument(
        "--limit", type=int, default=STATION_LIMIT, help="stations per request"
    )
    command.add_argument(
        "--timeout", type=float, default=TIMEOUT_SECONDS, help="in seconds"
    )

    command = add_command("query", _query)
    command.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="%(choices)s"
    )
    command.add_argument("data_dir")
    command.add_argument("--output", help="Parquet folder to replace with the result")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first result rows, sorted by site and time if present."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("penstock").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"penstock {args.command}")
    # Upper-casing a status does not need ICU's tables, which take each JVM seconds to build.
    builder = builder.config("spark.sql.icu.caseMappings.enabled", "false")
    spark = configure(SparkSession.getActiveSession() or builder.getOrCreate())
    result_df = args.run(spark, args)
    sort_cols = [name for name in READING_KEY if name in result_df.columns]
    (result_df.orderBy(sort_cols) if sort_cols else result_df).show(
        args.show, truncate=False
    )

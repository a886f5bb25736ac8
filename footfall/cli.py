"""Command-line interface. Every job takes its dates and times as arguments, so any scheduler can call it."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame

from footfall.actions import cached
from footfall.audits import events, lateness, quality, raw_files, raw_ids, staging
from footfall.functions.ids import hashed_user_id, short_user_id
from footfall.functions.times import HOUR, midnight
from footfall.models import (
    automation,
    churn,
    conversion,
    forecast,
    next_activity,
    nowcast,
    segments,
)
from footfall.plans import (
    compaction,
    daily,
    dashboard,
    erasure,
    ingest,
    metrics,
    migration,
    sampling,
    setup,
    sketches,
    user_days,
)
from footfall.plans.gate import CHECKS, CheckFailed, Gate
from footfall.reports import (
    active_users,
    activities,
    estimates,
    identities,
    places,
    retention,
    visits,
)
from footfall.session import build_session, tune_for_small_files
from footfall.sources.feeds import CsvFeed, Feed, StagingFeed
from footfall.sources.pull_files import read_pull_files
from footfall.sources.raw_records import parse_records
from footfall.sources.run_log import Run
from footfall.sources.warehouse import Warehouse
from footfall.streaming.events import EventStream
from footfall.streaming.ingest import (
    ActiveUserStream,
    IngestStream,
    RawToMetricsStream,
    quarantine_empty_files,
)
from footfall.streaming.job import stream_staged_rows
from footfall.streaming.late_events import DayCloseStream, LateCorrectionStream
from footfall.streaming.users import SessionStream, UserStateStream
from footfall.streaming.windows import SlidingUserStream

REPORTS = {
    report.__name__: report
    for report in (
        active_users.daily_active_users,
        active_users.monthly_active_users,
        active_users.active_user_growth,
        active_users.rolling_active_users,
        active_users.stickiness_by_country,
        active_users.dau_anomalies,
        user_days.month_to_date_users,
        sketches.sketch_rolling_users,
        retention.growth_accounting,
        retention.cohort_retention,
        retention.active_days_histogram,
        retention.user_lifetimes,
        activities.top_activities,
        activities.top_activities_by_country,
        activities.active_users_cube,
        activities.activity_affinity,
        activities.tapped_elements,
        visits.user_sessions,
        visits.peak_concurrent_users,
        visits.activity_transitions,
        visits.activity_funnel,
        places.activity_by_place,
        places.activity_map_cells,
        places.local_time_usage,
        places.dau_by_filled_country,
        places.user_place_history,
        places.impossible_travel,
        estimates.approx_active_users,
        estimates.approx_lateness_quantiles,
        estimates.heavy_users,
        identities.identity_clusters,
        identities.stitched_active_users,
        quality.metrics_reconciliation,
        raw_files.schema_drift,
        raw_files.pull_gaps,
        raw_files.missed_hour_losses,
        raw_ids.user_id_collisions,
        raw_ids.active_users_full_id,
        staging.staged_dedup,
        staging.merge_change_feed,
        staging.key_collision_loss,
        events.repeated_uuids,
        events.event_column_profile,
        lateness.touched_periods,
        lateness.lateness_profile,
        lateness.active_user_restatements,
        lateness.dau_completeness,
        lateness.clock_corrected_dau,
        automation.automated_account_scores,
        automation.human_active_users,
        churn.churn_scores,
        conversion.activity_conversion_odds,
        forecast.dau_forecast,
        nowcast.dau_nowcast,
        next_activity.next_activity,
        segments.user_segments,
    )
}
RAW_STREAMS = {
    job.name: job for job in (IngestStream, ActiveUserStream, RawToMetricsStream)
}
STAGED_STREAMS = {
    job.name: job
    for job in (
        EventStream,
        LateCorrectionStream,
        DayCloseStream,
        SlidingUserStream,
        SessionStream,
        UserStateStream,
    )
}

_OPTIONS = {
    "raw": {
        "help": "the folder above the dated folders of pull files, or an archive of them"
    },
    "csv": {
        "help": "take staged rows from these CSV batches instead of the staging table"
    },
    "source": {
        "help": "raw files for the streams that parse them, else a folder of staged Parquet files"
    },
    "output": {
        "help": "a new folder to write the result to as Parquet, instead of showing its first rows"
    },
    "start": {"type": datetime.fromisoformat, "help": "the first pull time, in UTC"},
    "end": {
        "type": datetime.fromisoformat,
        "help": "the first pull time that is left out, in UTC",
    },
    "run_time": {"type": datetime.fromisoformat, "help": "the time of the run, in UTC"},
    "day": {
        "type": date.fromisoformat,
        "help": "the batch day, or the first day that a model doesn't see",
    },
    "first_day": {
        "type": date.fromisoformat,
        "default": date.min,
        "help": "the first batch day",
    },
    "last_day": {
        "type": date.fromisoformat,
        "default": date.max,
        "help": "the last batch day",
    },
    "every": {
        "type": float,
        "help": "keep running and look for new files every so many seconds",
    },
    "rate": {
        "type": float,
        "default": sampling.SAMPLE_RATE,
        "help": "the share of users to keep",
    },
    "accounts": {"help": "a Parquet table with the column distinct_id"},
    "gate": {
        "action": "store_true",
        "help": "fail if a check fails, before anything behind it is published",
    },
    "warn": {
        "nargs": "+",
        "default": [],
        "choices": CHECKS,
        "help": "with --gate, only warn of these checks",
    },
}

Options = argparse.Namespace
Handler = Callable[[Warehouse, Options], object]


@dataclass(frozen=True)
class _Command:
    """A subcommand's handler and options. Setting ``choices`` adds a positional argument that selects one by name."""

    handler: Handler
    required: Sequence[str] = ()
    optional: Sequence[str] = ()
    choices: Mapping[str, Callable] | None = None


_commands: list[_Command] = []


def _register_command(**command_kwargs: object) -> Callable[[Handler], Handler]:
    """Return a decorator that registers a function as a subcommand named after it."""

    def register(handler: Handler) -> Handler:
        _commands.append(_Command(handler, **command_kwargs))
        return handler

    return register


def _require_option(options: Options, name: str) -> object:
    if getattr(options, name) is None:
        raise SystemExit(f"{options.name} needs --{name}")
    return getattr(options, name)


def _build_feed(warehouse: Warehouse, options: Options) -> Feed:
    return (
        CsvFeed(warehouse.spark, options.csv) if options.csv else StagingFeed(warehouse)
    )


def _build_quality_gate(warehouse: Warehouse, options: Options) -> Gate | None:
    return (
        Gate(warehouse, dict.fromkeys(options.warn, "warn")) if options.gate else None
    )


def _read_restored_events(warehouse: Warehouse) -> DataFrame:
    warehouse.events.restore()
    return warehouse.events.read()


def _read_staged_rows(warehouse: Warehouse, options: Options) -> DataFrame:
    """Read the staged rows for ``--day``, or for all days if it is not set."""
    feed = _build_feed(warehouse, options)
    return feed.rows([options.day] if options.day else feed.marks())


@_register_command()
def create(warehouse: Warehouse, options: Options) -> DataFrame:
    """Create the event and metric tables if they don't exist, and describe them."""
    warehouse.create()
    return setup.describe_tables(warehouse)


@_register_command(required=["raw", "start"], optional=["end"])
def ingest_hour(warehouse: Warehouse, options: Options) -> ingest.StagedBatch:
    """Ingest one hour of raw files as a CSV batch in the warehouse's staged_csv folder."""
    return ingest.ingest_interval(
        warehouse, options.raw, options.start, options.end or options.start + HOUR
    )


@_register_command(required=["raw"], optional=["start", "end"])
def ingest_pending(warehouse: Warehouse, options: Options) -> None:
    """Ingest all pending raw files into the staging table."""
    ingest.ingest_pending(warehouse, options.raw, options.start, options.end)


@_register_command(required=["day"], optional=["run_time", "csv", "gate", "warn"])
def run_day(warehouse: Warehouse, options: Options) -> daily.Outcome:
    """Load one batch day and refresh the metrics. The run time defaults to the following midnight."""
    run_time = options.run_time or Run.scheduled(options.day).run_time
    return daily.process_day(
        warehouse,
        _build_feed(warehouse, options),
        options.day,
        run_time,
        _build_quality_gate(warehouse, options),
    )


@_register_command(
    required=["last_day"], optional=["first_day", "run_time", "csv", "gate", "warn"]
)
def catch_up(warehouse: Warehouse, options: Options) -> daily.Outcome:
    """Resume interrupted runs and load all batch days that are pending or have new rows, up to the last complete day."""
    date_range = options.first_day, options.last_day
    return daily.catch_up(
        warehouse,
        _build_feed(warehouse, options),
        *date_range,
        options.run_time,
        _build_quality_gate(warehouse, options),
    )


@_register_command(
    required=["raw", "last_day"], optional=["first_day", "run_time", "gate", "warn"]
)
def raw_to_metrics(warehouse: Warehouse, options: Options) -> daily.Outcome:
    """Create tables, ingest, load and compute metrics for a range of pull days, including late or repaired files."""
    date_range = options.first_day, options.last_day
    return daily.raw_to_metrics(
        warehouse,
        options.raw,
        *date_range,
        options.run_time,
        _build_quality_gate(warehouse, options),
    )


@_register_command(required=["run_time"])
def refresh_metrics(warehouse: Warehouse, options: Options) -> list[list[str]]:
    """Recompute the metrics for the days and months that were loaded on the run date."""
    return metrics.refresh_metrics(warehouse, [options.run_time])


@_register_command(required=["run_time"])
def repair_metrics(warehouse: Warehouse, options: Options) -> None:
    """Recompute all metrics and upsert only the missing or incorrect counts."""
    metrics.repair_metrics(
        warehouse, _read_restored_events(warehouse), options.run_time
    )


@_register_command(required=["run_time"])
def rebuild_metrics(warehouse: Warehouse, options: Options) -> None:
    """Recompute all metrics and overwrite both metric tables."""
    metrics.rebuild_metrics(
        warehouse, _read_restored_events(warehouse), options.run_time
    )


@_register_command()
def compact(warehouse: Warehouse, options: Options) -> None:
    """Compact the event table's date partitions that have too many files, or files superseded by later loads."""
    compaction.compact(warehouse.events)


@_register_command(required=["accounts", "run_time"])
def erase_accounts(warehouse: Warehouse, options: Options) -> list[str]:
    """Delete accounts from the stored and staged events, and restate the affected metrics."""
    return erasure.erase_accounts(
        warehouse, warehouse.spark.read.parquet(options.accounts), options.run_time
    )


@_register_command()
def migrate_elements(warehouse: Warehouse, options: Options) -> DataFrame:
    """Convert element lists stored as single-quoted text to JSON."""
    return migration.migrate_elements(warehouse).groupBy("status").count()


@_register_command()
def build_user_days(warehouse: Warehouse, options: Options) -> None:
    """Build the user-day rollup. Subsequent refreshes keep it up to date and compute metrics from it."""
    user_days.build_user_days(warehouse.user_days, warehouse.events.read())


@_register_command(optional=["day", "csv"])
def sketch_users(warehouse: Warehouse, options: Options) -> None:
    """Merge one batch day, or by default the whole event table, into the daily user sketches."""
    source_df = (
        _read_staged_rows(warehouse, options)
        if options.day
        else warehouse.events.read()
    )
    sketches.merge_into_sketches(warehouse.table(sketches.USER_SKETCHES), source_df)


@_register_command()
def publish_dashboard(warehouse: Warehouse, options: Options) -> None:
    """Overwrite the dashboard's daily dataset."""
    dashboard.publish_dashboard(
        warehouse, warehouse.events.read(), warehouse.dau.rows(), warehouse.mau.rows()
    )


@_register_command(optional=["rate"])
def sample_users(warehouse: Warehouse, options: Options) -> None:
    """Overwrite the stored user sample, keeping the full event history of each sampled user."""
    sampling.write_user_sample(warehouse, warehouse.events.read(), options.rate)


@_register_command(optional=["run_time", "day", "csv", "gate"])
def check(warehouse: Warehouse, options: Options) -> None:
    """Show event table freshness at the run time (default: now) and the standard data quality check results."""
    events_df = warehouse.events.read()
    error_count = 0
    for results_df in (
        quality.source_freshness(events_df, options.run_time or datetime.now(UTC)),
        quality.quality_checks(
            _read_staged_rows(warehouse, options),
            events_df,
            warehouse.dau.rows(),
            warehouse.mau.rows(),
        ),
    ):
        with cached(results_df):
            results_df.show(50, truncate=60)
            error_count += results_df.filter("status = 'error'").count()
    if error_count and options.gate:
        raise SystemExit(f"{error_count} of the checks failed")


@_register_command(optional=["raw", "csv", "day", "output"], choices=REPORTS)
def report(warehouse: Warehouse, options: Options) -> DataFrame | None:
    """Compute a report, an audit or a model's predictions."""
    input_loaders = {
        "events": warehouse.events.read,
        "dau": warehouse.dau.rows,
        "mau": warehouse.mau.rows,
        "user_days": warehouse.user_days.read,
        "sketches": warehouse.table(sketches.USER_SKETCHES).read,
        "staged": lambda: _read_staged_rows(warehouse, options),
        "files": lambda: read_pull_files(
            warehouse.spark, _require_option(options, "raw")
        ),
        "records": lambda: parse_records(input_loaders["files"]()),
        "cutoff": lambda: _require_option(options, "day"),
        "as_of": lambda: midnight(_require_option(options, "day")),
    }
    report_fn = REPORTS[options.name]
    parameters = inspect.signature(report_fn).parameters.values()
    result_df = report_fn(
        *[
            input_loaders[parameter.name]()
            for parameter in parameters
            if parameter.default is parameter.empty
        ]
    )
    return result_df.write.parquet(options.output) if options.output else result_df


@_register_command(
    required=["source"],
    optional=["every", "gate", "warn"],
    choices=RAW_STREAMS | STAGED_STREAMS,
)
def stream(warehouse: Warehouse, options: Options) -> None:
    """Run a streaming job from its checkpoint, by default until all available data is processed."""
    if options.gate and options.name != RawToMetricsStream.name:
        raise SystemExit(f"{options.name} has no checks")
    if options.name in RAW_STREAMS:
        quarantine_empty_files(warehouse, options.source)
        gate_kwargs = (
            {"severities": dict.fromkeys(options.warn, "warn")} if options.gate else {}
        )
        job = RAW_STREAMS[options.name](warehouse, options.source, **gate_kwargs)
        if options.every:
            job.follow(timedelta(seconds=options.every))
        else:
            job.catch_up()
        return
    job = STAGED_STREAMS[options.name](warehouse)
    source_df = stream_staged_rows(warehouse.spark, options.source)
    with tune_for_small_files(warehouse.spark):
        job.start(
            source_df, timedelta(seconds=options.every) if options.every else None
        ).awaitTermination()


def _add_command_arguments(command: _Command, parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(handler=command.handler)
    if command.choices:
        summaries = [
            f"  {name}\n      {choice.__doc__.splitlines()[0]}"
            for name, choice in command.choices.items()
        ]
        parser.add_argument(
            "name",
            choices=command.choices,
            metavar="NAME",
            help="one of the names below",
        )
        parser.formatter_class = argparse.RawDescriptionHelpFormatter
        parser.epilog = "\n".join(["names:", *summaries]).replace("``", "")
    for option in (*command.required, *command.optional):
        parser.add_argument(
            f"--{option.replace('_', '-')}",
            required=option in command.required,
            **_OPTIONS[option],
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="footfall", description="User-activity analytics on Spark."
    )
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds all tables"
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    parser.add_argument(
        "--full-ids",
        action="store_true",
        help="tell users apart by their full id, not by four digits",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in _commands:
        name = command.handler.__name__.replace("_", "-")
        help_text = command.handler.__doc__
        _add_command_arguments(
            command, subparsers.add_parser(name, help=help_text, description=help_text)
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print its result."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    id_rule = hashed_user_id if options.full_ids else short_user_id
    try:
        result = options.handler(
            Warehouse(build_session(options.local), options.warehouse, id_rule), options
        )
    except CheckFailed as exc:
        raise SystemExit(str(exc)) from exc
    if isinstance(result, DataFrame):
        result.show(50, truncate=60)
    elif result is not None:
        print(result)

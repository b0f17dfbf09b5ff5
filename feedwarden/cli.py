"""The command line. Exits with 0 if all went well, 3 if some input was withheld, 1 on failure."""

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedwarden.errors import FeedError
from feedwarden.functions.times import utc_now
from feedwarden.plans.admissions import queries as admission_queries
from feedwarden.plans.admissions.outputs import compact_outputs, publish_deliveries
from feedwarden.plans.admissions.records import RECORD_SCHEMA
from feedwarden.plans.landing import queries as landing_queries
from feedwarden.plans.landing.cleaning import clean_landing_folder
from feedwarden.plans.landing.manifest import (
    build_manifest,
    get_oldest_ready_file,
    filter_stable_files,
)
from feedwarden.plans.landing.reading import VERDICT_COLUMNS, inspect_files
from feedwarden.plans.runs import queries as run_queries
from feedwarden.plans.runs.ledger import RunLedger, parse_states
from feedwarden.plans.runs.staged import resume_staged
from feedwarden.plans.stays import queries as stay_queries
from feedwarden.plans.stays.current import StayTable
from feedwarden.plans.trips import queries as trip_queries
from feedwarden.plans.trips.failure_reports import write_failure_reports
from feedwarden.plans.trips.feed import (
    TripFeed,
    describe_gaps,
    load_feed_from_folder,
    load_feed_from_tables,
    scan_files,
)
from feedwarden.plans.trips.fleets import describe_raw_area, load_fleets
from feedwarden.plans.trips.layout import (
    TRIP_SCHEMA,
    file_name_for_period,
    periods_between,
)
from feedwarden.plans.trips.load import backfill, load_months
from feedwarden.plans.trips.raw_files import schema_drift
from feedwarden.session import build_session
from feedwarden.sinks.reports import append_report
from feedwarden.sinks.snapshots import publish_area, take_snapshot
from feedwarden.sources.landing import (
    MAX_FILE_BYTES,
    MIN_AGE_SECONDS,
    read_landing_folder,
)
from feedwarden.sources.tables import load_table, read_parquet_stream
from feedwarden.streaming import admissions, run_alerts, trips, watcher
from feedwarden.streaming.landing import (
    FILES_PER_BATCH,
    BacklogArchiver,
    CatchUpWatcher,
    LandingWatcher,
)
from feedwarden.streaming.settled_runs import TriggeredRunJob

log = logging.getLogger(__name__)

SUCCEEDED, FAILED, WITHHELD = 0, 1, 3


def discover_queries(
    *modules: ModuleType,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions that the modules define, by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = discover_queries(
    trip_queries, admission_queries, stay_queries, landing_queries, run_queries
)

# Each job with the schema of each stream that it reads.
STREAM_JOBS = {
    "arrivals": (watcher.Arrivals, {"events": watcher.FILE_EVENT_SCHEMA}),
    "distinct-arrivals": (
        watcher.DistinctArrivals,
        {"events": watcher.FILE_EVENT_SCHEMA},
    ),
    "releases": (watcher.Releases, {"events": watcher.FILE_EVENT_SCHEMA}),
    "triggers": (watcher.Triggers, {"events": watcher.FILE_EVENT_SCHEMA}),
    "missed-arrivals": (
        run_alerts.MissedArrivals,
        {
            "events": watcher.FILE_EVENT_SCHEMA,
            "run_states": run_alerts.RUN_STATE_SCHEMA,
        },
    ),
    "stalled-runs": (
        run_alerts.StalledRuns,
        {"run_states": run_alerts.RUN_STATE_SCHEMA},
    ),
    "clean-deliveries": (admissions.CleanDeliveries, {"records": RECORD_SCHEMA}),
    "reject-rates": (admissions.RejectRates, {"records": RECORD_SCHEMA}),
    "ward-totals": (admissions.WardTotals, {"records": RECORD_SCHEMA}),
    "trip-audit": (trips.RunningAudit, {"trips": TRIP_SCHEMA}),
}


def _period(text: str) -> str:
    try:
        file_name_for_period(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return text


def _load_trip_feed(
    spark: SparkSession, args, periods: Sequence[str] | None
) -> TripFeed:
    if args.tables:
        return load_feed_from_tables(spark, args.input)
    return load_feed_from_folder(spark, args.input, periods)


def _report_outcomes(outcomes: DataFrame, outcome: str, *good: str) -> int:
    """Print how often each value of the SQL expression `outcome` occurs; returns the exit code."""
    counts = dict(
        outcomes.selectExpr(f"{outcome} AS outcome")
        .groupBy("outcome")
        .count()
        .collect()
    )
    print(
        ", ".join(f"{name}: {count}" for name, count in sorted(counts.items()))
        or "no input"
    )
    return SUCCEEDED if set(counts) <= set(good) else WITHHELD


def _report_monthly_outcomes(
    feed: TripFeed, outcomes: DataFrame, periods: Sequence[str] | None
) -> int:
    """`_conclude`, counting a month that is missing, unreadable or empty as withheld too."""
    code = _report_outcomes(outcomes, "status", "published")
    if gaps := describe_gaps(scan_files(feed.files, outcomes), periods):
        log.warning(gaps)
        return WITHHELD
    return code


def _run_until_stopped(running: StreamingQuery) -> None:
    """Wait for the stream to end, or end it on SIGINT or SIGTERM. It resumes where it stopped."""
    stopping = threading.Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    handlers = {it: signal.signal(it, lambda *_: stopping.set()) for it in signals}
    try:
        while not running.awaitTermination(1):
            if stopping.is_set():
                running.stop()
    finally:
        for number, handler in handlers.items():
            signal.signal(number, handler)


def load_trips(spark: SparkSession, args) -> int:
    """Audit monthly trip files and publish those that pass."""
    processed = args.processed or args.output
    feed = _load_trip_feed(spark, args, args.periods)
    loaded = load_months(feed, processed, args.errors, args.periods)
    write_failure_reports(loaded.verdicts, args.errors).announce()
    if not loaded.outcomes.where("status = 'published'").isEmpty():
        publish_area(spark, processed, args.output, "period")
        take_snapshot(spark, args.output, args.snapshot_store, args.snapshot_prefix)
    return _report_monthly_outcomes(feed, loaded.outcomes, args.periods)


def load_fleet_trips(spark: SparkSession, args) -> int:
    """Audit and publish the monthly files in the folders of several fleets."""
    audited = load_fleets(spark, args.input, args.processed, args.output, args.errors)
    audited.reports.announce()
    return _report_outcomes(
        audited.verdicts, "if(passed, 'published', 'failed')", "published"
    )


def trace_schemas(spark: SparkSession, args) -> None:
    """Report which columns of each fleet's raw files changed from month to month."""
    _, files = describe_raw_area(spark, args.input)
    append_report(schema_drift(files), args.report).drop("run_at").show(truncate=False)


def backfill_trips(spark: SparkSession, args) -> int:
    """Load a range of months, resuming where an earlier run stopped."""
    months = (args.first, args.last)
    feed = _load_trip_feed(spark, args, periods_between(*months))
    journal = backfill(feed, args.output, args.errors, args.journal, months)
    return _report_monthly_outcomes(feed, journal, periods_between(*months))


def inspect_landing(spark: SparkSession, args) -> int:
    """Report on every file in a landing folder and name the next one due, changing nothing."""
    files = read_landing_folder(spark, args.landing, args.max_bytes, recursive=True)
    inspected = inspect_files(files, args.max_bytes)
    report = append_report(build_manifest(inspected, *VERDICT_COLUMNS), args.report)
    stable = filter_stable_files(report, utc_now(), max_bytes=args.max_bytes)
    if file := get_oldest_ready_file(stable).first():
        print(f"next: {file.file_path}")
    return _report_outcomes(report, "status", "ok", "ignored")


def clean_landing(spark: SparkSession, args) -> int:
    """Clean every CSV file in a landing folder once, leaving the folder as it is."""
    folders = (args.landing, args.output, args.errors, args.mirror)
    outcomes = clean_landing_folder(spark, *folders, args.max_bytes).outcomes
    return _report_outcomes(outcomes, "coalesce(failure, status)", "succeeded")


def _watcher_arguments(args) -> tuple:
    folders = (
        args.state,
        args.landing,
        args.archive,
        args.output,
        args.errors,
        args.mirror,
    )
    return *folders, args.max_bytes


def watch_landing(spark: SparkSession, args) -> None:
    """Archive and clean each CSV file that arrives in a landing folder."""
    job = LandingWatcher(spark, *_watcher_arguments(args))
    if args.drain:
        job.drain(args.min_age_seconds, args.files_per_batch)
    else:
        _run_until_stopped(
            job.watch(args.min_age_seconds, files_per_batch=args.files_per_batch)
        )


def watch_settled(spark: SparkSession, args) -> None:
    """Like watch-landing, but wait until a file is quiet, and ignore quick repeats of it."""
    times = (args.quiet_seconds, args.min_age_seconds, args.suppress_seconds)
    _run_until_stopped(
        TriggeredRunJob(spark, *_watcher_arguments(args), *times).watch()
    )


def catch_up(spark: SparkSession, args) -> int:
    """After an outage of watch-landing, run the waiting files that no run has finished."""
    job = CatchUpWatcher(spark, *_watcher_arguments(args))
    earlier = job.finished.read()
    job.drain(args.min_age_seconds, args.files_per_batch)
    outcomes = job.finished.read().join(earlier, "queue_no", "left_anti")
    return _report_outcomes(
        outcomes, "coalesce(failure, status)", "succeeded", "already_done"
    )


def archive_backlog(spark: SparkSession, args) -> None:
    """Move the waiting CSV files to the archive without cleaning them."""
    BacklogArchiver(spark, args.state, args.landing, args.archive).drain(
        0, args.files_per_batch
    )


def clean_deliveries(spark: SparkSession, args) -> int:
    """Clean the deliveries in a Parquet table of admission records."""
    records = spark.read.parquet(args.input)
    summary = publish_deliveries(records, args.output, args.errors, args.mirror).summary
    return _report_outcomes(summary, "coalesce(failure, 'succeeded')", "succeeded")


def compact_clean(spark: SparkSession, args) -> None:
    """Compact the clean files of clean-deliveries into a table by admission month."""
    compact_outputs(spark, args.input, args.table)


def merge_stays(spark: SparkSession, args) -> None:
    """Merge the deliveries in a Parquet table of admission records into the current stays."""
    StayTable(spark, args.table).merge(spark.read.parquet(args.input))


def resume_runs(spark: SparkSession, args) -> int:
    """Publish the staged output of runs that stopped before doing so."""
    ledger = RunLedger(spark, args.ledger)
    ledger.append(parse_states(load_table(spark, args.input, "run_states")))
    staged = (
        load_table(spark, args.input, name) for name in ("staged_runs", "staged_stays")
    )
    outcomes = resume_staged(*staged, ledger, args.output)
    return _report_outcomes(outcomes, "outcome", "published", "already_done")


def query(spark: SparkSession, args) -> None:
    """Run a named query on a folder of tables, and show or store its result."""
    result = QUERIES[args.name](spark, args.input)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _get_job_options(job: type) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job).parameters.items()
    return {name: it for name, it in parameters if it.default is not it.empty}


def stream(spark: SparkSession, args) -> None:
    """Keep tables up to date from folders in which Parquet files arrive."""
    job, sources = STREAM_JOBS[args.job]
    given = vars(args)
    streams = [
        read_parquet_stream(spark, given[name], schema)
        for name, schema in sources.items()
    ]
    configured = job(
        spark, args.state, **{name: given[name] for name in _get_job_options(job)}
    )
    _run_until_stopped(configured.start(*streams, every=args.every))


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _add_stream_jobs(parser: argparse.ArgumentParser) -> None:
    jobs = parser.add_subparsers(dest="job", required=True)
    for name, (job, sources) in STREAM_JOBS.items():
        options = jobs.add_parser(name, help=inspect.getdoc(job).splitlines()[0])
        for folder in (*sources, "state"):
            options.add_argument(_to_cli_flag(folder), required=True, metavar="FOLDER")
        for setting, it in _get_job_options(job).items():
            options.add_argument(
                _to_cli_flag(setting), type=it.annotation, default=it.default
            )
        options.add_argument(
            "--every", help="keep running, and poll this often: '10 seconds'"
        )


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(prog="feedwarden", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(run: Callable, *folders: str) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        options = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        options.set_defaults(run=run)
        for folder in folders:
            options.add_argument(_to_cli_flag(folder), required=True, metavar="FOLDER")
        return options

    loading = command(load_trips, "input", "output", "errors")
    loading.add_argument(
        "--periods", nargs="+", type=_period, help="YYYY-MM; default: all files"
    )
    loading.add_argument(
        "--processed", help="write here first, then copy to the output"
    )
    loading.add_argument(
        "--snapshot-store", help="also copy the output to a new snapshot here"
    )
    loading.add_argument("--snapshot-prefix", default=trip_queries.SNAPSHOT_PREFIX)
    backfilling = command(backfill_trips, "input", "output", "errors", "journal")
    for end in ("--first", "--last"):
        backfilling.add_argument(end, required=True, type=_period, metavar="YYYY-MM")
    for options in (loading, backfilling):
        options.add_argument(
            "--tables", action="store_true", help="read tables, not raw files"
        )

    command(load_fleet_trips, "input", "processed", "output", "errors")
    command(trace_schemas, "input", "report")

    cleaning = command(clean_landing, "landing", "output", "errors")
    watching, settling, catching_up = watchers = [
        command(run, "landing", "archive", "output", "errors", "state")
        for run in (watch_landing, watch_settled, catch_up)
    ]
    watching.add_argument(
        "--drain", action="store_true", help="stop once no file is ready"
    )
    settling.add_argument(
        "--quiet-seconds", type=float, default=watcher.DEBOUNCE_SECONDS
    )
    settling.add_argument(
        "--suppress-seconds", type=float, default=watcher.SUPPRESS_SECONDS
    )
    for options in watchers:
        options.add_argument("--min-age-seconds", type=float, default=MIN_AGE_SECONDS)
    for options in (
        watching,
        catching_up,
        command(archive_backlog, "landing", "archive", "state"),
    ):
        options.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    for options in (cleaning, *watchers, command(inspect_landing, "landing", "report")):
        options.add_argument("--max-bytes", type=int, default=MAX_FILE_BYTES)
    for options in (
        cleaning,
        *watchers,
        command(clean_deliveries, "input", "output", "errors"),
    ):
        options.add_argument(
            "--mirror", metavar="FOLDER", help="also copy the outputs here"
        )

    command(compact_clean, "input", "table")
    command(merge_stays, "input", "table")
    command(resume_runs, "input", "ledger", "output")
    _add_stream_jobs(command(stream))
    querying = command(query, "input")
    querying.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="%(choices)s"
    )
    querying.add_argument(
        "--output", metavar="FOLDER", help="a new folder for the result"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("feedwarden").setLevel(logging.INFO)
    try:
        return args.run(build_session(f"feedwarden {args.command}"), args) or SUCCEEDED
    except FeedError as error:
        log.error("%s", error)
        return FAILED

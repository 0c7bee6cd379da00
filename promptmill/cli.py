"""Command-line interface. Failures print a message and exit with a non-zero status."""

import argparse
import json
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from promptmill.catalog import discover_queries
from promptmill.incremental.stored_log import StoredLog
from promptmill.incremental.views import DailyKpiView, DashboardView, SessionView
from promptmill.plans.dashboard import ALL_STAGES
from promptmill.plans.export import export_dashboard
from promptmill.rules import DEFAULT_RULES, Rules
from promptmill.session import get_spark_session
from promptmill.sources.csv_logs import audit_files
from promptmill.sources.csv_text import read_documents
from promptmill.sources.fields import LogFormat
from promptmill.sources.loading import load_csv_logs
from promptmill.streaming.feed import read_feed_stream
from promptmill.streaming.job import StreamJob
from promptmill.streaming.records import (
    CsvIngest,
    DeduplicateDeliveries,
    PromptFeatures,
)
from promptmill.streaming.standings import LiveUserTypes, LiveVerdict
from promptmill.streaming.windows import (
    FinalizedWindowJob,
    FailureAlerts,
    HourlyKpis,
    LiveSessions,
)

VIEWS = {"daily": DailyKpiView, "sessions": SessionView, "dashboard": DashboardView}
STREAMING_JOBS = {
    "features": PromptFeatures,
    "drop-resends": DeduplicateDeliveries,
    "hourly-kpis": HourlyKpis,
    "failure-alerts": FailureAlerts,
    "sessions": LiveSessions,
    "verdict": LiveVerdict,
    "user-types": LiveUserTypes,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return 0
    try:
        args.run(SparkSession.getActiveSession() or get_spark_session(), args)
    except (OSError, ValueError) as error:
        print(f"promptmill: {error}", file=sys.stderr)
        return 1
    return 0


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the dashboard CSV from CSV logs and print its KPIs."""
    result = export_dashboard(
        spark,
        args.source,
        args.destination,
        args.stages,
        args.rules,
        args.strict,
        _build_log_format(args),
    )
    report = {
        "csv_folder": result.csv_folder,
        "quarantined": result.quarantined.count(),
    }
    if result.kpis is not None:
        report |= result.kpis.first().asDict()
    print(json.dumps(report, default=str, indent=2))


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV logs into a typed log, quarantining invalid records."""
    log = load_csv_logs(
        spark, args.source, args.destination, args.strict, _build_log_format(args)
    )
    counts = {
        "accepted": log.accepted().count(),
        "quarantined": log.quarantined().count(),
    }
    print(json.dumps(counts))


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate each CSV file's header and count its accepted and rejected records."""
    _output_result(
        audit_files(read_documents(spark, args.source), _build_log_format(args)),
        args.output,
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a folder of tables."""
    _output_result(discover_queries()[args.name](spark, args.tables), args.output)


def _store(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialize a stored log from a typed Parquet log."""
    StoredLog(spark, args.folder).store(spark.read.parquet(args.log))


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a Parquet batch of deliveries into a stored log and refresh its views."""
    log = StoredLog(spark, args.folder)
    log.merge(spark.read.parquet(args.deliveries))
    for name in args.refresh:
        VIEWS[name](log, f"{args.folder}/{name}", args.rules).refresh()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet deliveries in a landing folder."""
    job = STREAMING_JOBS[args.job](spark, args.folder, args.rules)
    if args.history:
        job.start_from(spark.read.parquet(args.history))
    if args.complete and isinstance(job, FinalizedWindowJob):
        job.declare_complete()
    _run_streaming_job(job, read_feed_stream(spark, args.landing), args.every)


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest CSV logs from a landing folder, processing each file once."""
    job = CsvIngest(spark, args.folder, args.landing, _build_log_format(args))
    _run_streaming_job(job, job.arrivals(), args.every)


def _run_streaming_job(job: StreamJob, stream: DataFrame, interval: str | None) -> None:
    dropped = (
        job.run(stream, processingTime=interval) if interval else job.catch_up(stream)
    )
    print(json.dumps({"dropped_by_watermark": dropped}))


def _output_result(df: DataFrame, output_path: str | None) -> None:
    if output_path is None:
        df.show(truncate=60)
    else:
        df.write.parquet(output_path)


def _build_log_format(args: argparse.Namespace) -> LogFormat:
    return LogFormat(args.time_pattern, args.text_ids)


def _parse_rules(changes: str) -> Rules:
    return Rules(**json.loads(changes))


_ARGUMENTS = {
    "source": {"help": "a CSV file, or a folder of them"},
    "destination": {"help": "the folder to write to"},
    "name": {
        "choices": discover_queries(),
        "metavar": "name",
        "help": "see the command 'list'",
    },
    "tables": {
        "help": "the folder that holds prompt_logs.parquet and the other tables"
    },
    "log": {"help": "the typed log, as Parquet"},
    "deliveries": {"help": "a batch of deliveries, as Parquet"},
    "job": {"choices": STREAMING_JOBS},
    "landing": {"help": "the folder in which new files appear"},
    "folder": {"help": "the folder for the tables and checkpoints"},
    "--stages": {"nargs": "+", "choices": ALL_STAGES, "default": ALL_STAGES},
    "--refresh": {"nargs": "+", "choices": VIEWS, "default": ()},
    "--strict": {"action": "store_true", "help": "fail instead of quarantining"},
    "--time-pattern": {"help": "a Spark datetime pattern, if times aren't ISO 8601"},
    "--text-ids": {
        "action": "store_true",
        "help": "accept prompt ids that aren't numbers",
    },
    "--rules": {
        "type": _parse_rules,
        "default": DEFAULT_RULES,
        "help": "changed rules, as JSON",
    },
    "--output": {
        "help": "write Parquet to this new folder instead of showing the first rows"
    },
    "--history": {
        "help": "the typed log to start from; 'features' and 'user-types' need it once"
    },
    "--complete": {
        "action": "store_true",
        "help": "the feed has ended: close its last windows",
    },
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
}
_COMMANDS = {
    "export": (
        _export,
        "source destination --stages --strict --time-pattern --text-ids --rules",
    ),
    "load": (_load, "source destination --strict --time-pattern --text-ids"),
    "audit": (_audit, "source --time-pattern --text-ids --output"),
    "query": (_query, "name tables --output"),
    "store": (_store, "log folder"),
    "merge": (_merge, "deliveries folder --refresh --rules"),
    "stream": (_stream, "job landing folder --history --complete --every --rules"),
    "watch": (_watch, "landing folder --every --time-pattern --text-ids"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "promptmill", description="Prompt-log analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser

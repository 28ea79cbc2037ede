"""Command-line interface. Exits with 0 on success and 1 if a check or model fails."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from playmart.concurrency import DEFAULT_THREADS
from playmart.incremental.marts import MartJob
from playmart.plans import refresh, validation
from playmart.plans.warehouse import Warehouse
from playmart.quality import quarantine
from playmart.registry import INCREMENTAL_JOBS, STREAM_JOBS, discover_queries
from playmart.session import build_session
from playmart.sources import csv_files, sampling
from playmart.storage.scratch import temporary_scratch
from playmart.storage.tables import TableStore

Command = Callable[[SparkSession, Namespace], bool]

_SOURCE = ("--source", {"required": True, "help": "the folder with the raw tables"})
_TARGET = ("--target", {"required": True, "help": "the folder to write to"})
_SELECT = (
    "--select",
    {"nargs": "+", "help": "models, or staging, marts, core or analytics"},
)
_AS_OF = (
    "--as-of",
    {"type": datetime.fromisoformat, "help": "the time of recency; default now"},
)
_THREADS = (
    "--threads",
    {"type": int, "default": DEFAULT_THREADS, "help": "jobs side by side"},
)
_SCHEMA_PREFIX = (
    "--schema-prefix",
    {"default": "", "help": "for schema names, such as dev_"},
)
_DEFAULT_SCHEMA = (
    "--default-schema",
    {"default": "default", "help": "for models without one"},
)
_SEVERITY = ("--severity", {"choices": ("error", "warn"), "default": "error"})
_STORE_FAILURES = (
    "--store-failures",
    {"action": "store_true", "help": "keep all failing rows"},
)
_EXPORTS = (
    "--exports",
    {"required": True, "help": "a folder of CSV files for each raw table"},
)
_FRACTION = ("--fraction", {"type": float, "default": sampling.DEFAULT_FRACTION})
_SEED = ("--seed", {"type": int, "default": sampling.DEFAULT_SEED})
_THROUGH = (
    "--through",
    {"type": datetime.fromisoformat, "help": "the last load to apply"},
)
_EVERY = ("--every", {"help": "keep running at this interval, such as '10 minutes'"})
_FILES_PER_BATCH = ("--files-per-batch", {"type": int})
_OUTPUT = ("--output", {"help": "a new Parquet folder for the result"})


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    options = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with temporary_scratch(spark):
        return 0 if options.command(spark, options) else 1


def _run(spark: SparkSession, options: Namespace) -> bool:
    """Build all models, or the selected ones, without checks."""
    warehouse = _create_warehouse(spark, options)
    return _print_statuses(
        refresh.run(warehouse, options.as_of, options.select, options.threads)
    )


def _resume(spark: SparkSession, options: Namespace) -> bool:
    """Finish a run that stopped midway."""
    warehouse = _create_warehouse(spark, options)
    return _print_statuses(refresh.resume(warehouse, options.threads))


def _build(spark: SparkSession, options: Namespace) -> bool:
    """Build all models, checking each layer before the next."""
    warehouse = _create_warehouse(spark, options)
    severity = validation.Severity(options.severity)
    return _print_report(
        validation.build(warehouse, options.as_of, severity, options.threads)
    )


def _test(spark: SparkSession, options: Namespace) -> bool:
    """Run all declared checks on a built warehouse."""
    warehouse = _create_warehouse(spark, options)
    return _print_report(
        validation.validate(warehouse, options.threads, options.store_failures)
    )


def _explain(spark: SparkSession, options: Namespace) -> bool:
    """Show the plans of the models without building them."""
    for name, df in refresh.dry_run(spark, options.source, options.select).items():
        print(name)
        df.explain("formatted")
    return True


def _load_csv(spark: SparkSession, options: Namespace) -> bool:
    """Load new CSV exports into raw tables; the target is then a source."""
    load_results = csv_files.load_folder(spark, options.exports, options.target)
    load_results.groupBy("source_table", "status").count().orderBy(
        "source_table", "status"
    ).show(50)
    return True


def _sample(spark: SparkSession, options: Namespace) -> bool:
    """Copy a repeatable sample of the players, with all their rows, to a new source."""
    sampling.write_sample(
        spark, options.source, options.target, options.fraction, options.seed
    )
    return True


def _quarantine(spark: SparkSession, options: Namespace) -> bool:
    """Split the staged rows into clean tables and a quarantine."""
    store = TableStore(spark, options.target)
    quarantine.quarantine(options.source, store)
    quarantine.outcome_counts(store).orderBy("relation", "outcome").show()
    return True


def _catch_up(spark: SparkSession, options: Namespace) -> bool:
    """Apply new deliveries to a published mart or a player table."""
    job_class = INCREMENTAL_JOBS[options.job]
    job_kwargs = (
        {"as_of": options.as_of, **_get_schema_options(options)}
        if issubclass(job_class, MartJob)
        else {}
    )
    job = job_class(spark, options.source, options.target, **job_kwargs)
    print("applied new loads" if job.catch_up(options.through) else "no new loads")
    if options.output:
        job.result().write.parquet(options.output)
    return True


def _stream(spark: SparkSession, options: Namespace) -> bool:
    """Process the files that have arrived in a source's folders since the last time."""
    job = STREAM_JOBS[options.job](spark, options.source, options.target)
    if options.every:
        job.run(files_per_batch=options.files_per_batch, processingTime=options.every)
    else:
        job.catch_up(files_per_batch=options.files_per_batch)
    if options.output:
        job.result().write.parquet(options.output)
    return True


def _query(spark: SparkSession, options: Namespace) -> bool:
    """Run a ready-made query, and write its result or show the first rows."""
    result = discover_queries()[options.name](spark, options.source)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)
    return True


def _list_unused(spark: SparkSession, options: Namespace) -> bool:
    """List the folders of a target that no table uses any more. Nothing is removed."""
    for folder in TableStore(spark, options.target).unused_folders():
        print(folder)
    return True


def _build_parser() -> ArgumentParser:
    location_args = [_SOURCE, _TARGET, _SCHEMA_PREFIX, _DEFAULT_SCHEMA]
    warehouse_args = [*location_args, _THREADS]
    incremental_job_arg = ("job", {"choices": INCREMENTAL_JOBS})
    stream_job_arg = ("job", {"choices": STREAM_JOBS})
    query_arg = (
        "name",
        {"choices": discover_queries(), "metavar": "name", "help": "%(choices)s"},
    )
    commands: dict[str, tuple[Command, list]] = {
        "run": (_run, [*warehouse_args, _SELECT, _AS_OF]),
        "resume": (_resume, warehouse_args),
        "build": (_build, [*warehouse_args, _SEVERITY, _AS_OF]),
        "test": (_test, [*warehouse_args, _STORE_FAILURES]),
        "explain": (_explain, [_SOURCE, _SELECT]),
        "load-csv": (_load_csv, [_EXPORTS, _TARGET]),
        "sample": (_sample, [_SOURCE, _TARGET, _FRACTION, _SEED]),
        "quarantine": (_quarantine, [_SOURCE, _TARGET]),
        "catch-up": (
            _catch_up,
            [incremental_job_arg, *location_args, _AS_OF, _THROUGH, _OUTPUT],
        ),
        "stream": (
            _stream,
            [stream_job_arg, _SOURCE, _TARGET, _EVERY, _FILES_PER_BATCH, _OUTPUT],
        ),
        "query": (_query, [query_arg, _SOURCE, _OUTPUT]),
        "unused": (_list_unused, [_TARGET]),
    }
    parser = ArgumentParser(
        prog="playmart", description="A warehouse for video-game telemetry."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, arguments) in commands.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for flag, kwargs in arguments:
            subparser.add_argument(flag, **kwargs)
    return parser


def _create_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(
        spark, options.source, options.target, **_get_schema_options(options)
    )


def _get_schema_options(options: Namespace) -> dict[str, str]:
    return {
        "default_schema": options.default_schema,
        "schema_prefix": options.schema_prefix,
    }


def _print_statuses(statuses: Mapping[str, str]) -> bool:
    for model, status in statuses.items():
        print(f"{model}: {status}")
    return refresh.MISSING_INPUT not in statuses.values()


def _print_report(report: validation.ValidationReport) -> bool:
    for relation in (*report.results, *report.skipped):
        print(f"{relation}: {report.status(relation)}")
        for result in report.failed(relation):
            print(f"    {result.check_name} on {result.column_name}: {result.failures}")
    return report.succeeded

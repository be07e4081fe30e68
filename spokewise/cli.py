"""Command-line interface for running built-in jobs, watching feeds and querying a store."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import fields
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spokewise.functions.clock import subtract_hours
from spokewise.model import BIKES, TRIPS
from spokewise.operators.requests import DEFAULT_HOUR_WINDOW, Search
from spokewise.operators.searches import free_bikes_near, rank_by_distance
from spokewise.operators.statistics import build_statistics_report
from spokewise.plans.catalog import JOBS, Job
from spokewise.session import build_session
from spokewise.sources.configs import read_config_files
from spokewise.sources.landing import read_plain_documents, read_poll_records
from spokewise.sources.store import Store, Version
from spokewise.streaming.runner import StreamTarget
from spokewise.streaming.watcher import watch_feeds
from spokewise.workflows.state import read_trips, start_from
from spokewise.workflows.views import register_views

# Maps a job parameter's type annotation to the parser for its command-line value.
_ARG_TYPE_PARSERS = {
    datetime: datetime.fromisoformat,
    float: float,
    int: int,
    str | None: str,
}
_LANDING_READERS = {"records": read_poll_records, "documents": read_plain_documents}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. The master and other Spark settings come from `spark-submit`."""
    options = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    result_df = options.command(spark, options)
    if result_df is None:
        return
    if options.save:
        result_df.write.format(options.format).option("header", True).save(options.save)
    else:
        result_df.show(options.show, truncate=False)


def _build_parser() -> ArgumentParser:
    output_parser = ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to this new folder"
    )
    output_parser.add_argument(
        "--format", choices=("parquet", "json", "csv"), default="parquet"
    )
    output_parser.add_argument(
        "--show", type=int, default=20, help="rows to print if none are saved"
    )
    query_parser = ArgumentParser(add_help=False, parents=[output_parser])
    query_parser.add_argument("store", help="the folder of a store")
    now_kwargs = {
        "type": datetime.fromisoformat,
        "default": datetime.now(UTC),
        "help": "a UTC time",
    }

    parser = ArgumentParser(prog="spokewise", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler, *parents: ArgumentParser) -> ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(command=handler)
        return subparser

    job_parsers = add_command("run", _run_job).add_subparsers(
        required=True, metavar="JOB"
    )
    for name, job in JOBS.items():
        summary = inspect.getdoc(job).splitlines()[0]
        _add_job_arguments(
            job_parsers.add_parser(
                name, parents=[output_parser], help=summary, description=summary
            ),
            job,
        )

    watch_parser = add_command("watch", _run_watch)
    watch_parser.add_argument("source", help="the folder in which polls land")
    watch_parser.add_argument("store", help="the folder of the store to keep current")
    watch_parser.add_argument(
        "restart", help="the folder in which Spark notes its progress"
    )
    watch_parser.add_argument("--layout", choices=_LANDING_READERS, default="records")
    watch_parser.add_argument(
        "--configs", help="a JSON configuration, or a folder of them"
    )
    watch_parser.add_argument(
        "--interval", help="keep running, with a batch every such '10 seconds'"
    )
    watch_parser.add_argument(
        "--start-from", metavar="DATA_DIR", help="bikes and trips for a new store"
    )

    near_parser = add_command("near", _run_near, query_parser)
    near_parser.add_argument("--now", **now_kwargs)
    _add_search_arguments(near_parser)

    stats_parser = add_command("stats", _run_stats, query_parser)
    stats_parser.add_argument("--now", **now_kwargs)
    stats_parser.add_argument("--hour-window", type=float, default=DEFAULT_HOUR_WINDOW)
    stats_parser.add_argument("--system-id")
    stats_parser.add_argument("--bike-id")

    sql_parser = add_command("sql", _run_sql, query_parser)
    sql_parser.add_argument("statement")
    sql_parser.add_argument("values", nargs="*", help="one for each ? in the statement")

    add_command("unused", _run_unused, query_parser)
    return parser


def _add_search_arguments(parser: ArgumentParser) -> None:
    for field in fields(Search):
        parser.add_argument(
            _to_flag(field.name), type=field.type, default=field.default
        )


def _add_job_arguments(parser: ArgumentParser, job: Job) -> None:
    parser.set_defaults(command=partial(_run_job, job))
    parser.add_argument("data_dir", help="the folder with the input tables")
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.annotation is Search:
            _add_search_arguments(parser)
        elif arg_type := _ARG_TYPE_PARSERS.get(parameter.annotation):
            default = parameter.default
            parser.add_argument(
                _to_flag(name),
                type=arg_type,
                default=default,
                help=f"default: {default}",
            )


def _to_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _build_search(options: Namespace) -> Search:
    return Search(*(getattr(options, field.name) for field in fields(Search)))


def _get_latest_version(spark: SparkSession, options: Namespace) -> Version:
    version = Store(spark, options.store).current()
    if version.number == 0:
        raise SystemExit(f"nothing has been committed to a store in {options.store}")
    return version


def _run_job(job: Job, spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a built-in job on a folder of input tables."""
    parameters = inspect.signature(job).parameters
    job_kwargs = {
        name: value for name, value in vars(options).items() if name in parameters
    }
    if "search" in parameters:
        job_kwargs["search"] = _build_search(options)
    return job(spark, **job_kwargs)


def _run_watch(spark: SparkSession, options: Namespace) -> None:
    """Stream incoming polls to update a store's bikes and trips."""
    store = Store(spark, options.store)
    if options.start_from:
        start_from(store, options.start_from, BIKES, TRIPS)
    polls = _LANDING_READERS[options.layout](spark, options.source, streaming=True)
    configs = read_config_files(spark, options.configs) if options.configs else None
    target = StreamTarget(store, options.restart, options.interval)
    watch_feeds(polls, target, configs).awaitTermination()


def _run_near(spark: SparkSession, options: Namespace) -> DataFrame:
    """List a store's rentable bikes near a point, nearest first."""
    bikes = _get_latest_version(spark, options).read(BIKES)
    return rank_by_distance(free_bikes_near(bikes, options.now, _build_search(options)))


def _run_stats(spark: SparkSession, options: Namespace) -> DataFrame:
    """Report a store's distance, rental time and trips, per bike and overall."""
    trips = read_trips(
        _get_latest_version(spark, options),
        subtract_hours(options.now, options.hour_window),
    )
    id_filters = options.system_id, options.bike_id
    return build_statistics_report(trips, options.now, options.hour_window, *id_filters)


def _run_sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a SQL statement over a store's tables."""
    register_views(_get_latest_version(spark, options))
    return spark.sql(options.statement, options.values)


def _run_unused(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the folders that a store no longer needs. Nothing is removed."""
    _get_latest_version(spark, options)
    unused = Store(spark, options.store).unused_folders()
    return spark.createDataFrame([*unused.items()], "folder string, bytes bigint")

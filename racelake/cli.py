"""The command line: build or refresh a lakehouse, run a ready-made job, ask in SQL, or follow a timing feed."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from racelake.analytics.laps import build_lap_views
from racelake.analytics.questions import build_analyst_views
from racelake.lakehouse.bronze import read_raw
from racelake.lakehouse.build import build_lakehouse, open_lakehouse, silver_tables
from racelake.lakehouse.layer import register_views
from racelake.lakehouse.refresh import gold_totals, refresh_lakehouse
from racelake.ml.forecast import RestOfSeason
from racelake.plans import analytics, features, graph, lakehouse, models, streaming
from racelake.session import get_session
from racelake.streaming.audit import audit_job
from racelake.streaming.dashboard import build_dashboard_job
from racelake.streaming.feed import FILES_PER_TRIGGER, Deliveries, read_lap_events
from racelake.streaming.job import running, stream_settings


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``racelake.plans``, keyed by name."""
    return {
        name: job
        for module in (lakehouse, analytics, features, models, graph, streaming)
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show or save its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")
        return
    result = args.run(get_session(args.master), args)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)


def _build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return build_lakehouse(spark, args.raw, args.lakehouse)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    refresh_lakehouse(
        spark, args.lakehouse, read_raw(spark, args.delivery, complete=False), args.name
    )
    return gold_totals(open_lakehouse(spark, args.lakehouse).gold)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[args.job]
    options = {
        "--out": ("out_dir", args.out),
        "--upcoming": ("upcoming", args.upcoming and RestOfSeason(*args.upcoming)),
        "--max-hops": ("max_hops", args.max_hops),
    }
    provided_options = {
        option: (name, value)
        for option, (name, value) in options.items()
        if value is not None
    }
    for option, (name, _) in provided_options.items():
        if name not in inspect.signature(job).parameters:
            raise SystemExit(f"{args.job} takes no {option}.")
    return job(spark, args.data, **dict(provided_options.values()))


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    tables = open_lakehouse(spark, args.data)
    register_views(
        {**tables.gold, **build_lap_views(tables.silver["lap_times"])},
        camel_case=args.camel_case,
    )
    register_views(build_analyst_views(tables))
    return spark.sql(args.query)


def _live(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    events = read_lap_events(spark, args.inbox, args.files_per_trigger)
    (pit_stops,) = silver_tables(spark, args.data, "pit_stops")
    dashboard_job = build_dashboard_job(
        Deliveries(spark, args.inbox) if args.by_delivery else events,
        pit_stops,
        f"{args.out}/board",
    )
    jobs = [dashboard_job, audit_job(events, f"{args.out}/audit")]
    for job in jobs:
        job.writer.trigger(
            **(
                {"availableNow": True}
                if args.catch_up
                else {"processingTime": args.every}
            )
        )
    with running(spark, jobs, stream_settings(spark, args.out)) as queries:
        if args.catch_up:
            for query in queries:
                query.awaitTermination()
        else:
            spark.streams.awaitAnyTermination()
    return dashboard_job.result()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="racelake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made jobs")

    def add_command(
        name: str, handler: Callable, description: str, *, reads_data: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(run=handler)
        if reads_data:
            subparser.add_argument(
                "--data", required=True, help="an archive or lakehouse folder"
            )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        subparser.add_argument(
            "--save",
            help="write the result as Parquet to this new folder instead of showing it",
        )
        subparser.add_argument(
            "--rows", type=int, default=40, help="how many rows to show"
        )
        return subparser

    build_parser = add_command(
        "build",
        _build,
        "take raw CSV files through bronze, silver and gold",
        reads_data=False,
    )
    build_parser.add_argument("raw", help="the folder with the 14 CSV files")
    build_parser.add_argument("lakehouse", help="the folder whose layers are replaced")

    refresh_parser = add_command(
        "refresh", _refresh, "add new and late rows to a lakehouse", reads_data=False
    )
    refresh_parser.add_argument(
        "delivery", help="a folder with any of the 14 CSV files"
    )
    refresh_parser.add_argument("lakehouse", help="the folder of a built lakehouse")
    refresh_parser.add_argument(
        "--name",
        required=True,
        help="what to call the delivery; a name is applied only once",
    )

    run_parser = add_command("run", _run, "run a ready-made job")
    run_parser.add_argument(
        "job",
        choices=discover_jobs(),
        metavar="job",
        help="a name from the list command",
    )
    run_parser.add_argument("--out", help="where a job publishes its tables or models")
    run_parser.add_argument(
        "--upcoming",
        nargs=2,
        type=int,
        metavar=("SEASON", "ROUND"),
        help="the first round to forecast",
    )
    run_parser.add_argument(
        "--max-hops", type=int, help="the longest path between two teams to look for"
    )

    sql_parser = add_command(
        "sql", _sql, "run SQL on the gold tables, the lap views and the analyst's views"
    )
    sql_parser.add_argument("query")
    sql_parser.add_argument(
        "--camel-case",
        action="store_true",
        help="use column names like raceId and positionOrder",
    )

    live_parser = add_command(
        "live",
        _live,
        "keep the race board and the audit log current from a timing feed",
    )
    live_parser.add_argument("inbox", help="the folder in which deliveries appear")
    live_parser.add_argument(
        "out", help="the folder for tables and checkpoints; give it again to resume"
    )
    live_parser.add_argument(
        "--every", default="2 seconds", help="how often to look for deliveries"
    )
    live_parser.add_argument(
        "--files-per-trigger",
        type=int,
        default=FILES_PER_TRIGGER,
        help="the most files to take at once",
    )
    live_parser.add_argument(
        "--by-delivery",
        action="store_true",
        help="one trigger per delivery; each needs a lead.parquet",
    )
    live_parser.add_argument(
        "--catch-up",
        action="store_true",
        help="stop once the waiting deliveries are done",
    )
    return parser

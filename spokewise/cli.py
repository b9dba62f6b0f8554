"""The command line, for a scheduler to call: `python -m spokewise COMMAND`."""

import argparse
import inspect
import json
import logging
from dataclasses import asdict, fields, replace
from datetime import datetime, time
from enum import IntEnum
from time import monotonic, sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.errors import JOB_FAILURES, BuildError, FeedError, WriteError
from spokewise.ingestion.archive import read_archive
from spokewise.ingestion.documents import STATION_FEEDS
from spokewise.ingestion.extract import extract_snapshots, poll_report
from spokewise.ingestion.load import load_waiting, read_feeds
from spokewise.ingestion.responses import record_invalid_files, start_landing
from spokewise.jobs import JOBS, JOBS_BY_AREA
from spokewise.maintenance.replay import replay_documents
from spokewise.maintenance.retention import RETENTION_DAYS, drop_expired_days
from spokewise.maintenance.upkeep import maintain_table
from spokewise.models.staging import STAGING_VIEW, staged_snapshots
from spokewise.plans.board import read_board
from spokewise.plans.build import build_all_models, load_models
from spokewise.plans.cycle import run_cycle
from spokewise.quality.column_checks import run_column_checks
from spokewise.quality.freshness import source_freshness
from spokewise.quality.rule_checks import run_rule_checks
from spokewise.session import get_spark_session
from spokewise.settings import Settings
from spokewise.sources.folders import Location
from spokewise.sources.tables import SNAPSHOTS, table_path

logger = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 50
# A landing that keeps running looks for empty and misnamed responses this often.
FILE_CHECK_INTERVAL_SECONDS = 900


class Exit(IntEnum):
    """What the exit status tells the scheduler."""

    OK = 0
    FAILED = 1
    BAD_ARGUMENTS = 2
    FEED_UNREADABLE = 3
    WRITE_FAILED = 4
    CHECKS_FAILED = 5


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=40)


def _get_settings_overrides(args: argparse.Namespace) -> dict:
    return {
        f.name: getattr(args, f.name) for f in fields(Settings) if hasattr(args, f.name)
    }


def _settings(args: argparse.Namespace) -> Settings:
    return Settings(**_get_settings_overrides(args))


def _report_checks(*results: DataFrame) -> Exit:
    """Print the checks that did not pass, one JSON object each. A warning fails nothing."""
    findings = [
        row for rows in results for row in rows.filter("status != 'pass'").collect()
    ]
    for finding in findings:
        print(json.dumps(finding.asDict(), default=str))
    return (
        Exit.CHECKS_FAILED if any(row.status != "warn" for row in findings) else Exit.OK
    )


def land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the poller's new JSON files to the document tables."""
    oddities = record_invalid_files(spark, args.responses, args.data)
    print(json.dumps({feed: counts._asdict() for feed, counts in oddities.items()}))
    queries, noted_at = (
        start_landing(spark, args.responses, args.data, args.every),
        monotonic(),
    )
    while queries := [query for query in queries if not query.awaitTermination(1)]:
        if monotonic() - noted_at > FILE_CHECK_INTERVAL_SECONDS:
            record_invalid_files(spark, args.responses, args.data)
            noted_at = monotonic()


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the new status documents to the target's landing table."""
    report = load_waiting(spark, args.data, args.target, args.validate, args.dry_run)
    print(json.dumps(asdict(report)))


def extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save each poll as a Parquet snapshot, and show its counts and its extreme stations."""
    report = extract_snapshots(
        *read_feeds(spark, args.data), args.output, args.save, poll_report
    )
    _show(report.orderBy(F.desc("snapshot_name"), "side", "place"))


def build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild all eight models from the landing table."""
    _show(build_all_models(spark, args.data, _settings(args), args.target))


def check(spark: SparkSession, args: argparse.Namespace) -> Exit:
    """Check the stored models and the landing table's freshness."""
    settings = _settings(args)
    models = load_models(spark, args.models)
    models[STAGING_VIEW] = staged_snapshots(spark, args.data, settings)
    return _report_checks(
        run_column_checks(models, settings),
        run_rule_checks(models["rebalancing_alerts"], models["station_velocity"]),
        source_freshness(spark, args.data, settings),
    )


def board(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the queue, zone lights, monitor, map and KPIs from the stored marts."""
    rows = read_board(spark, args.models, _settings(args))
    if args.output:
        rows.write.parquet(args.output)
    else:
        _show(
            rows.orderBy(
                F.col("panel") == "map", F.col("panel") == "queue", "panel", "figure"
            )
        )


def cycle(spark: SparkSession, args: argparse.Namespace) -> Exit:
    """Load, build and check, once or again and again."""
    while True:
        started = monotonic()
        result = run_cycle(spark, args.data, args.target, _settings(args))
        print(json.dumps(asdict(result.load)), flush=True)
        status = _report_checks(result.column_checks, result.rule_checks)
        if args.every_minutes is None:
            return status
        sleep(max(started + 60 * args.every_minutes - monotonic(), 0))


def replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert the archive's status documents into the target's landing table."""
    archive = read_archive(spark, args.archive)
    feeds = [
        archive.filter(F.col("feed") == feed.name).drop("feed")
        for feed in STATION_FEEDS
    ]
    _show(replay_documents(*feeds, args.target).groupBy("merge_action").count())


def _require_landing_table(spark: SparkSession, data_dir: str) -> str:
    if not Location(spark, table_path(data_dir, SNAPSHOTS)).exists():
        raise FileNotFoundError(f"{data_dir} holds no landing table")
    return data_dir


def expire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take old days out of the landing table."""
    expired = drop_expired_days(
        spark, _require_landing_table(spark, args.data), args.retention_days
    )
    print(json.dumps(expired, default=str))


def maintain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take old days and repeated rows out of the landing table."""
    upkeep = maintain_table(
        spark, _require_landing_table(spark, args.data), args.retention_days
    )
    print(json.dumps(asdict(upkeep), default=str))


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run any job by name, and show its first rows or save all of them."""
    accepted = inspect.signature(JOBS[args.job]).parameters
    options = {name: getattr(args, name) for name in ("target", "models", "every")}
    options["settings"] = _get_settings_overrides(args)
    options = {name: value for name, value in options.items() if value}
    if unexpected := options.keys() - accepted.keys():
        raise ValueError(f"{args.job} takes no {' or '.join(sorted(unexpected))}")
    if args.every and not args.target:
        raise ValueError("a job that keeps running needs a target folder")
    if "settings" in options:
        options["settings"] = replace(
            accepted["settings"].default, **options["settings"]
        )
    result = JOBS[args.job](spark, args.data, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


def _list_jobs() -> None:
    for area, jobs in JOBS_BY_AREA.items():
        print(area)
        for job in jobs:
            print(f"  {job.__name__:34}{job.__doc__.splitlines()[0]}")


def _days_or_all(text: str) -> float | None:
    return None if text == "all" else float(text)


def _build_settings_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False, argument_default=argparse.SUPPRESS)
    option = parser.add_argument_group("run settings").add_argument
    option(
        "--as-of",
        type=datetime.fromisoformat,
        help="the run's now, such as 2023-01-31T15:00Z",
    )
    option(
        "--lookback-days", type=_days_or_all, help="days that the models read, or 'all'"
    )
    option("--time-zone", help="where the stations stand, such as America/Mexico_City")
    option(
        "--closes-at",
        type=time.fromisoformat,
        help="local end of service, such as 00:30",
    )
    option(
        "--opens-at",
        type=time.fromisoformat,
        help="local start of service, such as 05:00",
    )
    option(
        "--alert-threshold",
        type=float,
        help="share below which a station is critically low",
    )
    option(
        "--polls-per-hour", type=int, help="how often the feed is meant to be polled"
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spokewise", description="Bike-share analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="List the jobs that 'run' knows.")
    settings = _build_settings_parser()
    data = argparse.ArgumentParser(add_help=False)
    data.add_argument("--data", required=True, help="folder of the input tables")
    every = {"help": "keep running at this interval, such as '1 minute'"}

    def command(action, *parents: argparse.ArgumentParser):
        subparser = commands.add_parser(
            action.__name__, help=action.__doc__, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser.add_argument

    option = command(land, data)
    option(
        "--responses", required=True, help="folder in which the poller saves JSON files"
    )
    option("--every", **every)

    option = command(load, data)
    option(
        "--target", help="folder of the landing table; needed unless it is a dry run"
    )
    option(
        "--no-validate",
        dest="validate",
        action="store_false",
        help="append bad rows too",
    )
    option(
        "--dry-run", action="store_true", help="report the figures and write nothing"
    )

    option = command(extract, data)
    option("--output", help="folder for the snapshots; needed unless nothing is saved")
    option("--no-save", dest="save", action="store_false", help="only show the report")

    option = command(build, data, settings)
    option("--target", required=True, help="folder for the model tables")

    option = command(check, data, settings)
    option("--models", required=True, help="folder of the model tables")

    option = command(board, settings)
    option("--models", required=True, help="folder of the model tables")
    option("--output", help="new folder to save the board in as Parquet")

    option = command(cycle, data, settings)
    option(
        "--every-minutes",
        type=float,
        help="keep running, with a cycle at this interval",
    )
    option(
        "--target",
        required=True,
        help="folder for the landing table, models and checks",
    )

    option = command(replay)
    option("--archive", required=True, help="folder of the raw archive")
    option("--target", required=True, help="folder of the landing table")

    for upkeep in (expire, maintain):
        option = command(upkeep, data)
        option(
            "--retention-days",
            type=int,
            default=RETENTION_DAYS,
            help="0 keeps every day",
        )

    option = command(run, data, settings)
    option("job", choices=JOBS, metavar="JOB", help="a name that 'jobs' lists")
    option(
        "--target", help="folder for the tables that the job keeps; else scratch space"
    )
    option(
        "--models",
        help="folder of stored marts, for the jobs that can start from those",
    )
    option("--output", help="new folder to save the result in as Parquet")
    option("--every", **every)
    return parser


def main(argv: list[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        _list_jobs()
        return Exit.OK
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    try:
        return (
            args.action(get_spark_session(f"spokewise {args.command}"), args) or Exit.OK
        )
    except FeedError:
        logger.exception("the feeds could not be read")
        return Exit.FEED_UNREADABLE
    except WriteError:
        logger.exception("the target could not be written")
        return Exit.WRITE_FAILED
    except (BuildError, *JOB_FAILURES):
        logger.exception("%s failed", args.command)
        return Exit.FAILED
    except ValueError as mistake:
        logger.error("%s", mistake)
        return Exit.BAD_ARGUMENTS

"""Entry points for a scheduler. Each command is one Spark application.

A refused load is logged and ends with exit status 1.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property
from importlib import import_module

from pyspark.sql import SparkSession

from stockmart.control import daily_counts, ledger
from stockmart.errors import LoadRefused
from stockmart.loads import deploy, maintenance
from stockmart.loads.backfill import backfill
from stockmart.loads.catch_up import catch_up
from stockmart.loads.dimension_repair import repair_dimensions
from stockmart.loads.feed_store import FeedStore
from stockmart.loads.history import load_history
from stockmart.loads.incremental import load_file
from stockmart.loads.retract import retract
from stockmart.plans.dimensions import Dimensions
from stockmart.plans.feed import FeedFile
from stockmart.run import Run, utc_now
from stockmart.schemas import FACT_NAME
from stockmart.session import build_session
from stockmart.snapshot import SNAPSHOT_TIME, Snapshot
from stockmart.sources.inputs import Inputs
from stockmart.sources.warehouse import Warehouse
from stockmart.streaming.fact_upsert import FactUpsert
from stockmart.streaming.intake import AnnouncedRows, DropResends, EnrichFeed
from stockmart.streaming.monitors import HourlyActivity, RejectRate
from stockmart.streaming.pick_sessions import PickSessions
from stockmart.streaming.stockouts import StockoutAlerts

logger = logging.getLogger(__name__)

STREAMS = {
    job.name: job
    for job in (
        FactUpsert,
        EnrichFeed,
        DropResends,
        AnnouncedRows,
        HourlyActivity,
        RejectRate,
        StockoutAlerts,
        PickSessions,
    )
}
QUERY_PACKAGES = (
    "loads plans control quality inventory timeline estimates streaming".split()
)


def discover_queries() -> dict[str, Callable]:
    """The public functions of each package's ``queries`` module."""
    modules = [
        import_module(f"stockmart.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


@dataclass(frozen=True)
class Commands:
    """The commands, with what the options that they share select."""

    spark: SparkSession
    options: argparse.Namespace
    launched: datetime = field(default_factory=utc_now)

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse, self.options.database)

    @property
    def inputs(self) -> Inputs:
        return Inputs(self.spark, self.options.inputs)

    @property
    def run(self) -> Run:
        return Run(self.options.actor, self.now)

    @property
    def started(self) -> datetime:
        """The time that a run belongs to, even if it ends after midnight."""
        return self.options.now or self.launched

    def now(self) -> datetime:
        return self.options.now or utc_now()

    def setup(self) -> None:
        """Declare the fact, register its upstream and publish its view."""
        logger.info("published %s", deploy.set_up(self.warehouse))

    def move_in(self) -> None:
        """Store an exported fact and its control tables."""
        names = [
            "fact_stock",
            "process_tracker",
            "process_dependencies",
            "daily_tracker",
        ]
        deploy.move_in(self.warehouse, *map(self.inputs.read, names))

    def load_history(self) -> None:
        """Replace the fact with the legacy extract."""
        load_history(self.warehouse, self.inputs, self.run)

    def load_file(self) -> None:
        """Merge one feed file into the fact, without logging it."""
        file = FeedFile(self.options.batch_id, self.options.file_time)
        counts = load_file(
            self.warehouse, self.inputs, file, self.run, self.options.deduplicate
        )
        logger.info("%d inserted, %d updated", *counts)

    def catch_up(self) -> None:
        """Load and log all pending feed files, then check the counts. Meant to run every hour."""
        try:
            catch_up(
                self.warehouse,
                self.inputs,
                self.run,
                deduplicate=self.options.deduplicate,
                files_per_merge=self.options.files_per_merge,
                include_skipped=self.options.include_skipped,
            )
        except LoadRefused:
            self.check_counts()
            raise
        self.check_counts()

    def check_counts(self) -> None:
        """Judge every table's count for today. In the day's last hour, store the alerts."""
        failed = daily_counts.check_day(self.warehouse, self.started).filter(
            "verdict != 'ok'"
        )
        logger.info("%d tables have a missing or unusual count", failed.count())

    def retract(self) -> None:
        """Take bad batches back out of the fact."""
        rows = retract(self.warehouse, self.inputs, self.options.batch_ids, self.run)
        logger.info(
            "rows by action: %s", dict(rows.groupBy("action").count().collect())
        )

    def repair_dimensions(self) -> None:
        """Store centre and item versions without overlaps, gaps or unknown ids."""
        rows = repair_dimensions(self.warehouse, self.inputs, self.now().date())
        logger.info(
            "rows by action: %s", dict(rows.groupBy("action").count().collect())
        )

    def compact_feed(self) -> None:
        """Combine the small files of the stored feed's finished days."""
        pending = ledger.get_files_in_state(
            self.warehouse.ledger.read(), ledger.PENDING
        )
        days = FeedStore(self.spark, self.options.folder).compact(pending)
        logger.info("%d days rewritten", len(days))

    def backfill(self) -> None:
        """Load and log skipped feed files without overwriting newer stock."""
        logger.info(
            "%d rows written", backfill(self.warehouse, self.inputs, self.run).count()
        )

    def rebuild(self) -> None:
        """Fill a new warehouse from the legacy extract and all announced feed files."""
        rebuild(self.warehouse, self.inputs, self.run)

    def expire(self) -> None:
        """Drop the fact's days that have reached the retention age."""
        today = self.now().date()
        age = self.options.retention_days
        expired = maintenance.drop_expired_partitions(self.warehouse.fact, today, age)
        logger.info("%d days dropped", len(expired))

    def restate_keys(self) -> None:
        """Re-key the fact after centre or item versions were corrected."""
        changed = maintenance.restate_keys(
            self.warehouse.fact, Dimensions.read(self.inputs)
        )
        logger.info("%d rows re-keyed", changed.count())

    def remove_duplicates(self) -> None:
        """Keep one fact row per stock key and quarantine the others."""
        logger.info(
            "%d keys repaired", maintenance.remove_duplicates(self.warehouse).count()
        )

    def refresh_counts(self) -> None:
        """Count the fact's rows anew for every loaded day."""
        loaded = ledger.get_recorded_files(self.warehouse.ledger.read(), FACT_NAME)
        daily_counts.refresh(
            self.warehouse.daily_counts, self.warehouse.fact.read(), loaded
        )

    def stream(self) -> None:
        """Run a streaming job from where it last stopped."""
        kind = STREAMS[self.options.job]
        job = kind(
            self.warehouse, self.inputs, self.run, self.options.files_per_trigger
        )
        if self.options.every:
            job.follow(self.options.every)
        else:
            job.process_available()

    def query(self) -> None:
        """Run a named query on an export or a live warehouse, and show or store its result."""
        live = self.warehouse if self.options.warehouse else None
        clock = self.now() if live else self.options.now or SNAPSHOT_TIME
        tables = Snapshot(self.spark, self.options.inputs, clock, live)
        result = discover_queries()[self.options.name](self.spark, tables)
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            result.show()


def build_parser() -> argparse.ArgumentParser:
    target, source, clock, actor, dedup = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    target.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    target.add_argument(
        "--database", help="their catalog database; by default named by the folder"
    )
    source.add_argument("--inputs", required=True, help="folder of the input tables")
    clock.add_argument(
        "--now", type=datetime.fromisoformat, help="a fixed time for the clock"
    )
    actor.add_argument(
        "--actor", required=True, help="name to write to the audit columns"
    )
    dedup.add_argument(
        "--deduplicate", action="store_true", help="one row per stock key and file"
    )
    load = [target, source, clock, actor]

    parser = argparse.ArgumentParser(prog="stockmart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        method: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = method.__name__.replace("_", "-")
        command = commands.add_parser(name, help=method.__doc__, parents=shared)
        command.set_defaults(method=method)
        return command

    add(Commands.setup, target)
    add(Commands.move_in, target, source)
    add(Commands.load_history, *load)
    add(Commands.rebuild, *load)
    add(Commands.backfill, *load)
    add(Commands.restate_keys, target, source)
    add(Commands.remove_duplicates, target)
    add(Commands.refresh_counts, target)
    add(Commands.check_counts, target, clock)
    add(Commands.repair_dimensions, target, source, clock)

    command = add(Commands.load_file, *load, dedup)
    command.add_argument("batch_id", type=int)
    command.add_argument("file_time", type=datetime.fromisoformat)

    command = add(Commands.catch_up, *load, dedup)
    command.add_argument(
        "--files-per-merge", type=int, default=1, help="needs --deduplicate"
    )
    command.add_argument(
        "--include-skipped", action="store_true", help="also files below the mark"
    )

    command = add(Commands.expire, target, clock)
    command.add_argument(
        "--retention-days", type=int, default=maintenance.RETENTION_DAYS
    )

    command = add(Commands.stream, *load)
    command.add_argument("job", choices=STREAMS)
    command.add_argument(
        "--every", help="keep running, with an interval such as '1 minute'"
    )
    command.add_argument("--files-per-trigger", type=int)

    command = add(Commands.retract, *load)
    command.add_argument("batch_ids", type=int, nargs="+")

    command = add(Commands.compact_feed, target)
    command.add_argument("folder", help="the feed, stored by file day")

    command = add(Commands.query, source, clock)
    command.add_argument(
        "--warehouse", help="read the fact and the control tables from here"
    )
    command.add_argument(
        "--database", help="its catalog database; by default named by the folder"
    )
    command.add_argument(
        "name", choices=discover_queries(), metavar="name", help="%(choices)s"
    )
    command.add_argument("--output", help="a new folder for the result, as Parquet")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    parser = build_parser()
    options = parser.parse_args(arguments)
    if getattr(options, "files_per_merge", 1) > 1 and not options.deduplicate:
        parser.error("--files-per-merge needs --deduplicate")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("stockmart").setLevel(logging.INFO)
    try:
        options.method(
            Commands(SparkSession.getActiveSession() or build_session(), options)
        )
    except LoadRefused as refusal:
        logger.error("%s", refusal)
        return 1
    return 0

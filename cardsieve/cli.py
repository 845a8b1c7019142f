"""Command line of the jobs.

A TOPIC is kafka://host:port[,host:port]/name, or the path of a Parquet file or folder of messages.
A WAREHOUSE is a jdbc: address, or the path of a folder of Parquet tables.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from pyspark.sql import SparkSession

from cardsieve.catalog import jobs, get_optional_params
from cardsieve.plans.audit.maintenance import compact_alert_store, repair_alert_store
from cardsieve.plans.detection.batch import run_batch_detection
from cardsieve.plans.detection.daily import DailyBackfill
from cardsieve.plans.evaluation.detectors import (
    EVALUATION_TABLES,
    get_current_alerts,
    run_evaluation,
    load_stored_alerts,
)
from cardsieve.plans.messages.transfer import replay
from cardsieve.rules import DEFAULT_RULES, Rules
from cardsieve.schemas import TRANSACTIONS
from cardsieve.session import build_session
from cardsieve.sources import files
from cardsieve.sources.database import Database
from cardsieve.sources.folder import Folder
from cardsieve.sources.tables import Warehouse
from cardsieve.sources.topics import FolderTopic, KafkaTopic, Topic
from cardsieve.streaming.detector import OUTPUT_TOPICS, run_detector
from cardsieve.streaming.end_to_end import run_end_to_end
from cardsieve.streaming.runner import StreamRunner
from cardsieve.streaming.stores import STORES
from cardsieve.streaming.watchers import WATCHERS, Watchers

_KAFKA_SCHEME = "kafka://"
_MAX_DISPLAY_ROWS = 40

# The options of 'run' that only some jobs take: the job's parameter, how its text is read, and what it does.
_JOB_OPTIONS = {
    "work_dir": (str, "keep the job's tables, models and checkpoints in this folder"),
    "cutoff": (
        datetime.fromisoformat,
        "a model learns from, or retention archives, what lies before this time",
    ),
    "archive_dir": (str, "the folder that receives the archived rows"),
    "restart_at": (
        datetime.fromisoformat,
        "the arrival time at which the frequency detector is restarted",
    ),
    "deliveries": (int, "the number of parts in which the frequency detector is fed"),
    "first_day": (date.fromisoformat, "the first day to backfill"),
    "last_day": (date.fromisoformat, "the last day to backfill"),
    "catalog": (str, "publish the job's tables in this database of the catalog"),
    "database": (str, "the jdbc: address of the job's database"),
}


class Commands:
    """One method per command, on the parsed options."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options
        self.rules = Rules(
            **{
                name: getattr(options, name, default)
                for name, default in vars(DEFAULT_RULES).items()
            }
        )

    def detect_live(self) -> None:
        """Publish frequency alerts, amount alerts and valid transactions from the input topic."""
        root = self.options.output
        chosen = dict(self.options.topic)
        if unknown := set(chosen) - set(OUTPUT_TOPICS):
            raise ValueError(f"no such output: {', '.join(sorted(unknown))}")
        suffix = "" if root.startswith(_KAFKA_SCHEME) else ".parquet"
        topics = {
            name: self._topic(chosen.get(name, files.join(root, name + suffix)))
            for name in OUTPUT_TOPICS
        }
        run_detector(
            self.source(), topics, self._runner(), self.rules, self.options.alert_times
        )

    def store(self) -> None:
        """Apply a topic to one of the four stores, logging the messages that are skipped."""
        STORES[self.options.store].fill(self.source(), self._tables(), self._runner())

    def detect_batch(self) -> None:
        """Apply both rules to the stored transactions and overwrite the three result tables."""
        run_batch_detection(
            self._tables(), self._warehouse(self.options.output), self.rules
        )

    def evaluate(self) -> None:
        """Write and print the scores of the live and the batch detector."""
        stores = self._tables()
        destination = self._warehouse(self.options.output)
        if self.options.batch_results:
            alerts = load_stored_alerts(
                stores, self._warehouse(self.options.batch_results)
            )
        else:
            alerts = get_current_alerts(stores, self.rules)
        run_evaluation(stores, alerts, destination, self.rules)
        for spec in EVALUATION_TABLES:
            print(spec.name)
            destination.read(spec).orderBy(*spec.columns).show(truncate=False)

    def end_to_end(self) -> None:
        """Take the backlog through live detection, the stores, batch detection and the evaluation."""
        work = Folder(self.spark, self.options.output, self.options.catalog)
        run_end_to_end(self.source(), work, self._tables(), self.rules).orderBy(
            "detector"
        ).show()

    def watch(self) -> None:
        """Run further streaming jobs on the input topic."""
        watchers = Watchers(
            self.source(),
            Folder(self.spark, self.options.output),
            self._tables(),
            self.rules,
        )
        self._runner().run(watchers.writers(*self.options.watchers))

    def backfill(self) -> None:
        """Run batch detection day by day into tables split by date, resuming with the unfinished days."""
        backfill = DailyBackfill(
            Folder(self.spark, self.options.output, self.options.catalog), self.rules
        )
        transactions = self._tables().read(TRANSACTIONS)
        days = backfill.run(
            transactions,
            self.options.first_day,
            self.options.last_day,
            self.options.redo,
        )
        print(f"days processed: {len(days)}")

    def replay(self) -> None:
        """Publish the stored transactions to a new topic in time order."""
        replay(
            self._tables().read(TRANSACTIONS),
            self._topic(self.options.output),
            self.rules,
        )

    def copy(self) -> None:
        """Overwrite a store with its rows from another folder or database."""
        spec = STORES[self.options.store].table
        self._warehouse(self.options.output).table(spec).overwrite(
            self._tables().table(spec).snapshot()
        )

    def mend_alerts(self) -> None:
        """Backfill the amount-alert store and reduce the frequency-alert store to one alert per window."""
        stores = self._tables()
        repair_alert_store(stores, stores.read(TRANSACTIONS), self.rules).groupBy(
            "repair"
        ).count().show()
        compact_alert_store(stores).selectExpr(
            "sum(copies) AS alerts_before", "count(*) AS alerts_after"
        ).show()

    def compact(self) -> None:
        """Merge a Parquet store's batches into a new generation and list the older ones, which may now expire."""
        table = Folder(self.spark, self.options.folder, self.options.catalog).table(
            STORES[self.options.store].table
        )
        table.compact()
        print(*table.superseded(), sep="\n")

    def run(self) -> None:
        """Run a ready-made job on a data folder, and print its first rows or write them all."""
        job = jobs()[self.options.job]
        settings = {
            name: value
            for name in _JOB_OPTIONS
            if (value := getattr(self.options, name)) is not None
        }
        if unknown := sorted(settings.keys() - get_optional_params(job)):
            raise ValueError(
                f"{self.options.job} takes no {', '.join(map(_flag, unknown))}"
            )
        if "database" in settings:
            settings["database"] = self._warehouse(settings["database"])
        if "rules" in get_optional_params(job):
            settings["rules"] = self.rules
        result = job(self.spark, self.options.data, **settings)
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            result.show(_MAX_DISPLAY_ROWS, truncate=False)

    def source(self) -> Topic:
        return self._topic(self.options.source)

    def _topic(self, address: str) -> Topic:
        settings = dict(self.options.topic_option)
        if not address.startswith(_KAFKA_SCHEME):
            return FolderTopic(self.spark, address, settings)
        servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
        if not servers or not name:
            raise ValueError(f"expected {_KAFKA_SCHEME}host:port/name, got {address}")
        return KafkaTopic(self.spark, servers, name, settings)

    def _tables(self) -> Warehouse | None:
        return self._warehouse(self.options.tables) if self.options.tables else None

    def _warehouse(self, address: str) -> Warehouse:
        if not address.startswith("jdbc:"):
            return Folder(self.spark, address, self.options.catalog)
        options = self.options
        return Database(
            self.spark,
            address,
            options.jdbc_options,
            dict(options.jdbc_name),
            options.jdbc_connections,
        )

    def _runner(self) -> StreamRunner:
        return StreamRunner(self.spark, self.options.checkpoints, self.options.every)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cardsieve", description=__doc__, formatter_class=argparse.RawTextHelpFormatter
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(
        action: Callable, *option_groups: Callable[[argparse.ArgumentParser], None]
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            action.__name__.replace("_", "-"),
            help=action.__doc__,
            description=action.__doc__,
        )
        sub.set_defaults(action=action)
        for add_options in option_groups:
            add_options(sub)
        return sub

    sub = command(Commands.detect_live, _source_options, _runner_options, _rule_options)
    sub.add_argument(
        "--output",
        required=True,
        help=f"folder or {_KAFKA_SCHEME}host:port for the three output topics",
    )
    sub.add_argument(
        "--topic",
        **_key_value_arg_kwargs("OUTPUT=TOPIC"),
        help=f"another place for {' or '.join(OUTPUT_TOPICS)}",
    )
    sub.add_argument(
        "--alert-times",
        action="store_true",
        help="include the timestamp in amount alerts",
    )

    command(
        Commands.store, _store_name, _source_options, _table_options, _runner_options
    )

    sub = command(Commands.detect_batch, _table_options, _rule_options)
    sub.add_argument("--output", required=True, metavar="WAREHOUSE")

    sub = command(Commands.evaluate, _table_options, _rule_options)
    sub.add_argument("--output", required=True, metavar="WAREHOUSE")
    sub.add_argument(
        "--batch-results",
        metavar="WAREHOUSE",
        help="output of detect-batch; by default it is recomputed",
    )

    sub = command(
        Commands.end_to_end, _source_options, _optional_table_options, _rule_options
    )
    sub.add_argument(
        "--output",
        required=True,
        help="folder for topics, checkpoints and, without --tables, the tables",
    )

    sub = command(
        Commands.watch,
        _source_options,
        _optional_table_options,
        _runner_options,
        _rule_options,
    )
    sub.add_argument(
        "watchers",
        nargs="+",
        choices=WATCHERS,
        metavar="WATCHER",
        help=", ".join(WATCHERS),
    )
    sub.add_argument("--output", required=True, metavar="FOLDER")

    sub = command(Commands.backfill, _table_options, _rule_options)
    sub.add_argument("--output", required=True, metavar="FOLDER")
    sub.add_argument("--first-day", type=date.fromisoformat, metavar="YYYY-MM-DD")
    sub.add_argument("--last-day", type=date.fromisoformat, metavar="YYYY-MM-DD")
    sub.add_argument(
        "--redo", action="store_true", help="also replace the days that are finished"
    )

    sub = command(Commands.replay, _table_options, _topic_options, _rule_options)
    sub.add_argument("--output", required=True, metavar="TOPIC")

    sub = command(Commands.copy, _store_name, _table_options)
    sub.add_argument("--output", required=True, metavar="WAREHOUSE")

    command(Commands.mend_alerts, _table_options, _rule_options)

    sub = command(Commands.compact, _store_name, _catalog_option)
    sub.add_argument("--tables", dest="folder", required=True, metavar="FOLDER")

    sub = command(Commands.run, _job_options, _database_options, _rule_options)
    sub.add_argument(
        "job", choices=jobs(), metavar="JOB", help="see the command 'jobs'"
    )
    sub.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="holds each table and topic as NAME.parquet",
    )
    sub.add_argument(
        "--output", metavar="PATH", help="a new Parquet folder for the returned rows"
    )

    commands.add_parser("jobs", help="List the ready-made jobs.")
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    options = build_parser().parse_args(arguments)
    if options.command == "jobs":
        for name, job in sorted(jobs().items()):
            print(f"{name:38}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cardsieve").setLevel(logging.INFO)
    options.action(
        Commands(spark or build_session(f"cardsieve {options.command}"), options)
    )


def _store_name(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("store", choices=STORES)


def _topic_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--topic-option",
        **_key_value_arg_kwargs("KEY=VALUE"),
        help="setting of Spark's Kafka or file connector",
    )


def _source_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--source", required=True, metavar="TOPIC")
    _topic_options(parser)


def _runner_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoints",
        required=True,
        metavar="FOLDER",
        help="give the same one again to resume",
    )
    parser.add_argument(
        "--every",
        type=_seconds,
        metavar="SECONDS",
        help="keep polling after the backlog",
    )


def _table_options(parser: argparse.ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--tables", required=required, metavar="WAREHOUSE", help="where the stores are"
    )
    _catalog_option(parser)
    _database_options(parser)


def _catalog_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--catalog",
        metavar="DATABASE",
        help="publish written Parquet tables there for other tools",
    )


def _database_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("databases")
    group.add_argument(
        "--jdbc-options",
        type=_settings_file,
        metavar="FILE",
        help="KEY=VALUE lines: user, password",
    )
    group.add_argument(
        "--jdbc-name",
        **_key_value_arg_kwargs("OURS=THEIRS"),
        help="the database's name for a table or column",
    )
    group.add_argument("--jdbc-connections", type=int, default=8, metavar="N")


def _optional_table_options(parser: argparse.ArgumentParser) -> None:
    _table_options(parser, required=False)


def _job_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("settings of some jobs")
    for name, (kind, purpose) in _JOB_OPTIONS.items():
        group.add_argument(_flag(name), type=kind, help=purpose)


def _rule_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("rules")
    group.add_argument(
        "--amount-threshold",
        type=_amount,
        metavar="AMOUNT",
        help="default: %(default)s",
    )
    group.add_argument(
        "--count-threshold", type=int, metavar="N", help="default: %(default)s"
    )
    for name in (
        "--batch-window",
        "--live-window",
        "--allowed-lateness",
        "--max-time-ahead",
    ):
        group.add_argument(
            name, type=_minutes, metavar="MINUTES", help="default: %(default)s"
        )
    parser.set_defaults(**vars(DEFAULT_RULES))


def _flag(parameter: str) -> str:
    return "--" + parameter.replace("_", "-")


def _key_value_arg_kwargs(form: str) -> dict:
    return {"type": _pair, "action": "append", "default": [], "metavar": form}


def _pair(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key.strip(), value.strip()


def _settings_file(path: str) -> dict[str, str]:
    lines = (
        line.strip() for line in Path(path).read_text(encoding="utf-8").splitlines()
    )
    return dict(_pair(line) for line in lines if line and not line.startswith("#"))


def _amount(text: str) -> Decimal:
    return Decimal(f"{float(text):.2f}")


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))

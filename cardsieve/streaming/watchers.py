"""Streaming jobs that can run alongside the live detector and write to a persistent sink."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cardsieve.rules import DEFAULT_RULES, Rules
from cardsieve.schemas import TRANSACTIONS, VERDICTS
from cardsieve.sources.folder import Folder
from cardsieve.sources.tables import Warehouse
from cardsieve.sources.topics import Topic
from cardsieve.streaming import frequency, monitors
from cardsieve.streaming.card_testing import card_testing_writer
from cardsieve.streaming.early_alerts import early_alert_writer
from cardsieve.streaming.enrichment import enriched_alert_writer
from cardsieve.streaming.runner import append_writer, upsert_writer
from cardsieve.streaming.scoring import LiveScorer
from cardsieve.streaming.thresholds import location_threshold_alerts

WATCHERS: dict[str, Callable[["Watchers"], DataStreamWriter]] = {}


def _watcher(
    method: Callable[["Watchers"], DataStreamWriter],
) -> Callable[["Watchers"], DataStreamWriter]:
    WATCHERS[method.__name__] = method
    return method


@dataclass(frozen=True)
class Watchers:
    """Builds stream writers from one input topic to one output folder. The last three also require ``stores``."""

    source: Topic
    destination: Folder
    stores: Warehouse | None = None
    rules: Rules = DEFAULT_RULES

    def writers(self, *names: str) -> dict[str, DataStreamWriter]:
        """Build the writers for the named ``WATCHERS``, ready to pass to a ``StreamRunner``."""
        return {name: WATCHERS[name](self) for name in names}

    @_watcher
    def dead_letters(self) -> DataStreamWriter:
        return self._append(
            monitors.dead_letters(self.source.stream(), self.rules), "dead_letters"
        )

    @_watcher
    def distinct_frequency_alerts(self) -> DataStreamWriter:
        alerts = frequency.distinct_frequency_alerts(self.source.stream(), self.rules)
        return self._append(alerts, "distinct_frequency_alerts")

    @_watcher
    def sliding_frequency_alerts(self) -> DataStreamWriter:
        alerts = frequency.sliding_frequency_alerts(self.source.stream(), self.rules)
        return self._append(alerts, "sliding_frequency_alerts")

    @_watcher
    def burst_sessions(self) -> DataStreamWriter:
        return self._append(
            frequency.burst_sessions(self.source.stream(), self.rules), "burst_sessions"
        )

    @_watcher
    def early_frequency_alerts(self) -> DataStreamWriter:
        return early_alert_writer(self.source, self.destination, self.rules)

    @_watcher
    def card_testing_alerts(self) -> DataStreamWriter:
        return card_testing_writer(self.source, self.destination, self.rules)

    @_watcher
    def user_activity(self) -> DataStreamWriter:
        totals = monitors.user_activity(self.source.stream(), self.rules)
        return upsert_writer(totals, self.destination.table(monitors.USER_ACTIVITY))

    @_watcher
    def location_hours(self) -> DataStreamWriter:
        totals = monitors.location_hours(self.source.stream(), self.rules)
        return upsert_writer(totals, self.destination.table(monitors.LOCATION_HOURS))

    @_watcher
    def enriched_amount_alerts(self) -> DataStreamWriter:
        return enriched_alert_writer(
            self.source, self._history, self.destination, self.rules
        )

    @_watcher
    def location_threshold_alerts(self) -> DataStreamWriter:
        alerts = location_threshold_alerts(
            self.source.stream(), self._history, self.destination, self.rules
        )
        return self._append(alerts, "location_threshold_alerts")

    @_watcher
    def live_scores(self) -> DataStreamWriter:
        scorer = LiveScorer(self.destination, self.rules)
        scorer.train_once(
            self._history.read(TRANSACTIONS), self._history.read(VERDICTS)
        )
        return scorer.writer(self.source)

    def _append(self, df: DataFrame, name: str) -> DataStreamWriter:
        return append_writer(df, self.destination.path(name))

    @property
    def _history(self) -> Warehouse:
        if self.stores is None:
            raise ValueError(
                "this watcher reads the stored history; say where the stores are"
            )
        return self.stores

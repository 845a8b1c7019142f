"""Score streaming messages with a model trained on labeled historical transactions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from pyspark.sql.streaming import DataStreamWriter

from cardsieve.functions.times import moment
from cardsieve.operators.decode import decode
from cardsieve.operators.keyed import (
    lookup_join_small_batch,
    bloom_prefilter,
    filter_not_null,
)
from cardsieve.plans.evaluation.verdicts import join_verdicts
from cardsieve.plans.learning.features import (
    SCALED_LOG_AMOUNT,
    payment_features,
    location_features,
)
from cardsieve.plans.learning.model import FraudModel
from cardsieve.rules import DEFAULT_RULES, Rules
from cardsieve.schemas import (
    OFFSET,
    OFFSET_PARTITIONING,
    TRANSACTION_EVENTS,
    TRANSACTIONS,
    VERDICTS,
    TableSpec,
)
from cardsieve.session import materialize
from cardsieve.sources.folder import Folder
from cardsieve.sources.topics import Topic
from cardsieve.streaming.runner import insert_missing_writer, run_backlog_into_table

VERDICT_CUTOFF = datetime(2026, 3, 2)

LIVE_SCORES = TableSpec(
    "live_scores",
    {OFFSET: "bigint", "transaction_id": "bigint", "fraud_score": "double"},
    (OFFSET,),
    blocks=OFFSET_PARTITIONING,
)
_USER_BASELINES = TableSpec(
    "user_habits",
    {"user_id": "bigint", "history_count": "bigint", "history_level": "bigint"},
    ("user_id",),
)
_USER_VISITS = TableSpec(
    "user_visits",
    {"user_id": "bigint", "location_code": "string", "visits": "bigint"},
    ("user_id", "location_code"),
)


class LiveScorer:
    """A fraud model and the per-user baselines it was trained with, persisted in one folder.

    Both are fixed while the stream runs, so identical messages get identical scores, even after a restart.
    """

    def __init__(self, folder: Folder, rules: Rules = DEFAULT_RULES):
        self.folder = folder
        self.model = FraudModel(folder, payment_features(rules) | location_features())

    def train_once(self, transactions: DataFrame, verdicts: DataFrame) -> None:
        """Train and save the model, unless one already exists in the folder."""
        if self.model.exists():
            return
        history = filter_not_null(transactions, "user_id")
        baselines = history.groupBy("user_id").agg(
            count("*").alias("history_count"),
            F.sum(expr(SCALED_LOG_AMOUNT)).alias("history_level"),
        )
        visits = history.groupBy(*_USER_VISITS.key).agg(count("*").alias("visits"))
        self.folder.overwrite_all((_USER_BASELINES, baselines), (_USER_VISITS, visits))

        # Materialize the join: the baseline lookup scans its input several times and would reshuffle the history.
        candidates = bloom_prefilter(transactions, verdicts, "transaction_id")
        labeled = materialize(
            join_verdicts(candidates, verdicts).drop("transaction_id", "reviewed_at")
        )

        # Leave-one-out: baselines never include a live message, so subtract each example's own contribution.
        contributions = {
            "history_count": 1,
            "history_level": expr(SCALED_LOG_AMOUNT),
            "visits": 1,
        }
        examples = self._with_habits(labeled)
        self.model.fit(
            examples.withColumns(
                {name: col(name) - value for name, value in contributions.items()}
            )
        )

    def writer(self, source: Topic) -> DataStreamWriter:
        """Return a writer that emits a fraud_score for each message with an event time and a finite amount."""

        def score_batch(payments: DataFrame) -> DataFrame:
            return self.model.score(self._with_habits(payments))

        events = filter_not_null(decode(source.stream()), "event_time").filter(
            F.abs("amount") < float("inf")
        )
        payments = events.drop("payload").withColumnRenamed("event_time", "txn_time")
        return insert_missing_writer(
            payments, score_batch, self.folder.table(LIVE_SCORES)
        )

    def _with_habits(self, df: DataFrame) -> DataFrame:
        for spec in (_USER_BASELINES, _USER_VISITS):
            df = lookup_join_small_batch(df, self.folder.read(spec), spec.key)
        return df


def stream_model_scoring(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    cutoff: datetime = VERDICT_CUTOFF,
) -> DataFrame:
    """Score every live message with a model trained on the verdicts recorded before ``cutoff``."""
    data = Folder(spark, data_dir)
    work = Folder.for_work(spark, work_dir)
    scorer = LiveScorer(work, rules)
    scorer.train_once(
        data.read(TRANSACTIONS),
        data.read(VERDICTS).filter(col("reviewed_at") < moment(cutoff)),
    )
    return run_backlog_into_table(
        scorer.writer(data.topic(TRANSACTION_EVENTS)), LIVE_SCORES, work
    )

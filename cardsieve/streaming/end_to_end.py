"""End-to-end pipeline for one input topic: streaming detection, storage, batch detection and evaluation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cardsieve.operators.keyed import union_by_name
from cardsieve.operators.labels import detector_counts
from cardsieve.plans.detection.batch import run_batch_detection
from cardsieve.plans.evaluation.detectors import run_evaluation, load_stored_alerts
from cardsieve.rules import DEFAULT_RULES, Rules
from cardsieve.schemas import TRANSACTION_EVENTS
from cardsieve.session import run_concurrently
from cardsieve.sources.folder import Folder
from cardsieve.sources.tables import Warehouse
from cardsieve.sources.topics import Topic
from cardsieve.streaming import detector, stores
from cardsieve.streaming.runner import StreamRunner

_STORE_BY_TOPIC = {
    detector.VALID_TOPIC: stores.VALID_STORE,
    detector.AMOUNT_ALERT_TOPIC: stores.AMOUNT_ALERT_STORE,
    detector.FREQUENCY_ALERT_TOPIC: stores.FREQUENCY_ALERT_STORE,
}


def run_end_to_end(
    source: Topic,
    work: Folder,
    warehouse: Warehouse | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Process the source's backlog through every stage and return each detector's confusion matrix counts.

    Output topics and checkpoints are written to ``work``, and tables to ``warehouse``, which defaults to
    ``work``. The streaming stages resume from their checkpoints and the batch stages overwrite their
    tables, so the job can be safely restarted after an interruption at any point.
    """
    warehouse = warehouse or work
    runner = StreamRunner.within(work)
    topics = detector.output_topics(work)

    transaction_writers = {
        stores.TRANSACTION_STORE.table.name: stores.TRANSACTION_STORE.writer(
            source, warehouse
        )
    }
    runner.run(
        detector.build_detector_writers(source, topics, rules) | transaction_writers
    )

    def store_streaming_outputs() -> None:
        runner.run(
            {
                store.table.name: store.writer(topics[name], warehouse)
                for name, store in _STORE_BY_TOPIC.items()
            }
        )

    detect_in_batch = partial(run_batch_detection, warehouse, warehouse, rules)
    _, transactions = run_concurrently(
        work.spark, store_streaming_outputs, detect_in_batch
    )
    alerts = load_stored_alerts(warehouse, warehouse)
    outcomes = run_evaluation(warehouse, alerts, warehouse, rules, transactions)

    alert_rows = union_by_name(
        df.selectExpr(f"'{name}' AS detector", "1 AS alerts")
        for name, df in vars(alerts).items()
    )
    confusion_aggs = [
        F.max(column).alias(column) for column in ("tp", "fp", "fn", "tn")
    ]
    by_detector = union_by_name([alert_rows, detector_counts(outcomes)]).groupBy(
        "detector"
    )
    return by_detector.agg(count("alerts").alias("alert_rows"), *confusion_aggs)


def end_to_end_job(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the full pipeline on the input topic, starting from empty stores, and evaluate both detectors."""
    source = Folder(spark, data_dir).topic(TRANSACTION_EVENTS)
    return run_end_to_end(source, Folder.for_work(spark, work_dir), rules=rules)

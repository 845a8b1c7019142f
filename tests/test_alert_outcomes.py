"""Tests for state store contents and checkpoint recovery in the stream-stream join of alerts and verdicts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cardsieve.schemas import TRANSACTION_EVENTS, VERDICTS
from cardsieve.streaming.outcomes import (
    NUM_SALTS,
    alert_outcomes,
    stream_alert_outcomes,
)
from cardsieve.streaming.runner import append_backlog
from tests.support import (
    FileTopicStub,
    make_arrow_table,
    at,
    make_event,
    collect_sorted_rows,
)

HOT_KEY_ALERT_COUNT = 1500


@pytest.fixture
def topic(spark, tmp_path):
    return FileTopicStub(spark, tmp_path / f"{TRANSACTION_EVENTS}.parquet")


def publish_alerts(topic, arrival_time, *keys):
    keys_with_offsets = enumerate(keys, topic.next_offset)
    topic.deliver_rows(
        [
            (offset, at(arrival_time), make_event(key, amount=95000).encode())
            for offset, key in keys_with_offsets
        ]
    )


def write_verdicts(data_dir, verdict_time, *keys):
    verdicts_dir = Path(data_dir, f"{VERDICTS.name}.parquet")
    verdicts_dir.mkdir(exist_ok=True)
    verdicts_table = make_arrow_table(
        VERDICTS.columns, [(key, True, at(verdict_time)) for key in keys]
    )
    pq.write_table(verdicts_table, verdicts_dir / f"{keys[0]}.parquet")
    return str(verdicts_dir)


def test_replicates_verdicts_only_for_hot_keys_and_joins_all_alerts_after_restart(
    spark, tmp_path, topic, work
):
    def count_salts_per_key(join_side):
        state_df = (
            spark.read.format("statestore")
            .option("joinSide", join_side)
            .load(work.path("checkpoints/alert_outcomes"))
        )
        return collect_sorted_rows(
            state_df.select("value.transaction_id", "value.salt")
            .distinct()
            .groupBy("transaction_id")
            .count()
        )

    publish_alerts(topic, "12:00:00", 1, 2, *[3, 4] * HOT_KEY_ALERT_COUNT)
    write_verdicts(tmp_path, "13:00:00", 1, 3)
    stream_alert_outcomes(spark, str(tmp_path), work.root)

    assert count_salts_per_key("left") == [
        (1, 1),
        (2, 1),
        (3, NUM_SALTS),
        (4, NUM_SALTS),
    ]
    assert count_salts_per_key("right") == [(1, 1), (3, NUM_SALTS)]

    publish_alerts(topic, "12:30:00", *[1] * HOT_KEY_ALERT_COUNT)
    write_verdicts(tmp_path, "14:00:00", 2, 4)
    confirmed_df = stream_alert_outcomes(spark, str(tmp_path), work.root).filter(
        "outcome = 'confirmed'"
    )

    assert collect_sorted_rows(confirmed_df.groupBy("transaction_id").count()) == [
        (1, HOT_KEY_ALERT_COUNT + 1),
        (2, 1),
        (3, HOT_KEY_ALERT_COUNT),
        (4, HOT_KEY_ALERT_COUNT),
    ]


def test_resumes_from_checkpoint_with_all_alerts_salted(spark, tmp_path, topic, work):
    publish_alerts(topic, "12:00:00", *[1] * 20)
    verdicts_df = spark.readStream.schema(VERDICTS.schema).parquet(
        write_verdicts(tmp_path, "13:00:00", 2)
    )
    append_backlog(alert_outcomes(topic.stream(), verdicts_df), "alert_outcomes", work)
    write_verdicts(tmp_path, "14:00:00", 1)

    assert (
        collect_sorted_rows(
            stream_alert_outcomes(spark, str(tmp_path), work.root), "outcome"
        )
        == [("confirmed",)] * 20
    )

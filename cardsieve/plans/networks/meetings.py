"""Detect rings of users with co-located large transactions and propagate risk scores through them.

A meeting is a (location, batch window) pair in which multiple users each make a large transaction. Users
are linked to meetings in a bipartite graph rather than pairwise, so n users need n rows instead of n squared.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from cardsieve.functions.times import window_start
from cardsieve.operators.components import connected_components
from cardsieve.operators.keyed import (
    broadcast_if_small,
    lookup_join,
    add_membership_flags,
    filter_not_null,
)
from cardsieve.rules import DEFAULT_RULES, Rules
from cardsieve.schemas import TRANSACTIONS, VERDICTS
from cardsieve.session import materialize
from cardsieve.sources.folder import Folder

PROPAGATION_STEPS = 10
STEPS_PER_CHECKPOINT = 2
SELF_WEIGHT = 0.5

_COLOCATION_KEY = ("location_code", "window_start")


def build_meeting_memberships(
    transactions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per meeting and member.

    ``meeting`` is the lowest transaction_id in the meeting and ``host`` is its lowest user_id.
    """
    visits = materialize(
        filter_not_null(transactions, "user_id", "location_code", "txn_time")
        .filter(rules.is_large())
        .withColumn("window_start", window_start("txn_time", rules.batch_window))
        .groupBy(*_COLOCATION_KEY, "user_id")
        .agg(F.min("transaction_id").alias("first_id"))
    )
    meetings = (
        visits.groupBy(*_COLOCATION_KEY)
        .agg(
            F.min("first_id").alias("meeting"),
            F.min("user_id").alias("host"),
            count("*").alias("members"),
        )
        .filter("members > 1")
    )
    return lookup_join(visits, meetings, _COLOCATION_KEY, "inner").select(
        "meeting", "host", "user_id"
    )


def find_rings(transactions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Assign each user in a meeting to a ring: a connected component, identified by its lowest user_id."""
    memberships = materialize(build_meeting_memberships(transactions, rules))
    components = connected_components(
        memberships.selectExpr("user_id AS node", "host AS neighbour")
    )
    meeting_counts = memberships.groupBy("user_id").agg(
        count("*").alias("meeting_count")
    )
    users = materialize(
        meeting_counts.join(components.withColumnRenamed("node", "user_id"), "user_id")
    )
    rings = users.groupBy("component").agg(
        F.min("user_id").alias("ring_id"), count("*").alias("ring_size")
    )
    return lookup_join(users, rings, ["component"], "inner").select(
        "user_id", "ring_id", "ring_size", "meeting_count"
    )


def propagate_risk(
    transactions: DataFrame,
    verdicts: DataFrame,
    rules: Rules = DEFAULT_RULES,
    num_steps: int = PROPAGATION_STEPS,
) -> DataFrame:
    """Compute a risk_score from 0 to 1 for each user in a meeting, seeded with 1 for confirmed fraud.

    Each step sets a meeting's score to the mean of its members' scores, then sets a user's score to half
    the initial score plus half the mean score of the user's meetings.
    """
    frauds = transactions.join(
        verdicts.filter("is_fraud"), "transaction_id", "left_semi"
    )
    memberships = materialize(
        add_membership_flags(
            build_meeting_memberships(transactions, rules).drop("host"),
            ["user_id"],
            confirmed=frauds,
        )
    )
    membership_count = memberships.count()
    initial_score = col("confirmed").cast("double")

    user_scores = memberships.groupBy("user_id", "confirmed").agg(
        initial_score.alias("risk_score")
    )
    for step in range(1, num_steps + 1):
        meeting_scores = (
            lookup_join(
                memberships,
                broadcast_if_small(user_scores.drop("confirmed"), membership_count),
                ["user_id"],
            )
            .groupBy("meeting")
            .agg(avg("risk_score").alias("meeting_score"))
        )
        user_scores = (
            lookup_join(
                memberships,
                broadcast_if_small(meeting_scores, membership_count),
                ["meeting"],
            )
            .groupBy("user_id", "confirmed")
            .agg(
                (
                    SELF_WEIGHT * initial_score
                    + (1 - SELF_WEIGHT) * avg("meeting_score")
                ).alias("risk_score")
            )
        )
        if step % STEPS_PER_CHECKPOINT == 0:
            user_scores = materialize(user_scores)
    return user_scores


def linked_user_rings(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return suspected fraud rings: users linked directly or transitively by co-located large transactions."""
    return find_rings(Folder(spark, data_dir).read(TRANSACTIONS), rules)


def risk_propagation(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Propagate risk from users with confirmed fraud to users linked by co-located large transactions."""
    data = Folder(spark, data_dir)
    return propagate_risk(data.read(TRANSACTIONS), data.read(VERDICTS), rules)

"""Unsupervised anomaly scoring for transactions.

Implements the histogram-based outlier score (HBOS) of Goldstein and Dengel (KI 2012). Each feature is
binned, and a bin's surprisal is its rarity relative to the feature's most frequent bin, in bits.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, log2, struct, zeroifnull

from cardsieve.operators.detect import with_rule_flags
from cardsieve.operators.keyed import broadcast_if_small, filter_not_null
from cardsieve.plans.learning.features import (
    BASELINE_DEVIATION,
    LOG_AMOUNT,
    VELOCITY,
    add_user_history,
)
from cardsieve.rules import DEFAULT_RULES, Rules
from cardsieve.schemas import TRANSACTIONS
from cardsieve.session import materialize
from cardsieve.sources.folder import Folder

FEATURE_BINS = {
    "amount": f"CASE WHEN amount > 0 THEN floor(2 * {LOG_AMOUNT}) WHEN amount <= 0 THEN -1 END",
    "habit": f"CASE WHEN amount > 0 THEN floor({BASELINE_DEVIATION}) END",
    "hour": "bigint(hour(txn_time))",
    "pace": f"floor({VELOCITY})",
    "location": "CASE WHEN location_code IS NOT NULL THEN xxhash64(upper(trim(location_code))) END",
}
# Most locations have few transactions, so a rare location is a weaker signal than the other features.
FEATURE_WEIGHTS = {
    "amount": 1.0,
    "habit": 1.0,
    "hour": 1.0,
    "pace": 1.0,
    "location": 0.25,
}


def score_anomalies(transactions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each transaction's weighted surprisal per feature, their sum and the top contributing feature.

    The features are amount, deviation from the user's baseline amount, hour, transaction velocity
    and location. Null values have zero surprisal. flagged_by_rule lets analysts filter out
    transactions that the two rules already flag.
    """
    enriched = with_rule_flags(add_user_history(transactions), transactions, rules)
    bin_exprs = [f"{expr} AS {feature}" for feature, expr in FEATURE_BINS.items()]
    binned = materialize(
        enriched.selectExpr(
            "transaction_id", "is_large OR in_burst AS flagged_by_rule", *bin_exprs
        )
    )

    scored = binned
    for feature, bin_surprisals in _compute_bin_surprisals(binned).items():
        scored = scored.join(bin_surprisals, feature, "left")
    weighted_surprisals = {
        feature: zeroifnull(f"{feature}_surprise") * weight
        for feature, weight in FEATURE_WEIGHTS.items()
    }
    contributions = [
        struct(value.alias("surprise"), lit(feature).alias("facet"))
        for feature, value in weighted_surprisals.items()
    ]
    return scored.select(
        "transaction_id",
        sum(weighted_surprisals.values()).alias("anomaly_score"),
        greatest(*contributions)["facet"].alias("main_facet"),
        *(
            value.alias(f"{feature}_surprise")
            for feature, value in weighted_surprisals.items()
        ),
        "flagged_by_rule",
    )


def transaction_anomaly_scores(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute an unsupervised anomaly score for each transaction from its amount, hour, location and velocity."""
    return score_anomalies(Folder(spark, data_dir).read(TRANSACTIONS), rules)


def _compute_bin_surprisals(binned: DataFrame) -> dict[str, DataFrame]:
    """Return a bin-to-surprisal lookup table per feature. Only the location table can be too large to broadcast."""
    unpivoted = filter_not_null(
        binned.unpivot([], list(FEATURE_BINS), "facet", "bin"), "bin"
    )
    histograms = materialize(unpivoted.groupBy("facet", "bin").count())
    stats_rows = histograms.groupBy("facet").agg(count("*"), F.max("count")).collect()
    histogram_stats = {
        feature: (num_bins, max_count) for feature, num_bins, max_count in stats_rows
    }

    surprisals = {}
    for feature in FEATURE_BINS:
        num_bins, max_count = histogram_stats.get(feature, (0, 0))
        bins = histograms.filter(col("facet") == feature).select(
            col("bin").alias(feature),
            log2(max_count / col("count")).alias(f"{feature}_surprise"),
        )
        surprisals[feature] = broadcast_if_small(bins, num_bins)
    return surprisals

"""Tune the amount threshold, globally and per location, and monitor amounts for drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    expr,
    lit,
    stack,
    struct,
    when,
)

from cardsieve.functions.money import Moments, cents
from cardsieve.functions.scores import count_where, f1, precision, safe_divide, recall
from cardsieve.functions.times import week_start
from cardsieve.operators.keyed import broadcast_if_small, filter_not_null, union_by_name
from cardsieve.operators.ordered import Ordering, RunningAggregate
from cardsieve.plans.evaluation.verdicts import join_verdicts
from cardsieve.rules import DEFAULT_RULES, Rules
from cardsieve.schemas import AMOUNT, TRANSACTIONS, VERDICTS, TableSpec
from cardsieve.session import materialize
from cardsieve.sources.folder import Folder

MIN_VERDICTS_PER_CLASS = 5
MIN_AMOUNTS_TO_CLIP = 30
CLIP_DEVIATIONS = 3
CLIP_PASSES = 10

LOCATION_THRESHOLDS = TableSpec(
    "location_thresholds",
    {
        "location_code": "string",
        "reviewed_count": "bigint",
        "fraud_count": "bigint",
        "threshold": AMOUNT,
        "f1_score": "double",
        "default_f1": "double",
    },
    ("location_code",),
)


def compute_threshold_curve(transactions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Compute classification metrics using each distinct labeled amount as the threshold."""
    labeled = join_verdicts(filter_not_null(transactions, "amount"), verdicts)
    return _confusion_by_threshold(labeled, []).select(
        "*",
        precision().alias("precision_score"),
        recall().alias("recall_score"),
        safe_divide(col("fp"), expr("fp + tn")).alias("false_alarm_rate"),
        f1().alias("f1_score"),
    )


def fit_location_thresholds(
    transactions: DataFrame, verdicts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Select the threshold with the best F1 score per location, breaking ties by the highest threshold.

    Candidates are the location's labeled amounts and the default threshold. The default is also the
    fallback when either class has too few verdicts.
    """
    default_threshold = lit(rules.amount_threshold).cast(AMOUNT)
    labeled = join_verdicts(
        filter_not_null(transactions, "amount", "location_code"), verdicts
    )
    # Stack a second row with a null label so the default becomes a candidate without affecting either class count.
    stacked = stack(lit(2), "amount", "is_fraud", default_threshold, lit(None)).alias(
        "amount", "is_fraud"
    )
    curve = _confusion_by_threshold(
        labeled.select("location_code", stacked), ["location_code"]
    )

    candidate = struct(f1().alias("f1_score"), "threshold")
    location_stats = curve.groupBy("location_code").agg(
        F.max(expr("tp + fp + fn + tn")).alias("reviewed_count"),
        F.max(expr("tp + fn")).alias("fraud_count"),
        F.max(candidate).alias("best"),
        F.max(when(col("threshold") == default_threshold, candidate)).alias("fallback"),
    )
    has_enough_verdicts = (
        expr("least(fraud_count, reviewed_count - fraud_count)")
        >= MIN_VERDICTS_PER_CLASS
    )
    selected = location_stats.withColumn(
        "chosen", when(has_enough_verdicts, col("best")).otherwise(col("fallback"))
    )
    return selected.selectExpr(
        "location_code",
        "reviewed_count",
        "fraud_count",
        "chosen.*",
        "fallback.f1_score AS default_f1",
    )


def sigma_clip_location_amounts(
    transactions: DataFrame,
    max_passes: int = CLIP_PASSES,
    min_amounts: int = MIN_AMOUNTS_TO_CLIP,
) -> DataFrame:
    """Compute each location's mean plus three standard deviations, iteratively removing amounts above that limit.

    Exact sums of the remaining amounts are maintained per location. Each pass scans the distinct amounts and
    subtracts the outliers from those sums. A location has converged, and is skipped, once a pass removes nothing.
    """
    positive_txns = filter_not_null(transactions, "location_code").filter("amount > 0")
    amount_counts = materialize(
        positive_txns.groupBy("location_code", "amount").count()
    )
    moment_terms = {
        "kept_count": lit(1),
        "cents": cents(),
        "squares": cents() * cents(),
    }
    weighted_terms = [
        (col("count") * term).alias(name) for name, term in moment_terms.items()
    ]
    negated_terms = [
        (-col("count") * term).alias(name) for name, term in moment_terms.items()
    ]
    sum_aggs = [F.sum(name).alias(name) for name in moment_terms]
    upper_limit = Moments(*map(col, moment_terms)).limit(CLIP_DEVIATIONS)

    location_stats = materialize(
        amount_counts.select("location_code", *weighted_terms)
        .groupBy("location_code")
        .agg(*sum_aggs)
        .filter(col("kept_count") >= min_amounts)
        .selectExpr(
            "*",
            "kept_count AS txn_count",
            "0 AS active_rounds",
            "double('inf') AS ceiling",
        )
        .withColumn("threshold", upper_limit)
    )
    location_count = location_stats.count()
    state_aggs = [
        expr("max(txn_count) AS txn_count"),
        expr("max(active_rounds) + int(count(*) > 1) AS active_rounds"),
        expr("min(least(ceiling, threshold)) AS ceiling"),
    ]
    for completed_passes in range(max_passes):
        active = location_stats.filter(f"active_rounds = {completed_passes}").select(
            "location_code", "threshold", "ceiling"
        )
        if active.isEmpty():
            break
        outlier_deltas = (
            amount_counts.join(
                broadcast_if_small(active, location_count), "location_code"
            )
            .filter("amount > threshold AND amount <= ceiling")
            .select("location_code", *negated_terms)
        )
        updated_stats = (
            union_by_name([location_stats, outlier_deltas])
            .groupBy("location_code")
            .agg(*sum_aggs, *state_aggs)
        )
        location_stats = materialize(updated_stats.withColumn("threshold", upper_limit))
    return location_stats.select(
        "location_code", "txn_count", "kept_count", "threshold", "active_rounds"
    )


def compute_weekly_drift(
    transactions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between each week's amounts and the previous week's."""
    txn_week = week_start("txn_time")
    stacked_weeks = stack(
        lit(2), txn_week, lit(True), date_add(txn_week, 7), lit(False)
    ).alias("week_start", "is_own")
    counts = (
        filter_not_null(transactions, "amount", "txn_time")
        .select("amount", stacked_weeks)
        .groupBy("week_start", "amount")
        .agg(count_if("is_own").alias("own"), count_if(~col("is_own")).alias("earlier"))
    )
    cumulative = Ordering.by_amount(["week_start"]).accumulate(
        counts,
        own_below=RunningAggregate("sum", col("own")),
        own_total=RunningAggregate("sum", col("own"), over="all"),
        earlier_below=RunningAggregate("sum", col("earlier")),
        earlier_total=RunningAggregate("sum", col("earlier"), over="all"),
    )
    cdf_diff = expr(
        "abs(try_divide(own_below + own, own_total) - try_divide(earlier_below + earlier, earlier_total))"
    )
    weekly_stats = cumulative.groupBy("week_start").agg(
        F.sum("own").alias("txn_count"),
        safe_divide(count_where(rules.is_large(), col("own")), F.sum("own")).alias(
            "alert_share"
        ),
        F.max(cdf_diff).alias("drift"),
    )
    return weekly_stats.filter("txn_count > 0")


def amount_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall and false-alarm rate for every possible amount threshold."""
    data = Folder(spark, data_dir)
    return compute_threshold_curve(data.read(TRANSACTIONS), data.read(VERDICTS))


def learned_location_thresholds(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the amount threshold that best matches analysts' verdicts for each location."""
    data = Folder(spark, data_dir)
    thresholds = fit_location_thresholds(
        data.read(TRANSACTIONS), data.read(VERDICTS), rules
    )
    return Folder.for_work(spark, work_dir).save(LOCATION_THRESHOLDS, thresholds)


def clipped_location_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive an amount threshold per location by sigma clipping its amounts, without using verdicts."""
    return sigma_clip_location_amounts(Folder(spark, data_dir).read(TRANSACTIONS))


def amount_drift_by_week(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report week-over-week drift in the amount distribution."""
    return compute_weekly_drift(Folder(spark, data_dir).read(TRANSACTIONS), rules)


def _confusion_by_threshold(labeled: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute a confusion matrix per group and distinct amount, treating higher amounts as predicted fraud."""
    counts = labeled.groupBy(*group_by, "amount").agg(
        count_if("is_fraud").alias("frauds"), count_if(~col("is_fraud")).alias("others")
    )
    cumulative = Ordering.by_amount(group_by).accumulate(
        counts,
        frauds_below=RunningAggregate("sum", col("frauds")),
        others_below=RunningAggregate("sum", col("others")),
        all_frauds=RunningAggregate("sum", col("frauds"), over="all"),
        all_others=RunningAggregate("sum", col("others"), over="all"),
    )
    return cumulative.selectExpr(
        *group_by,
        "amount AS threshold",
        "all_frauds - frauds_below - frauds AS tp",
        "all_others - others_below - others AS fp",
        "frauds_below + frauds AS fn",
        "others_below + others AS tn",
    )

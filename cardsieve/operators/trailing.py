"""Trailing time-window aggregates, computed without a range join.

A range join would match every event of a busy account with every nearby query time. Instead, events are
pre-aggregated to one row per user and timestamp, then partitioned into time buckets that are scanned in
order. A task therefore sorts at most one row per distinct timestamp, however many events a bucket holds.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    stack,
    when,
    window,
    zeroifnull,
)

from cardsieve.functions.times import (
    MICROSECOND,
    format_duration,
    epoch_micros,
    interval,
    window_start,
)
from cardsieve.operators.keyed import lookup_join, filter_not_null
from cardsieve.operators.ordered import MergeableAggregate

SPANS_PER_BUCKET = 12

_BUCKET_KEY = ("user_id", "bucket")


def compute_trailing_totals(
    events: DataFrame,
    query_times: DataFrame,
    span: timedelta,
    totals: Mapping[str, MergeableAggregate],
    distinct: Mapping[str, str] | None = None,
) -> DataFrame:
    """Aggregate each user's events over the trailing window of each distinct user_id and ``moment``.

    An event is included if moment - span <= ``time`` < moment. ``distinct`` maps additional output names
    to event columns whose distinct non-null values are counted exactly. Users and times must not be null.

    Buckets are one span long, so a window covers the start of its own bucket and the end of the previous
    one. Each event therefore emits two markers: an enter marker at its time, and an exit marker one span
    later in the next bucket. The result merges the events that have entered with those yet to exit.
    """
    event_time = col("time")
    bucket = window_start("moment", span)
    queries = query_times.select(
        "user_id", "moment", bucket.alias("bucket"), lit(True).alias("is_asked")
    )
    markers = events.select(
        "*", _stack_enter_exit_events(event_time, event_time + interval(span))
    ).withColumn("bucket", bucket)
    markers = lookup_join(
        markers, queries.select(*_BUCKET_KEY).distinct(), _BUCKET_KEY, "left_semi"
    )

    deltas = markers.select(
        *_BUCKET_KEY,
        "moment",
        "enters",
        *(agg.value.alias(name) for name, agg in totals.items()),
    )
    for name, column in (distinct or {}).items():
        deltas = deltas.unionByName(
            _build_distinct_count_deltas(markers, column, name),
            allowMissingColumns=True,
        )
        totals = {**totals, name: MergeableAggregate("sum", col(name))}

    is_enter = col("enters")
    per_timestamp = (
        deltas.unionByName(queries, allowMissingColumns=True)
        .groupBy(*_BUCKET_KEY, "moment")
        .agg(
            bool_or("is_asked").alias("is_asked"),
            *(
                agg.of(when(is_enter, col(name))).alias(f"{name}_in")
                for name, agg in totals.items()
            ),
            *(
                agg.of(when(~is_enter, col(name))).alias(f"{name}_out")
                for name, agg in totals.items()
            ),
        )
    )
    preceding = (
        Window.partitionBy(*_BUCKET_KEY)
        .orderBy("moment")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    current_and_following = (
        Window.partitionBy(*_BUCKET_KEY)
        .orderBy(desc("moment"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    aggregated = per_timestamp.withColumns(
        {
            name: agg.merge(
                agg.of(f"{name}_in").over(preceding),
                agg.of(f"{name}_out").over(current_and_following),
            )
            for name, agg in totals.items()
        }
    )
    return aggregated.filter("is_asked").select("user_id", "moment", *totals)


def rolling_counts(transactions: DataFrame, span: timedelta) -> DataFrame:
    """Compute rolling and tumbling-window transaction counts for each distinct user_id and txn_time.

    rolling_count covers the ``span`` up to and including txn_time; fixed_count covers the epoch-aligned
    window of the same length that contains it. Rows with a null user or time are skipped.
    """
    span_micros = span // MICROSECOND
    txn_micros = col("at")
    per_timestamp = (
        filter_not_null(transactions, "user_id", "txn_time")
        .groupBy("user_id", "txn_time")
        .agg(count("*").alias("txn_count"))
        .withColumn("at", epoch_micros(col("txn_time")))
    )
    # Replicate the last span of each bucket into the next bucket, whose first rows need it for their lookback.
    own_bucket = _floor_to_bucket(txn_micros, span_micros * SPANS_PER_BUCKET)
    overlap_bucket = _floor_to_bucket(
        txn_micros + span_micros, span_micros * SPANS_PER_BUCKET
    )
    replicated = per_timestamp.withColumn(
        "bucket", explode(array_distinct(array(own_bucket, overlap_bucket)))
    )

    def count_up_to(offset: int) -> Column:
        frame = (
            Window.partitionBy(*_BUCKET_KEY)
            .orderBy("at")
            .rangeBetween(Window.unboundedPreceding, offset)
        )
        return zeroifnull(F.sum("txn_count").over(frame))

    counts = replicated.withColumns(
        {
            "rolling_count": count_up_to(0) - count_up_to(-span_micros),
            "fixed_count": F.sum("txn_count").over(
                Window.partitionBy(
                    *_BUCKET_KEY, _floor_to_bucket(txn_micros, span_micros)
                )
            ),
        }
    )
    return counts.filter(col("bucket") == own_bucket).select(
        "user_id", "txn_time", "rolling_count", "fixed_count"
    )


def filter_burst_candidates(
    transactions: DataFrame, span: timedelta, threshold: int
) -> DataFrame:
    """Return a superset of the transactions ``rolling_counts`` needs for rows with rolling_count above ``threshold``.

    Both counts for a row depend only on its bucket and the preceding span. If a user has more than ``threshold``
    transactions in that range, the bucket and the previous one are kept. Elsewhere no rolling_count exceeds
    the threshold, and dropping rows can only lower it. Rows with a null user or time are skipped.
    """
    bucket_length = span * SPANS_PER_BUCKET
    non_null_txns = filter_not_null(transactions, "user_id", "txn_time")
    extended_bucket = window(
        "txn_time",
        format_duration(bucket_length + span),
        format_duration(bucket_length),
        format_duration(bucket_length - span),
    )
    counts = (
        non_null_txns.select("user_id", extended_bucket["end"].alias("bucket_end"))
        .groupBy("user_id", "bucket_end")
        .count()
    )
    hot_buckets = counts.filter(col("count") > threshold)
    bucket_start = col("bucket_end") - interval(bucket_length)
    candidate_buckets = hot_buckets.select(
        "user_id",
        stack(lit(2), bucket_start, bucket_start - interval(bucket_length)).alias(
            "bucket"
        ),
    )
    bucketed = non_null_txns.withColumn(
        "bucket", window_start("txn_time", bucket_length)
    )
    return bucketed.join(candidate_buckets, list(_BUCKET_KEY), "left_semi").select(
        *transactions.columns
    )


def flag_covered_by_alert(
    transactions: DataFrame, alerts: DataFrame, span: timedelta, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true if the user has an alert with alert_time - span <= txn_time < alert_time.

    Buckets are one span long, so any number of alerts can cover only a prefix and a suffix of a bucket.
    They therefore aggregate to one row per user and bucket.
    """
    window_end = col("alert_time")
    coverage = (
        filter_not_null(alerts, "user_id", "alert_time")
        .select(
            "user_id", _stack_enter_exit_events(window_end - interval(span), window_end)
        )
        .withColumn("bucket", window_start("moment", span))
        .groupBy(*_BUCKET_KEY)
        .agg(
            expr("max(moment) FILTER (WHERE NOT enters)").alias("covered_until"),
            expr("min(moment) FILTER (WHERE enters)").alias("covered_from"),
        )
    )
    joined = lookup_join(
        transactions.withColumn("bucket", window_start("txn_time", span)),
        coverage,
        _BUCKET_KEY,
    )
    is_covered = expr("(txn_time < covered_until OR txn_time >= covered_from) IS TRUE")
    return joined.select(*transactions.columns, is_covered.alias(flag_col))


def _stack_enter_exit_events(enter_time: Column, exit_time: Column) -> Column:
    return stack(lit(2), enter_time, lit(True), exit_time, lit(False)).alias(
        "moment", "enters"
    )


def _build_distinct_count_deltas(
    markers: DataFrame, column: str, output_col: str
) -> DataFrame:
    """Build deltas that count each value once, by delaying its enter marker until its last exit in the bucket."""
    value_bounds = (
        filter_not_null(markers, column)
        .groupBy(*_BUCKET_KEY, column)
        .agg(
            expr("min(moment) FILTER (WHERE enters)").alias("first_in"),
            expr("max(moment) FILTER (WHERE NOT enters)").alias("last_out"),
        )
    )
    enter_time = when(col("first_in").isNotNull(), greatest("first_in", "last_out"))
    deltas = value_bounds.select(
        *_BUCKET_KEY,
        _stack_enter_exit_events(enter_time, col("last_out")),
        lit(1).alias(output_col),
    )
    return filter_not_null(deltas, "moment")


def _floor_to_bucket(micros: Column, width: int) -> Column:
    return micros - pmod(micros, lit(width))

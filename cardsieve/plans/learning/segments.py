"""Cluster users by volume, spending level and rule hits."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_if, lit, log, stddev_pop

from cardsieve.functions.scores import count_where
from cardsieve.operators.detect import window_counts
from cardsieve.operators.keyed import filter_not_null
from cardsieve.rules import DEFAULT_RULES, Rules
from cardsieve.schemas import TRANSACTIONS, TableSpec
from cardsieve.session import materialize, run_concurrently
from cardsieve.sources.folder import Folder
from cardsieve.sources.tables import create_literal_df

FEATURES = ("log_count", "mean_log_amount", "large_share", "burst_share")
NUM_SEGMENTS = 8
KMEANS_RUNS = 3

# One row per feature, with its scaling parameters and the standardised coordinate of each centroid.
SEGMENT_MODEL = TableSpec(
    "segment_model",
    {
        "feature": "string",
        "mean": "double",
        "stddev": "double",
        "centres": "array<double>",
    },
    ("feature",),
)


def user_features(transactions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the FEATURES of each user from transactions with a timestamp and a positive amount."""
    positive_txns = filter_not_null(transactions, "user_id").filter("amount > 0")
    agg_exprs = [
        F.sum(log("amount")).alias("log_amounts"),
        count_if(rules.is_large()).alias("large_count"),
    ]
    txn_count = F.sum("txn_count")
    return (
        window_counts(positive_txns, rules.batch_window, agg_exprs)
        .groupBy("user_id")
        .agg(
            log(txn_count).alias("log_count"),
            (F.sum("log_amounts") / txn_count).alias("mean_log_amount"),
            (F.sum("large_count") / txn_count).alias("large_share"),
            (count_where(rules.is_frequent(), col("txn_count")) / txn_count).alias(
                "burst_share"
            ),
        )
    )


def fit_segments(
    users: DataFrame, model_folder: Folder, num_segments: int = NUM_SEGMENTS
) -> None:
    """Run k-means on standardised features with several seeds; save the scaling and the lowest-cost centroids."""
    feature_stats = users.agg(
        *(array(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    scaling = [
        (name, mean, stddev)
        for name, (mean, stddev) in zip(FEATURES, feature_stats, strict=True)
    ]
    standardised = array(*(F.expr(_standardise(*feature)) for feature in scaling))
    vectors = users.select(array_to_vector(standardised).alias("features"))

    estimators = [
        KMeans(k=num_segments, seed=seed, tol=1e-2) for seed in range(KMEANS_RUNS)
    ]
    models = run_concurrently(
        users.sparkSession,
        *(partial(estimator.fit, vectors) for estimator in estimators),
    )
    centroids = min(
        models, key=lambda model: model.summary.trainingCost
    ).clusterCenters()
    rows = [
        (*feature, [float(centroid[i]) for centroid in centroids])
        for i, feature in enumerate(scaling)
    ]
    model_folder.table(SEGMENT_MODEL).overwrite(
        create_literal_df(users.sparkSession, SEGMENT_MODEL.columns, rows)
    )


def assign_segments(users: DataFrame, model_folder: Folder) -> DataFrame:
    """Add the ``segment`` of the nearest saved centroid, including for users not seen in training."""
    model_rows = sorted(model_folder.read(SEGMENT_MODEL).collect())
    feature_exprs = [
        _standardise(row.feature, row.mean, row.stddev) for row in model_rows
    ]
    centroids = zip(*(row.centres for row in model_rows), strict=True)
    distance_exprs = [
        f"struct({_squared_distance(feature_exprs, centroid)} AS distance, {segment} AS segment)"
        for segment, centroid in enumerate(centroids)
    ]
    return users.selectExpr(
        "*", f"array_min(array({', '.join(distance_exprs)})).segment AS segment"
    )


def user_segments(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Cluster users into up to eight segments so that thresholds and checks can be set per segment."""
    users = materialize(
        user_features(Folder(spark, data_dir).read(TRANSACTIONS), rules)
    )
    if users.isEmpty():
        return users.withColumn("segment", lit(0))
    work_folder = Folder.for_work(spark, work_dir)
    fit_segments(users, work_folder)
    return assign_segments(users, work_folder)


def _standardise(feature: str, mean: float, stddev: float) -> str:
    return f"({feature} - ({mean!r}D)) / {stddev!r}D" if stddev else "0D"


def _squared_distance(feature_exprs: Sequence[str], centroid: Sequence[float]) -> str:
    return " + ".join(
        f"pow({expr} - ({coordinate!r}D), 2)"
        for expr, coordinate in zip(feature_exprs, centroid, strict=True)
    )

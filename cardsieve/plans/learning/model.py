"""Logistic regression fraud model with a target-encoded location feature."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, zeroifnull

from cardsieve.operators.keyed import lookup_join
from cardsieve.schemas import TableSpec
from cardsieve.session import materialize
from cardsieve.sources.folder import Folder
from cardsieve.sources.tables import create_literal_df

REGULARISATION = 0.002
MAX_ITERATIONS = 40

# Shrinkage prior: a location's own fraud rate gets a weight of 0.5 at this many verdicts.
LOCATION_PRIOR = 20

MODEL_WEIGHTS = TableSpec(
    "model_weights", {"feature": "string", "weight": "double"}, ("feature",)
)
LOCATION_RISK = TableSpec(
    "location_risk",
    {"location_code": "string", "verdicts": "bigint", "excess_frauds": "double"},
    ("location_code",),
)

_INTERCEPT = "intercept"
# The location's fraud rate minus the global rate, shrunk towards 0; 0 for unseen locations.
_LOCATION_FEATURE = {
    "location_risk": f"zeroifnull(excess_frauds / (verdicts + {LOCATION_PRIOR}))"
}


@dataclass(frozen=True)
class FraudModel:
    """A fraud classifier whose inputs are defined by the SQL expressions in ``features``.

    The model is persisted in ``folder`` as two small, human-readable tables. The objective is convex and
    the features are exact, so the same verdicts give the same model regardless of row order. Hinge
    features let it capture non-monotonic effects.
    """

    folder: Folder
    features: Mapping[str, str]

    def exists(self) -> bool:
        return self.folder.table(MODEL_WEIGHTS).exists()

    def fit(self, examples: DataFrame) -> None:
        """Train on rows with is_fraud and location_code, and save the model."""
        features_expr = f"array({', '.join(self.features.values())}) AS feature_values"
        examples = materialize(
            examples.selectExpr(
                "location_code", "double(is_fraud) AS label", features_expr
            )
        )
        residual = col("label") - examples.agg(zeroifnull(avg("label"))).first()[0]
        aggregates = [
            count("*").alias("verdicts"),
            F.sum(residual).alias("excess_frauds"),
        ]
        location_risk = self.folder.save(
            LOCATION_RISK, examples.groupBy("location_code").agg(*aggregates)
        )

        # Leave-one-out encoding: exclude each example's own label from its location's rate to avoid target leakage.
        training = (
            lookup_join(examples, location_risk, ["location_code"])
            .withColumns(
                {
                    "excess_frauds": col("excess_frauds") - residual,
                    "verdicts": col("verdicts") - 1,
                }
            )
            .selectExpr(
                "label",
                f"array_append(feature_values, {_LOCATION_FEATURE['location_risk']}) AS features",
            )
        )
        weights = zip(
            [_INTERCEPT, *self.features, *_LOCATION_FEATURE],
            self._regress(training),
            strict=True,
        )
        self.folder.table(MODEL_WEIGHTS).overwrite(
            create_literal_df(self.folder.spark, MODEL_WEIGHTS.columns, [*weights])
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Load the saved model and add fraud_score, from 0 to 1, to a batch or streaming DataFrame."""
        log_odds = " + ".join(self._terms().values())
        return self._located(df).selectExpr(
            *df.columns, f"1 / (1 + exp(-({log_odds}))) AS fraud_score"
        )

    def log_odds_by_input(
        self, df: DataFrame, feature_groups: Mapping[str, tuple[str, ...]]
    ) -> DataFrame:
        """Add a column per feature group with the summed log-odds terms of the features matching its name prefixes."""
        terms = self._terms()
        group_log_odds = {
            name: F.expr(
                " + ".join(
                    term
                    for feature, term in terms.items()
                    if feature.startswith(prefixes)
                )
            )
            for name, prefixes in feature_groups.items()
        }
        return (
            self._located(df)
            .withColumns(group_log_odds)
            .select(*df.columns, *feature_groups)
        )

    def _terms(self) -> dict[str, str]:
        """Return a SQL expression for each feature multiplied by its saved weight."""
        weights = dict(self.folder.read(MODEL_WEIGHTS).collect())
        feature_exprs = {_INTERCEPT: "1", **self.features, **_LOCATION_FEATURE}
        if weights.keys() != feature_exprs.keys():
            raise ValueError(
                f"the model in {self.folder.root} was trained on other features"
            )
        return {
            name: f"({weights[name]!r}D) * ({expr})"
            for name, expr in feature_exprs.items()
        }

    def _located(self, df: DataFrame) -> DataFrame:
        return lookup_join(df, self.folder.read(LOCATION_RISK), ["location_code"])

    def _regress(self, training: DataFrame) -> list[float]:
        """Fit the logistic regression and return the intercept followed by the coefficients."""
        # One all-zero example per class keeps the fit well defined when labels are few or all the same class.
        zero_vector = f"array_repeat(0D, {len(self.features) + 1})"
        dummy_examples = self.folder.spark.range(2, numPartitions=1).selectExpr(
            "double(id) AS label", f"{zero_vector} AS features"
        )
        # Every iteration runs one task per partition, so rebalance first to avoid many small partitions.
        rebalanced = materialize(training.unionByName(dummy_examples).hint("rebalance"))
        regression = LogisticRegression(
            regParam=REGULARISATION, maxIter=MAX_ITERATIONS, tol=1e-4
        )
        fitted = regression.fit(
            rebalanced.withColumn("features", array_to_vector(col("features")))
        )
        return [fitted.intercept, *fitted.coefficients.toArray().tolist()]

"""Document quality scoring with hierarchical empirical Bayes, combining a text classifier with site-level priors.

The classifier gives each document a likelihood ratio, which updates a prior: the expected rate for the document's
path. Path rates are shrunk toward the host rate, and host rates toward the corpus rate. The amount of shrinkage is
estimated from the variance between hosts and between paths, so a site with many pages mostly keeps its own rate
and one with few stays near the average. All rates come from grouped sums over every document; no text is shuffled.

A document is suitable for training if it is well formed and not toxic. Both labels use the same hierarchy.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    ln,
    struct,
)

from cardsieve.llm.frames import join_by_size, checkpoint_rows
from cardsieve.llm.text_classifier import MAX_TRAINING_ROWS, TextClassifier, train
from cardsieve.session import materialize

TARGETS = ("quality", "toxic")

# Bounds on the prior strength, as a pseudo-count of documents.
MIN_STRENGTH, MAX_STRENGTH = 2.0, 1e6
# Clamp priors away from 0 and 1 so that strong text evidence can always override them.
MIN_PRIOR = 1e-3


@dataclass(frozen=True)
class ShrinkagePrior:
    """The corpus rate, plus pseudo-counts for shrinking hosts toward it and paths toward their host's rate."""

    rate: float
    host_strength: float
    path_strength: float


def train_quality_classifier(
    documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> TextClassifier:
    """Train on at most ``max_rows`` documents that appear in ``labels`` (``doc_id``, ``quality``, ``toxic``)."""
    return train(documents, labels, TARGETS, max_rows)


def score_documents(
    documents: DataFrame,
    classifier: TextClassifier,
    host: Column | str = "source",
    path: Column | str = "lang",
) -> DataFrame:
    """Return ``doc_id``, three probabilities for each of the TARGETS, and ``kept`` for each row.

    ``quality_by_text`` is the classifier's probability, ``quality_prior`` is estimated from the other documents of
    the path and host, and ``quality`` is the posterior; likewise for ``toxic``. A document is kept if
    ``quality >= 0.5`` and ``toxic <= 0.5``, so ties are kept, as is every document if there were no training labels.

    For web pages, pass ``url_host`` and ``url_section`` as ``host`` and ``path``. A null host or path forms its own
    group, and a null text is scored as an empty string. Duplicate rows are counted and returned individually. Other
    columns are ignored.
    """
    score_cols = [
        f"{target}{suffix}"
        for target in TARGETS
        for suffix in ("_by_text", "_prior", "")
    ]
    return _add_scores(documents, struct("doc_id"), classifier, host, path).select(
        "carried.doc_id", *score_cols, "kept"
    )


def filter_by_quality(
    documents: DataFrame,
    classifier: TextClassifier,
    host: Column | str = "source",
    path: Column | str = "lang",
) -> DataFrame:
    """Return the rows that ``score_documents`` marks as kept, with all columns unchanged."""
    return (
        _add_scores(documents, struct("*"), classifier, host, path)
        .filter("kept")
        .select("carried.*")
    )


def _add_scores(
    documents: DataFrame,
    passthrough: Column,
    classifier: TextClassifier,
    host: Column | str,
    path: Column | str,
) -> DataFrame:
    site_cols = [coalesce(host).alias("host"), coalesce(path).alias("path")]
    log_odds = [
        classifier.models[target].log_odds().alias(f"{target}_log_odds")
        for target in TARGETS
    ]
    features = classifier.features(documents, passthrough.alias("carried"), *site_cols)
    scored = checkpoint_rows(features.select("carried", "host", "path", *log_odds))

    text_probs = {target: _sigmoid(col(f"{target}_log_odds")) for target in TARGETS}
    path_stats = materialize(
        scored.groupBy("host", "path").agg(
            count("*").cast("double").alias("path_size"),
            *(
                F.sum(prob).alias(f"path_{target}")
                for target, prob in text_probs.items()
            ),
            *(
                F.sum(prob * prob).alias(f"{target}_squares")
                for target, prob in text_probs.items()
            ),
        )
    )
    host_stats = materialize(_aggregate_by_host(path_stats))
    totals = _aggregate_corpus(host_stats)

    rows = join_by_size(
        join_by_size(
            scored,
            host_stats.select("host", host_stats.colRegex("`host_.*`")),
            ["host"],
        ),
        path_stats,
        ["host", "path"],
    )
    for target, prob in text_probs.items():
        prior = _site_prior(target, prob, _estimate_shrinkage(totals, target))
        log_likelihood_ratio = (
            col(f"{target}_log_odds") - classifier.models[target].base_log_odds
        )
        posterior = _sigmoid(log_likelihood_ratio + ln(prior / (1 - prior)))
        scores = {
            f"{target}_by_text": prob,
            f"{target}_prior": prior,
            target: posterior,
        }
        rows = rows.withColumns(
            {name: F.round(score, 6) for name, score in scores.items()}
        )
    return rows.withColumn("kept", expr("quality >= 0.5 AND toxic <= 0.5"))


def _site_prior(target: str, text_prob: Column, shrinkage: ShrinkagePrior) -> Column:
    """Return the posterior mean rate of a row's path, leaving the row out so its text is not counted twice."""

    def shrink_rate(level: str, parent_rate: Column, strength: float) -> Column:
        return (col(f"{level}_{target}") - text_prob + strength * parent_rate) / (
            col(f"{level}_size") - 1 + strength
        )

    host_rate = shrink_rate("host", lit(shrinkage.rate), shrinkage.host_strength)
    path_rate = shrink_rate("path", host_rate, shrinkage.path_strength)
    return least(greatest(path_rate, lit(MIN_PRIOR)), lit(1 - MIN_PRIOR))


def _aggregate_by_host(path_stats: DataFrame) -> DataFrame:
    agg_exprs = [
        "sum(path_size) AS host_size",
        "count(*) AS paths",
        "sum(path_size * path_size) AS path_size_squares",
    ]
    for target in TARGETS:
        agg_exprs += [
            f"sum(path_{target}) AS host_{target}",
            f"sum({target}_squares) AS {target}_squares",
            f"sum(path_{target} * path_{target} / path_size) AS {target}_path_squares",
        ]
    return path_stats.groupBy("host").agg(*map(expr, agg_exprs))


def _aggregate_corpus(host_stats: DataFrame) -> Row:
    agg_exprs = [
        "count(*) AS hosts",
        "sum(paths) AS paths",
        "sum(host_size) AS size",
        "sum(host_size * host_size) / sum(host_size) AS host_weight",
        "sum(path_size_squares) / sum(host_size) AS path_weight",
        "sum(path_size_squares / host_size) AS path_weight_in_hosts",
    ]
    for target in TARGETS:
        agg_exprs += [
            f"sum(host_{target}) AS {target}",
            f"sum({target}_squares) AS {target}_squares",
            f"sum({target}_path_squares) AS {target}_path_squares",
            f"sum(host_{target} * host_{target} / host_size) AS {target}_host_squares",
        ]
    return host_stats.selectExpr(*agg_exprs).first()


def _estimate_shrinkage(totals: Row, target: str) -> ShrinkagePrior:
    """Estimate Beta priors by the method of moments, using a nested ANOVA of the classifier's probabilities."""
    if not totals.hosts:
        return ShrinkagePrior(0.5, MAX_STRENGTH, MAX_STRENGTH)
    rate = totals[target] / totals.size
    row_ss, path_ss, host_ss = (
        totals[f"{target}{level}_squares"] for level in ("", "_path", "_host")
    )

    def estimate_variance(excess_ss: float, weight: float) -> float:
        return max(excess_ss, 0) / weight if weight > 1e-6 else 0.0

    def estimate_strength(variance: float) -> float:
        return (
            min(max(rate * (1 - rate) / variance - 1, MIN_STRENGTH), MAX_STRENGTH)
            if variance
            else MAX_STRENGTH
        )

    residual_var = estimate_variance(row_ss - path_ss, totals.size - totals.paths)
    noise_ss = (totals.paths - totals.hosts) * residual_var
    path_var = estimate_variance(
        path_ss - host_ss - noise_ss, totals.size - totals.path_weight_in_hosts
    )
    noise_ss = (totals.hosts - 1) * residual_var + (
        totals.path_weight_in_hosts - totals.path_weight
    ) * path_var
    host_var = estimate_variance(
        host_ss - rate * totals[target] - noise_ss, totals.size - totals.host_weight
    )
    return ShrinkagePrior(
        rate, estimate_strength(host_var), estimate_strength(path_var)
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))

"""Logistic regression on text statistics and on words selected from labelled documents.

A marker is a word whose presence is associated with a label; a cue is a marker with a positive association. Most
cues are too rare to learn a reliable individual weight, so their count and density in a text are also features.
Models are fitted on a bounded sample and scored using only column expressions.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    avg,
    coalesce,
    col,
    desc,
    explode,
    from_json,
    get,
    length,
    lit,
    ln,
    log1p,
    lower,
    posexplode,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    xxhash64,
    zeroifnull,
)

from cardsieve.llm.frames import checkpoint_rows
from cardsieve.llm.text import count_matching_chars, null_to_empty, share, extract_words
from cardsieve.operators.keyed import broadcast_if_small
from cardsieve.session import materialize

MAX_TRAINING_ROWS = 20_000
MARKERS_PER_TARGET = 300
# G-test threshold: about 1 in 10,000 words that are independent of the label reach it by chance.
MIN_MARKER_SCORE = 15
L2_PENALTY = 0.1
MAX_NEWTON_STEPS = 100
ROWS_PER_CHUNK = 1024

LETTERS_PATTERN = r"\p{L}+"
CHARACTER_CLASSES = {
    "capitals": r"\p{Lu}",
    "digits": "[0-9]",
    "stops": "[.,;:]",
    "exclamations": "[!?]",
    "symbols": r"[#$%&*+/<=>@\\^_|~{}]",
}


@dataclass(frozen=True)
class LogisticModel:
    """Logistic model for one label. ``base_log_odds`` is the label's prior log-odds in the training data."""

    base_log_odds: float
    intercept: float
    shape_weights: Sequence[float]
    word_weights: Mapping[str, float]
    cues: Sequence[str] = ()
    cue_weights: Sequence[float] = (0.0, 0.0)

    def log_odds(self) -> Column:
        """Return the predicted log-odds for rows produced by ``TextClassifier.features``."""
        weight_map = from_json(
            lit(json.dumps(self.word_weights)), "map<string, double>"
        )
        word_score = aggregate(
            "markers", lit(0.0), lambda acc, word: acc + zeroifnull(weight_map[word])
        )
        shape_score = sum(
            col("shape")[index] * weight
            for index, weight in enumerate(self.shape_weights)
        )
        cue_terms = zip(_pooled_cue_features(self.cues), self.cue_weights, strict=True)
        return (
            word_score
            + shape_score
            + sum(feature * weight for feature, weight in cue_terms)
            + self.intercept
        )


@dataclass(frozen=True)
class MarkerWords:
    """The ``words`` associated with a label, and the positively associated subset, ``cues``."""

    words: Sequence[str]
    cues: Sequence[str]


@dataclass(frozen=True)
class TextClassifier:
    """Multi-label classifier with one logistic model per label."""

    models: Mapping[str, LogisticModel]

    def features(
        self, documents: DataFrame, *passthrough_cols: Column | str
    ) -> DataFrame:
        markers = {
            word for model in self.models.values() for word in model.word_weights
        }
        return _extract_features(documents, sorted(markers), passthrough_cols)


def train(
    documents: DataFrame,
    labels: DataFrame,
    targets: Sequence[str],
    max_rows: int = MAX_TRAINING_ROWS,
) -> TextClassifier:
    """Fit a model for each 0/1 column of ``labels`` named in ``targets``.

    At most ``max_rows`` labelled documents are sampled by id hash, and only their features are collected to the
    driver. Null labels and ids are skipped. Conflicting labels are averaged, and most exact and near-duplicate
    texts count only once. A target without labels predicts a probability of 0.5 for every text.
    """
    label_means = [avg(col(target).cast("double")).alias(target) for target in targets]
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & coalesce(*targets).isNotNull())
        .groupBy("doc_id")
        .agg(*label_means)
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    texts = documents.select("doc_id", null_to_empty("text").alias("text"))
    sample = checkpoint_rows(
        _deduplicate_sample(
            texts.join(broadcast_if_small(sampled_labels, max_rows), "doc_id")
        )
    )

    markers = _select_marker_words(sample, targets)
    words = sorted({word for target in targets for word in markers[target].words})
    cue_cols = {
        f"{target}_cues": array(*_pooled_cue_features(markers[target].cues))
        for target in targets
    }
    features = _extract_features(
        sample, words, [xxhash64("text").alias("lot"), *targets]
    ).withColumns(cue_cols)
    table = features.orderBy("lot").limit(max_rows).toArrow()
    return TextClassifier(
        {target: _fit_model(table, target, markers[target]) for target in targets}
    )


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Keep one row per word-trigram MinHash, so the words of a heavily duplicated text do not all become markers."""

    def hash_trigram(word: Column, index: Column) -> Column:
        return xxhash64(word, get("words", index + 1), get("words", index + 2))

    return (
        sample.withColumn("words", extract_words("text"))
        .groupBy(array_min(transform("words", hash_trigram)))
        .agg(F.min(struct(*sample.columns)).alias("first"))
        .select("first.*")
    )


def _extract_features(
    documents: DataFrame,
    markers: Sequence[str],
    passthrough_cols: Sequence[Column | str],
) -> DataFrame:
    """Return ``passthrough_cols``, text statistics (``shape``), the ``markers`` present and ``n_distinct``."""
    tokenized = documents.select(
        *passthrough_cols,
        "text",
        extract_words(lower("text"), LETTERS_PATTERN).alias("words"),
    )
    n_chars = length(null_to_empty("text"))
    n_words = size("words")
    n_letters = length(array_join("words", ""))
    repetition_ratio = share(n_words - size("vocabulary"), n_words)
    shape_features = [
        *(
            sqrt(share(count_matching_chars("text", char_class), n_chars))
            for char_class in CHARACTER_CLASSES.values()
        ),
        share(n_letters, n_chars),
        log1p(share(n_letters, n_words)),
        log1p(n_words),
        repetition_ratio,
        F.pow(repetition_ratio, 4),
    ]
    matched_markers = array_intersect(
        "vocabulary", from_json(lit(json.dumps(markers)), "array<string>")
    )
    return (
        tokenized.withColumn("vocabulary", array_distinct("words"))
        .withColumns(
            {
                "shape": array(*shape_features),
                "markers": matched_markers,
                "n_distinct": size("vocabulary"),
            }
        )
        .drop("text", "words", "vocabulary")
    )


def _pooled_cue_features(cues: Sequence[str]) -> list[Column]:
    """Return log1p of the cue count and sqrt of the cues' share of distinct words, for ``_extract_features`` rows."""
    cue_count = size(F.filter("markers", lambda word: word.isin(*cues)))
    return [log1p(cue_count), sqrt(share(cue_count, "n_distinct"))]


def _select_marker_words(
    sample: DataFrame, targets: Sequence[str]
) -> dict[str, MarkerWords]:
    """Select the words most strongly associated with each target, ranked by G-test score."""
    label_counts = array(
        *(
            struct(F.count(name).alias("n"), zeroifnull(F.sum(name)).alias("yes"))
            for name in targets
        )
    )
    totals = get(sample.agg(label_counts).scalar(), "target")
    word_stats = (
        sample.select(
            *targets,
            explode(
                array_distinct(extract_words(lower("text"), LETTERS_PATTERN))
            ).alias("word"),
        )
        .groupBy("word")
        .agg(label_counts.alias("tallies"))
        .select("word", posexplode("tallies").alias("target", "with_word"))
        .withColumn("overall", totals)
    )

    def log_likelihood(n: Column, positives: Column) -> Column:
        return sum(
            zeroifnull(count * ln(try_divide(count, n)))
            for count in (positives, n - positives)
        )

    with_word = col("with_word")
    overall = col("overall")
    score = 2 * (
        log_likelihood(with_word.n, with_word.yes)
        + log_likelihood(overall.n - with_word.n, overall.yes - with_word.yes)
        - log_likelihood(overall.n, overall.yes)
    )
    is_cue = with_word.yes * overall.n > overall.yes * with_word.n
    scored = word_stats.select(
        "target", "word", F.round(score, 6).alias("score"), is_cue.alias("is_cue")
    )
    significant_words = materialize(scored.filter(col("score") >= MIN_MARKER_SCORE))

    def select_top_markers(target_index: int) -> MarkerWords:
        ranked = significant_words.filter(col("target") == target_index).orderBy(
            desc("score"), "word"
        )
        top_rows = ranked.take(MARKERS_PER_TARGET)
        return MarkerWords(
            sorted(row.word for row in top_rows),
            sorted(row.word for row in top_rows if row.is_cue),
        )

    return {name: select_top_markers(index) for index, name in enumerate(targets)}


def _fit_model(table: pa.Table, target: str, markers: MarkerWords) -> LogisticModel:
    table = table.filter(table[target].is_valid())
    labels = table[target].to_numpy()
    base_log_odds = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
    if not len(table):
        return LogisticModel(base_log_odds, base_log_odds, [], {})

    shape_features = _to_matrix(table["shape"])
    numeric_features = np.column_stack(
        [shape_features, _to_matrix(table[f"{target}_cues"])]
    )
    mean = numeric_features.mean(axis=0)
    std = np.maximum(numeric_features.std(axis=0), 0.05)
    columns = [
        np.ones(len(table)),
        (numeric_features - mean) / std,
        _build_presence_matrix(table["markers"], markers.words),
    ]

    weights = _fit_logistic_regression(np.column_stack(columns), labels)
    numeric_weights = weights[1 : 1 + len(mean)] / std
    intercept = float(weights[0] - numeric_weights @ mean)
    shape_weights, cue_weights = np.split(numeric_weights, [shape_features.shape[1]])
    word_weights = dict(
        zip(markers.words, weights[1 + len(mean) :].tolist(), strict=True)
    )
    return LogisticModel(
        base_log_odds,
        intercept,
        shape_weights.tolist(),
        word_weights,
        markers.cues,
        cue_weights.tolist(),
    )


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _build_presence_matrix(
    word_lists: pa.ChunkedArray, words: Sequence[str]
) -> np.ndarray:
    """Return a multi-hot matrix with one row per list and one column per entry of ``words``."""
    combined = word_lists.combine_chunks()
    col_indices = pc.index_in(combined.flatten(), pa.array(words, pa.string()))
    has_word = np.zeros((len(combined), len(words)), bool)
    has_word[
        pc.list_parent_indices(combined).filter(col_indices.is_valid()).to_numpy(),
        col_indices.drop_null().to_numpy(),
    ] = True
    return has_word


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit L2-regularized weights with Newton's method, halving any step that would increase the loss."""

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return (
            np.logaddexp(0, log_odds) - labels * log_odds
        ).sum() + L2_PENALTY / 2 * weights @ weights

    chunks = [
        slice(start, start + ROWS_PER_CHUNK)
        for start in range(0, len(features), ROWS_PER_CHUNK)
    ]
    weights = np.zeros(features.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -(features @ weights)))
        hessian = L2_PENALTY * np.eye(len(weights))
        for chunk in chunks:
            hessian += (
                features[chunk].T * (probs[chunk] * (1 - probs[chunk]))
            ) @ features[chunk]
        step = np.linalg.solve(
            hessian, features.T @ (probs - labels) + L2_PENALTY * weights
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights

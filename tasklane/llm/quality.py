"""Score text quality with a classifier trained on labelled documents.

Random-indexing word vectors are learned unsupervised from the whole corpus. They are mean-pooled
over each full text, and a small network maps the result to a calibrated probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from tasklane.llm.arrays import to_list_array, flatten_list_array
from tasklane.llm.frames import (
    select_texts_with_id,
    is_bottom_k_candidate,
    checkpoint_and_free_shuffles,
)
from tasklane.llm.network import MLPClassifier
from tasklane.llm.random_indexing import WordVectors
from tasklane.llm.words import map_texts

MIN_QUALITY_SCORE = 0.7


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and a classifier. If `network` is None, every text with words scores `prior`."""

    vectors: WordVectors
    network: MLPClassifier | None
    prior: float

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is high quality; 0 if null or without words."""
        return map_texts(self._scores, "double", text)

    def _scores(self, texts: pa.Array) -> pa.Array:
        features = self.vectors.pool(texts)
        scores = self.network.probabilities(features) if self.network else self.prior
        return pa.array(np.where(features.any(axis=1), scores, 0.0).round(12))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> QualityModel:
    """Learn word vectors from all `docs` and train the classifier on `labels.quality`.

    At most `max_examples` labelled documents, sampled by id hash, are pooled and collected to the
    driver, at under 1 KB each. Training excludes labels other than 0 and 1, null ids, ids with
    conflicting labels, and texts without words. Examples are deduplicated. Unless both classes are
    present, no classifier is trained and the model falls back to the smoothed class prior.
    """
    vectors = WordVectors.learn(docs)
    features, targets = _collect_training_examples(
        select_texts_with_id(docs), labels, vectors, max_examples
    )
    network = (
        MLPClassifier.fit(features, targets)
        if 0 < targets.sum() < len(targets)
        else None
    )
    return QualityModel(vectors, network, (targets.sum() + 1) / (len(targets) + 2))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows of `docs` scoring at least `min_score`, unchanged and with duplicates."""
    return docs.filter(model.score(col("text")) >= min_score)


def _collect_training_examples(
    texts: DataFrame, labels: DataFrame, vectors: WordVectors, max_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    def extract_features(chunk: pa.Array) -> pa.Array:
        features = vectors.pool(chunk)
        return to_list_array(
            features.ravel(), np.full(len(features), features.shape[1])
        )

    valid_labels = checkpoint_and_free_shuffles(
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("highest"))
        .filter(col("quality") == col("highest"))
        .join(texts.select("doc_id").hint("merge"), "doc_id", "left_semi")
    )
    sample_hash = xxhash64("doc_id")
    candidates = valid_labels.filter(
        is_bottom_k_candidate(sample_hash, max_examples, valid_labels.count())
    )
    sampled_labels = candidates.orderBy(sample_hash).limit(max_examples)
    examples = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id",
            "quality",
            map_texts(extract_features, "array<double>", col("text")).alias("row"),
        )
        .groupBy("doc_id", "quality")
        .agg(F.max("row").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    values, lengths = flatten_list_array(examples["features"])
    features = values.reshape(len(lengths), lengths.max(initial=0))
    has_words = features.any(axis=1)
    return features[has_words], examples["quality"].to_numpy()[has_words]

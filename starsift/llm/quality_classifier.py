"""Document quality classifier based on a factorisation machine (Rendle, 2010).

Each feature has a linear weight and a short vector of latent factors. The interaction between two
features is the dot product of their vectors. The total of all pairwise interactions is half the
difference between the factors' squared sum and their sum of squares, so scoring time is linear in
the text length.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    lit,
    log1p,
    pmod,
    rint,
    signum,
    xxhash64,
)
from pyspark.sql.types import NumericType

from starsift.llm.arrays.files import map_arrays, write_arrays
from starsift.llm.arrays.ragged import Ragged, distinct
from starsift.llm.tasks import Batches, batched_arrow_column, map_batches, sanitize_text
from starsift.llm.text_features import FEATURE, N_STATISTICS, extract_features
from starsift.operators.ranking import first_per_key
from starsift.sources.scratch import ScratchTable, stage

# Keep batches small: features use many times the memory of their source text.
_BATCH_BYTES = 1 << 20
# Steps per task between rounds of parameter averaging, and examples per step.
_STEPS_PER_EPOCH = 150
_BATCH_SIZE = 16
_EXAMPLES_PER_PARTITION = 2_500
_LEARNING_RATE = 0.1
# AdaGrad's initial sum of squared gradients, which keeps updates small for words seen only once.
_INITIAL_ACCUMULATOR = 0.05
_WEIGHT_DECAY = 1e-3


@dataclass(frozen=True)
class QualityModel:
    """Factorisation machine that scores document quality.

    ``parameters`` is a flattened matrix with one column per feature plus a bias column. The first
    row holds the linear weights and the remaining rows hold the latent factors.
    """

    hash_buckets: int
    metadata: list[str]
    parameters: np.ndarray

    def score(self, documents: DataFrame) -> Column:
        """Return the probability that each document is good, given its full text and metadata.

        Null text is scored as empty, and null metadata is treated as an ordinary value. No other
        columns are used, so rows with identical text and metadata get identical scores.
        Empty input produces no scores.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)

        def predict_quality(texts: pa.Array, tags: pa.Array) -> pa.Array:
            model = broadcast_model.value
            return pa.array(
                model.predict(extract_features(texts, tags, model.hash_buckets))[0]
            )

        inputs = sanitize_text("text"), _tags(documents, self.metadata)
        return batched_arrow_column(
            predict_quality, "double", *inputs, budget=_BATCH_BYTES
        )

    def keep(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return rows scoring at least ``threshold``, with all columns. Empty input is allowed."""
        return documents.filter(self.score(documents) >= threshold)

    def save(self, directory: str) -> str:
        """Write the model to a new file in an existing directory and return the file's path."""
        path = f"{directory}/quality-{uuid4().hex}.fm"
        write_arrays(self, path)
        return path

    @classmethod
    def load(cls, path: str) -> QualityModel:
        return map_arrays(cls, path)

    @property
    def matrix(self) -> np.ndarray:
        return self.parameters.reshape(-1, N_STATISTICS + self.hash_buckets + 1)

    def predict(self, features: Ragged) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each row's predicted probability and its weighted sum for each latent factor."""
        weights, *factors = self.matrix
        indices = features.values["index"].astype(np.intp)
        values = features.values["value"].copy()

        def sum_by_row(terms: np.ndarray) -> np.ndarray:
            return Ragged(terms, features.offsets).sums(np.float64)

        factor_sums = []
        squared_terms = np.zeros(len(values), np.float32)
        for factor in factors:
            terms = factor[indices] * values
            factor_sums.append(sum_by_row(terms))
            squared_terms += terms * terms
        interactions = (
            sum(total * total for total in factor_sums) - sum_by_row(squared_terms)
        ) / 2
        log_odds = weights[-1] + sum_by_row(weights[indices] * values) + interactions
        return np.exp(-np.logaddexp(0, -log_odds)), factor_sums


def _tags(documents: DataFrame, metadata: Sequence[str]) -> Column:
    """Hash each metadata value to a token, bucketing numeric values by order of magnitude."""
    tags = []
    for name in metadata:
        value = col(name)
        if isinstance(documents.select(name).schema[0].dataType, NumericType):
            value = signum(value) * rint(log1p(F.abs(value.cast("double"))))
        tags.append(F.hex(xxhash64(lit(name), value)))
    return concat_ws(" ", *tags)


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_examples: int = 20_000,
    hash_buckets: int = 1 << 16,
    rank: int = 8,
    epochs: int = 4,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to at most ``max_examples`` labelled documents, sampled by a hash of their ids.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Other labels and null ids are
    ignored, conflicting labels resolve to bad, and examples are deduplicated by id. With no
    examples, every score is 0.5. Each task minimises the logistic loss on its own partition, and
    the parameters are averaged after every epoch.
    """
    sampled_labels = _sample_labels(documents, labels, max_examples, seed)
    inputs = documents.select(
        "doc_id",
        sanitize_text("text").alias("text"),
        _tags(documents, metadata).alias("tags"),
    )

    def encode_features(texts: pa.Array, tags: pa.Array) -> pa.Array:
        return extract_features(texts, tags, hash_buckets).to_binary().cast(pa.binary())

    features = batched_arrow_column(
        encode_features, "binary", col("text"), col("tags"), budget=_BATCH_BYTES
    )
    labelled = inputs.join(broadcast(sampled_labels), "doc_id")
    training_data = labelled.select("doc_id", "quality", features.alias("features"))
    shape = 1 + rank, N_STATISTICS + hash_buckets + 1
    model = QualityModel(
        hash_buckets, list(metadata), np.zeros(shape, np.float32).ravel()
    )
    with ScratchTable(
        first_per_key(training_data, ["doc_id"], ["features"])
    ) as examples:
        if n_examples := examples.count():
            model.matrix[1:] = np.random.default_rng(seed).normal(
                0, 0.01, model.matrix[1:].shape
            )
            n_partitions = math.ceil(n_examples / _EXAMPLES_PER_PARTITION)
            for epoch in range(epochs):
                model = _train_and_average(model, examples, n_partitions, [seed, epoch])
    return model


def _sample_labels(
    documents: DataFrame, labels: DataFrame, limit: int, seed: int
) -> DataFrame:
    valid_labels = stage(
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("double").alias("quality"))
        .join(documents.select("doc_id"), "doc_id", "semi")
    )
    # Pre-filter by hash to about ``limit`` rows to keep the sort for the exact limit small.
    bucket = pmod(xxhash64(lit(seed), "doc_id"), lit(max(valid_labels.count(), 1)))
    return valid_labels.filter(bucket < limit).orderBy(bucket, "doc_id").limit(limit)


def _train_and_average(
    model: QualityModel, examples: DataFrame, n_partitions: int, seed: list[int]
) -> QualityModel:
    broadcast_model = examples.sparkSession.sparkContext.broadcast(model)

    def train_partition(batches: Batches) -> Batches:
        if batch_list := list(batches):
            partition = pa.concat_batches(batch_list).sort_by("doc_id")
            features = Ragged.of_bytes(partition["features"], FEATURE)
            labels = partition["quality"].to_numpy()
            trained = _run_adagrad(
                broadcast_model.value, features, labels, np.random.default_rng(seed)
            )
            yield pa.record_batch({"parameters": [trained.parameters.tobytes()]})

    partitioned = examples.repartitionById(
        n_partitions, pmod(F.hash("doc_id"), lit(n_partitions))
    )
    results = map_batches(partitioned, train_partition, "parameters binary").toArrow()[
        "parameters"
    ]
    broadcast_model.destroy()
    local_params = Ragged.of_bytes(results.combine_chunks(), np.float32).values.reshape(
        len(results), -1
    )
    return replace(model, parameters=local_params.mean(axis=0))


def _run_adagrad(
    initial_model: QualityModel,
    features: Ragged,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> QualityModel:
    """Run mini-batch AdaGrad, updating only the bias and the features present in each batch."""
    model = replace(initial_model, parameters=initial_model.parameters.copy())
    matrix = model.matrix
    accumulator = np.full_like(matrix, _INITIAL_ACCUMULATOR)
    shuffled = rng.permutation(
        max(len(features), _STEPS_PER_EPOCH * _BATCH_SIZE)
    ) % len(features)
    for batch_indices in np.array_split(shuffled, _STEPS_PER_EPOCH):
        batch = features.take(batch_indices)
        probability, factor_sums = model.predict(batch)
        error = probability - labels[batch_indices]
        rows, values = batch.row_of_values(), batch.values["value"]
        active_indices, inverse = distinct(batch.values["index"].astype(np.int64))
        weighted_error = error[rows] * values

        gradient = np.zeros((len(matrix), len(active_indices) + 1))
        gradient[0, :-1] = np.bincount(inverse, weighted_error)
        gradient[1:, :-1] = [
            np.bincount(inverse, weighted_error * total[rows]) for total in factor_sums
        ]
        gradient[1:, :-1] -= matrix[1:, active_indices] * np.bincount(
            inverse, weighted_error * values
        )
        gradient[:, :-1] += _WEIGHT_DECAY * matrix[:, active_indices]
        gradient[0, -1] = error.sum()

        active_indices = np.append(active_indices, -1)
        accumulator[:, active_indices] += gradient**2
        matrix[:, active_indices] -= (
            _LEARNING_RATE * gradient / np.sqrt(accumulator[:, active_indices])
        )
    return model

"""Binary text classifiers used as backends for the sentiment operators."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lower, substring_index, zeroifnull

from starsift import schemas
from starsift.functions.arrays import let
from starsift.functions.text import find_all
from starsift.operators.dictionaries import WordTable
from starsift.operators.word_pieces import id_encoder
from starsift.sources.filesystem import Location
from starsift.sources.workers import ship_library

DEFAULT_BATCH_SIZE = 32
# Number of texts buffered at a time to form inference batches.
POOLED_TEXTS = 10_000
# Maximum sequence length for BERT-family encoders.
MAX_MODEL_TOKENS = 512
MODEL_FILE_NAMES = ("config.json", "model.onnx", "tokenizer.json")
# Larger models are rejected because every Python worker loads its own copy.
MAX_MODEL_BYTES = 512 << 20

# Takes a batch of texts and returns the predicted label and its probability for each.
Predict = Callable[[list[str]], Sequence[tuple[str, float]]]


class Classifier(Protocol):
    def classify(self, df: DataFrame, text: Column, output_col: str) -> DataFrame:
        """Add a struct ``output_col`` with the predicted ``label`` and ``score`` for ``text``."""


class WordWeights:
    """Linear classifier whose ``token`` and ``weight`` table gives the positive-class log odds.

    Runs entirely in the JVM. Tokens are the matches of ``[a-z]+`` in the lowercased text.
    """

    def __init__(self, weights: DataFrame):
        self._weights = WordTable(weights, "weight")

    def classify(self, df: DataFrame, text: Column, output_col: str) -> DataFrame:
        with_weights = self._weights.describe(
            df, find_all(lower(text), "[a-z]+"), output_col
        )
        return with_weights.withColumn(
            output_col,
            let(
                words=col(output_col),
                odds="aggregate($words.facts, 0D, (total, weight) -> total + coalesce(weight, 0D))",
                verdict="""named_struct(
                'label', if($odds > 0, 'POSITIVE', 'NEGATIVE'), 'score', 1 / (1 + exp(-abs($odds)))
            )""",
            ),
        )


@dataclass(frozen=True)
class PythonModel:
    """Wrapper for any Python model. Each worker calls ``load`` once and caches the result."""

    load: Callable[[], Predict]
    batch_size: int = DEFAULT_BATCH_SIZE

    def classify(self, df: DataFrame, text: Column, output_col: str) -> DataFrame:
        load = self.load

        def make_predict_fn() -> Callable[[np.ndarray], dict[str, np.ndarray]]:
            predict = load()

            def predict_batch(texts: np.ndarray) -> dict[str, np.ndarray]:
                labels, scores = zip(*predict(texts.tolist()))
                return {
                    "label": np.array(labels, object),
                    "score": np.array(scores, float),
                }

            return predict_batch

        schema = schemas.schema(label=schemas.TEXT, score=schemas.DOUBLE)
        udf = predict_batch_udf(
            make_predict_fn, return_type=schema, batch_size=self.batch_size
        )
        return df.withColumn(output_col, udf(text))


def onnx_model(
    spark: SparkSession, folder: str, batch_size: int = DEFAULT_BATCH_SIZE
) -> PythonModel:
    """Load a pretrained neural classifier, such as a transformer, exported to ONNX.

    ``folder`` must contain ``model.onnx``, ``tokenizer.json`` and a ``config.json`` with
    ``id2label``. The executors need the ``onnxruntime`` and ``tokenizers`` packages.

    Texts are bucketed by token count into batches of at most ``batch_size``. This avoids padding,
    which would make every text in a batch as expensive as the longest one.
    """
    for name in MODEL_FILE_NAMES:
        if not Location(spark, f"{folder}/{name}").exists():
            raise FileNotFoundError(f"The model folder {folder} lacks {name}")
    files = spark.read.format("binaryFile").load(
        [f"{folder}/{name}" for name in MODEL_FILE_NAMES]
    )
    model_files = files.withColumn("file_name", substring_index("path", "/", -1))
    return onnx_model_from_table(model_files, batch_size)


def onnx_model_from_table(
    files: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE
) -> PythonModel:
    """Load a model as in ``onnx_model``, from rows of ``file_name`` and binary ``content``."""
    files = files.filter(col("file_name").isin(*MODEL_FILE_NAMES)).select(
        "file_name", "content"
    )
    if files.agg(zeroifnull(F.sum(length("content")))).first()[0] > MAX_MODEL_BYTES:
        raise ValueError(f"The model is larger than {MAX_MODEL_BYTES:,} bytes")
    contents = {name: bytes(content) for name, content in files.collect()}
    if missing := [name for name in MODEL_FILE_NAMES if name not in contents]:
        raise FileNotFoundError(f"The model lacks {missing}")
    ship_library(files.sparkSession)
    broadcast_files = files.sparkSession.sparkContext.broadcast(contents)

    def load() -> Predict:
        import onnxruntime
        from tokenizers import Tokenizer

        config = json.loads(broadcast_files.value["config.json"])
        tokenizer = Tokenizer.from_buffer(broadcast_files.value["tokenizer.json"])
        encode = id_encoder(tokenizer, MAX_MODEL_TOKENS)
        options = onnxruntime.SessionOptions()
        # Spark already runs one worker per core.
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(
            broadcast_files.value["model.onnx"], options
        )
        encoding_attrs = {
            "input_ids": "ids",
            "attention_mask": "attention_mask",
            "token_type_ids": "type_ids",
        }
        inputs = {node.name: encoding_attrs[node.name] for node in session.get_inputs()}

        def run_inference(batch: dict[str, list[int]]) -> list[tuple[str, float]]:
            # Equal-length sequences share the same attention mask and token type ids.
            template = tokenizer.encode(next(iter(batch)))
            feed = {
                name: [getattr(template, attr)] * len(batch)
                for name, attr in inputs.items()
            }
            feed["input_ids"] = list(batch.values())
            arrays = {name: np.array(values, np.int64) for name, values in feed.items()}
            logits = session.run(None, arrays)[0].astype(float)
            scores = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
            return [
                (config["id2label"][str(i)], p)
                for i, p in zip(logits.argmax(axis=1), scores)
            ]

        def batch_by_length(texts: list[str]) -> Iterator[dict[str, list[int]]]:
            buckets = defaultdict(dict)
            for text, ids in zip(texts, map(encode, texts)):
                buckets[len(ids)][text] = ids
                if len(buckets[len(ids)]) >= batch_size:
                    yield buckets.pop(len(ids))
            yield from buckets.values()

        def predict(texts: list[str]) -> list[tuple[str, float]]:
            predictions = dict.fromkeys(texts)
            for batch in batch_by_length(list(predictions)):
                predictions.update(zip(batch, run_inference(batch)))
            return [predictions[text] for text in texts]

        return predict

    return PythonModel(load, max(batch_size, POOLED_TEXTS))

"""Batch inference with a pretrained text classifier that has been exported to ONNX.

Requires ``onnxruntime`` and ``tokenizers`` on the executors.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, pandas_udf

from kerbside.operators.sentiment import POSITIVE, Scorer, label
from kerbside.session import new_scratch_path, register_module_by_value
from kerbside.sources import files

register_module_by_value(__name__)

MODEL_FILE = "model.onnx"
TOKENIZER_FILE = "tokenizer.json"
CONFIG_FILE = "config.json"


@dataclass(frozen=True)
class ModelSettings:
    """Inference settings: tokens per window, windows per batch, positive class index and padding token ID."""

    max_tokens: int = 512
    batch_size: int = 32
    positive_output: int = 1
    pad_id: int = 0

    def configured(self, config: Mapping) -> ModelSettings:
        """Return a copy of these settings with overrides from the model's ``config.json``."""
        label_to_id = {
            name.upper(): int(label_id)
            for label_id, name in config.get("id2label", {}).items()
        }
        positive_output = label_to_id.get(POSITIVE, self.positive_output)
        return replace(
            self,
            positive_output=positive_output,
            pad_id=config.get("pad_token_id") or self.pad_id,
        )


def unpack_model(model_files: DataFrame, output_dir: str) -> str:
    """Write the model, tokenizer and config files from a (``file_name``, ``content``) table to a directory."""
    artifacts = model_files.where(
        col("file_name").isin(MODEL_FILE, TOKENIZER_FILE, CONFIG_FILE)
    )
    for name, content in artifacts.toLocalIterator():
        files.write_small_file(
            model_files.sparkSession, f"{output_dir}/{name}", bytes(content)
        )
    return output_dir


def build_pretrained_scorer(
    spark: SparkSession, model_dir: str, settings: ModelSettings = ModelSettings()
) -> Scorer:
    """Build a scorer that sets ``score`` to the predicted probability that ``text`` is positive.

    ``model_dir`` can be on any file system Spark reads, and contains ``model.onnx``, ``tokenizer.json`` and optionally
    ``config.json``. Regardless of size, Spark fetches the files once per executor, and only processes that run
    inference hold a copy in memory.
    """
    settings = settings.configured(
        files.read_small_json(spark, f"{model_dir}/{CONFIG_FILE}") or {}
    )
    # Executors cache fetched files by name only, so each model needs unique file names.
    staging_dir = new_scratch_path(spark, "model")
    model_file, tokenizer_file = (
        f"{uuid.uuid4().hex}-{name}" for name in (MODEL_FILE, TOKENIZER_FILE)
    )
    for name, staged_name in (
        (MODEL_FILE, model_file),
        (TOKENIZER_FILE, tokenizer_file),
    ):
        files.copy(spark, f"{model_dir}/{name}", f"{staging_dir}/{staged_name}")
        spark.sparkContext.addFile(
            files.qualify_path(spark, f"{staging_dir}/{staged_name}")
        )

    def predict_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        classifier = _Classifier(
            SparkFiles.get(model_file), SparkFiles.get(tokenizer_file), settings
        )
        for texts in batches:
            non_null = texts.dropna()
            yield pd.Series(
                classifier(non_null.tolist()), non_null.index, dtype="float64"
            ).reindex(texts.index)

    def score(posts: DataFrame) -> DataFrame:
        scored = posts.withColumn(
            "score", pandas_udf(predict_batches, "double")("text")
        )
        return scored.withColumn("sentiment", label(col("score") >= 0.5))

    return score


class _Classifier:
    """An ONNX classifier loaded once per task. Long texts are scored as the length-weighted mean of their windows."""

    def __init__(
        self, model_path: str, tokenizer_path: str, settings: ModelSettings
    ) -> None:
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        # Spark already runs one task per core.
        options.intra_op_num_threads = 1
        self.session = onnxruntime.InferenceSession(
            model_path, options, providers=["CPUExecutionProvider"]
        )
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.settings = settings

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        windows = sorted(self._windows(texts), key=lambda window: len(window[1]))
        weighted_sums = np.zeros(len(texts))
        weights = np.zeros(len(texts))
        for start in range(0, len(windows), self.settings.batch_size):
            text_indices, token_ids = map(
                list, zip(*windows[start : start + self.settings.batch_size])
            )
            lengths = np.array([max(len(ids), 1) for ids in token_ids])
            np.add.at(
                weighted_sums,
                text_indices,
                self._positive(token_ids, lengths.max()) * lengths,
            )
            np.add.at(weights, text_indices, lengths)
        return weighted_sums / weights

    def _windows(self, texts: Sequence[str]) -> Iterator[tuple[int, list[int]]]:
        max_text_tokens = (
            self.settings.max_tokens - self.tokenizer.num_special_tokens_to_add(False)
        )
        for text_index, encoding in enumerate(
            self.tokenizer.encode_batch(list(texts), add_special_tokens=False)
        ):
            encoding.truncate(max_text_tokens)
            processed = self.tokenizer.post_process(encoding)
            yield from (
                (text_index, window.ids)
                for window in [processed, *processed.overflowing]
            )

    def _positive(
        self, token_ids: Sequence[list[int]], padded_length: int
    ) -> np.ndarray:
        ids, mask, segments = np.zeros(
            (3, len(token_ids), padded_length), dtype=np.int64
        )
        ids.fill(self.settings.pad_id)
        for row, window in enumerate(token_ids):
            ids[row, : len(window)], mask[row, : len(window)] = window, 1
        feeds = {"input_ids": ids, "attention_mask": mask, "token_type_ids": segments}
        logits = self.session.run(
            None, {node.name: feeds[node.name] for node in self.session.get_inputs()}
        )[0]
        exp_logits = np.exp(
            logits.astype(np.float64) - logits.max(axis=1, keepdims=True)
        )
        return exp_logits[:, self.settings.positive_output] / exp_logits.sum(axis=1)

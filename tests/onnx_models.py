"""Build a minimal ONNX text classifier in the file layout of an exported language model. Weights are supplied, not trained."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers, processors

FLOAT, INT64 = 1, 7
SPECIAL_TOKENS = ["[UNK]", "[CLS]", "[SEP]"]


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value // 128)
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message, the serialization format of ONNX files."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number * 8) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number * 8 + 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_node(
    op_type: str, inputs: list[str], output: str, **attributes: int
) -> tuple[int, bytes]:
    attribute_fields = (
        (5, _encode_message((1, name), (3, value), (20, 2)))
        for name, value in attributes.items()
    )
    return 1, _encode_message(
        *((1, name) for name in inputs), (2, output), (4, op_type), *attribute_fields
    )


def _encode_initializer(
    name: str, data_type: int, values: np.ndarray
) -> tuple[int, bytes]:
    return 5, _encode_message(
        *((1, size) for size in values.shape),
        (2, data_type),
        (8, name),
        (9, values.tobytes()),
    )


def _encode_value_info(name: str, elem_type: int, *dimensions: str) -> bytes:
    shape = _encode_message(
        *((1, _encode_message((2, dimension))) for dimension in dimensions)
    )
    return _encode_message(
        (1, name),
        (2, _encode_message((1, _encode_message((1, elem_type), (2, shape))))),
    )


def build_word_weight_model(weights: Mapping[str, float]) -> dict[str, bytes]:
    """Return the model and tokenizer files for a classifier whose positive-class log-odds are the sum of a text's word weights."""
    vocabulary = {
        token: index for index, token in enumerate([*SPECIAL_TOKENS, *weights])
    }
    tokenizer = Tokenizer(models.WordLevel(vocabulary, unk_token="[UNK]"))
    tokenizer.normalizer, tokenizer.pre_tokenizer = (
        normalizers.Lowercase(),
        pre_tokenizers.Whitespace(),
    )
    tokenizer.post_processor = processors.TemplateProcessing(
        single="[CLS] $A [SEP]", special_tokens=[("[CLS]", 1), ("[SEP]", 2)]
    )
    embeddings = np.array(
        [[0, weights.get(token, 0)] for token in vocabulary], dtype="<f4"
    )
    graph = _encode_message(
        _encode_node("Gather", ["embeddings", "input_ids"], "tokens"),
        _encode_node("Cast", ["attention_mask"], "mask", to=FLOAT),
        _encode_node("Unsqueeze", ["mask", "axis"], "mask_row"),
        _encode_node("MatMul", ["mask_row", "tokens"], "pooled"),
        _encode_node("Squeeze", ["pooled", "axis"], "logits"),
        (2, "word_weights"),
        _encode_initializer("embeddings", FLOAT, embeddings),
        _encode_initializer("axis", INT64, np.array([1], dtype="<i8")),
        (11, _encode_value_info("input_ids", INT64, "batch", "sequence")),
        (11, _encode_value_info("attention_mask", INT64, "batch", "sequence")),
        (12, _encode_value_info("logits", FLOAT, "batch", "labels")),
    )
    return {
        "model.onnx": _encode_message(
            (1, 8), (7, graph), (8, _encode_message((2, 17)))
        ),
        "tokenizer.json": tokenizer.to_str().encode(),
    }

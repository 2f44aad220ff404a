"""Build a minimal synthetic ONNX classifier with the same file layout as a real model export."""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value >> 7)
    )


def _encode_message(*fields: tuple[int, int | bytes]) -> bytes:
    """Encode a protobuf message from ``(field_number, value)`` pairs."""
    return b"".join(
        (
            _encode_varint(field_number << 3) + _encode_varint(value)
            if isinstance(value, int)
            else _encode_varint(field_number << 3 | 2)
            + _encode_varint(len(value))
            + value
        )
        for field_number, value in fields
    )


def write_network(model_dir: Path, log_odds: dict[str, float]) -> str:
    """Write an ONNX model that looks up two logits per token and sums them over the sequence."""
    vocabulary = {
        token: token_id for token_id, token in enumerate(["[UNK]", *log_odds])
    }
    tokenizer = Tokenizer(models.WordLevel(vocabulary, "[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(model_dir / "tokenizer.json"))
    (model_dir / "config.json").write_text(
        json.dumps({"id2label": {0: "NEGATIVE", 1: "POSITIVE"}})
    )

    token_logits = np.array(
        [[0, logit] for logit in [0, *log_odds.values()]], np.float32
    )
    onnx_float, onnx_int64 = 1, 7

    def encode_value_info(name: bytes, elem_type: int) -> bytes:
        return _encode_message(
            (1, name), (2, _encode_message((1, _encode_message((1, elem_type)))))
        )

    equation_attr = _encode_message((1, b"equation"), (4, b"btc->bc"), (20, 3))
    graph = _encode_message(
        (
            1,
            _encode_message(
                (1, b"table"), (1, b"input_ids"), (2, b"words"), (4, b"Gather")
            ),
        ),
        (
            1,
            _encode_message(
                (1, b"words"), (2, b"logits"), (4, b"Einsum"), (5, equation_attr)
            ),
        ),
        (
            5,
            _encode_message(
                (1, len(token_logits)),
                (1, 2),
                (2, onnx_float),
                (8, b"table"),
                (9, token_logits.tobytes()),
            ),
        ),
        (11, encode_value_info(b"input_ids", onnx_int64)),
        (12, encode_value_info(b"logits", onnx_float)),
    )
    (model_dir / "model.onnx").write_bytes(
        _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))
    )
    return str(model_dir)

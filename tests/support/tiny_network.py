"""Write minimal synthetic language models in the layout of an ONNX export."""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

END, UNKNOWN = "</s>", "<unk>"
CACHE_INPUT_NAME = "past_key_values.0.key"
_FLOAT, _INT64 = 1, 7


def write_model(model_dir: Path, successors: dict[str, str]) -> str:
    """Write a bigram model that predicts each word's successor, or the EOS token if it has none."""
    vocab = _write_tokenizer(model_dir, sorted({*successors, *successors.values()}))
    logits = np.zeros((len(vocab), len(vocab)))
    logits[:, vocab[END]] = 5
    for word, successor in successors.items():
        logits[vocab[f"▁{word}"], vocab[f"▁{successor}"]] = 10
    inputs = [
        _encode_value_info(name, _INT64) for name in ("input_ids", "attention_mask")
    ]
    nodes = [_encode_node("Gather", "table input_ids", "logits")]
    _write_graph(model_dir, nodes, {"table": logits}, inputs, ["logits"])
    return str(model_dir)


class MixingNetwork:
    """A model whose logits depend on every token and its position, using exact integer arithmetic.

    Any error in padding, attention masks, position IDs or the KV cache changes its output.
    """

    SIZE, MODULUS = 4, 1009

    def __init__(self, words: list[str], max_length: int) -> None:
        rng = np.random.default_rng(3)
        self.words = words
        self._tables = {
            "words": rng.integers(1, 30, (len(words) + 2, self.SIZE)),
            "positions": rng.integers(1, 30, (max_length, self.SIZE)),
            "output": rng.integers(1, 30, (self.SIZE, len(words) + 2)),
            "modulus": np.array([self.MODULUS]),
        }

    def next_token(self, token_ids: list[int]) -> int:
        hidden_state = (
            self._tables["words"][token_ids]
            * self._tables["positions"][: len(token_ids)]
        ).sum(axis=0)
        return int(np.argmax(hidden_state @ self._tables["output"] % self.MODULUS))

    def write(self, model_dir: Path, with_cache: bool) -> str:
        _write_tokenizer(model_dir, self.words)
        inputs = [
            _encode_value_info(name, _INT64)
            for name in ("input_ids", "attention_mask", "position_ids")
        ]
        cache_inputs = (
            [
                _encode_value_info(
                    CACHE_INPUT_NAME, _FLOAT, "batch", 1, "past", self.SIZE
                )
            ]
            if with_cache
            else []
        )
        nodes = [
            _encode_node("Constant", "", "zero", value_int=0),
            _encode_node("Constant", "", "one", value_int=1),
            _encode_node("Gather", "words input_ids", "word_vectors"),
            _encode_node("Gather", "positions position_ids", "position_vectors"),
            _encode_node("Mul", "word_vectors position_vectors", "vectors"),
            _encode_node("Unsqueeze", "vectors one", "keys"),
            _encode_node(
                "Concat",
                f"{CACHE_INPUT_NAME} keys" if with_cache else "keys",
                "present.0.key",
                axis=2,
            ),
            _encode_node("Cast", "attention_mask", "mask", to=_FLOAT),
            _encode_node("Unsqueeze", "mask one", "attention"),
            _encode_node("Gather", "present.0.key zero", "all_vectors", axis=1),
            _encode_node("MatMul", "attention all_vectors", "mixed"),
            _encode_node("MatMul", "mixed output", "scores"),
            _encode_node("Mod", "scores modulus", "logits", fmod=1),
        ]
        _write_graph(
            model_dir,
            nodes,
            self._tables,
            inputs + cache_inputs,
            ["logits", "present.0.key"],
        )
        return str(model_dir)


def _write_tokenizer(model_dir: Path, words: list[str]) -> dict[str, int]:
    tokens = [END, UNKNOWN, *[f"▁{word}" for word in words]]
    vocab = {token: token_id for token_id, token in enumerate(tokens)}
    tokenizer = Tokenizer(models.WordLevel(vocab, unk_token=UNKNOWN))
    tokenizer.pre_tokenizer, tokenizer.decoder = (
        pre_tokenizers.Metaspace(),
        decoders.Metaspace(),
    )
    tokenizer.save(str(model_dir / "tokenizer.json"))
    (model_dir / "config.json").write_text(json.dumps({"eos_token_id": vocab[END]}))
    return vocab


# The numeric tags below are field numbers from the ONNX protobuf schema.
def _write_graph(
    model_dir: Path,
    nodes: list[bytes],
    initializers: dict,
    inputs: list[bytes],
    outputs: list[str],
) -> None:
    graph = _encode_message(
        *[(1, node) for node in nodes],
        (2, "tiny"),
        *[(5, _encode_tensor(name, tensor)) for name, tensor in initializers.items()],
        *[(11, value_info) for value_info in inputs],
        *[(12, _encode_value_info(name, _FLOAT)) for name in outputs],
    )
    (model_dir / "model.onnx").write_bytes(
        _encode_message((1, 8), (7, graph), (8, _encode_message((2, 17))))
    )


def _encode_node(op_type: str, inputs: str, output: str, **attributes: int) -> bytes:
    attribute_fields = [
        (5, _encode_message((1, name), (3, value), (20, 2)))
        for name, value in attributes.items()
    ]
    input_fields = [(1, name) for name in inputs.split()]
    return _encode_message(*input_fields, (2, output), (4, op_type), *attribute_fields)


def _encode_tensor(name: str, tensor: np.ndarray) -> bytes:
    dims = [(1, dim) for dim in tensor.shape]
    return _encode_message(
        *dims, (2, _FLOAT), (8, name), (9, tensor.astype("<f4").tobytes())
    )


def _encode_value_info(name: str, element_type: int, *shape: int | str) -> bytes:
    dims = [
        (1, _encode_message((1 if isinstance(dim, int) else 2, dim))) for dim in shape
    ]
    tensor_type = _encode_message(
        (1, element_type), *([(2, _encode_message(*dims))] if shape else [])
    )
    return _encode_message((1, name), (2, _encode_message((1, tensor_type))))


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    high_bits, low_bits = divmod(value, 128)
    return (
        bytes([low_bits + 128]) + _encode_varint(high_bits)
        if high_bits
        else bytes([low_bits])
    )

"""Pretrained neural code models, each with its own tokenizer.

Their dependencies are optional and are imported lazily, only on workers that load a model.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import partial
from pathlib import Path

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from tasklane.generation.completion import Model, WorkerModel
from tasklane.generation.decoding import NO_TOKEN, DecoderCache, NextTokenModel
from tasklane.sources.files import Folder

ONNX_FILE = "model.onnx"
BATCH_SIZE = 32

# Input and output name prefixes of the KV cache in ONNX exports of causal language models.
_CACHE_INPUT = "past_key_values"
_CACHE_OUTPUT = "present"
_CACHE_TYPES = {"tensor(float)": np.float32, "tensor(float16)": np.float16}
_EXECUTION_PROVIDERS = ("CUDAExecutionProvider", "CPUExecutionProvider")


def load_pretrained_model(
    spark: SparkSession, name_or_path: str, batch_size: int = BATCH_SIZE
) -> Model:
    """Load the ONNX export in a directory, falling back to the `transformers` model of that name.

    A local path must be mounted on every node. An export on any other file system is downloaded
    once per executor. The model processes `batch_size` prompts at a time.
    """
    model_dir = Folder(spark, name_or_path)
    if not model_dir.has(ONNX_FILE):
        return WorkerModel(spark, partial(TransformersModel, name_or_path, batch_size))
    threads = int(spark.conf.get("spark.task.cpus", "1"))
    load_model = partial(OnnxModel, threads=threads, batch_size=batch_size)
    model_uri = model_dir.absolute_path()
    if model_uri.startswith("file:"):
        return WorkerModel(spark, partial(load_model, model_uri.removeprefix("file:")))
    spark.sparkContext.addFile(model_uri, recursive=True)
    dir_name = model_uri.rpartition("/")[2]
    return WorkerModel(spark, lambda: load_model(SparkFiles.get(dir_name)))


class OnnxModel(NextTokenModel):
    """A causal language model from `model.onnx`, `tokenizer.json` and `config.json`.

    The graph maps `input_ids`, and perhaps `attention_mask` and `position_ids`, to `logits`. If it
    has a key/value cache, it is given each prompt once and then only the newest token.
    """

    def __init__(
        self, model_dir: str, threads: int = 1, batch_size: int = BATCH_SIZE
    ) -> None:
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = threads
        providers = [
            name
            for name in _EXECUTION_PROVIDERS
            if name in onnxruntime.get_available_providers()
        ]
        self._network = onnxruntime.InferenceSession(
            f"{model_dir}/{ONNX_FILE}", options, providers
        )
        self._inputs = {node.name: node for node in self._network.get_inputs()}
        self._cache_names = [
            name for name in self._inputs if name.startswith(_CACHE_INPUT)
        ]
        self._tokenizer = Tokenizer.from_file(f"{model_dir}/tokenizer.json")
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(Path(model_dir, "config.json").read_bytes())
        self.end_tokens = np.atleast_1d(config["eos_token_id"])
        # Without an attention mask the graph cannot ignore padding, so disable batching.
        self.batch_size = batch_size if "attention_mask" in self._inputs else 1

    def encode(self, prompt: str) -> list[int]:
        """See `NextTokenModel.encode`."""
        return self._tokenizer.encode(prompt).ids

    def score(self, tokens: np.ndarray, cache: DecoderCache) -> np.ndarray:
        """See `NextTokenModel.score`. `cache` holds the graph's KV cache."""
        available_inputs = {
            **_build_padded_inputs(tokens, cache),
            "use_cache_branch": np.array([bool(cache)]),
            **(cache or self._empty_cache(len(tokens))),
        }
        cache_outputs = [
            name.replace(_CACHE_INPUT, _CACHE_OUTPUT) for name in self._cache_names
        ]
        logits, *cache_tensors = self._network.run(
            ["logits", *cache_outputs],
            {name: available_inputs[name] for name in self._inputs},
        )
        cache.update(zip(self._cache_names, cache_tensors, strict=True))
        return logits[:, -1].astype(np.float32)

    def decode(self, prompt: Sequence[int], new_tokens: Sequence[int]) -> str:
        """See `NextTokenModel.decode`."""
        # A token's text can depend on what precedes it, so the prompt is decoded along with it.
        full_text = self._tokenizer.decode([*prompt, *new_tokens])
        return full_text[len(self._tokenizer.decode(prompt)) :]

    def _empty_cache(self, batch_size: int) -> DecoderCache:
        cache = {}
        for name in self._cache_names:
            node = self._inputs[name]
            _, num_heads, _, head_dim = node.shape
            cache[name] = np.zeros(
                (batch_size, num_heads, 0, head_dim), _CACHE_TYPES[node.type]
            )
        return cache


class TransformersModel(NextTokenModel):
    """A causal language model loaded with `transformers`, on a GPU if the worker has one."""

    def __init__(self, name_or_path: str, batch_size: int = BATCH_SIZE) -> None:
        import torch
        import transformers

        self._torch = torch
        self._tokenizer = transformers.AutoTokenizer.from_pretrained(name_or_path)
        self._network = transformers.AutoModelForCausalLM.from_pretrained(
            name_or_path, torch_dtype="auto", device_map="auto"
        )
        self._cache, self._cached_texts = None, 0
        self.end_tokens = [self._tokenizer.eos_token_id]
        self.batch_size = batch_size

    def encode(self, prompt: str) -> list[int]:
        """See `NextTokenModel.encode`."""
        return self._tokenizer.encode(prompt)

    def score(self, tokens: np.ndarray, cache: DecoderCache) -> np.ndarray:
        """See `NextTokenModel.score`. `cache` maps sequences to rows of the on-device KV cache."""
        to_tensor = partial(self._torch.as_tensor, device=self._network.device)
        if not cache:
            self._cache = None
        elif len(tokens) < self._cached_texts:
            self._cache.batch_select_indices(to_tensor(cache["rows"]))
        inputs = {
            name: to_tensor(array)
            for name, array in _build_padded_inputs(tokens, cache).items()
        }
        with self._torch.no_grad():
            output = self._network(
                **inputs, past_key_values=self._cache, use_cache=True
            )
        self._cache, self._cached_texts = output.past_key_values, len(tokens)
        cache["rows"] = np.arange(len(tokens))
        return output.logits[:, -1].float().cpu().numpy()

    def decode(self, prompt: Sequence[int], new_tokens: Sequence[int]) -> str:
        """See `NextTokenModel.decode`."""
        sequences = [list(prompt), [*prompt, *new_tokens]]
        prompt_text, full_text = self._tokenizer.batch_decode(
            sequences, skip_special_tokens=True
        )
        return full_text[len(prompt_text) :]


def _build_padded_inputs(
    tokens: np.ndarray, cache: DecoderCache
) -> dict[str, np.ndarray]:
    """Build model inputs for left-padded rows, using only the last token if the cache is filled."""
    mask = (tokens != NO_TOKEN).astype(np.int64)
    uncached = slice(-1 if cache else 0, None)
    return {
        "input_ids": (tokens * mask)[:, uncached],
        "attention_mask": mask,
        "position_ids": ((mask.cumsum(axis=1) - 1) * mask)[:, uncached],
    }

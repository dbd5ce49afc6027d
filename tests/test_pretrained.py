"""Tests for the pretrained model adapters, using synthetic models."""

import random
import sys
import uuid
from unittest.mock import MagicMock, Mock

import numpy as np
import pytest

from tasklane.generation.completion import Continuation, complete_prompts
from tasklane.generation.pretrained import (
    OnnxModel,
    TransformersModel,
    load_pretrained_model,
)
from tasklane.generation.settings import GREEDY_SETTINGS, GenerationSettings
from tests.support.tiny_network import MixingNetwork, write_model


def test_onnx_model_completes_prompts_with_bundled_tokenizer(spark, tmp_path):
    model_dir = write_model(
        tmp_path, {"f():": "return", "return": "1", "again": "again"}
    )
    prompts = ["def f():", "again", "", "a b c d e f", None]
    tasks = spark.createDataFrame(
        list(zip("abcde", prompts, strict=True)), ["task_id", "prompt"]
    )
    settings = GenerationSettings(max_length=5)
    completions = complete_prompts(
        tasks, load_pretrained_model(spark, model_dir), settings, partitions=1
    )
    columns = ["generated_text", "prompt_tokens", "new_tokens", "stop_reason"]
    assert completions.orderBy("task_id").select(*columns).collect() == [
        ("def f(): return 1", 2, 2, "end"),
        ("again again again again again", 1, 4, "length"),
        ("", 0, 0, "no_candidates"),
        ("a b c d e f", 6, 0, "length"),
    ]


@pytest.mark.parametrize("with_cache", [False, True])
def test_padded_batch_decoding_matches_unbatched_decoding(tmp_path, with_cache):
    rng = random.Random(4)
    settings = GenerationSettings(do_sample=False, max_length=24)
    network = MixingNetwork(list("abcdefghij"), settings.max_length)
    prompts = [rng.choices(network.words, k=rng.randrange(1, 26)) for _ in range(40)]

    def generate_unbatched(words):
        ids = [network.words.index(word) + 2 for word in words]
        while (
            len(ids) < settings.max_length and (token := network.next_token(ids)) != 0
        ):
            ids.append(token)
        vocabulary = ["", "<unk>", *[f" {word}" for word in network.words]]
        new_text = "".join(vocabulary[token] for token in ids[len(words) :])
        stop_reason = "end" if len(ids) < settings.max_length else "length"
        return Continuation(new_text, len(words), len(ids) - len(words), stop_reason)

    model = OnnxModel(network.write(tmp_path, with_cache), batch_size=16)
    results = model.generate(
        [" ".join(words) for words in prompts], np.arange(40), settings
    )
    assert results == [generate_unbatched(words) for words in prompts]
    assert {result.stop_reason for result in results} == {"end", "length"}


def test_executors_fetch_model_from_remote_filesystem(spark, remote_folder):
    name = f"model-{uuid.uuid4().hex}"
    (remote_folder.on_disk / name).mkdir()
    write_model(remote_folder.on_disk / name, {"def": "f():"})
    model = load_pretrained_model(spark, f"{remote_folder.url}/{name}")
    tasks = spark.createDataFrame([("a", "def")], ["task_id", "prompt"])
    assert (
        complete_prompts(tasks, model, GREEDY_SETTINGS, partitions=1)
        .first()
        .generated_text
        == "def f():"
    )


def test_transformers_model_batches_prompts_in_one_forward_pass(monkeypatch):
    transformers = Mock()
    torch = MagicMock()
    cache = Mock()
    monkeypatch.setitem(sys.modules, "transformers", transformers)
    monkeypatch.setitem(sys.modules, "torch", torch)
    torch.as_tensor = lambda values, device: values
    tokenizer = transformers.AutoTokenizer.from_pretrained.return_value
    tokenizer.eos_token_id = 5
    tokenizer.encode = lambda prompt: list(map(int, prompt))
    tokenizer.batch_decode = lambda sequences, **_: [
        "".join(map(str, ids)) for ids in sequences
    ]

    def fake_forward(input_ids, **_):
        output = MagicMock(past_key_values=cache)
        output.logits[:, -1].float().cpu().numpy.return_value = np.eye(6)[
            input_ids[:, -1] + 1
        ]
        return output

    network = transformers.AutoModelForCausalLM.from_pretrained.return_value
    network.side_effect = fake_forward
    model = TransformersModel("made-up", batch_size=3)
    assert model.generate(["4", "12", "103"], np.arange(3), GREEDY_SETTINGS) == [
        Continuation("", 1, 0, "end"),
        Continuation("34", 2, 2, "end"),
        Continuation("4", 3, 1, "end"),
    ]
    calls = [call.kwargs for call in network.call_args_list]
    assert [call["input_ids"].shape for call in calls] == [(3, 3), (2, 1), (1, 1)]
    assert [call["past_key_values"] for call in calls] == [None, cache, cache]
    active_indices = [
        call.args[0].tolist() for call in cache.batch_select_indices.call_args_list
    ]
    assert active_indices == [[1, 2], [0]]

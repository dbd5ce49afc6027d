"""Slow, pure Python reference implementations of parsing and decoding to verify the Spark jobs."""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from collections.abc import Iterable

from tasklane.generation.settings import SAMPLING_SETTINGS, GenerationSettings
from tasklane.schema import RECORD_FIELDS

END = "</s>"


def leading_value(text: str) -> object:
    """Parse the JSON value at the start of `text`, or return None if it is invalid."""
    try:
        return json.JSONDecoder(parse_constant=int).raw_decode(text.lstrip(" \t\r\n"))[
            0
        ]
    except ValueError:
        return None


def parse(payload: bytes | None) -> dict:
    """Parse a message payload into its record fields and rejection reason."""
    text = (payload or b"").decode(errors="replace").lstrip(" \t\r\n")
    document = leading_value(text)
    if not isinstance(document, dict):
        return {
            **dict.fromkeys(RECORD_FIELDS),
            "reason": "malformed" if text else "empty",
        }
    fields = {name: _as_text(document.get(name)) for name in RECORD_FIELDS}
    return {**fields, "reason": None if fields["task_id"] else "no_key"}


def _as_text(value: object) -> str | None:
    if value is None:
        return None
    if not isinstance(value, str):
        value = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    # An unpaired surrogate cannot be encoded as UTF-8, so tables store it as '?'.
    return value.encode(errors="replace").decode()


def tokenize(text: str) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text)


def sampling_probabilities(
    scores: dict, settings: GenerationSettings = SAMPLING_SETTINGS
) -> dict:
    """Return token probabilities after top-k and top-p filtering, in descending order."""
    top_k = sorted(scores, key=lambda token: (-scores[token], token))[
        : settings.candidates
    ]
    weights = [
        math.exp((scores[token] - scores[top_k[0]]) / settings.temperature)
        for token in top_k
    ]
    nucleus = {}
    for token, weight in zip(top_k, weights, strict=True):
        if sum(nucleus.values()) / sum(weights) < settings.top_p:
            nucleus[token] = weight
    return {token: weight / sum(nucleus.values()) for token, weight in nucleus.items()}


class SamplingAudit:
    """Checks that sampled tokens are valid candidates and each rank's frequency is within tolerance."""

    def __init__(self) -> None:
        self.draws = 0
        self._surplus = defaultdict(float)
        self._variance = defaultdict(float)

    def add(self, probabilities: dict, sampled_token: object) -> None:
        assert sampled_token in probabilities, (sampled_token, probabilities)
        self.draws += 1
        for rank, (token, probability) in enumerate(probabilities.items()):
            self._surplus[rank] += (token == sampled_token) - probability
            self._variance[rank] += probability * (1 - probability)

    def assert_fair(self) -> None:
        for rank, residual in self._surplus.items():
            assert abs(residual) <= 5 * math.sqrt(self._variance[rank]) + 1, (
                rank,
                residual,
            )


def audit_completions(
    weights: list[dict],
    completions: Iterable[tuple[str, str]],
    settings: GenerationSettings = SAMPLING_SETTINGS,
) -> SamplingAudit:
    """Validate every decoding step of each (prompt, generated text) pair, including termination."""
    transitions = defaultdict(list)
    for row in weights:
        transitions[row["context_token"], row["distance"]].append(
            (row["next_token"], row["weight"])
        )
    distances = {distance for _, distance in transitions if distance > 0}

    def get_next_token_probabilities(context: list[str]) -> dict:
        scores = defaultdict(float)
        for distance in distances:
            if distance <= len(context):
                for token, weight in transitions.get(
                    (context[-distance], distance), []
                ):
                    scores[token] += weight
        return (
            sampling_probabilities(scores, settings)
            if len(context) < settings.max_length
            else {}
        )

    audit = SamplingAudit()
    for prompt, text in completions:
        context, generated_tokens = tokenize(prompt), tokenize(text[len(prompt) :])
        assert text == " ".join([prompt, *generated_tokens])
        for token in generated_tokens:
            assert token != END
            audit.add(get_next_token_probabilities(context), token)
            context.append(token)
        if probabilities := get_next_token_probabilities(context):
            audit.add(probabilities, END)
    audit.assert_fair()
    return audit

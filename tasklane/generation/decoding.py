"""Token-by-token decoding of one batch of prompts inside a task."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

import numpy as np

from tasklane.generation.completion import Continuation
from tasklane.generation.settings import GenerationSettings

NO_TOKEN = -1

# What a model keeps from one step to the next: named arrays with one row for each text.
DecoderCache = dict[str, np.ndarray]


class NextTokenModel(ABC):
    """A `TextModel` for anything that scores next tokens. A batch advances one token at a time."""

    end_tokens: Sequence[int]
    batch_size: int
    # Set by a model without memory that sees only a text's last so many tokens. Texts that end
    # alike are then scored once.
    reach: int | None = None

    @abstractmethod
    def encode(self, prompt: str) -> Sequence[int]:
        """The token ids of the whole prompt."""

    @abstractmethod
    def score(self, tokens: np.ndarray, memory: DecoderCache) -> np.ndarray:
        """For each row of `tokens`, a score per token id; -inf where that is no candidate.

        Rows are padded on the left with `NO_TOKEN`. `memory` is empty at a batch's first step.
        """

    @abstractmethod
    def decode(self, prompt: Sequence[int], new: Sequence[int]) -> str:
        """The text that the `new` tokens add to the prompt."""

    def generate(
        self, prompts: Sequence[str], seeds: np.ndarray, settings: GenerationSettings
    ) -> list[Continuation]:
        """See `TextModel.generate`."""
        encoded = [self.encode(prompt) for prompt in prompts]
        results = [
            Continuation("", len(ids), 0, "length" if ids else "no_candidates")
            for ids in encoded
        ]
        with_room = [
            row for row, ids in enumerate(encoded) if 0 < len(ids) < settings.max_length
        ]
        # Prompts of like length share a batch, so that little of it is padding.
        with_room.sort(key=lambda row: len(encoded[row]))
        for start in range(0, len(with_room), self.batch_size):
            rows = with_room[start : start + self.batch_size]
            batch = self._generate_batch(
                [encoded[row] for row in rows], seeds[rows], settings
            )
            for row, continuation in zip(rows, batch, strict=True):
                results[row] = continuation
        return results

    def _generate_batch(
        self,
        prompts: Sequence[Sequence[int]],
        seeds: np.ndarray,
        settings: GenerationSettings,
    ) -> list[Continuation]:
        lengths = np.array([len(prompt) for prompt in prompts])
        first_new = lengths.max()
        width = first_new + settings.max_length - lengths.min()
        tokens = np.full((len(prompts), width), NO_TOKEN, dtype=np.int32)
        for row, prompt in enumerate(prompts):
            tokens[row, first_new - len(prompt) : first_new] = prompt

        reasons = np.full(len(prompts), "length", dtype=object)
        active, memory = np.arange(len(prompts)), {}
        for column in range(first_new, width):
            first_seen = 0 if self.reach is None else max(0, column - self.reach)
            draws = uniform_draws(seeds[active], lengths[active])
            chosen = self._choose_tokens(
                tokens[active, first_seen:column], draws, memory, settings
            )
            stuck = chosen == NO_TOKEN
            ended = np.equal.outer(chosen, self.end_tokens).any(axis=1)
            reasons[active[stuck]] = "no_candidates"
            reasons[active[ended]] = "end"
            written = ~(stuck | ended)
            tokens[active[written], column] = chosen[written]
            lengths[active[written]] += 1
            goes_on = written & (lengths[active] < settings.max_length)
            if not goes_on.any():
                break
            if not goes_on.all():
                active = active[goes_on]
                memory = {name: values[goes_on] for name, values in memory.items()}

        added = [row[row != NO_TOKEN].tolist() for row in tokens[:, first_new:]]
        return [
            Continuation(self.decode(prompt, new), len(prompt), len(new), reason)
            for prompt, new, reason in zip(prompts, added, reasons, strict=True)
        ]

    def _choose_tokens(
        self,
        texts: np.ndarray,
        draws: np.ndarray,
        memory: DecoderCache,
        settings: GenerationSettings,
    ) -> np.ndarray:
        """The token id that each text's draw in [0, 1) selects; `NO_TOKEN` if there is none."""
        rows = np.arange(len(texts))
        if self.reach is not None:
            texts, rows = _deduplicate_rows(texts)
        ids, scores = _pop_top_k(self.score(texts, memory), settings.candidates)
        ranks = sample_ranks(scores[rows], draws, settings)
        return np.where(np.isfinite(scores), ids, NO_TOKEN)[rows, ranks]


def sample_ranks(
    ranked: np.ndarray, draws: np.ndarray, settings: GenerationSettings
) -> np.ndarray:
    """For rows of scores in falling order, the place that each row's draw in [0, 1) selects."""
    return (_top_p_cumulative_probs(ranked, settings) < draws[:, None]).sum(axis=1)


def _deduplicate_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of a matrix, and each row's place among them."""
    as_bytes = np.ascontiguousarray(rows).view(f"S{rows[0].nbytes}").ravel()
    _, first, places = np.unique(as_bytes, return_index=True, return_inverse=True)
    return rows[first], places


def _pop_top_k(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Take each row's `count` best ids and scores out of `scores`. Ties go to the smaller id."""
    rows, ids, best = np.arange(len(scores)), [], []
    for _ in range(min(count, scores.shape[1])):
        ids.append(scores.argmax(axis=1))
        best.append(scores[rows, ids[-1]])
        scores[rows, ids[-1]] = -np.inf
    return np.stack(ids, axis=1), np.stack(best, axis=1)


def _top_p_cumulative_probs(
    ranked: np.ndarray, settings: GenerationSettings
) -> np.ndarray:
    """Running totals of the ranked scores' probabilities, scaled to reach 1 at the top-p cut."""
    best = ranked[:, :1]
    shortfall = np.subtract(
        best, ranked, out=np.zeros(ranked.shape), where=np.isfinite(best)
    )
    mass = np.exp(-shortfall / settings.temperature).cumsum(axis=1)
    last_kept = (mass / mass[:, -1:] < settings.top_p).sum(axis=1, keepdims=True)
    return mass / np.take_along_axis(mass, last_kept, axis=1)


def uniform_draws(seeds: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Each seed's number in [0, 1) for a place in the text, from the SplitMix64 generator."""
    bits = seeds.astype(np.uint64) + places.astype(np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return ((bits ^ (bits >> 31)) >> 11) / 2.0**53

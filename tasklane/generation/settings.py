"""Sampling parameters and stopping criteria for text generation."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class GenerationSettings:
    """Sampling settings. The defaults suit code generation: near-greedy, with some diversity.

    The `top_k` highest-scoring tokens get probabilities proportional to exp(score / `temperature`).
    A token is sampled from the smallest set of top candidates with cumulative probability of at
    least `top_p`. `max_length` includes the prompt tokens. A given `seed` produces the same
    samples on any cluster.
    """

    do_sample: bool = True
    top_k: int = 10
    temperature: float = 0.1
    top_p: float = 0.95
    num_return_sequences: int = 1
    max_length: int = 200
    seed: int = 0

    def __post_init__(self) -> None:
        for name in ("top_k", "temperature", "num_return_sequences", "max_length"):
            if not getattr(self, name) > 0:
                raise ValueError(f"{name} must be positive, not {getattr(self, name)}")
        if not 0 < self.top_p <= 1:
            raise ValueError(f"top_p must be above 0 and at most 1, not {self.top_p}")

    @property
    def candidates(self) -> int:
        """The number of top-scoring tokens considered at each step."""
        return self.top_k if self.do_sample else 1


SAMPLING_SETTINGS = GenerationSettings()
GREEDY_SETTINGS = GenerationSettings(do_sample=False)

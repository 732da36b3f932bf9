"""Parameters shared by the training, evaluation and export jobs."""

from __future__ import annotations

from dataclasses import dataclass

# The six scoring models, in the order the jobs report them.
MODELS = ("co", "cos", "gc", "lift", "pmi", "hybrid")

# The only header status whose lines feed training and evaluation.
ACCEPTED_STATUS = "wc-processing"

# Default evaluation cutoff: holdout lines dated at or after it (zone-less).
EVAL_CUTOFF = "2026-02-06 11:22:08"

# Model whose lists the export publishes by default.
EXPORT_MODEL = "co"


@dataclass(frozen=True)
class Params:
    """Model parameters.

    k          list length
    alpha      seed exponent of the asymmetric cosine (the candidate gets 1 - alpha)
    lam        weight of the asymmetric cosine in the hybrid model
    eps        smoothing constant added to frequencies and probabilities
    threshold  a seed gets a list only if its best candidate scores strictly above this;
               the export keeps only list entries whose stored score is above it
    """

    k: int = 5
    alpha: float = 0.95
    lam: float = 0.8
    eps: float = 1e-9
    threshold: float = 0.1

    def __post_init__(self) -> None:
        if not isinstance(self.k, int) or self.k < 1:
            raise ValueError(f"k must be an integer >= 1, got {self.k!r}")
        if not 0.0 <= self.lam <= 1.0:
            raise ValueError(f"lam must lie in [0, 1], got {self.lam!r}")
        if self.eps < 0:
            raise ValueError(f"eps must be >= 0, got {self.eps!r}")


def check_model(model: str) -> str:
    if model not in MODELS:
        raise ValueError(f"unknown model {model!r}; expected one of {', '.join(MODELS)}")
    return model

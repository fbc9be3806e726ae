"""A boosting schedule with learning rate decay and an adaptive early stopping threshold."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple


class AnnealingStep(NamedTuple):
    """Metrics for one boosting round, including its required and actual RMSE improvement."""

    round_no: int
    learning_rate: float
    required_gain: float
    gain: float
    holdout_rmse: float


@dataclass(frozen=True)
class Annealing:
    """Learning rate schedule and early stopping criteria."""

    first_rate: float = 0.8
    # The learning rate is multiplied by this factor each round, down to ``min_rate``.
    decay: float = 0.85
    min_rate: float = 0.01
    # A round counts as an improvement if it exceeds this fraction of the earlier rounds' mean gain.
    gain_share: float = 0.1
    # Training stops after this many consecutive rounds without improvement.
    patience: int = 3

    def rate_of(self, round_no: int) -> float:
        """Return the learning rate for a 1-based round number."""
        return max(self.first_rate * self.decay ** (round_no - 1), self.min_rate)

    def should_stop(self, holdout_rmse: Sequence[float]) -> bool:
        """Return whether the last ``patience`` rounds all failed to exceed their required gain."""
        recent_steps = self.steps(holdout_rmse)[-self.patience :]
        return (
            sum(step.gain <= step.required_gain for step in recent_steps)
            == self.patience
        )

    def steps(self, holdout_rmse: Sequence[float]) -> list[AnnealingStep]:
        """Compute the metrics for each round after round 0 from the full holdout RMSE history."""
        steps = []
        running_min = accumulate(holdout_rmse, min)
        for prior_rounds, (best_rmse, rmse) in enumerate(
            zip(running_min, holdout_rmse[1:])
        ):
            required_gain = (
                self.gain_share * (holdout_rmse[0] - best_rmse) / max(prior_rounds, 1)
            )
            rate = self.rate_of(prior_rounds + 1)
            steps.append(
                AnnealingStep(
                    prior_rounds + 1, rate, required_gain, best_rmse - rmse, rmse
                )
            )
        return steps

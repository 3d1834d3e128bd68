"""Convergence monitoring for iterative fits, so that a stalled fit fails instead of looping."""

from dataclasses import dataclass, field


class ConvergenceError(ArithmeticError):
    """Raised when a fit stops improving before it reaches the requested tolerance."""


@dataclass
class ConvergenceMonitor:
    """Track the metrics a fit minimises, and raise if none improves for `patience` steps in a row.

    There is no iteration limit as long as some metric keeps improving.
    """

    fit_name: str
    patience: int
    least: dict[str, float] = field(default_factory=dict)
    idle_steps: int = 0

    def record(self, **metrics: float) -> None:
        improved = {
            k: v for k, v in metrics.items() if v < self.least.get(k, float("inf"))
        }
        self.least |= improved
        self.idle_steps = 0 if improved else self.idle_steps + 1
        if self.idle_steps >= self.patience:
            raise ConvergenceError(f"{self.fit_name} stalled at {self.least}")
